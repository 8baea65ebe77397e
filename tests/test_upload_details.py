"""Details of uploads that change what a table holds: types, names, widths, dates, encodings."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from cleanslate.jobs import uploads as J
from cleanslate.sources.files import load_path
from cleanslate.sources.uploads import unique_names

SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OASIS = "urn:oasis:names:tc:opendocument:xmlns:"


def upload(spark, *files):
    """A run over made-up uploads, each a name and its text or bytes."""
    rows = [(i, name, body.encode() if isinstance(body, str) else body)
            for i, (name, body) in enumerate(files)]
    return J.UploadRun(spark, files=spark.createDataFrame(
        rows, "file_id long, file_name string, content binary"))


def zipped(**parts):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name.replace("__", "/") + ("" if name == "mimetype" else ".xml"), text)
    return out.getvalue()


def table(cells):
    return sorted((c.file_id, c.row_no, c.col_no, c.column_name, c.value) for c in cells.collect())


def test_json_text_that_looks_like_json_stays_text(spark):
    deep = "leaf"
    for level in range(12, 0, -1):
        deep = {f"k{level}": deep}
    run = upload(spark, ("a.json", json.dumps([{"note": '{"k":1}', "list": "[1,2]", "in": {"x": [1]}}])),
                 ("b.json", json.dumps({"tags": "[1,2]", "none": [], "rows": [{"id": 1}, {"id": 2}]})),
                 ("c.json", json.dumps([deep])))
    got = [(c[0], c[1], c[3], c[4]) for c in table(J.read_json(spark, run))]
    assert got == [(0, 1, "note", '{"k":1}'), (0, 1, "list", "[1,2]"), (0, 1, "in.x", "[1]"),
                   (1, 1, "id", "1"), (1, 2, "id", "2"),
                   (2, 1, ".".join(f"k{i}" for i in range(1, 13)), "leaf")]
    assert J.unwrap_json(spark, run).collect() == [(1, "rows", 2)]


def test_cells_beyond_the_header_are_kept(spark):
    run = upload(spark, ("a.csv", "a,b\n1,2,3\n4,5,\n6\n"))
    assert table(J.read_csv(spark, run)) == [
        (0, 1, 1, "a", "1"), (0, 1, 2, "b", "2"), (0, 1, 3, "Unnamed: 2", "3"),
        (0, 2, 1, "a", "4"), (0, 2, 2, "b", "5"), (0, 3, 1, "a", "6"), (0, 3, 2, "b", None)]


@pytest.mark.parametrize("names, expected", [
    ([" a ", "a", "A", "a"], ["a", "a.1", "A", "a.2"]),
    (["a", "a", "a.1"], ["a", "a.2", "a.1"]),
    (["", "b", " "], ["", "b", ".1"]),
])
def test_header_names_are_trimmed_and_unique(spark, names, expected):
    df = spark.createDataFrame([(names,)], "n array<string>")
    assert df.select(unique_names(F.col("n"))).first()[0] == expected


def test_each_upload_is_read_by_one_parser_and_integers_stay_exact(spark):
    run = upload(spark, ("a.tsv", '[{"id": 9007199254740993}]'), ("b.tsv", "x\ty\n1.5\t\xe9\n".encode("latin-1")))
    got = J.ingest_uploads(spark, run).select("file_id", "column_name", "value", "whole", "number")
    assert sorted(got.collect(), key=lambda r: r[:2]) == [
        (0, "id", "9007199254740993", 9007199254740993, 9007199254740992.0),
        (1, "x", "1.5", None, 1.5), (1, "y", "\xe9", None, None)]


def test_workbook_dates_and_repeated_header_cells(spark):
    cells = "".join(f'<c r="{r}" s="{s}"><v>{v}</v></c>' for r, s, v in
                    [("B2", 1, 45292), ("C2", 2, 45292.5), ("D2", 3, 45292), ("E2", 0, 0.25)])
    heads = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{c}</t></is></c>' for c in "BCDE")
    xlsx = zipped(
        xl__workbook=f'<workbook xmlns="{SHEET}"/>',
        xl__styles=f'<styleSheet xmlns="{SHEET}"><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm hh:mm"/>'
                   '<numFmt numFmtId="171" formatCode="0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        xl__worksheets__sheet1=f'<worksheet xmlns="{SHEET}"><sheetData><row r="1">{heads}</row>'
                               f'<row r="2">{cells}</row></sheetData></worksheet>')
    ods = zipped(
        mimetype="application/vnd.oasis.opendocument.spreadsheet",
        content=f'<o:doc xmlns:o="{OASIS}office:1.0" xmlns:t="{OASIS}table:1.0" xmlns:x="{OASIS}text:1.0">'
                '<t:table><t:table-row><t:table-cell t:number-columns-repeated="3"><x:p>h</x:p></t:table-cell>'
                '</t:table-row></t:table></o:doc>')
    run = upload(spark, ("a.xlsx", xlsx), ("b.ods", ods))
    assert table(J.read_xlsx(spark, run)) == [
        (0, 1, 2, "B", "2024-01-01"), (0, 1, 3, "C", "2024-01-01 12:00:00"),
        (0, 1, 4, "D", "45292"), (0, 1, 5, "E", "0.25")]
    heads = J.normalize_headers(spark, run).where("file_id = 1").orderBy("col_no").collect()
    assert [tuple(h)[1:] for h in heads] == [(1, "h", "h"), (2, "h", "h.1"), (3, "h", "h.2")]


@pytest.mark.parametrize("name, body, expected", [
    ("t.csv", "id;name\n1;J\xf6rg\n2;x\n".encode("latin-1"), {("1", "J\xf6rg"), ("2", "x")}),
    ("t.csv", b'id,name\n1,"two\nlines"\n', {("1", "two\nlines")}),
    ("t.json", b'{"id":"1","name":"a"}\n{"id":"2","name":"b"}\n', {("1", "a"), ("2", "b")}),
    ("t.json", b'{"n": 1, "rows": [{"id": "1", "name": "a"}, {"id": "2", "name": "b"}]}', {("1", "a"), ("2", "b")}),
    ("t.json", b'[\n{"id": "1", "name": "a"}]', {("1", "a")}),
])
def test_paths_are_read_by_what_they_hold(spark, scratch, name, body, expected):
    with open(f"{scratch}/{name}", "wb") as f:
        f.write(body)
    df, _ = load_path(spark, f"{scratch}/{name}")
    assert {tuple(r) for r in df.select("id", "name").collect()} == expected
