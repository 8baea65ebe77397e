"""Uploads that store types: Parquet and workbook columns as they were stored."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cleanslate.jobs import uploads as J
from cleanslate.jobs.typed_uploads import profile_stored, profile_typed_uploads, stored_cells

from .test_upload_details import OASIS, SHEET, table, upload, zipped

STYLES = (f'<styleSheet xmlns="{SHEET}"><numFmts count="2"><numFmt numFmtId="170" formatCode="yyyy\\-mm"/>'
          '<numFmt numFmtId="171" formatCode="0&quot; days&quot;"/></numFmts><cellXfs count="3">'
          '<xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')


def parquet(columns):
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out, row_group_size=2)
    return out.getvalue()


def book(rows):
    """A workbook whose rows map a cell's place to its XML attributes and value."""
    cells = "".join(f'<row r="{r}">' + "".join(f'<c r="{c}{r}" {a}><v>{v}</v></c>' if "inline" not in a else
                    f'<c r="{c}{r}" {a}><is><t>{v}</t></is></c>' for c, a, v in row) + "</row>"
                    for r, row in rows.items())
    return zipped(xl__workbook=f'<workbook xmlns="{SHEET}"/>', xl__styles=STYLES,
                  xl__worksheets__sheet1=f'<worksheet xmlns="{SHEET}"><sheetData>{cells}</sheetData></worksheet>')


def profiled(spark, *files):
    found = profile_stored(stored_cells(spark, upload(spark, *files))).collect()
    return sorted(tuple(r) for r in found)


def test_workbook_columns(spark):
    text = 't="inlineStr"'
    body = book({3: [("B", text, " due "), ("C", text, "left"), ("D", text, "spare")],
                 4: [("A", "", 0), ("B", 's="1"', 44388.5), ("C", 's="2"', 5)],
                 6: [("A", "", 1), ("B", 's="1"', 44388.9999999), ("C", text, "NA")],
                 7: [("A", "", 2), ("B", text, "TBD"), ("C", 's="2"', 7)]})
    assert profiled(spark, ("a.dat", body)) == [
        (0, 1, "", 4, 1, "numeric", None, None), (0, 2, "due", 4, 1, "mixed", None, None),
        (0, 3, "left", 4, 2, "numeric", None, None), (0, 4, "spare", 4, 4, "empty", None, None)]
    dates = book({1: [("A", text, "at")], 2: [("A", 's="1"', 44388.5)], 3: [("A", 's="1"', 44388.99999999)]})
    assert profiled(spark, ("b.xlsx", dates)) == [
        (0, 1, "at", 2, 0, "datetime", "2021-07-11 12:00:00", "2021-07-12 00:00:00")]


def test_sheet_of_open_document(spark):
    cell = lambda kind, value: f'<t:table-cell o:value-type="{kind}" {value}/>'
    row = lambda *cells: f"<t:table-row>{''.join(cells)}</t:table-row>"
    name = lambda text: f'<t:table-cell o:value-type="string"><x:p>{text}</x:p></t:table-cell>'
    sheet = "".join([row(name("day"), name("yes")), row(cell("date", 'o:date-value="2020-02-29T10:00:00.6"'),
                     cell("boolean", 'o:boolean-value="true"')), row(cell("date", 'o:date-value="2020-03-01"')),
                     '<t:table-row t:number-rows-repeated="9"><t:table-cell/></t:table-row>'])
    body = zipped(mimetype=f"application/vnd.oasis.opendocument.spreadsheet", content=(
        f'<o:document-content xmlns:o="{OASIS}office:1.0" xmlns:t="{OASIS}table:1.0" xmlns:x="{OASIS}text:1.0">'
        f"<o:body><o:spreadsheet><t:table>{sheet}</t:table></o:spreadsheet></o:body></o:document-content>"))
    assert profiled(spark, ("a.ods", body)) == [
        (0, 1, "day", 2, 0, "datetime", "2020-02-29 10:00:01", "2020-03-01 00:00:00"),
        (0, 2, "yes", 2, 1, "boolean", None, None)]


def test_parquet_columns(spark):
    at = [datetime(2024, 1, 1, 9, 0, 0, 500_000), None, datetime(2023, 5, 5)]
    body = parquet({
        "n": pa.array([1, None, 3]), "x": [1.5, float("nan"), None], "d": [Decimal("1.20"), None, Decimal("2.00")],
        " text ": ["NA", "", None], "yes": [True, None, False], "day": [date(2020, 1, 2), None, date(1999, 1, 1)],
        "at": at, "list": [["a"], [], None], "none": pa.array([None] * 3, pa.string())})
    assert profiled(spark, ("a.bin", body), ("empty.parquet", parquet({"a": pa.array([], pa.int64())})),
                    ("broken.parquet", b"PAR1 not a table")) == [
        (0, 1, "n", 3, 1, "numeric", None, None), (0, 2, "x", 3, 2, "numeric", None, None),
        (0, 3, "d", 3, 1, "numeric", None, None), (0, 4, "text", 3, 1, "text", None, None),
        (0, 5, "yes", 3, 1, "boolean", None, None),
        (0, 6, "day", 3, 1, "datetime", "1999-01-01 00:00:00", "2020-01-02 00:00:00"),
        (0, 7, "at", 3, 1, "datetime", "2023-05-05 00:00:00", "2024-01-01 09:00:01"),
        (0, 8, "list", 3, 1, "other", None, None), (0, 9, "none", 3, 3, "empty", None, None)]


def test_given_parquet_files_against_pandas(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {(r.file_id, r.col_no): r for r in profile_typed_uploads(spark, folder).collect()}
    files = pd.read_parquet(f"{folder}/typed_files.parquet")
    seen = 0
    for file_id, body in zip(files["file_id"], files["content"]):
        if not body.startswith(b"PAR1"):
            continue
        whole = pq.read_table(io.BytesIO(body)).to_pandas()
        for i, name in enumerate(whole.columns if len(whole) else [], 1):
            r, seen = found[file_id, i], seen + 1
            assert (r.column_name, r.n_rows, r.missing) == (name.strip(), len(whole), whole[name].isna().sum())
            if r.col_type == "datetime":
                ends = pd.to_datetime(whole[name]).dropna().dt.round("s")
                assert (r.first_time, r.last_time) == (str(ends.min()), str(ends.max()))
    assert seen > 20


def test_parquet_uploads_are_accepted(spark):
    run = upload(spark, ("a.parquet", parquet({"a": [1, 2], "b": ["x", None]})), ("b.parquet", b"PAR1xx"),
                 ("c.parquet", parquet({"a": pa.array([], pa.int64())})))
    got = {r.file_id: tuple(r)[1:] for r in J.require_rows(spark, run).collect()}
    assert got == {0: ("accepted", None, 2), 1: ("rejected", "unreadable", 0), 2: ("rejected", "no_rows", 0)}
    assert table(J.read_parquet_uploads(spark, run)) == [
        (0, 1, 1, "a", "1"), (0, 1, 2, "b", "x"), (0, 2, 1, "a", "2")]
    assert [r.n_rows for r in J.upload_reports(spark, run).collect()] == [2]


def packed(members, kind=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", kind) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


@pytest.mark.parametrize("body, expected", [
    ("{'a': 1}", "delimited"), ("[1]] trailing text", "delimited"), ('{"a": 1}] x', "delimited"),
    ('{"a":1},"b":0} x', "delimited"), ('[{"a": 1, "a": 2}]', "json"), (' {"a": [1, {"b": null}]}\n', "json"),
    ("[NaN]", "delimited"), ("[]", "json"), ('{"a":1}\n{"a":2}\n', "jsonl"), ('{"a":1}\n{"a":2} x\n', "delimited"),
    (json.dumps({"a": "é\n\"quoted\""}), "json"), ('{"a": 1', "delimited"),
    (packed({"mimetype": "application/vnd.oasis.opendocument.spreadsheet"}), "ods"),
    (packed({"note.txt": "see xl/workbook.xml"}, zipfile.ZIP_STORED), "error"),
    (packed({"xl/workbook.xml": "<workbook/>"}), "xlsx"),
])
def test_formats_by_content_alone(spark, body, expected):
    assert [r.format for r in J.detect_format(spark, upload(spark, ("a.csv", body))).collect()] == [expected]


def test_headers_agree_with_cells(spark):
    """The first row holds only empty text and a header cell is a boolean."""
    text = 't="inlineStr"'
    body = book({1: [("A", text, "")], 2: [("A", 't="b"', 1), ("B", text, "b")], 3: [("A", "", 5), ("B", "", 6)]})
    run = upload(spark, ("a.xlsx", body))
    heads = {(r.col_no, r.column_name) for r in J.normalize_headers(spark, run).collect()}
    assert heads == {(1, "True"), (2, "b")} == {(r.col_no, r.column_name)
                                                for r in J.read_workbooks(spark, run).collect()}
