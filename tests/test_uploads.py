"""Uploads kept as bytes: detection, decoding, splitting, flattening, workbooks, acceptance.

Every file here is made up for the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from cleanslate.jobs import uploads as J

XLSX_BOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
             'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
             '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
             '<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
XLSX_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
             '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
             '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
XLSX_SST = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<si><t> id </t></si><si><t>name</t></si><si><t>Ann</t></si>'
            '<si><r><t>Bo</t></r><r><t>b</t></r></si></sst>')
XLSX_SHEET1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
               '</row><row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c></row>'
               '<row r="3"><c r="A3"><v>8.5</v></c><c r="B3" t="s"><v>3</v></c></row>'
               '<row r="4"><c r="B4" t="inlineStr"><is><t>Cy</t></is></c></row>'
               '</sheetData></worksheet>')
XLSX_SHEET2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>')
ODS_CONTENT = (
    '<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"><office:body>'
    '<office:spreadsheet><table:table table:name="S">'
    '<table:table-row><table:table-cell office:value-type="string"><text:p>k</text:p>'
    '</table:table-cell><table:table-cell office:value-type="string"><text:p>v</text:p>'
    '</table:table-cell></table:table-row>'
    '<table:table-row table:number-rows-repeated="2"><table:table-cell '
    'office:value-type="float" office:value="3" table:number-columns-repeated="2"/>'
    '</table:table-row></table:table></office:spreadsheet></office:body>'
    '</office:document-content>')


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text, compress_type=zipfile.ZIP_STORED if name == "mimetype"
                       else zipfile.ZIP_DEFLATED)
    return buf.getvalue()


XLSX = _zip([("[Content_Types].xml", "<Types/>"), ("xl/workbook.xml", XLSX_BOOK),
             ("xl/_rels/workbook.xml.rels", XLSX_RELS), ("xl/sharedStrings.xml", XLSX_SST),
             ("xl/worksheets/sheet1.xml", XLSX_SHEET1),
             ("xl/worksheets/sheet2.xml", XLSX_SHEET2)])
ODS = _zip([("mimetype", "application/vnd.oasis.opendocument.spreadsheet"),
            ("content.xml", ODS_CONTENT)])

FILES = [
    (1, "comma.csv", b'id,name,note\n1,"a, b","say ""hi"""\n2,x,"multi\nline"\n'),
    (2, "semi.csv", b"id;name\n1;x\n2;y\n"),
    (3, "pipe.CSV", b"a|b\n1|2\n"),
    (4, " tabbed.txt", b"a\tb\n1\t2\n\n3\t4\n"),
    (5, "latin.csv", b"name\ncaf\xe9\n"),
    (6, "tokens.csv", b" id ,v,v\n1,NA,\n2,null,x\n"),
    (7, "nested.json", b'[{"id":1,"user":{"city":"x","geo":{"lat":2}},"tags":[1,2]},{"z":1}]'),
    (8, "envelope.json", b'{"m":1,"e":[],"z":[{"a":1},{"a":2}],"a":[2]}'),
    (9, "object.JSON", b'{"a":1}'),
    (10, "lines.jsonl", b'{"a":1}\n\n{"a":2,"b":3}\n'),
    (11, "book.xlsx", XLSX),
    (12, "book.dat", XLSX),
    (13, "sheet.ods", ODS),
    (14, "header.csv", b"a,b\n"),
    (15, "empty.csv", b""),
    (16, "noise.bin", bytes([0, 1, 2, 200, 201, 5, 6])),
    (17, "utf8bom.csv", b"\xef\xbb\xbfx,y\n1,2\n"),
    (18, "data.tsv", b"p\tq\n1\t\n"),
]


@pytest.fixture(scope="module")
def run(spark):
    df = spark.createDataFrame([(i, n, c) for i, n, c in FILES],
                               "file_id BIGINT, file_name STRING, content BINARY")
    return J.UploadRun(spark, files=df)


def _by_id(df, col):
    return {r.file_id: r[col] for r in df.collect()}


def test_formats(spark, run):
    got = _by_id(J.detect_format(spark, run), "format")
    assert got == {1: "delimited", 2: "delimited", 3: "delimited", 4: "delimited",
                   5: "delimited", 6: "delimited", 7: "json", 8: "json", 9: "json",
                   10: "jsonl", 11: "xlsx", 12: "xlsx", 13: "ods", 14: "delimited",
                   15: "error", 16: "error", 17: "delimited", 18: "delimited"}


def test_extension_labels(spark, run):
    got = {r.file_id: (r.extension, r.format) for r in J.read_auto(spark, run).collect()}
    assert got[3] == (".csv", "CSV") and got[4] == (".txt", None)
    assert got[9] == (".json", "JSON") and got[12] == (".dat", None)


def test_encoding_and_delimiter(spark, run):
    enc = _by_id(J.detect_encoding(spark, run), "encoding")
    assert enc[5] == "ISO-8859-1" and enc[1] == "UTF-8" and enc[17] == "UTF-8"
    sep = _by_id(J.detect_delimiter(spark, run), "delimiter")
    assert (sep[1], sep[2], sep[3], sep[4], sep[18]) == (",", ";", "|", "\t", "\t")


def test_csv_cells(spark, run):
    cells = {(r.file_id, r.row_no, r.column_name): r.value
             for r in J.read_csv(spark, run).collect()}
    assert cells[(1, 1, "name")] == "a, b" and cells[(1, 1, "note")] == 'say "hi"'
    assert cells[(1, 2, "note")] == "multi\nline"
    assert cells[(4, 2, "a")] == "3"                      # the blank line is skipped
    assert cells[(5, 1, "name")] == "café"
    assert cells[(6, 1, "v")] is None and cells[(6, 1, "v.1")] is None
    assert cells[(6, 2, "v.1")] == "x" and cells[(6, 1, "id")] == "1"
    assert cells[(17, 1, "x")] == "1"
    assert not [k for k in cells if k[0] == 14]


def test_headers(spark, run):
    h = {(r.file_id, r.col_no): (r.raw_name, r.column_name)
         for r in J.normalize_headers(spark, run).collect()}
    assert h[(6, 1)] == (" id ", "id") and h[(6, 3)] == ("v", "v.1")
    assert h[(11, 1)] == (" id ", "id")


def test_cell_types(spark, run):
    t = {(r.file_id, r.column_name): (r.col_type, r.n_null)
         for r in J.normalize_cells(spark, run).collect()}
    assert t[(6, "id")] == ("bigint", 0) and t[(6, "v")] == ("string", 2)
    assert t[(1, "name")][0] == "string"


def test_json(spark, run):
    cells = {(r.file_id, r.row_no, r.column_name): (r.col_no, r.value)
             for r in J.read_json(spark, run).collect()}
    assert cells[(7, 1, "id")] == (1, "1")
    assert cells[(7, 1, "tags")][1] == "[1,2]"
    assert cells[(7, 1, "user.city")][0] == 3 and cells[(7, 1, "user.geo.lat")][0] == 4
    assert cells[(7, 2, "id")] == (1, None) and cells[(7, 2, "z")][1] == "1"
    assert cells[(8, 2, "a")] == (1, "2")
    assert cells[(10, 2, "b")] == (2, "3") and cells[(10, 1, "b")] == (2, None)
    wrap = {r.file_id: (r.source_key, r.n_records) for r in J.unwrap_json(spark, run).collect()}
    assert wrap == {8: ("z", 2), 9: (None, 1)}


def test_workbooks(spark, run):
    cells = {(r.file_id, r.row_no, r.column_name): r.value
             for r in J.read_workbooks(spark, run).collect()}
    assert cells[(11, 1, "id")] == "7" and cells[(11, 2, "id")] == "8.5"
    assert cells[(11, 2, "name")] == "Bob" and cells[(11, 3, "name")] == "Cy"
    assert (11, 3, "id") not in cells                      # empty cells give no row
    assert cells[(12, 1, "name")] == "Ann"                 # detected by content
    assert cells[(13, 1, "k")] == "3" and cells[(13, 2, "v")] == "3"
    assert not [k for k in cells if k[0] == 11 and k[2] not in ("id", "name")]


def test_acceptance(spark, run):
    acc = {r.file_id: (r.status, r.reason, r.n_rows)
           for r in J.require_rows(spark, run, quarantine=run.ws.folder + "/q").collect()}
    assert acc[1] == ("accepted", None, 2) and acc[4] == ("accepted", None, 2)
    assert acc[14] == ("rejected", "no_rows", 0)
    assert acc[15] == ("rejected", "unreadable", 0) and acc[16][1] == "unreadable"
    assert acc[11] == ("accepted", None, 3) and acc[7] == ("accepted", None, 2)


def test_upload_reports(spark, run):
    rep = {r.file_id: r for r in J.upload_reports(spark, run).collect()}
    assert rep[6].n_rows == 2 and rep[6].n_cols == 3
    assert rep[1].label in ("Excellent", "Good", "Fair", "Poor", "Critical")
    assert 14 not in rep and 15 not in rep


def test_load_path_by_extension(spark, scratch):
    from cleanslate.sources.files import load_path
    from cleanslate.sources.tables import ROW_ID

    # Made-up files written for the test.
    with open(f"{scratch}/t.csv", "w") as f:
        f.write(' id ,name\n1,"a, b"\n2,NA\n')
    with open(f"{scratch}/t.jsonl", "w") as f:
        f.write('{"a": 1, "u": {"c": "x"}}\n{"a": 2}\n')
    with open(f"{scratch}/t.dat", "wb") as f:
        f.write(XLSX)
    csv, label = load_path(spark, f"{scratch}/t.csv")
    assert label == "CSV" and csv.drop(ROW_ID).columns == ["id", "name"]
    assert sorted(map(tuple, csv.drop(ROW_ID).collect())) == [("1", "a, b"), ("2", None)]
    js, _ = load_path(spark, f"{scratch}/t.jsonl")
    assert set(js.columns) == {"a", "u.c", ROW_ID}
    book, label = load_path(spark, f"{scratch}/t.dat")
    assert label == "xlsx" and {r.name for r in book.collect()} == {"Ann", "Bob", "Cy"}
