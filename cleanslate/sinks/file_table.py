"""Writes many small tables with different columns as files held in one table.

Uploads are rows of a table with a name and bytes; cleaned files are kept the same way.  Each file
has its own columns and format, and one job writes them all.
"""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Callable
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in one part of a file.  Larger files have several parts, each readable alone.
PART_ROWS = 250_000

_SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml."

#: How the text of a value is read back, and its Arrow type.
READ: dict[str, tuple[Callable, pa.DataType]] = {
    "bigint": (int, pa.int64()), "double": (float, pa.float64()),
    "boolean": (lambda v: v == "True", pa.bool_()), "string": (str, pa.string())}


def _delimited(names: list[str], rows: list[list], separator: str) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, delimiter=separator, lineterminator="\n")
    writer.writerow(names)
    writer.writerows(rows)
    return out.getvalue().encode()


def _json_lines(names: list[str], rows: list[list]) -> bytes:
    return "".join(json.dumps(dict(zip(names, row)), ensure_ascii=False) + "\n" for row in rows).encode()


def _parquet(names: list[str], types: list[str], rows: list[list]) -> bytes:
    columns = [pa.array([row[i] for row in rows], READ[t][1]) for i, t in enumerate(types)]
    out = io.BytesIO()
    pq.write_table(pa.Table.from_arrays(columns, names=names), out)
    return out.getvalue()


def _workbook(names: list[str], rows: list[list]) -> bytes:
    """A workbook with one sheet, text kept in its cells."""
    def cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, bool):
            return f'<c t="b"><v>{int(value)}</v></c>'
        if isinstance(value, (int, float)) and value == value and abs(value) < float("inf"):
            return f"<c><v>{value!r}</v></c>"
        shown = "".join(c for c in str(value) if c >= " " or c in "\t\n\r")
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(shown)}</t></is></c>'

    lines = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in [names, *rows])
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType='
        '"application/vnd.openxmlformats-package.relationships+xml"/><Override PartName="/xl/workbook.xml" '
        f'ContentType="{_TYPES}sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" '
        f'ContentType="{_TYPES}worksheet+xml"/></Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" '
        f'Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET}" xmlns:r="{_LINKS}"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship '
        f'Id="r1" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SHEET}"><sheetData>{lines}</sheetData></worksheet>'}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def encode(fmt: str, names: list[str], types: list[str], rows: list[list]) -> bytes:
    """The body of a file in one of the formats csv, tsv, json (lines), parquet and xlsx."""
    if fmt in ("csv", "tsv"):
        return _delimited(names, rows, "," if fmt == "csv" else "\t")
    if fmt == "json":
        return _json_lines(names, rows)
    return _parquet(names, types, rows) if fmt == "parquet" else _workbook(names, rows)


def file_bodies(rows: DataFrame, files: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each file, or part of a large one: file_id, part, file_name, format and content.

    rows: file_id, row_no and values (structs with column_name, dtype and value).  files: file_id,
    file_name and format."""
    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_no")
        first = group["values"][0].as_py() or []
        types = [v["dtype"] for v in first]
        read = lambda v, t: None if v is None else READ[t][0](v)
        body = [[read(v["value"], t) for v, t in zip(row or [], types)]
                for row in group["values"].to_pylist()]
        fmt = group["format"][0].as_py()
        content = encode(fmt, [v["column_name"] for v in first], types, body)
        return group.slice(0, 1).select(["file_id", "part", "file_name", "format"]).append_column(
            "content", pa.array([content], pa.binary()))

    part = F.floor((F.col("row_no") - 1) / part_rows).cast("int")
    return (rows.join(files.select("file_id", "file_name", "format"), "file_id")
            .withColumn("part", part).groupBy("file_id", "part").applyInArrow(
                write, "file_id long, part int, file_name string, format string, content binary"))
