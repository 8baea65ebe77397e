"""Cleaned uploads against the cleaning of one wide table, read back from their files."""

from __future__ import annotations

import csv
import io
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cleanslate.jobs import uploads as J
from cleanslate.sinks.file_table import encode, file_bodies

from .helpers import cleaner
from .test_upload_details import upload

HEADER = "id,age,city,day,note,none,mix,flag"
# Made up: gaps, a repeated row, padding, two spellings of a city, numbers among text.
ROWS = ["1,30,Oslo,2024-01-01,same,,5,True", "2,,oslo ,,same,NA,x,False", "3,41,Oslo,2024-03-01,same,,7,",
        "3,41,Oslo,2024-03-01,same,,7,", "4,007,nan x,,same,,y,True", "5,7,,2024-05-01,same,,z,True",
        *(f"{i},50,Oslo,2024-06-{i:02},same,,w,False" for i in range(6, 20))]
TYPES = ["id BIGINT", "age BIGINT", "city STRING", "day STRING", "note STRING", "none STRING", "mix STRING",
         "flag BOOLEAN"]


def wide(spark):
    read = [int, int, str, str, str, str, str, lambda v: v == "True"]
    rows = [[None if v in ("", "NA") else f(v) for f, v in zip(read, line.split(","))] for line in ROWS]
    return cleaner(spark, None, rows, schema=TYPES).clean_strict()


def test_delimited_upload_is_cleaned_like_a_table(spark, scratch):
    body = "\n".join([HEADER, *ROWS])
    run = upload(spark, ("a/staff.csv", body), ("staff.TSV", body.replace(",", "\t")), ("empty.csv", ""),
                 ("only.xls", "a\n1\n"))
    got = {r.file_id: tuple(r)[1:] for r in J.clean_uploads(spark, run, scratch).collect()}
    assert got == {0: (20, 19, 8, 6, 6, "csv"), 1: (20, 19, 8, 6, 6, "tsv"), 3: (1, 1, 1, 0, 0, "xlsx")}
    files = {r.file_id: r for r in spark.read.parquet(scratch).collect()}
    assert {i: r.file_name for i, r in files.items()} == {
        0: "staff_cleaned.csv", 1: "staff_cleaned.tsv", 3: "only_cleaned.xlsx"}
    expected = wide(spark).orderBy("_row_id").drop("_row_id")
    shown = [[("True" if v else "False") if isinstance(v, bool) else "" if v is None else str(v) for v in r]
             for r in expected.collect()]
    for file_id, separator in ((0, ","), (1, "\t")):
        found = list(csv.reader(io.StringIO(files[file_id].content.decode()), delimiter=separator))
        assert found == [expected.columns, *shown]


def test_json_keeps_null_words_and_blank_workbook_rows_count(spark, scratch):
    records = [{"a": "NA", "b": i, "c": {"d": "x"}} for i in (1, 2, 2)]
    run = upload(spark, ("a.json", json.dumps(records)))
    assert [tuple(r) for r in J.clean_uploads(spark, run, scratch).collect()] == [(0, 3, 2, 3, 1, 0, "json")]
    body, = [r.content for r in spark.read.parquet(scratch).collect()]
    assert [json.loads(line) for line in body.splitlines()] == [{"b": "1"}, {"b": "2"}]


def test_written_formats_read_back(spark):
    names, types = ["n", "x", "ok", "t"], ["bigint", "double", "boolean", "string"]
    rows = [[1, 1.5, True, "a & <b>"], [None, None, None, None], [3, 2.0, False, " é\n"]]
    table = pq.read_table(io.BytesIO(encode("parquet", names, types, rows)))
    assert [list(r.values()) for r in table.to_pylist()] == rows
    run = upload(spark, ("a.xlsx", encode("xlsx", names, types, rows)))
    cells = [(r.row_no, r.column_name, r.value) for r in J.read_workbooks(spark, run).collect()]
    assert sorted(cells) == [(1, "n", "1"), (1, "ok", "True"), (1, "t", "a & <b>"), (1, "x", "1.5"),
                             (3, "n", "3"), (3, "ok", "False"), (3, "t", " é\n"), (3, "x", "2")]


def test_large_files_have_parts(spark):
    value = F.array(F.struct(F.lit("a").alias("column_name"), F.lit("bigint").alias("dtype"),
                             F.col("id").cast("string").alias("value")))
    rows = spark.range(1, 8).select(F.lit(5).cast("long").alias("file_id"), F.col("id").cast("int").alias("row_no"),
                                    value.alias("values"))
    files = spark.createDataFrame([(5, "a.csv", "csv")], "file_id long, file_name string, format string")
    parts = sorted((r.part, r.content) for r in file_bodies(rows, files, part_rows=3).collect())
    assert parts == [(0, b"a\n1\n2\n3\n"), (1, b"a\n4\n5\n6\n"), (2, b"a\n7\n")]
