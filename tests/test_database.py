"""Many tables at once against one report for each, with rows sorted and numbered in Python."""

from __future__ import annotations

from math import isnan

from pyspark.sql import types as T

from cleanslate.jobs.database import TABLES, quality_report_by_table
from cleanslate.model import Table
from cleanslate.plans.report import QualityReport

SHOWN = ("n_rows", "missing_pct", "duplicate_pct", "outliers", "type_issues", "inconsistencies",
         "total_issues", "completeness", "uniqueness", "validity", "consistency", "accuracy", "overall",
         "label")


def numbered(spark, df):
    """The rows in the order of all columns, with their place as `_row_id`."""
    bare = lambda v: None if isinstance(v, float) and isnan(v) else v
    key = lambda row: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in row]
    rows = sorted((tuple(map(bare, r)) for r in df.collect()), key=key)
    schema = T.StructType([*df.schema.fields, T.StructField("_row_id", T.LongType())])
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema)


def single(spark, df):
    return QualityReport(Table.of(numbered(spark, df), df.columns, "_row_id"), spark).report().first()


def test_given_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = {r.table_name: r for r in quality_report_by_table(spark, folder).collect()}
    assert set(found) == set(TABLES)
    for name in ("customer", "documents", "events", "labels"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        expected = single(spark, df)
        assert found[name].n_cols == len(df.columns)
        assert [found[name][c] for c in SHOWN] == [expected[c] for c in SHOWN], name
