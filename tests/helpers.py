"""Small table builders for tests."""

from __future__ import annotations

from cleanslate.model import Table
from cleanslate.operators.clean import Cleaner
from cleanslate.plans.report import QualityReport


def table(spark, columns, rows, schema=None, by=()):
    """A Table with `_row_id` 1..n (file order) and the given columns."""
    names = [c.split()[0] for c in (schema or columns)]
    ddl = "_row_id BIGINT, " + ", ".join(schema or [f"{c} STRING" for c in columns])
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, ddl)
    return Table.of(df, names, "_row_id", by)


def report(spark, columns, rows, schema=None):
    return QualityReport(table(spark, columns, rows, schema), spark)


def profile(spark, columns, rows, schema=None):
    r = report(spark, columns, rows, schema)
    return {p.column_name: p for p in r.profile.collect()}, r


def cleaner(spark, columns, rows, schema=None):
    return Cleaner(report(spark, columns, rows, schema))
