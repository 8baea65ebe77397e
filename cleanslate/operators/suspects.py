"""Marks rows whose cells look wrong: outliers, unexpected negatives and unparseable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanslate.model import STRING, ColumnSpec, quote, value_text
from cleanslate.operators.profile import _date_ok, parse_number
from cleanslate.plans.report import QualityReport

SUSPECT = "struct<ordinal: int, column_name: string, reason: string, value: string>"


def _reasons(c: ColumnSpec, facts, date_formats: dict) -> list[tuple[str, Column]]:
    """Each reason with the condition under which a cell of the column has it."""
    text = value_text(F.col(quote(c.name)), c)
    found = []
    if facts.inferred_type == "numeric":
        number = parse_number(text, F.lit(c.kind))
        if facts.iqr is not None and facts.iqr > 0:
            found.append(("outlier", (number < facts.lo) | (number > facts.hi)))
        if facts.expects_positive:
            found.append(("negative", number < 0))
        found.append(("unparsed", text.isNotNull() & number.isNull()))
    elif facts.inferred_type == "datetime" and c.kind == STRING:
        found.append(("unparsed", text.isNotNull() & ~_date_ok(text, date_formats[facts.date_format])))
    return found


def mark_suspects(report: QualityReport) -> DataFrame:
    """All rows of the table with `suspects`: ordinal, column_name, reason and value of each such cell.

    The profile's fences and types become conditions on a row, so no row is moved."""
    facts = {r.ordinal: r for r in report.profile.select(
        "ordinal", "inferred_type", "iqr", "lo", "hi", "expects_positive", "date_format").collect()}
    formats = dict(report.cfg.date_formats)
    cells = []
    for c in report.table.columns:
        for reason, holds in _reasons(c, facts[c.ordinal], formats):
            cells.append(F.when(holds, F.struct(
                F.lit(c.ordinal).alias("ordinal"), F.lit(c.name).alias("column_name"),
                F.lit(reason).alias("reason"), F.col(quote(c.name)).cast("string").alias("value"))))
    every = F.array(*cells) if cells else F.array()
    return report.table.df.withColumn(
        "suspects", F.filter(every.cast(f"array<{SUSPECT}>"), lambda s: s.isNotNull()))
