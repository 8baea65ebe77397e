"""Issues: one row per rule that fires on a column, numbered by column then rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.config import ISSUE_TYPES


def issue_rows(profile: DataFrame, by: tuple) -> DataFrame:
    """by..., ordinal, column_name, rule, issue_type, severity, detail."""
    return profile.select(*by, "ordinal", "column_name", F.inline("issues"))


def list_issues(profile: DataFrame, by: tuple) -> DataFrame:
    """All issues with issue_no from 1 within each group (a group holds a few columns'
    issues only, so the numbering window is small)."""
    rows = issue_rows(profile, by)
    w = Window.partitionBy(*by).orderBy("ordinal", "rule")
    return rows.select(*by, F.row_number().over(w).cast("int").alias("issue_no"),
                       F.col("ordinal").cast("int"), "column_name", "issue_type", "severity",
                       "detail")


def rule_issues(profile: DataFrame, by: tuple, issue_type: str) -> DataFrame:
    """The issues of one rule: by..., ordinal, column_name, severity, detail."""
    assert issue_type in ISSUE_TYPES
    return (issue_rows(profile, by).where(F.col("issue_type") == issue_type)
            .select(*by, F.col("ordinal").cast("int"), "column_name", "severity", "detail"))


def issue_type_counts(issues: DataFrame, by: tuple) -> DataFrame:
    return issues.groupBy(*by, "issue_type").agg(F.count(F.lit(1)).alias("n"))
