"""Quality of all tables of a folder, whatever their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanslate.jobs.exports import REPORT_COLUMNS
from cleanslate.plans.database import report_tables

TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events",
          "documents", "pages", "labels", "conversations")


def quality_report_by_table(spark: SparkSession, tables_dir: str,
                            names: tuple[str, ...] = TABLES) -> DataFrame:
    """One quality row for every named table of a folder."""
    folder = tables_dir.rstrip("/")
    found = report_tables(spark, {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names})
    shown = [c for c in REPORT_COLUMNS
             if c not in ("export_id", "n_rows", "n_empty_columns", "n_constant_columns")]
    return found.select("table_name", "n_rows", "n_cols", *shown)
