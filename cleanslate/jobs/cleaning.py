"""Cleaning and export jobs over the staff export table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.jobs.profiling import report, staff_path
from cleanslate.model import quote
from cleanslate.operators.clean import Cleaner, check_mode
from cleanslate.operators.fill import forward_fill
from cleanslate.operators.spellings import replaced, safe_changes, unified_spellings
from cleanslate.operators.suspects import mark_suspects
from cleanslate.session import work_folder
from cleanslate.sinks import files
from cleanslate.sources.tables import STAFF_GROUP, table_version

_CLEANERS: dict = {}


def cleaner(spark: SparkSession, tables_dir: str) -> Cleaner:
    key = table_version(spark, staff_path(tables_dir))
    if key not in _CLEANERS:
        _CLEANERS[key] = Cleaner(report(spark, tables_dir))
    return _CLEANERS[key]


def drop_duplicate_rows(spark, tables_dir):
    """The first row (smallest record_id) of every set of identical rows, unchanged."""
    return cleaner(spark, tables_dir).unique_rows()


def _drop(spark, tables_dir, flag):
    c = cleaner(spark, tables_dir)
    keep = [f.name for f in c.facts if not getattr(f, flag)]
    return c.table.df.select(quote(c.table.order_key), *[quote(n) for n in keep])


def drop_empty_columns(spark, tables_dir):
    return _drop(spark, tables_dir, "is_empty")


def drop_constant_columns(spark, tables_dir):
    return _drop(spark, tables_dir, "is_constant")


def impute_median(spark, tables_dir):
    c = cleaner(spark, tables_dir)
    fills = c.fill_values()
    rows = [(f.ordinal, f.name, fills.get(f.ordinal), f.missing)
            for f in c.facts if f.fill_kind == "median"]
    return spark.createDataFrame(
        rows, "ordinal INT, column_name STRING, median DOUBLE, n_filled BIGINT")


def impute_mode(spark, tables_dir):
    c = cleaner(spark, tables_dir)
    fills = c.fill_values()
    rows = [(f.ordinal, f.name, "Unknown" if fills.get(f.ordinal) is None else fills[f.ordinal], f.missing)
            for f in c.facts if f.fill_kind == "mode"]
    return spark.createDataFrame(
        rows, "ordinal INT, column_name STRING, fill_value STRING, n_filled BIGINT")


def fill_datetime(spark, tables_dir):
    """record_id and each date column with gaps, filled over the de-duplicated rows."""
    c = cleaner(spark, tables_dir)
    dates = [f.name for f in c.facts if f.fill_kind == "datetime"]
    key = c.table.order_key
    rows = c.unique_rows().select(quote(key), *[quote(n) for n in dates])
    return forward_fill(rows, key, dates)


def trim_text(spark, tables_dir):
    return cleaner(spark, tables_dir).trim_text()


def standardize_case(spark, tables_dir):
    return cleaner(spark, tables_dir).clean_safe()


def clean_safe(spark, tables_dir):
    """Layout-preserving clean, also exported next to the run's other tables."""
    return export_cleaned(spark, tables_dir, "safe")


def clean_strict(spark, tables_dir):
    """De-duplicated, degenerate columns dropped, gaps filled, text trimmed and title-cased;
    also exported next to the run's other tables."""
    return export_cleaned(spark, tables_dir, "strict")


def fix_log(spark, tables_dir):
    c = cleaner(spark, tables_dir)
    return c.fix_log("safe").unionByName(c.fix_log("strict"))


def export_cleaned(spark, tables_dir, mode: str = "strict", out_folder: str | None = None
                   ) -> DataFrame:
    """Clean in `mode` and export as `<stem>_cleaned` in the input's format (Parquet)."""
    check_mode(mode)
    c = cleaner(spark, tables_dir)
    folder = out_folder or work_folder(spark, f"export-{mode}")
    with c.hold():
        path = files.export(c.clean(mode), folder, "staff_records",
                            files.output_format("parquet"),
                            c.table.order_key if mode == "strict" else None)
    return files.read_back(spark, path, "parquet")


def _round_trip(spark, tables_dir, fmt):
    c = cleaner(spark, tables_dir)
    df = c.clean_safe()
    path = f"{work_folder(spark, 'write-' + fmt)}/staff_records_cleaned"
    files.write(df, path, fmt, c.table.order_key)
    back = files.read_back(spark, path, fmt, df.schema if fmt == "json" else None)
    if fmt in ("csv", "tsv"):
        back = back.withColumn(c.table.order_key, F.col(c.table.order_key).cast("bigint"))
    return back


def write_csv(spark, tables_dir):
    return _round_trip(spark, tables_dir, "csv")


def write_tsv(spark, tables_dir):
    return _round_trip(spark, tables_dir, "tsv")


def write_json(spark, tables_dir):
    return _round_trip(spark, tables_dir, "json")


def write_parquet(spark, tables_dir):
    return _round_trip(spark, tables_dir, "parquet")


def safe_clean_changes(spark, tables_dir):
    """Every value that safe cleaning changes, for review before a download."""
    return safe_changes(report(spark, tables_dir))


def unify_spellings(spark, tables_dir, folder: str | None = None):
    """Replaces every spelling of a value by its commonest one; lists the replacements.

    The whole table with unified spellings is written to `folder`."""
    r = report(spark, tables_dir)
    changes = r.workspace.save(unified_spellings(r), "spelling-changes")
    replaced(r, changes).write.mode("overwrite").parquet(folder or f"{work_folder(spark, 'unified')}/rows")
    return changes


def suspect_cells(spark, tables_dir, folder: str | None = None):
    """Every outlier, unexpected negative and unparseable value with its row and export.

    Rows without such cells are written to `<folder>/sound`, the others to `<folder>/suspect`."""
    r = report(spark, tables_dir)
    marked = r.workspace.save(mark_suspects(r), "marked")
    folder = folder or work_folder(spark, "suspects")
    marked.where(F.size("suspects") == 0).drop("suspects").write.mode("overwrite").parquet(f"{folder}/sound")
    found = marked.where(F.size("suspects") > 0)
    found.drop("suspects").write.mode("overwrite").parquet(f"{folder}/suspect")
    return found.select(r.table.order_key, STAFF_GROUP, F.inline("suspects"))
