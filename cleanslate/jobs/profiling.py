"""Profiling and report jobs over the staff export table.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
Jobs over the same folder in one session share one profile: the first builds and writes it,
the others read it.  Changed files get a profile of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.config import DEFAULT
from cleanslate.model import DATETIME, Table
from cleanslate.operators import advice, issues as iss, profile as prof
from cleanslate.plans.report import QualityReport
from cleanslate.sources.tables import flatten_nested, staff_records, staff_table, table_version

_REPORTS: dict = {}


def staff_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/staff_records.parquet"


def report(spark: SparkSession, tables_dir: str, by=()) -> QualityReport:
    """The quality report of the staff table (or of each export), shared within a session."""
    key = (table_version(spark, staff_path(tables_dir)), tuple(by))
    if key not in _REPORTS:
        _REPORTS[key] = QualityReport(staff_table(spark, staff_path(tables_dir), by), spark)
    return _REPORTS[key]


def _ord(df: DataFrame) -> DataFrame:
    return df.withColumn("ordinal", F.col("ordinal").cast("int"))


def read_parquet(spark, tables_dir):
    """The staff table with its stored types, every row and column unchanged."""
    return staff_records(spark, staff_path(tables_dir))


def table_shape(spark, tables_dir):
    s = report(spark, tables_dir).summary
    return s.select("n_rows", "n_cols", "total_cells")


def missing_by_column(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", F.col("missing").cast("bigint"), "missing_pct"))


def distinct_by_column(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", F.col("unique_count").cast("bigint")))


def approx_distinct_by_column(spark, tables_dir, rsd: float = 0.01):
    """HyperLogLog++ estimates (1% standard error) from one pass over the cells."""
    t = staff_table(spark, staff_path(tables_dir))
    cells = t.cells()
    est = cells.groupBy("ordinal").agg(
        F.approx_count_distinct("sval", rsd).cast("bigint").alias("approx_unique"))
    meta = F.broadcast(t.column_meta(spark).select("ordinal", "column_name"))
    return _ord(meta.join(est, "ordinal", "left").select(
        "ordinal", "column_name", F.coalesce("approx_unique", F.lit(0)).cast("bigint")
        .alias("approx_unique")))


def degenerate_columns(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "is_empty", "is_constant", "constant_value"))


def missing_total(spark, tables_dir):
    return report(spark, tables_dir).summary.select("missing_count", "missing_pct")


def duplicate_rows(spark, tables_dir):
    return report(spark, tables_dir).summary.select("duplicate_count", "duplicate_pct")


def duplicate_groups(spark, tables_dir):
    """Every set of identical rows with more than one member."""
    p = report(spark, tables_dir).parts
    return p.sets.where(F.col("cnt") > 1).select(
        F.col("first_order").alias("first_record_id"), F.col("cnt").alias("n_rows"),
        (F.col("cnt") - 1).alias("copies"))


def numeric_ratio(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", F.col("non_null").cast("bigint"),
        F.col("parsed").cast("bigint"), "numeric_ratio"))


def cardinality_ratio(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", F.col("unique_count").cast("bigint"),
        F.col("non_null").cast("bigint"), "cardinality_ratio",
        F.coalesce(F.col("cardinality_ratio") < DEFAULT.categorical_ratio, F.lit(False))
        .alias("is_low")))


def detect_datetime(spark, tables_dir):
    p = report(spark, tables_dir).profile
    return _ord(p.where(F.col("dtype") == "string").select(
        "ordinal", "column_name", F.coalesce("is_datetime", F.lit(False)).alias("is_datetime"),
        "date_format"))


def detect_boolean(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "is_boolean"))


def infer_types(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "dtype", "inferred_type"))


def expects_positive(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "expects_positive"))


def iqr_bounds(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.where(F.col("q1").isNotNull()).select(
        "ordinal", "column_name", F.col("n_values").cast("bigint"), "q1", "q3", "iqr", "lo",
        "hi"))


def outliers(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "outlier_count"))


def approx_outliers(spark, tables_dir, accuracy: int = 10_000):
    """Outliers from sketched quartiles, without the exact profile: one pass finds each
    column's number share, value count and quartile sketch (rank error 1/accuracy); a
    second pass counts values outside the fences exactly.  Columns qualify as for the
    exact quartiles: numeric by share (not a stored date) with more than 10 numbers."""
    cfg = DEFAULT
    t = staff_table(spark, staff_path(tables_dir))
    t = t.spread(spark.sparkContext.defaultParallelism)
    num = prof.parse_number(F.col("sval"), F.col("kind"))
    cells = t.cells().select("ordinal", "kind", "sval", num.alias("x"))
    per_col = cells.groupBy("ordinal").agg(
        F.max("kind").alias("kind"), F.count("sval").alias("non_null"),
        F.count("x").alias("parsed"),
        F.percentile_approx("x", [0.25, 0.75], accuracy).alias("q"))
    numeric = (F.col("kind") != DATETIME) & (F.col("non_null") > 0) & (
        F.col("parsed") / F.col("non_null") > cfg.numeric_share) & (
        F.col("parsed") >= cfg.outlier_min_values)
    meta = t.column_meta(spark).select("ordinal", "column_name")
    b = F.broadcast(per_col.where(numeric).join(meta, "ordinal").select(
        "ordinal", "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    outside = (iqr > 0) & ~F.isnan(iqr) & ((F.col("x") < F.col("q1") - cfg.iqr_factor * iqr)
                           | (F.col("x") > F.col("q3") + cfg.iqr_factor * iqr))
    cnt = cells.where(F.col("x").isNotNull()).join(b, "ordinal").groupBy(
        "ordinal", "column_name", "q1", "q3").agg(F.count_if(outside).alias("outlier_count"))
    return _ord(cnt.select("ordinal", "column_name", "q1", "q3",
                           F.col("outlier_count").cast("bigint")))


def negative_values(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "negative_count"))


def _textish(df):
    return df.where(F.col("inferred_type").isin("text", "categorical"))


def format_variations(spark, tables_dir):
    p = _textish(report(spark, tables_dir).profile)
    return _ord(p.select("ordinal", "column_name", (F.col("n_forms") > 1).alias("gender"),
                         (F.col("n_lower") < F.col("n_distinct")).alias("case_variants"),
                         (F.col("n_padded") > 0).alias("whitespace"),
                         F.coalesce("labels", F.lit("")).alias("labels")))


def gender_variants(spark, tables_dir):
    p = _textish(report(spark, tables_dir).profile)
    return _ord(p.select("ordinal", "column_name", "n_forms",
                         (F.col("n_forms") > 1).alias("flagged")))


def case_variants(spark, tables_dir):
    p = _textish(report(spark, tables_dir).profile)
    return _ord(p.select("ordinal", "column_name", "n_distinct", "n_lower",
                         (F.col("n_lower") < F.col("n_distinct")).alias("flagged")))


def whitespace_variants(spark, tables_dir):
    p = _textish(report(spark, tables_dir).profile)
    return _ord(p.select("ordinal", "column_name", "n_padded",
                         (F.col("n_padded") > 0).alias("flagged")))


def profile_columns(spark, tables_dir):
    return _ord(report(spark, tables_dir).profile.select(
        "ordinal", "column_name", "dtype", "inferred_type", F.col("missing").cast("bigint"),
        "missing_pct", F.col("unique_count").cast("bigint"), "is_empty", "is_constant",
        F.col("type_issues").cast("int"), "outlier_count", "negative_count",
        F.col("inconsistency_count").cast("int"), "issue_count"))


def summarize(spark, tables_dir):
    return report(spark, tables_dir).summary


def _issue(issue_type):
    def job(spark, tables_dir):
        return iss.rule_issues(report(spark, tables_dir).profile, (), issue_type)
    job.__doc__ = f"Columns raising the '{issue_type}' issue."
    return job


issue_missing = _issue("Missing Values")
issue_empty = _issue("Empty Column")
issue_constant = _issue("Constant Column")
issue_outliers = _issue("Outliers")
issue_mixed = _issue("Mixed Data Types")
issue_format = _issue("Inconsistent Format")
issue_negative = _issue("Negative Values")
issue_cardinality = _issue("High Cardinality")


def list_issues(spark, tables_dir):
    return report(spark, tables_dir).issues


def score_dimensions(spark, tables_dir):
    return report(spark, tables_dir).score.select(
        "completeness", "uniqueness", "validity", "consistency", "accuracy")


def quality_score(spark, tables_dir):
    return report(spark, tables_dir).score.select("overall", "label")


def missing_heatmap(spark, tables_dir):
    return report(spark, tables_dir).heatmap()


def issue_type_counts(spark, tables_dir):
    return report(spark, tables_dir).issue_type_counts()


def top_issue_columns(spark, tables_dir):
    return report(spark, tables_dir).top_issue_columns()


def quality_digest(spark, tables_dir):
    return report(spark, tables_dir).digest()


def headline_stats(spark, tables_dir):
    return report(spark, tables_dir).headline()


def suggestions(spark, tables_dir):
    return report(spark, tables_dir).suggestions


def suggest_missing(spark, tables_dir):
    r = report(spark, tables_dir)
    return advice.suggest_missing(r.profile, r.score)


def quality_report(spark, tables_dir):
    """The one-row report; profile, issues and suggestions are written as tables too."""
    return report(spark, tables_dir).persist_all()


def profile_nested(spark, tables_dir):
    """Profile of the flattened contact fields and the skills list."""
    df = staff_records(spark, staff_path(tables_dir)).select("record_id", "contact", "skills")
    flat = flatten_nested(df)
    t = Table.of(flat, [c for c in flat.columns if c != "record_id"], "record_id")
    r = QualityReport(t, spark)
    return r.profile.select("column_name", F.col("missing").cast("bigint"),
                            F.col("unique_count").cast("bigint"), "inferred_type")
