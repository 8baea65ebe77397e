"""Column profiling: one quality row per column (and per group).

Physical design: the number of scans does not grow with the number of columns.

1. value counts   cells -> groupBy(group, ordinal, value).count(); partial aggregation
                  makes hot values (an all-null column, a dominant code) cheap.  Feeds
                  missing and distinct counts, numeric shares, boolean words, constants,
                  negatives, quartiles and outliers.  Numbers are parsed once per distinct
                  value, not once per cell.
2. head sample    the first 500 non-null values of each text column in file order, via a
                  row_number filter that Spark plans as a partial group limit before the
                  shuffle, so a map task sends at most 500 values per column.
3. duplicates     one groupBy over all profiled columns (nulls compare equal).

Everything is assembled into one plan, so the value-count exchange is computed once and
reused by every consumer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate import config as C
from cleanslate.config import DEFAULT, QualityConfig
from cleanslate.functions import half_even_round, safe_div, strip, to_number
from cleanslate.model import BOOLEAN, DATETIME, NESTED, NUMBER, STRING, Table
from cleanslate.operators.quantiles import exact_quantiles

TEXT_KINDS = (STRING, NESTED)


# -- value counts ---------------------------------------------------------------------

def parse_number(sval, kind):
    """The number a cell holds: stored numbers as themselves, text when it parses."""
    return (F.when(kind == NUMBER, sval.try_cast("double"))
            .when(kind == STRING, to_number(sval)))


def value_counts(cells: DataFrame, by: tuple) -> DataFrame:
    """by..., ordinal, kind, sval, n, dval: one row per distinct value of every column."""
    vc = cells.groupBy(*by, "ordinal", "kind", "sval").agg(F.count(F.lit(1)).alias("n"))
    return vc.withColumn("dval", parse_number(F.col("sval"), F.col("kind")))


def trimmed_distinct(vc: DataFrame, keys: list) -> DataFrame:
    """keys..., n_trimmed: distinct non-null text values after stripping white space (the
    text 'nan' left after stripping counts as null), from distinct values."""
    s = strip(F.col("sval"))
    t = vc.where(F.col("kind").isin(*TEXT_KINDS) & F.col("sval").isNotNull()).select(
        *keys, F.when(s != F.lit("nan"), s).alias("t"))
    return t.where(F.col("t").isNotNull()).groupBy(*keys, "t").count().groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_trimmed"))


def column_stats(vc: DataFrame, by: tuple, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Per column: non_null, unique_count, parsed, negatives, is_boolean."""
    sval, n, kind = F.col("sval"), F.col("n"), F.col("kind")
    words = list(cfg.boolean_words)
    return vc.groupBy(*by, "ordinal").agg(
        F.max("kind").alias("kind"),
        F.coalesce(F.sum(F.when(sval.isNotNull(), n)), F.lit(0)).alias("non_null"),
        F.count("sval").alias("unique_count"),
        F.coalesce(F.sum(F.when(F.col("dval").isNotNull(), n)), F.lit(0)).alias("parsed"),
        F.coalesce(F.sum(F.when(F.col("dval") < 0, n)), F.lit(0)).alias("negatives"),
        F.coalesce(F.bool_and(F.when(
            sval.isNotNull(),
            kind.isin(STRING, NUMBER, BOOLEAN) & F.lower(sval).isin(words))), F.lit(False))
        .alias("is_boolean"),
    )


def constant_values(vc: DataFrame, stats: DataFrame, by: tuple) -> DataFrame:
    """by..., ordinal, constant_value for columns with exactly one distinct value.

    Kept out of the main statistics: a string minimum forces a sort-based aggregation over every
    distinct value.  A whole table has few columns, so its constant ones are broadcast instead; with
    groups they may be many, and the aggregation sends one value per column and task."""
    keys = list(by) + ["ordinal"]
    held = vc.where(F.col("sval").isNotNull())
    if not by:
        single = stats.where(F.col("unique_count") == 1).select(*keys)
        held = held.join(F.broadcast(single), keys, "left_semi")
    return held.groupBy(*keys).agg(
        F.min("sval").alias("constant_value"), F.count(F.lit(1)).alias("_values")).where(
        "_values = 1").drop("_values")


# -- head sample ----------------------------------------------------------------------

def head_sample(cells: DataFrame, by: tuple, size: int) -> DataFrame:
    """by..., ordinal, kind, rn, sval: the first `size` non-null text values per column."""
    w = Window.partitionBy(*by, "ordinal").orderBy("_order")
    return (cells.where(F.col("kind").isin(*TEXT_KINDS) & F.col("sval").isNotNull())
            .withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= size))


def _date_ok(v, patterns) -> "F.Column":
    parsed = None
    for p in patterns:
        one = F.try_to_timestamp(v, F.lit(p)).isNotNull()
        parsed = one if parsed is None else (parsed | one)
    # A value with surrounding white space never counts as a date.
    return parsed & (v == F.regexp_replace(v, r"^\s+|\s+$", ""))


def sample_flags(sample: DataFrame, by: tuple, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Per text column: date format of the first 50 values; gender, case and white-space
    variations among the first 500."""
    v, rn = F.col("sval"), F.col("rn")
    head = (rn <= cfg.date_sample) & (F.col("kind") == STRING)
    fmt_ok = [F.coalesce(F.bool_and(F.when(head, _date_ok(v, pats))), F.lit(False))
              for _, pats in cfg.date_formats]
    low = F.lower(v)

    def distinct(c):  # a set of sampled values; count_distinct would shuffle them again
        return F.size(F.collect_set(c))

    agg = sample.groupBy(*by, "ordinal").agg(
        F.array(*fmt_ok).alias("_fmt_ok"),
        distinct(F.when(low.isin(list(cfg.gender_words)), low)).alias("n_forms"),
        distinct(v).alias("n_distinct"),
        distinct(low).alias("n_lower"),
        F.count_if(v != strip(v)).alias("n_padded"),
    )
    names = F.array(*[F.lit(name) for name, _ in cfg.date_formats])
    first_ok = F.array_position(F.col("_fmt_ok"), True)
    return agg.select(
        *by, "ordinal",
        (first_ok > 0).alias("is_datetime"),
        F.when(first_ok > 0, F.element_at(names, first_ok.cast("int"))).alias("date_format"),
        F.col("n_forms").cast("int"), F.col("n_distinct").cast("int"),
        F.col("n_lower").cast("int"), F.col("n_padded").cast("int"),
    )


# -- duplicates -----------------------------------------------------------------------

def duplicate_sets(rows: DataFrame, by: tuple) -> DataFrame:
    """by..., the profiled columns, cnt, first_order: one row per distinct row.

    Two nulls are equal, and NaN counts as null.  The values are those of the first occurrence, as
    stored; first_order is its order key and cnt the number of equal rows."""
    values = [c for c in rows.columns if c not in by and c != "_order"]
    floats = [c for c, t in rows.dtypes if c in values and t in ("float", "double")]
    keys = [F.when(~F.isnan(c), F.col(c)).alias(f"_key_{c}") if c in floats else F.col(c) for c in values]
    sets = rows.groupBy(*by, *keys).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("_order").alias("first_order"),
        *(F.min_by(c, "_order").alias(c) for c in floats))
    return sets.select(*by, *values, "cnt", "first_order")


def group_rows(sets: DataFrame, by: tuple) -> DataFrame:
    """by..., n_rows, n_distinct_rows, duplicate_count."""
    return sets.groupBy(*by).agg(
        F.sum("cnt").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    ).withColumn("duplicate_count", F.col("n_rows") - F.col("n_distinct_rows"))


# -- types ----------------------------------------------------------------------------

def inferred_type(cfg: QualityConfig = DEFAULT):
    """The seven-way cascade over numeric_ratio, flags and cardinality_ratio."""
    r = F.col("numeric_ratio")
    return (F.when(F.col("non_null") == 0, "empty")
            .when(F.col("kind") == DATETIME, "datetime")
            .when(r > cfg.numeric_share, "numeric")
            .when(F.coalesce(F.col("is_datetime"), F.lit(False)), "datetime")
            .when(F.col("is_boolean"), "boolean")
            .when((r > cfg.mixed_share) & (r < cfg.numeric_share), "mixed")
            .when(F.col("cardinality_ratio") < cfg.categorical_ratio, "categorical")
            .otherwise("text"))


def positive_name(name_col, cfg: QualityConfig = DEFAULT):
    low = F.lower(name_col)
    out = None
    for part in cfg.positive_name_parts:
        one = F.contains(low, F.lit(part))
        out = one if out is None else (out | one)
    return out


# -- assembly -------------------------------------------------------------------------

@dataclass
class ProfileParts:
    """The lazily built pieces of a profile, for queries that need one of them alone."""

    table: Table
    cells: DataFrame
    vc: DataFrame
    stats: DataFrame
    sample: DataFrame
    flags: DataFrame
    sets: DataFrame
    groups: DataFrame
    meta: DataFrame


def parts(table: Table, spark, cfg: QualityConfig = DEFAULT, meta: DataFrame = None,
          cells: DataFrame = None, rows: DataFrame = None) -> ProfileParts:
    by = table.by
    cells = cells if cells is not None else table.cells()
    rows = rows if rows is not None else table.row_values()
    meta = meta if meta is not None else F.broadcast(table.column_meta(spark))
    vc = value_counts(cells, by)
    stats = column_stats(vc, by, cfg)
    sample = head_sample(cells, by, max(cfg.variation_sample, cfg.date_sample))
    flags = sample_flags(sample, by, cfg)
    sets = duplicate_sets(rows, by)
    groups = group_rows(sets, by)
    return ProfileParts(table, cells, vc, stats, sample, flags, sets, groups, meta)


def typed_columns(p: ProfileParts, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Per column: stats, flags, ratios and inferred_type (before quartiles)."""
    by = list(p.table.by)
    meta_keys = [k for k in by if k in p.meta.columns] + ["ordinal"]
    df = (p.stats.join(p.meta.drop("kind"), meta_keys)
          .join(p.groups, by) if by else
          p.stats.join(p.meta.drop("kind"), meta_keys).crossJoin(F.broadcast(p.groups)))
    df = df.join(p.flags, by + ["ordinal"], "left")
    df = df.join(trimmed_distinct(p.vc, by + ["ordinal"]), by + ["ordinal"], "left")
    df = df.join(constant_values(p.vc, p.stats, p.table.by), by + ["ordinal"], "left")
    df = (df.withColumn("missing", F.col("n_rows") - F.col("non_null"))
          .withColumn("numeric_ratio", safe_div("parsed", "non_null"))
          .withColumn("cardinality_ratio", safe_div("unique_count", "non_null")))
    return df.withColumn("inferred_type", inferred_type(cfg))


def quartile_bounds(p: ProfileParts, typed: DataFrame, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """by..., ordinal, n_values, q1, q3, iqr, lo, hi for numeric columns with enough values."""
    by = list(p.table.by)
    keys = by + ["ordinal"]
    eligible = typed.where((F.col("inferred_type") == "numeric")
                           & (F.col("parsed") >= cfg.outlier_min_values)).select(*keys)
    freq = p.vc.join(one_per_column(eligible, by), keys, "left_semi")
    q = exact_quantiles(freq, keys, (0.25, 0.75))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return q.select(*keys, "n_values", q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
                    (q1 - cfg.iqr_factor * iqr).alias("lo"),
                    (q3 + cfg.iqr_factor * iqr).alias("hi"))


def one_per_column(df: DataFrame, by) -> DataFrame:
    """Broadcasts a per-column table of an ungrouped profile, which has one row per column.
    With groups its size is unknown, and Spark chooses the join."""
    return df if by else F.broadcast(df)


def outlier_counts(vc: DataFrame, bounds: DataFrame, by: tuple) -> DataFrame:
    keys = list(by) + ["ordinal"]
    b = one_per_column(bounds.where((F.col("iqr") > 0) & ~F.isnan("iqr")), by)
    d = F.col("dval")
    return vc.join(b, keys).groupBy(*keys).agg(
        F.sum(F.when((d < F.col("lo")) | (d > F.col("hi")), F.col("n")).otherwise(0))
        .alias("outlier_count"))


def profile_columns(p: ProfileParts, cfg: QualityConfig = DEFAULT, save=None) -> DataFrame:
    """The full per-column profile, with every intermediate the reports need.

    `save(df, name)` materializes a small intermediate (the typed columns) so the quartile
    step can plan from it; without it everything stays one lazy plan."""
    by = list(p.table.by)
    keys = by + ["ordinal"]
    typed = typed_columns(p, cfg)
    if save is not None:
        typed = save(typed, "typed")
    bounds = quartile_bounds(p, typed, cfg)
    if save is not None:
        bounds = save(bounds, "bounds")
    outl = outlier_counts(p.vc, bounds, p.table.by)
    df = typed.join(bounds, keys, "left").join(outl, keys, "left")
    t = F.col("inferred_type")
    textish = t.isin("text", "categorical")
    labels = F.concat_ws(", ", F.filter(F.array(
        F.when(textish & (F.col("n_forms") > 1), F.lit(C.GENDER_LABEL)),
        F.when(textish & (F.col("n_lower") < F.col("n_distinct")), F.lit(C.CASE_LABEL)),
        F.when(textish & (F.col("n_padded") > 0), F.lit(C.WHITESPACE_LABEL))),
        lambda x: x.isNotNull()))
    df = (df.withColumn("missing_pct",
                        half_even_round(safe_div("missing", "n_rows") * 100, 2))
          .withColumn("is_empty", F.col("non_null") == 0)
          .withColumn("is_constant", F.col("unique_count") == 1)
          .withColumn("type_issues", F.when(t == "mixed", 1).otherwise(0))
          .withColumn("outlier_count", F.coalesce("outlier_count", F.lit(0)).cast("bigint"))
          .withColumn("negative_count",
                      F.when(t == "numeric", F.col("negatives")).otherwise(0).cast("bigint"))
          .withColumn("labels", F.when(textish, labels))
          .withColumn("inconsistency_count",
                      F.when(F.coalesce(F.col("labels"), F.lit("")) != "", 1).otherwise(0))
          .withColumn("expects_positive", positive_name(F.col("column_name"), cfg)))
    return df.withColumn("issues", issue_array(cfg)).withColumn(
        "issue_count", F.size("issues").cast("int"))


def issue_array(cfg: QualityConfig = DEFAULT):
    """The column's issues in rule order, as array<struct<rule, issue_type, severity,
    detail>>."""
    pct = F.col("missing_pct")
    t = F.col("inferred_type")

    def issue(rule, cond, severity, detail):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                     F.lit(C.ISSUE_TYPES[rule - 1]).alias("issue_type"),
                                     severity.alias("severity"), detail.alias("detail")))

    lit = F.lit
    missing_sev = (F.when(pct > cfg.missing_high_above, lit("high"))
                   .when(pct > cfg.missing_medium_above, lit("medium")).otherwise(lit("low")))
    oc = F.col("outlier_count")
    items = [
        issue(1, F.col("missing") > 0, missing_sev,
              F.format_string("%d missing (%s%%)", F.col("missing"), pct.cast("string"))),
        issue(2, F.col("is_empty"), lit("high"), lit("All values are null")),
        issue(3, F.col("is_constant"), lit("medium"),
              F.format_string('All values are "%s"', F.col("constant_value"))),
        issue(4, oc > 0, F.when(oc < cfg.outlier_high_at, lit("medium")).otherwise(lit("high")),
              F.format_string("%d outlier(s) detected (IQR method)", oc)),
        issue(5, t == "mixed", lit("high"), lit("Column contains mixed data types")),
        issue(6, F.col("inconsistency_count") == 1, lit("medium"),
              F.concat(lit("Mixed formats detected: "), F.col("labels"))),
        issue(7, (F.col("negative_count") > 0) & F.col("expects_positive"), lit("medium"),
              F.format_string("%d unexpected negative value(s)", F.col("negative_count"))),
        issue(8, t.isin("text", "categorical") & (F.col("unique_count") == F.col("n_rows"))
              & (F.col("n_rows") >= cfg.id_min_rows), lit("low"),
              lit("Every value is unique — may be an ID column")),
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())
