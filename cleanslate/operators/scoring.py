"""Table totals, the five quality dimensions, the overall score and its grade.

All are expressions over the small per-column profile, so they cost nothing next to the
profile itself.  Rounded percentages feed the scores and the rounded overall feeds the
grade, in that order, because users compare these numbers with earlier reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.config import DEFAULT, GRADES, LOWEST_GRADE, QualityConfig
from cleanslate.functions import half_even_round, safe_div


def _names_where(cond):
    """Names of the columns meeting `cond`, in ordinal order, joined by ', '."""
    picked = F.array_sort(F.collect_list(F.when(cond, F.struct("ordinal", "column_name"))))
    return F.array_join(F.transform(picked, lambda s: s["column_name"]), ", ")


def summarize(profile: DataFrame, groups: DataFrame, by: tuple) -> DataFrame:
    """One row per group: shape, missing and duplicate totals, issue totals."""
    by = list(by)
    agg = profile.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cols"),
        F.sum("missing").cast("bigint").alias("missing_count"),
        F.count_if(F.col("inferred_type") == "mixed").cast("bigint").alias("type_issues"),
        F.sum("outlier_count").cast("bigint").alias("outliers"),
        F.count_if(F.col("inconsistency_count") == 1).cast("bigint").alias("inconsistencies"),
        F.count_if("is_empty").cast("bigint").alias("n_empty_columns"),
        F.count_if("is_constant").cast("bigint").alias("n_constant_columns"),
        _names_where(F.col("is_empty")).alias("empty_columns"),
        _names_where(F.col("is_constant")).alias("constant_columns"),
        F.sum("issue_count").cast("bigint").alias("total_issues"),
    )
    g = groups.select(*by, F.col("n_rows").cast("bigint"), "duplicate_count")
    df = agg.join(g, by) if by else agg.crossJoin(g)
    cells = F.col("n_rows") * F.col("n_cols")
    return df.select(
        *by, "n_rows", "n_cols", cells.alias("total_cells"), "missing_count",
        half_even_round(safe_div("missing_count", cells) * 100, 2).alias("missing_pct"),
        F.col("duplicate_count").cast("bigint"),
        half_even_round(safe_div("duplicate_count", "n_rows") * 100, 2).alias("duplicate_pct"),
        "type_issues", "outliers", "inconsistencies", "n_empty_columns", "n_constant_columns",
        "empty_columns", "constant_columns", "total_issues")


def _floor0(x):
    return F.greatest(F.lit(0.0), x)


def raw_dimensions(cfg: QualityConfig = DEFAULT) -> dict:
    """Unrounded dimension expressions over a summary row."""
    cols = F.col("n_cols").cast("double")
    rows = F.col("n_rows").cast("double")

    def per(x, den):
        return F.coalesce(F.try_divide(F.col(x).cast("double"), den), F.lit(0.0))

    validity_pen = F.when(cols > 0, per("type_issues", cols) * cfg.mixed_weight
                          + per("n_empty_columns", cols) * cfg.empty_weight).otherwise(0.0)
    consistency_pen = F.when(cols > 0, per("inconsistencies", cols) * cfg.inconsistency_weight
                             ).otherwise(0.0)
    outlier_pct = F.when(rows > 0, per("outliers", rows) * 100).otherwise(0.0)
    return {
        "completeness": _floor0(100 - F.col("missing_pct") * cfg.completeness_weight),
        "uniqueness": _floor0(100 - F.col("duplicate_pct") * cfg.uniqueness_weight),
        "validity": _floor0(100 - validity_pen),
        "consistency": _floor0(100 - consistency_pen),
        "accuracy": _floor0(100 - outlier_pct * cfg.accuracy_weight),
    }


DIMENSIONS = ("completeness", "uniqueness", "validity", "consistency", "accuracy")


def grade(score_col):
    out = None
    for label, floor in GRADES:
        out = F.when(score_col >= floor, label) if out is None else out.when(score_col >= floor, label)
    return out.otherwise(LOWEST_GRADE)


def score(summary: DataFrame, by: tuple, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """by..., the five dimensions (1 decimal), overall (1 decimal) and label."""
    dims = raw_dimensions(cfg)
    raw = summary.select(*by, *[dims[d].alias("_" + d) for d in DIMENSIONS])
    weighted = None
    for w, d in zip(cfg.dimension_weights, DIMENSIONS):
        term = F.col("_" + d) * w
        weighted = term if weighted is None else weighted + term
    lowest = F.least(*[F.col("_" + d) for d in DIMENSIONS])
    overall = _floor0(weighted - (100 - lowest) * cfg.bottleneck_weight)
    out = raw.select(*by, *[half_even_round(F.col("_" + d), 1).alias(d) for d in DIMENSIONS],
                     half_even_round(overall, 1).alias("overall"))
    return out.withColumn("label", grade(F.col("overall")))
