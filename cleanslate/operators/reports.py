"""Report tables over the profile: heat map, top columns, digest, headline figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.config import DEFAULT, QualityConfig


def heat_band(pct: Column) -> Column:
    """How much of a column is missing: none, low, medium or high."""
    return F.when(pct == 0, "none").when(pct < 10, "low").when(pct < 30, "medium").otherwise("high")


def missing_heatmap(profile: DataFrame, by: tuple = ()) -> DataFrame:
    return profile.select(*by, F.col("ordinal").cast("int"), "column_name", "missing_pct",
                          F.col("issue_count").cast("int"),
                          heat_band(F.col("missing_pct")).alias("band"))


def top_issue_columns(profile: DataFrame, by: tuple = (), k: int = 15) -> DataFrame:
    """Columns with issues, most first, ties by ordinal; the first k of each group."""
    w = Window.partitionBy(*by).orderBy(F.desc("issue_count"), "ordinal")
    return (profile.where(F.col("issue_count") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*by, "rank", F.col("ordinal").cast("int"), "column_name",
                    F.col("issue_count").cast("int")))


def worst_columns_json(profile: DataFrame, by: tuple = (), k: int = 5) -> DataFrame:
    """by..., worst_columns: JSON text of the k columns with most issues and their types."""
    entry = F.struct(
        (-F.col("issue_count")).alias("neg"), F.col("ordinal"),
        F.col("column_name").alias("column"),
        F.transform("issues", lambda i: i["issue_type"]).alias("issues"))
    agg = profile.where(F.col("issue_count") > 0).groupBy(*by).agg(
        F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("w"))
    return agg.select(*by, F.to_json(F.transform(
        "w", lambda s: F.struct(s["column"].alias("column"), s["issues"].alias("issues"))))
        .alias("worst_columns"))


def quality_digest(profile, summary, score, by: tuple = (), cfg: QualityConfig = DEFAULT):
    base = summary.select(*by, "n_rows", "n_cols", "missing_pct", "duplicate_pct", "outliers",
                          "type_issues")
    sc = score.select(*by, "overall", "label")
    worst = worst_columns_json(profile, by, cfg.digest_columns)
    df = base.join(sc, list(by)) if by else base.crossJoin(sc)
    df = df.join(worst, list(by), "left") if by else df.join(worst, F.lit(True), "left")
    return df.withColumn("worst_columns", F.coalesce("worst_columns", F.lit("[]")))


def headline_stats(summary: DataFrame, by: tuple = ()) -> DataFrame:
    def m(name, value, flag):
        return F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value"),
                        flag.alias("flagged"))

    c = F.col
    items = F.array(
        m("missing_cells", c("missing_count"), c("missing_pct") > 10),
        m("duplicate_rows", c("duplicate_count"), c("duplicate_count") > 0),
        m("outliers", c("outliers"), c("outliers") > 0),
        m("mixed_columns", c("type_issues"), c("type_issues") > 0),
        m("inconsistent_columns", c("inconsistencies"), c("inconsistencies") > 0),
        m("degenerate_columns", c("n_empty_columns") + c("n_constant_columns"), F.lit(False)),
    )
    return summary.select(*by, F.inline(items))
