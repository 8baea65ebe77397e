"""Rule-based recommendations: at most six, in rule order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.config import DEFAULT, QualityConfig


def _first_names(cond, k=3):
    picked = F.array_sort(F.collect_list(F.when(cond, F.struct("ordinal", "column_name"))))
    return F.transform(F.slice(picked, 1, k), lambda s: s["column_name"])


def column_lists(profile: DataFrame, by: tuple) -> DataFrame:
    """Per group, the column names each rule mentions."""
    worst = F.array_sort(F.collect_list(F.when(
        F.col("missing_pct") > 0,
        F.struct((-F.col("missing_pct")).alias("neg"), "ordinal", "column_name",
                 "missing_pct"))))
    return profile.groupBy(*by).agg(
        F.slice(worst, 1, 2).alias("worst_missing"),
        _first_names(F.col("outlier_count") > 0).alias("outlier_cols"),
        _first_names(F.col("inferred_type") == "mixed").alias("mixed_cols"),
        _first_names(F.col("inconsistency_count") > 0).alias("inconsistent_cols"),
        _first_names(F.col("is_empty")).alias("empty_cols"),
    )


def suggestions(profile: DataFrame, summary: DataFrame, score: DataFrame, by: tuple = (),
                cfg: QualityConfig = DEFAULT) -> DataFrame:
    """by..., seq, priority, category, columns, suggestion."""
    by = list(by)
    lists = column_lists(profile, by)
    facts = summary.join(score, by) if by else summary.crossJoin(score)
    df = facts.join(lists, by) if by else facts.crossJoin(lists)
    c, lit = F.col, F.lit

    def rule(cond, priority, category, names, text):
        return F.when(cond, F.struct(lit(priority).alias("priority"),
                                     lit(category).alias("category"),
                                     F.array_join(names, ", ").alias("columns"),
                                     text.alias("suggestion")))

    worst_names = F.transform("worst_missing", lambda s: s["column_name"])
    worst_text = F.array_join(F.transform("worst_missing", lambda s: F.format_string(
        "'%s' (%s%%)", s["column_name"], s["missing_pct"].cast("string"))), ", ")
    empty = F.array().cast("array<string>")
    rules = F.array(
        rule(c("completeness") < cfg.missing_advice_below, "High", "Missing Data", worst_names,
             F.concat(lit("Address missing values; worst columns: "), worst_text,
                      lit(". Impute numbers with the median and labels with the mode."))),
        rule(c("duplicate_count") > 0, "High", "Duplicates", empty, F.format_string(
            "Remove %d duplicate row(s) (%s%%); strict cleaning keeps the first of each.",
            c("duplicate_count"), c("duplicate_pct").cast("string"))),
        rule(c("outliers") > 0, "Medium", "Outliers", c("outlier_cols"), F.format_string(
            "Review %d outlier value(s) in %s; cap or remove them as the business allows.",
            c("outliers"), F.array_join("outlier_cols", ", "))),
        rule(c("type_issues") > 0, "High", "Data Types", c("mixed_cols"), F.format_string(
            "Give %s a single type; numbers and text are mixed.",
            F.array_join("mixed_cols", ", "))),
        rule(c("inconsistencies") > 0, "Medium", "Consistency", c("inconsistent_cols"),
             F.format_string("Unify spellings, case and padding in %s.",
                             F.array_join("inconsistent_cols", ", "))),
        rule(c("n_empty_columns") > 0, "Medium", "Empty Columns", c("empty_cols"),
             F.format_string("Drop %d empty column(s): %s.", c("n_empty_columns"),
                             F.array_join("empty_cols", ", "))),
        rule(c("overall") >= cfg.great_quality_at, "Low", "Great Quality!", empty,
             lit("Quality is high; document the columns and schedule regular checks.")),
    )
    fired = F.filter(rules, lambda x: x.isNotNull())
    general = F.array(F.struct(lit("Low").alias("priority"), lit("General").alias("category"),
                               lit("").alias("columns"),
                               lit("The table looks clean; keep naming and metadata tidy.")
                               .alias("suggestion")))
    chosen = F.slice(F.when(F.size(fired) > 0, fired).otherwise(general), 1,
                     cfg.max_suggestions)
    out = df.select(*by, F.posexplode(chosen).alias("pos", "s"))
    return out.select(*by, (F.col("pos") + 1).cast("int").alias("seq"), "s.priority",
                      "s.category", "s.columns", "s.suggestion")


def suggest_missing(profile: DataFrame, score: DataFrame, cfg: QualityConfig = DEFAULT):
    """rank, ordinal, column_name, missing_pct: the two worst columns when completeness
    is below the advice threshold; no rows otherwise."""
    lists = column_lists(profile, ())
    df = lists.crossJoin(score.select("completeness")).where(
        F.col("completeness") < cfg.missing_advice_below)
    out = df.select(F.posexplode("worst_missing").alias("pos", "s"))
    return out.select((F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("s.ordinal").cast("int").alias("ordinal"),
                      F.col("s.column_name").alias("column_name"),
                      F.col("s.missing_pct").alias("missing_pct"))
