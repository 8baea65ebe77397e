"""Changes of text values, found from each column's value counts instead of its cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.functions import strip, title
from cleanslate.model import quote
from cleanslate.operators.clean import Cleaner, trimmed
from cleanslate.plans.report import QualityReport

#: Words for one gender each; a column of nothing else has two values.
GENDERS = {"male": "male", "m": "male", "man": "male", "female": "female", "f": "female", "woman": "female"}


def _changes(counts: DataFrame, report: QualityReport) -> DataFrame:
    names = report.profile.select("ordinal", "column_name")
    changed = counts.where(~F.col("value_before").eqNullSafe(F.col("value_after")))
    return changed.join(F.broadcast(names), "ordinal").select(  # one row for each column
        F.col("ordinal").cast("int"), "column_name", "value_before", "value_after",
        F.col("n").cast("long").alias("n_cells"))


def safe_changes(report: QualityReport) -> DataFrame:
    """Every value that safe cleaning changes: ordinal, column_name, value_before, value_after, n_cells.

    value_after is null where the text nan becomes null.  Each distinct value is cleaned once."""
    cleaner = Cleaner(report)
    text = [f.ordinal for f in cleaner.facts if f.textual]
    titled = [f.ordinal for f in cleaner.facts if f.name in cleaner.title_columns()]
    value = trimmed(F.col("sval"))
    counts = report.parts.vc.where(F.col("ordinal").isin(text) & F.col("sval").isNotNull()).select(
        "ordinal", F.col("sval").alias("value_before"), "n",
        F.when(F.col("ordinal").isin(titled), title(value)).otherwise(value).alias("value_after"))
    return _changes(counts, report)


def unified_spellings(report: QualityReport) -> DataFrame:
    """Every value that is not its group's commonest spelling, with that spelling.

    Values of a text column are one if they are equal once trimmed and lower-cased; in a column that
    holds only words for genders, also those for the same gender.  Ties go to the smallest text."""
    genders = F.create_map(*[F.lit(x) for pair in GENDERS.items() for x in pair])
    typed = report.profile.where(F.col("inferred_type").isin("text", "categorical")).select("ordinal")
    counts = report.parts.vc.where("sval is not null").join(F.broadcast(typed), "ordinal").select(
        "ordinal", "sval", "n", strip(F.col("sval")).alias("bare"))
    counts = report.workspace.save(counts.withColumn("same", F.lower("bare")), "spellings")
    only = counts.groupBy("ordinal").agg(F.bool_and(F.col("same").isin(list(GENDERS))).alias("genders"))
    counts = counts.join(F.broadcast(only), "ordinal").withColumn(
        "same", F.when(F.col("genders"), genders[F.col("same")]).otherwise(F.col("same")))
    best = (counts.groupBy("ordinal", "same", "bare").agg(F.sum("n").alias("n")).groupBy("ordinal", "same")
            .agg(F.min(F.struct(-F.col("n"), "bare"))["bare"].alias("value_after")))
    return _changes(counts.join(best, ["ordinal", "same"]).withColumnRenamed("sval", "value_before"), report)


def replaced(report: QualityReport, changes: DataFrame) -> DataFrame:
    """The whole table with the listed values replaced.

    Only columns with changes are joined, each with its own part of the list."""
    df = report.table.df
    changed = [r[0] for r in changes.select("ordinal").distinct().collect()]  # columns of one table
    for c in report.table.columns:
        if c.ordinal in changed:
            own = changes.where(F.col("ordinal") == c.ordinal).select(
                F.col("value_before").alias("_before"), F.struct("value_after").alias("_after"))
            value = F.col(quote(c.name))
            df = df.join(own, value == F.col("_before"), "left").withColumn(
                c.name, F.when(F.col("_after").isNotNull(), F.col("_after.value_after")).otherwise(value)
            ).drop("_before", "_after")
    return df
