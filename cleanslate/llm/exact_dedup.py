"""Exact de-duplication by radix partitioning: texts are split by successive bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import SPACES, saved

#: Bytes looked at in the first round; each later round looks at so many times more.
FIRST, WIDER = 64, 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def grouped(docs: DataFrame, *carried: str) -> DataFrame:
    """The columns doc_id and `carried` with keep_id, n, kept and sha, as `find_copies` says.

    Groups start as texts of equal length and are split by their next bytes, round after round,
    until a text is alone in its group or has ended; texts that end together are equal.  Rounds
    look at ever more bytes, so their number grows with the logarithm of the longest text, and
    only texts still in question are carried on.
    """
    data = normalised(F.col("text")).cast("binary")
    texts = (docs.select("doc_id", *carried, data.alias("data"))
             .select("doc_id", *carried, F.octet_length("data").alias("length"),
                     F.substring("data", 1, FIRST).alias("head"), "data"))
    groups = texts.groupBy("length", "head").agg(F.count("*").alias("n"))
    split = texts.join(groups, ["length", "head"]).select(
        "doc_id", *carried, "length", "n", F.sha2("data", 256).alias("sha"),
        F.when(F.col("n") > 1, F.col("data")).alias("data"),
        F.monotonically_increasing_id().alias("_row"))
    split = saved(split, "radix")
    alone = split.where("n = 1").select("doc_id", *carried, F.col("doc_id").alias("keep_id"), "n",
                                        F.lit(True).alias("kept"), "sha")
    done = [alone]
    live = split.where("n > 1").drop("n").withColumn("group", F.lit(0).cast("long"))
    seen, width, digit = 0, FIRST, ["group", "length", "head"]
    while not live.isEmpty():
        width *= WIDER
        seen += width
        rows = live.withColumn("head", F.substring("data", 1, width))
        groups = rows.groupBy(*digit).agg(
            F.count("*").alias("n"),
            F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("keep"))
        ended = (F.col("n") == 1) | (F.col("length") <= seen)
        split = saved(rows.join(groups, digit).select(
            "doc_id", *carried, "_row", "length", "sha", "n", "keep", ended.alias("ended"),
            F.when(~ended, F.expr(f"substring(data, {width + 1})")).alias("data")), "radix")
        done.append(split.where("ended").select(
            "doc_id", *carried, F.col("keep.doc_id").alias("keep_id"), "n",
            (F.col("_row") == F.col("keep._row")).alias("kept"), "sha"))
        live = split.where("not ended").select(
            "doc_id", *carried, F.col("keep._row").alias("group"), "length", "sha", "data", "_row")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def find_copies(docs: DataFrame) -> DataFrame:
    """Groups documents whose texts are equal but for the kind and length of white space.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).  The row
    with the smallest doc_id is kept, a null id last; of rows equal in both, one.  Null texts
    count as empty, and so as copies of each other.
    """
    return grouped(docs).select("doc_id", "keep_id", F.col("n").alias("group_size"), "kept",
                                F.col("sha").alias("text_sha256"))


def first_copies(docs: DataFrame) -> DataFrame:
    """The documents that `find_copies` keeps, with all their columns."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return grouped(rows, "row").where("kept").select("row.*")
