"""Exact quantiles with linear interpolation, from value counts.

Input is a frequency table `(keys..., dval, n)`: distinct parsed values of a column (and group)
with their multiplicities.  The quantile at probability p sits at position p*(N-1) of the sorted
multiset, interpolated between its two neighbours.

A column (of a group) that one task can sort is sorted whole.  The few larger ones are cut by a
sketch into ranges with about as many distinct values each.  Counts per range tell which ranges hold
the wanted ranks, and only those are kept.  Ranges too large for one task to sort are cut again.  The
sketch sets the ranges' sizes, never the result, and no buffer holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.session import work_folder

RANGES = 64
#: Rows of a column or range that one task sorts.
LARGEST = 2_000_000


def exact_quantiles(freq: DataFrame, keys: list, probs: tuple, largest: int = LARGEST) -> DataFrame:
    """keys..., n_values, q (array of doubles in the order of `probs`).

    Rows of `freq` with a null dval are ignored; equal values may stand in several rows."""
    if not keys:
        return exact_quantiles(freq.withColumn("_k", F.lit(1)), ["_k"], probs, largest).drop("_k")
    values = freq.where(F.col("dval").isNotNull()).select(
        *keys, F.lit("").alias("range"), F.lit(0).cast("long").alias("before"), "dval", "n")
    sizes = values.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("n").alias("n_values"))
    large = sizes.where(F.col("rows") > largest).drop("rows")

    def ranks(p):
        at = F.lit(float(p)) * (F.col("n_values") - 1)
        return at, F.floor(at), F.ceil(at)

    whole = Window.partitionBy(*keys, "range")
    if large.isEmpty():
        held = values.withColumn("n_values", F.sum("n").over(whole))
    else:
        large = F.broadcast(large)  # at most one row for `largest` rows of values
        wanted = F.array(*[r for p in probs for r in ranks(p)[1:]])
        held = narrowed_to_sortable(values.join(large, keys), keys, wanted, largest)
        held = held.unionByName(values.join(large, keys, "left_anti").withColumn(
            "n_values", F.sum("n").over(whole)))
    inside = whole.orderBy("dval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = held.withColumn("end", F.col("before") + F.sum("n").over(inside))
    found = []
    for i, p in enumerate(probs):
        _, low, high = ranks(p)
        found += [F.min(F.when(F.col("end") > low, F.col("dval"))).alias(f"low{i}"),
                  F.min(F.when(F.col("end") > high, F.col("dval"))).alias(f"high{i}")]
    found = ends.groupBy(*keys, "n_values").agg(*found)

    def value(i, p):
        at, low, _ = ranks(p)
        a, b = F.col(f"low{i}"), F.col(f"high{i}")
        return F.when(a == b, a).otherwise((low + 1 - at) * a + (at - low) * b)

    return found.select(*keys, "n_values",
                        F.array(*[value(i, p) for i, p in enumerate(probs)]).alias("q"))


def narrowed_to_sortable(held: DataFrame, keys: list, wanted, largest: int) -> DataFrame:
    """The ranges of `held` with a wanted rank, each of at most `largest` rows."""
    while True:
        held, ranges = narrowed(held, [*keys, "range"], wanted)
        if (ranges.agg(F.max("rows")).first()[0] or 0) <= largest:
            return held.select(*keys, "range", "before", "dval", "n", "n_values")
        folder = work_folder(held.sparkSession, "ranges")
        held.groupBy(*keys, "range", "before", "n_values", "dval").agg(
            F.sum("n").alias("n")).write.parquet(folder)
        held = held.sparkSession.read.parquet(folder)


def narrowed(held: DataFrame, keys: list, wanted) -> tuple[DataFrame, DataFrame]:
    """Cuts every range of `held` into `RANGES` and keeps those that hold a wanted rank.

    Returns the kept rows and the kept ranges with their number of rows.  `before` is the number
    of a column's values that lie before a range.  Tables of ranges are small, since only large
    columns are cut, so they are broadcast and no task reads a whole column."""
    cuts = held.groupBy(*keys).agg(F.percentile_approx(
        "dval", [i / RANGES for i in range(1, RANGES)], 1000).alias("cuts"))
    placed = held.join(F.broadcast(cuts), keys).withColumn(
        "part", F.size(F.filter("cuts", lambda cut: cut < F.col("dval")))).drop("cuts")
    in_order = Window.partitionBy(*keys).orderBy("part")  # at most RANGES rows for each range
    ranges = placed.groupBy(*keys, "part").agg(
        F.sum("n").alias("held"), F.count("*").alias("rows"), F.first("before").alias("start"),
        F.first("n_values").alias("n_values"))
    ranges = ranges.withColumn("before", F.col("start") + F.sum("held").over(in_order) - F.col("held"))
    ranges = ranges.where(F.exists(wanted, lambda r: (r >= F.col("before"))
                                   & (r < F.col("before") + F.col("held"))))
    kept = placed.drop("before").join(
        F.broadcast(ranges.select(*keys, "part", "before")), [*keys, "part"])
    return kept.withColumn("range", F.concat_ws(".", "range", F.col("part").cast("string"))).drop(
        "part"), ranges
