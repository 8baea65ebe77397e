"""Forward fill in file order without a global window.

`Window.orderBy(key)` with no partition moves every row to one task.  Instead Spark range-partitions
the rows by (group, key), which gives parts of similar row counts however the keys are spread and
splits large groups.  Within a part an ordinary window carries the last value forward; each part's
last value reaches later parts through a table with one row per group and part.  Leading nulls of a
group take its first non-null value (back fill).

Groups that one task can hold need no ranges: a window over each fills them in one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.model import quote
from cleanslate.session import work_folder

#: Rows of a group that one task fills.
LARGEST = 2_000_000


def forward_fill(df: DataFrame, key: str, cols: list, by=(), parts: int | None = None
                 ) -> DataFrame:
    """df with each of `cols` forward-filled, then back-filled, in `key` order per group.

    The ranged rows are written to the shared work folder, so that every later step, and a retry
    after a lost executor, sees the same parts.  `parts` defaults to the shuffle partitions.  Unless it
    is given, only groups of over `LARGEST` rows are filled in ranges."""
    if not cols:
        return df
    if by and parts is None:
        return fill_groups(df, key, cols, by)
    spark, by = df.sparkSession, [quote(b) for b in by]
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = quote(key)
    folder = work_folder(spark, "fill")
    ranged = df.repartitionByRange(parts, *by, order).withColumn("_part", F.spark_partition_id())
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)

    aggs = []
    for i, c in enumerate(cols):
        seen = F.when(F.col(quote(c)).isNotNull(), F.col(order))
        aggs += [F.max_by(quote(c), seen).alias(f"_last{i}"),
                 F.min_by(quote(c), seen).alias(f"_head{i}")]
    ends = ranged.groupBy(*by, "_part").agg(*aggs)
    in_order = Window.partitionBy(*by).orderBy("_part")
    prior = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = ends.select(*by, "_part", *[
        F.coalesce(F.last(f"_last{i}", ignorenulls=True).over(prior),
                   F.first(f"_head{i}", ignorenulls=True).over(whole)).alias(f"_carry{i}")
        for i in range(len(cols))])

    inner = Window.partitionBy(*by, "_part").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = [F.col(f"r.{b}").eqNullSafe(F.col(f"c.{b}")) for b in [*by, "_part"]]
    filled = {c: F.coalesce(F.last(F.col(quote(c)), ignorenulls=True).over(inner), f"_carry{i}")
              for i, c in enumerate(cols)}
    joined = ranged.alias("r").join(carry.alias("c"), same).select("r.*", *[
        f"_carry{i}" for i in range(len(cols))])
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(quote(c))
                           for c in df.columns])


def fill_groups(df: DataFrame, key: str, cols: list, by, largest: int = LARGEST) -> DataFrame:
    """`forward_fill` of each group in one task, or in ranges if it has over `largest` rows."""
    names, ranged = [quote(b) for b in by], None
    large = df.groupBy(*names).agg(F.count("*").alias("_rows")).where(F.col("_rows") > largest)
    if not large.isEmpty():
        large = F.broadcast(large).alias("g")  # at most one row for `largest` rows of df
        same = [F.col(f"r.{b}").eqNullSafe(F.col(f"g.{b}")) for b in names]
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = forward_fill(df.alias("r").join(large, same, "left_semi"), key, cols, by, parts)
        df = df.alias("r").join(large, same, "left_anti")
    in_order = Window.partitionBy(*names).orderBy(quote(key))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.last(quote(c), ignorenulls=True).over(so_far),
                            F.first(quote(c), ignorenulls=True).over(whole)) for c in cols}
    done = df.select(*[filled[c].alias(c) if c in filled else F.col(quote(c)) for c in df.columns])
    return done if ranged is None else done.unionByName(ranged)
