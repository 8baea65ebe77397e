"""Mixes sources of documents to target weights by hash-random order and prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanslate.llm.common import numbered, partitions, saved, word_count

SEED = 17


def order_key():
    """A document's hash-random place, 0 to 2^63 - 1; only identical rows share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text")), 1)


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float,
                   most: float) -> DataFrame:
    """One row per source: its words, rows and target.

    Sources in code point order, null last, take the weights in turn.  `share` of all words is
    split by weight; a source stops at `most` times its own words, and what it cannot take
    goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("rows"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("place") % len(weights) + 1).cast("int"))
    sources = saved(sources.withColumn("weight", weight).drop("place"), "sources")
    top = F.col("source_size") * F.lit(float(most))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, None
    while True:  # each pass fills at least one more source, or ends
        over = top < F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(over, top)), F.sum(F.when(~over, F.col("weight"))),
                          F.count(F.when(over, 1))).first()
        if row[2] == full or not row[1]:
            break
        full, level = row[2], (total - (row[0] or 0.0)) / row[1]
    target = F.least(top, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target).drop("weight")


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source how many whole passes it gives and where its last pass is cut.

    Key ranges of about equal row counts get prefix sums; only the range that holds the cut is
    sorted row by row.  Rows before `cut_key` are taken once more, and `cut_part` of the
    `cut_size` words at that key.
    """
    spark = sized.sparkSession
    ranges = 16 * partitions(spark)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
    all_rows = F.lit(max(1, sized.count()))
    plan = saved(targets.withColumn("passes", F.coalesce(passes, F.lit(0)).cast("long"))
                 .withColumn("rest", budget - F.col("passes") * F.col("source_size"))
                 .withColumn("ranges", F.ceil(F.col("rows") * ranges / all_rows)), "plan")
    at = F.shiftright(F.shiftright("key", 32) * F.col("ranges"), 31)
    ask = plan.where("rest > 0").select(F.col("source").alias("_source"), "rest", "ranges")
    ranged = (sized.join(ask, F.col("source").eqNullSafe(F.col("_source")))
              .select("source", "rest", at.alias("range"), "key", "size"))
    in_order = Window.partitionBy("source").orderBy("range")
    sums = ranged.groupBy("source", "rest", "range").agg(F.sum("size").alias("size"))
    held = (sums.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
            .where("before < rest and rest <= before + size")
            .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before"))
    by_key = Window.partitionBy("source").orderBy("key")
    cuts = (ranged.join(held, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("range") == F.col("_range")))
            .groupBy("source", "rest", "before", "key").agg(F.sum("size").alias("cut_size"))
            .withColumn("before", F.col("before") + F.sum("cut_size").over(by_key)
                        - F.col("cut_size"))
            .where("before < rest and rest <= before + cut_size")
            .select(F.col("source").alias("_source"), F.col("key").alias("cut_key"), "cut_size",
                    (F.col("rest") - F.col("before")).alias("cut_part")))
    cut = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    return saved(cut.select(F.col("source").alias("_source"), "source_size", "target", "passes",
                            F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), "cut_size",
                            "cut_part"), "cuts")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                most: float = 3.0) -> DataFrame:
    """How many words of each document a mix to target weights takes, repeats counted.

    Returns doc_id, source, size (words), source_size, target (of the source) and taken.  Each
    source gives exactly its rounded target: whole passes over its documents, then documents in
    hash-random order up to the target, the last one in part.  Null texts have no words; a null
    source is a source of its own; identical rows are treated alike and share a cut.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              order_key().alias("key")), "sized")
    cuts = source_cuts(sized, source_targets(sized, weights, share, most))
    size, key = F.col("size"), F.col("key")
    extra = (F.when(key < F.col("cut_key"), size)
             .when(key == F.col("cut_key"), F.floor(size * F.col("cut_part") / F.col("cut_size")))
             .otherwise(0))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * size + extra).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                    most: float = 3.0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, always whole.

    As `mix_sources`, but the document at a source's cut is taken if at least half of it fits.
    Columns are those of `docs`.
    """
    sized = saved(docs.select("source", word_count(F.col("text")).alias("size"),
                              order_key().alias("key")), "sized")
    cuts = source_cuts(sized, source_targets(sized, weights, share, most))
    cuts = cuts.select("_source", F.struct("passes", "cut_key", "cut_part", "cut_size").alias("_cut"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("source"),
                       order_key().alias("key"))
    key, cut = F.col("key"), F.col("_cut")
    more = (key < cut["cut_key"]) | ((key == cut["cut_key"])
                                     & (2 * cut["cut_part"] >= cut["cut_size"]))
    times = (cut["passes"] + F.coalesce(more, F.lit(False)).cast("long")).cast("int")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("row", F.explode(F.array_repeat(F.lit(True), times)))
            .select("row.*"))
