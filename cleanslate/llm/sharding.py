"""Shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanslate.llm.common import saved

#: Points of the ring.  Tables with one row per point bound what the driver and broadcasts hold.
POINTS = 1 << 16


def ring_nodes(shards: int, virtual_nodes: int = 64) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node, in ring order."""
    return sorted((crc32(f"shard {s}, node {v}".encode()) % POINTS, s)
                  for s in range(shards) for v in range(virtual_nodes))


def ring_spans(counts: dict[int, int], nodes: list[tuple[int, int]],
               room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deals each point's rows to the next node clockwise whose shard has room.

    Returns (point, first, last, shard, slot): rows first..last-1 of the point go to the shard,
    from that slot on.
    """
    spans, left, used, live = [], list(room), [0] * len(room), nodes
    live = [n for n in live if left[n[1]]]
    for point in sorted(counts):
        first, rows = 0, counts[point]
        while first < rows:
            shard = live[bisect_left(live, (point, -1)) % len(live)][1]
            take = min(rows - first, left[shard])
            spans.append((point, first, first + take, shard, used[shard]))
            first, used[shard], left[shard] = first + take, used[shard] + take, left[shard] - take
            if not left[shard]:
                live = [n for n in live if n[1] != shard]
    return spans


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0,
                    virtual_nodes: int = 64) -> DataFrame:
    """Puts documents into shards 0 to `shards` - 1 of nearly equal row counts.

    A document's id picks a point of the ring, and the next virtual node clockwise its shard.  A
    shard takes at most (1 + `slack`) times its share of the rows; rows beyond that go on
    clockwise.  With no slack, row counts differ by one at most; with more, fewer rows move
    when the number of shards changes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and slot (gapless
    from 0 in each shard).  A null text counts as empty; rows with a null id are spread by their
    text; repeated rows each get a slot; an empty table gives an empty result.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    rows = saved(docs.select("doc_id", (F.octet_length(data) + F.lit(8)).cast("long").alias("size"),
                             F.crc32(data).alias("text_crc32"), key.alias("_key"),
                             F.pmod(key, F.lit(POINTS)).cast("int").alias("_point")), "keys")
    counts = {r["_point"]: r["count"] for r in rows.groupBy("_point").count().collect()}
    total = sum(counts.values())
    if slack:
        room = [int(total * (1 + slack) / shards) + 1] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    spans = docs.sparkSession.createDataFrame(
        ring_spans(counts, ring_nodes(shards, virtual_nodes), room),
        "_point int, _first long, _last long, shard int, _slot long")
    order = Window.partitionBy("_point").orderBy("_key", "doc_id", "text_crc32", "size")
    place = F.row_number().over(order) - 1
    inside = (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_last"))
    return (rows.withColumn("_place", place.cast("long"))
            .join(F.broadcast(spans), "_point").where(inside)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_slot") + F.col("_place") - F.col("_first")).alias("slot")))
