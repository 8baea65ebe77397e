"""Mines hard negatives: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanslate.llm.common import bundled, saved, unpacked

#: Dimensions whose scores are added together, and anchors searched together.
STEP, AT_ONCE = 8, 64
#: Bytes of rows and of anchors in one block.
ROWS, ANCHORS = 2 << 20, 1 << 18

FOUND = "anchor long, slot int, row long, vec_id long, score long"


def fixed_point(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, anchor, vector (whole numbers) and row of every row that can take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "anchor",
                    whole.alias("vector"))
            .where(square < 2.0 ** 62)
            .withColumn("row", F.monotonically_increasing_id()))


def matrix(vectors: list[list[float]], width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def tails(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from every dimension on."""
    return np.sqrt(np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1])


class Postings:
    """Lists of vectors by dimension, for finding scores from a threshold on.

    The last dimensions of a vector are left out while their length times an anchor's stays below
    the threshold: vectors that meet only there cannot reach it.  Vectors are sorted by how many
    dimensions they keep, so the list of a dimension is the start of one array.
    """

    def __init__(self, vectors: np.ndarray, reach: float):
        """reach: the least quotient of a threshold and its anchor's length."""
        width = vectors.shape[1]
        self.left = np.pad(tails(vectors), ((0, 0), (0, 1)))
        self.cuts = np.minimum(-(-(self.left >= reach).sum(axis=1) // STEP) * STEP, width)
        self.order = np.argsort(-self.cuts, kind="stable")
        self.cuts = self.cuts[self.order]
        self.left = self.left[self.order, self.cuts]
        kept = np.arange(width) < self.cuts[:, None]
        self.lists = np.where(kept, vectors[self.order], 0).T.copy()
        self.rest = np.where(kept, 0, vectors[self.order])

    def reaching(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor, vector and exact score of all pairs whose score reaches the threshold."""
        scores = np.zeros((len(anchors), len(self.order)), self.lists.dtype)
        for d in range(0, len(self.lists), STEP):
            held = np.searchsorted(-self.cuts, -d)
            scores[:, :held] += anchors[:, d:d + STEP] @ self.lists[d:d + STEP, :held]
        if self.rest.any():
            most = np.pad(tails(anchors), ((0, 0), (0, 1)))[:, self.cuts] * self.left
            a, v = np.nonzero(scores + most * (1 + 1e-9) >= thresholds[:, None])
            if len(a) * 8 > scores.size:
                exact = (scores + anchors @ self.rest.T)[a, v]
            else:
                exact = scores[a, v] + (anchors[a] * self.rest[v]).sum(axis=1)
            enough = exact >= thresholds[a]
            return a[enough], self.order[v[enough]], exact[enough]
        a, v = np.nonzero(scores >= thresholds[:, None])
        return a, self.order[v], scores[a, v]


def fill(anchors: dict, rows: dict, most: int, same: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """The first `most` rows in each anchor's score windows: anchor, window, row and score.

    anchors, rows: vectors, row, vec_id and label as arrays; anchors also low and high, the ends of
    their windows.  same: whether rows must have the anchor's label or another one.  Thresholds
    start high and are halved for the anchors whose windows aren't full yet.
    """
    length, top = tails(anchors["vectors"])[:, 0], tails(rows["vectors"])[:, 0].max()
    highest = length * top * (1 + 1e-9) + 1
    low, high = anchors["low"], np.minimum(anchors["high"], highest[:, None])
    open_ = low <= high
    least = np.where(open_, low, np.inf).min(axis=1)
    least = np.maximum(least, -highest)
    start = np.maximum(np.where(open_, high, np.inf).min(axis=1), least) / 2
    threshold = np.maximum(start, least)
    waiting = np.flatnonzero(open_.any(axis=1))
    while len(waiting):
        reach = (threshold[waiting] / np.maximum(length[waiting], 1e-300)).min() * (1 - 1e-9)
        a, v, score = Postings(rows["vectors"], reach).reaching(
            anchors["vectors"][waiting], threshold[waiting])
        a = waiting[a]
        fits = (((anchors["label"][a] == rows["label"][v]) == same)
                & (anchors["row"][a] != rows["row"][v]))
        a, v, score = a[fits], v[fits], score[fits]
        order = np.lexsort((rows["row"][v], rows["vec_id"][v], -score, a))
        a, v, score = a[order], v[order], score[order]
        full, taken = np.ones(len(length), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[a, w]) & (score <= high[a, w]))
            times = np.bincount(a[inside], minlength=len(length))
            place = np.arange(len(inside)) - np.repeat(np.cumsum(times) - times, times)
            taken.append(inside[place < most])
            full &= (times >= most) | ~open_[:, w]
        full |= threshold <= least
        for w, some in enumerate(taken):
            some = some[full[a[some]]]
            yield a[some], np.full(len(some), w), v[some], score[some]
        waiting = waiting[~full[waiting]]
        threshold = np.where(threshold > start / 8, np.maximum(threshold / 2, least), least)


def search(rows: DataFrame, anchors: DataFrame, most: int, same: bool) -> DataFrame:
    """The first `most` rows in every window of every anchor: anchor, slot, row, vec_id, score.

    Blocks of anchors meet blocks of rows.  Each pair of blocks returns its own first rows only,
    so what is shuffled doesn't grow with the number of rows that fit a window.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["anchors"], batch["payload"]):
                left, right = unpacked(left.as_py()), unpacked(right.as_py())
                width = max(map(len, left["vector"] + right["vector"]), default=0) or 1
                for block in (left, right):
                    block["vectors"] = matrix(block["vector"], width)
                if tails(left["vectors"]).max() * tails(right["vectors"]).max() >= 2 ** 53:
                    for block in (left, right):  # 64 bits of mantissa keep these scores exact
                        block["vectors"] = block["vectors"].astype(np.longdouble)
                arrays = lambda block, some: {
                    c: np.array(block[c][some]) for c in block if c != "vector"}
                whole = arrays(right, slice(None))
                for start in range(0, len(left["row"]), AT_ONCE):
                    own = arrays(left, slice(start, start + AT_ONCE))
                    for a, w, v, score in fill(own, whole, most, same):
                        yield pa.record_batch(
                            [pa.array(own["row"][a], pa.int64()), pa.array(w, pa.int32()),
                             pa.array(whole["row"][v], pa.int64()),
                             pa.array(whole["vec_id"][v], pa.int64()),
                             pa.array(score.astype(np.int64))],
                            names=["anchor", "slot", "row", "vec_id", "score"])

    blocks = bundled(anchors, ANCHORS).select(F.col("payload").alias("anchors"))
    found = bundled(rows, ROWS).select("payload").crossJoin(blocks).mapInArrow(compare, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and positive the highest rows of other labels in the positive's window.

    rows: vec_id, embedding and label.  anchor: which rows are anchors.  A score is the inner
    product of the vectors in fixed point: each component is floor(scale * component).  Higher
    scores come first, ties by smaller vec_id.  An anchor's positives are its first other rows of
    the same label.  A negative's score is between `least` and `highest` percent of the positive's,
    so no negative belongs to a positive with a score below zero.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without id, label or vector, or with a component that is null or not finite, take no part;
    nor do vectors of a length of 2^31 or more in fixed point, whose scores don't fit a long.
    The ends of a window beyond 2^53 are rounded.  Repeated rows and ids are rows of their own.  Shorter vectors count as filled up with zeros.  An
    empty table gives no rows.
    """
    table = saved(fixed_point(rows.withColumn("anchor", F.coalesce(anchor, F.lit(False))), scale),
                  "vectors")
    anchors, table = table.where("anchor").drop("anchor"), table.drop("anchor")
    ends = lambda x: F.array(F.lit(float(x)))
    found = search(table, anchors.withColumns({"low": ends("-inf"), "high": ends("inf")}),
                   positives, same=True)
    found = saved(found, "positives")
    # Whole numbers: the least score is rounded up, the highest one down.
    score = F.col("score")
    windows = (found.withColumn("low", (-F.floor(-score * least / 100)).cast("double"))
               .withColumn("high", F.floor(score * highest / 100).cast("double"))
               .groupBy("anchor").agg(F.sort_array(F.collect_list(
                   F.struct("rank", "low", "high"))).alias("windows"))
               .select(F.col("anchor").alias("row"), "windows.low", "windows.high"))
    below = search(table, anchors.join(windows, "row"), negatives, same=False)
    owners = found.select("anchor", (F.col("rank") - 1).alias("slot"),
                          F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return (below.join(owners, ["anchor", "slot"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")),
                  "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
