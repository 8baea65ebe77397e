"""Near-duplicate documents from bottom-k sketches of their five-word shingles.

One hash function orders all shingles, and a document's sketch is its smallest hashes.  Sketches
of similar documents share runs of neighbouring values, so an inverted list for each run brings
likely copies together.  Inside such a cluster the sketches' overlap filters pairs, and the exact
Jaccard similarity of the full sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import bundled, saved, unpacked
from cleanslate.llm.components import components

WORDS, SKETCH, RUN = 5, 128, 4
#: Sets of at most so many shingles are also listed by runs of two values.
SMALL = 15
#: Documents of a cluster that are compared at once; larger clusters are compared in blocks.
BLOCK = 1024
#: Shingles whose owners are counted at once.
SLICE = 1024


class Hashes(dict):
    """Remembers the hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 17:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, known: Hashes) -> np.ndarray:
    """The sorted hashes of a text's distinct five-word shingles, or of all its words if fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = max(1, len(words) - WORDS + 1)
    out = np.full(size, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        out = (out ^ hashes[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out * np.uint64(0xD6E8FEB86659FD93))


def run_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each run of four neighbouring sketch values, and of two in small sets.

    If sets share at least 80% of their values, at least four shared values come with each one
    that is not shared.  Only up to 15 values in all can these break every run of four, and they
    never break every run of two.
    """
    lengths = [RUN] * (len(sketch) >= RUN) + [min(2, len(sketch))] * (len(sketch) <= SMALL)
    keys = []
    for length in lengths:
        size = len(sketch) - length + 1
        out = np.full(size, length, np.uint64)
        for i in range(length):
            out = (out ^ sketch[i:i + size]) * np.uint64(0xBF58476D1CE4E5B9)
            out ^= out >> np.uint64(29)
        keys.append(out)
    return np.concatenate(keys)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, counted exactly, a slice of the values at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    owner, column = owner[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, (start, start + SLICE))
        used, place = np.unique(owner[a:b], return_inverse=True)
        held = np.zeros((len(used), SLICE), np.float32)
        held[place, column[a:b] - start] = 1
        out[np.ix_(used, used)] += held @ held.T
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by pairs of at least `percent` overlap."""
    sketches = [s[:SKETCH] for s in sets]
    # Up to the lower of their limits, two sketches hold all values of both sets: at least the
    # smallest 128 of the union, or all.  Chance moves their overlap by less than 0.25.
    limits = np.array([s[SKETCH - 1] if len(s) > SKETCH else ~np.uint64(0) for s in sets], np.uint64)
    held = np.stack([np.searchsorted(s, limits, "right") for s in sketches]).astype(np.float32)
    shared = overlaps(sketches)
    likely = shared >= (percent / 100 - 0.25) * (held + held.T - shared)
    np.fill_diagonal(likely, False)
    root, left = np.arange(len(sets)), np.flatnonzero(likely.any(axis=0))
    if len(left):
        sizes = np.array([len(sets[i]) for i in left], np.float64)
        shared = overlaps([sets[i] for i in left])
        link = likely[np.ix_(left, left)]
        for i, row in enumerate(shared):
            row = row.astype(np.float64)  # exact for sets of any size
            link[i] &= 100 * row >= percent * (sizes[i] + sizes - row)
        new = np.ones(len(left), bool)
        for i in range(len(left)):
            front = np.zeros(len(left), bool)
            front[i] = new[i]
            while front.any():
                new &= ~front
                root[left[front]] = left[i]
                front = link[front].any(axis=0) & new
    return root


def group_near(packs: DataFrame, percent: int) -> DataFrame:
    """bundle, place, doc_id, n_shingles, component_id and first (one row of each component)."""
    buckets = max(8, packs.count() // 8)
    starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each bundle: its documents in bucket -1, and run keys for every bucket."""
        known = Hashes()
        for batch in batches:
            for bundle, payload in zip(batch["bundle"].to_pylist(), batch["payload"]):
                data = unpacked(payload.as_py())
                sets = [shingles(t, known) for t in data["text"]]
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                first = {d: i for i, d in reversed(list(enumerate(digests)))}
                own = [i for i, (s, d) in enumerate(zip(sets, digests)) if len(s) and first[d] == i]
                keys = [run_keys(sets[i][:SKETCH]) for i in own] or [np.zeros(0, np.uint64)]
                place = np.repeat(np.array(own, np.int32), [len(k) for k in keys if len(k)])
                keys = np.concatenate(keys)
                order = np.argsort(keys)
                keys, place = keys[order], place[order]
                cuts = [*np.searchsorted(keys, starts), len(keys)]
                sizes = np.array([len(s) for s in sets], np.int64)
                yield pa.record_batch(
                    [pa.array([bundle] * (buckets + 1), pa.int64()),
                     pa.array(range(-1, buckets), pa.int32()),
                     pa.array([b"".join(digests), *(keys[a:b].tobytes() for a, b in
                                                    zip(cuts, cuts[1:]))], pa.binary()),
                     pa.array([sizes.tobytes(), *(place[a:b].tobytes() for a, b in
                                                  zip(cuts, cuts[1:]))], pa.binary()),
                     pa.array([data["doc_id"]] + [None] * buckets, pa.list_(pa.int64()))],
                    names=["bundle", "bucket", "keys", "places", "ids"])

    asked = saved(packs.mapInArrow(sketch, "bundle long, bucket int, keys binary, places binary, "
                                           "ids array<long>"), "sketches")

    def list_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["ids"])
                yield pa.record_batch(
                    [pa.array([row["bundle"]] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array(row["ids"], pa.int64()), pa.array(np.frombuffer(row["places"], np.int64)),
                     pa.array([row["keys"][i:i + 16] for i in range(0, 16 * n, 16)], pa.binary())],
                    names=["bundle", "place", "doc_id", "n_shingles", "digest"])

    docs = asked.where("bucket = -1").mapInArrow(
        list_docs, "bundle long, place int, doc_id long, n_shingles long, digest binary")
    docs = saved(docs.withColumn("node", F.monotonically_increasing_id()), "documents")
    sets = saved(docs.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("set")),
                 "sets")
    docs = docs.join(sets, "digest", "left").drop("digest")
    docs = saved(docs.withColumn("set", F.coalesce("set", "node")), "documents")

    def share_runs(rows: pd.DataFrame) -> pd.DataFrame:
        """Links each document to the first one that it shares a list with.

        The first documents of its other lists are linked to that one too, so everything that
        shares a list is connected by about one link for each document and bucket.
        """
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        place = np.frombuffer(b"".join(rows["places"]), np.int32)
        bundle = np.repeat(rows["bundle"].to_numpy(), [len(k) // 8 for k in rows["keys"]])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        times = np.diff(np.append(first, len(order)))
        order, times = order[np.repeat(times > 1, times)], times[times > 1]
        ends, doc = np.unique(np.rec.fromarrays([bundle[order], place[order]]), return_inverse=True)
        if not len(ends):
            return pd.DataFrame({c: [] for c in ("bundle_a", "place_a", "bundle_b", "place_b")})
        leader = np.repeat(np.minimum.reduceat(doc, np.cumsum(times) - times), times)
        least = np.arange(len(ends))
        np.minimum.at(least, doc, leader)
        pairs = np.concatenate([np.stack([doc, least[doc]]), np.stack([leader, least[doc]])], axis=1)
        a, b = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        return pd.DataFrame({"bundle_a": ends.f0[a], "place_a": ends.f1[a],
                             "bundle_b": ends.f0[b], "place_b": ends.f1[b]})

    runs = asked.where("bucket >= 0").groupBy("bucket").applyInPandas(
        share_runs, "bundle_a long, place_a int, bundle_b long, place_b int")
    end = lambda x: docs.select(F.col("bundle").alias(f"bundle_{x}"), F.col("place").alias(f"place_{x}"),
                                F.col("set").alias(x))
    edges = (runs.distinct().join(end("a"), ["bundle_a", "place_a"])
             .join(end("b"), ["bundle_b", "place_b"]).select("a", "b"))
    clusters = components(edges)

    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (clusters.join(sizes, "root")
               .join(docs.where("node = set").select("node", "bundle", "place"), "node")
               .select("bundle", F.struct("place", "node", "root", "blocks").alias("member"))
               .groupBy("bundle").agg(F.collect_list("member").alias("members")))

    def fetch(packs: pa.Table, members: pa.Table) -> pa.Table:
        """The full sets of a bundle's documents that are in clusters, each set once."""
        known, found, values = Hashes(), [], []
        if packs.num_rows and members.num_rows:
            found = members["members"][0].as_py()
            texts = unpacked(packs["payload"][0].as_py())["text"]
            values = [shingles(texts[m["place"]], known).tobytes() for m in found]
        return pa.table({"root": pa.array([m["root"] for m in found], pa.int64()),
                         "blocks": pa.array([m["blocks"] for m in found], pa.int32()),
                         "node": pa.array([m["node"] for m in found], pa.int64()),
                         "values": pa.array(values, pa.binary())})

    full = packs.groupBy("bundle").cogroup(members.groupBy("bundle")).applyInArrow(
        fetch, "root long, blocks int, node long, values binary")
    # Every pair of blocks meets once; Spark repeats the sets while it writes the shuffle.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    full = (full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("root", F.least(block, "other").alias("low"),
                    F.greatest(block, "other").alias("high"), "node", "values"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        nodes = rows["node"].to_numpy()
        root = linked([np.frombuffer(v, np.uint64) for v in rows["values"]], percent)
        return pd.DataFrame({"a": nodes, "b": nodes[root]})[root != np.arange(len(nodes))]

    links = full.groupBy("root", "low", "high").applyInPandas(compare, "a long, b long")
    found = components(links)
    docs = docs.join(found.withColumnRenamed("node", "set"), "set", "left")
    docs = docs.withColumn("root", F.coalesce("root", "set"))
    least = docs.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")).alias("least"))
    return docs.join(least, "root").select(
        "bundle", "place", "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
        (F.col("node") == F.col("least.node")).alias("first"))


def near_duplicates(docs: DataFrame, percent: int = 80, bundle_size: int = 8 << 20) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least `percent` in 100.

    Sets hold the distinct five-word shingles of the lower-cased text; a shorter text is one
    shingle, and one without words is linked with nothing.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links, itself
    included) and kept (whether that is the row's own).  Null ids come after all others; of rows
    with equal ids in one group, one is kept.
    """
    found = group_near(bundled(docs.select("doc_id", "text"), bundle_size), percent)
    return found.select("doc_id", "n_shingles", "component_id", F.col("first").alias("kept"))


def distinct_documents(docs: DataFrame, percent: int = 80, bundle_size: int = 8 << 20) -> DataFrame:
    """The documents that `near_duplicates` keeps, with all their columns."""
    packs = bundled(docs, bundle_size)
    kept = (group_near(packs, percent).where("first").groupBy("bundle")
            .agg(F.sort_array(F.collect_list("place")).alias("places")))
    empty = docs.limit(0).toArrow()

    def pick(packs: pa.Table, kept: pa.Table) -> pa.Table:
        if not packs.num_rows or not kept.num_rows:
            return empty
        rows = pa.ipc.open_stream(packs["payload"][0].as_py()).read_all()
        return rows.take(kept["places"][0].values)

    return packs.groupBy("bundle").cogroup(kept.groupBy("bundle")).applyInArrow(pick, docs.schema)
