"""Judges texts by the labels of their nearest neighbours among latent-semantic vectors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import WORD, in_pieces

#: Slots that words and shapes of words are hashed to, and slots for words in a row that are equal:
#: the more words a text has that equal both before them, the more of these slots it has.
WORDS, SHAPES, RUNS = 3072, 1024, 12
TERMS = WORDS + SHAPES + RUNS
#: Latent dimensions, and texts compared at once.
DIMENSIONS, AT_ONCE = 64, 512
#: Different words remembered by a task before it starts afresh.
MOST_WORDS = 1 << 18

LETTERS = re.compile(r"\w+")


class Terms(dict):
    """Two slots for each word: its own in lower case, and that of its shape.

    A shape is whether all letters are capitals, and every character that is no letter or digit.
    """

    def __missing__(self, word: str) -> int:
        shape = ("A" if word.isupper() else "a") + LETTERS.sub("", word)
        own = crc32(word.lower().encode()) % WORDS
        self[word] = code = own << 16 | WORDS + crc32(shape.encode()) % SHAPES
        return code


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with how often each text has each term."""
    known, find = Terms(), re.compile(WORD).findall
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            for piece in in_pieces([batch.slice(start, AT_ONCE)]):
                counts = np.zeros((piece.num_rows, TERMS), np.float32)
                for row, text in zip(counts, piece["text"].to_pylist()):
                    words = find(text or "")
                    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    row += np.bincount(np.append(codes >> 16, codes & 0xFFFF), minlength=TERMS)
                    same = codes[1:] == codes[:-1]
                    runs = int(np.count_nonzero(same[1:] & same[:-1]))
                    row[WORDS + SHAPES:WORDS + SHAPES + runs.bit_length()] = runs
                if len(known) > MOST_WORDS:
                    known.clear()
                yield piece, counts


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of texts, and for each term how many of them have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1, np.int64)
        for _, counts in term_counts(batches):
            total[:TERMS] += (counts > 0).sum(axis=0)
            total[TERMS] += len(counts)
        yield pa.record_batch([pa.array(range(TERMS + 1), pa.int32()), pa.array(total)],
                              names=["term", "n"])

    totals = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n"))
    out = np.zeros(TERMS + 1, np.int64)
    for term, n in totals.collect():  # one row for each term
        out[term] = n
    return out


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return normal(np.log1p(counts) * weights)


def normal(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; zero vectors stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def latent_axes(vectors: np.ndarray, turns: int = 6) -> np.ndarray:
    """The directions in which the vectors differ most, by subspace iteration."""
    axes = np.random.default_rng(0).normal(size=(TERMS, DIMENSIONS)).astype(np.float32)
    for _ in range(turns):
        axes, _ = np.linalg.qr(vectors.T @ (vectors @ axes))
    return axes


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 4096, voters: int = 15) -> DataFrame:
    """Scores every text from 0 to 1 by its nearest labelled texts.

    labels: doc_id and label (0 or 1).  At most `most` labelled texts vote, chosen by a hash of
    doc_id.  Terms are weighted by how many of all texts have them.  A text's `voters` nearest
    labelled texts by cosine in latent space, and all ties of the last, vote with their similarity.

    Returns all columns of docs but text, and score (higher: label 1 is likelier).

    Texts without words, null ones too, have no neighbours; they and all texts of a corpus without
    labels get the labelled texts' share of label 1, or 0.5.  Null labels don't count.  Repeated
    rows are scored each.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    totals = document_frequencies(docs)
    weights = np.log((totals[TERMS] + 1) / (totals[:TERMS] + 1)).astype(np.float32)

    chosen = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, counts in term_counts(batches):
            held = [np.flatnonzero(row).astype(np.int32) for row in counts]
            yield pa.record_batch(
                [piece["_label"], pa.array([h.tobytes() for h in held], pa.binary()),
                 pa.array([row[h].tobytes() for row, h in zip(counts, held)], pa.binary())],
                names=["label", "terms", "counts"])

    # `most` rows at most, each with an entry for each term at most.
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_label")
             .mapInArrow(learn, "label int, terms binary, counts binary").limit(most).collect())
    known.sort()
    vectors = np.zeros((len(known), TERMS), np.float32)
    for row, (_, terms, counts) in zip(vectors, known):
        row[np.frombuffer(terms, np.int32)] = np.frombuffer(counts, np.float32)
    vectors = weighted(vectors, weights)
    axes = latent_axes(vectors)
    votes = np.array([label for label, _, _ in known], np.float32)
    usual = float(votes.mean()) if len(votes) else 0.5
    shared = spark.sparkContext.broadcast((weights, axes, normal(vectors @ axes).T.copy(), votes))
    nth = min(voters, len(votes))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, axes, neighbours, votes = shared.value
        for piece, counts in term_counts(batches):
            score = np.full(len(counts), usual)
            if nth:
                near = normal(weighted(counts, weights) @ axes) @ neighbours
                last = np.partition(near, -nth, axis=1)[:, -nth, None]
                near = np.where(near >= last, np.maximum(near, 0), 0).astype(np.float64)
                total = near.sum(axis=1)
                np.divide(near @ votes, total, out=score, where=total > 0)
            yield pa.record_batch([*(piece[c] for c in kept), pa.array(np.clip(score, 0, 1))],
                                  names=[*kept, "score"])

    kept = [c for c in docs.columns if c != "text"]
    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(vote, ", ".join([*types, "score double"]))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
