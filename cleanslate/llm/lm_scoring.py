"""Scores texts with a hierarchical Pitman-Yor language model of the whole corpus.

Each word of each language has a restaurant for the words that follow it.  Its tables are customers
of the language's restaurant, whose tables are customers of one parent shared by all languages; the
parent falls back on equal shares for all words.  Seatings are drawn by Gibbs sampling, and
probabilities are averaged over several seatings.

The vocabulary grows with the corpus, so no task or broadcast ever holds all of it.  Words are
dealt by hash to buckets, each with what precedes it.  Bundles of documents send each bucket the
word pairs they hold with their counts, and get back one probability for each.  Between sweeps the
buckets add up the customers and tables of every preceding word, dealt by hash as well.  Texts are
read once: a bundle keeps only the pair of each token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import Steps, in_bundles, packed, unpacked

STRENGTH = 10.0
#: What bundles send to a bucket: its words by language with the number of their pairs, what precedes
#: any of them, and for each pair the step to the place of what precedes it and the pair's count.
SENT = {"hashes": np.uint64, "langs": np.uint32, "sizes": np.int32, "contexts": np.uint64,
        "steps": np.int32, "counts": np.int64}


def dense(values: np.ndarray) -> bytes:
    """How many bytes the largest number needs, then all numbers' first bytes, all second ones, and so on.

    Most numbers are small, so this takes a fraction of their memory and compresses well."""
    whole = values.view(f"u{values.itemsize}")
    used = max(1, -(-int(whole.max(initial=0)).bit_length() // 8))
    parts = values.view(np.uint8).reshape(len(values), values.itemsize)
    return b"".join([bytes([used]), *(parts[:, i].tobytes() for i in range(used))])


def numbers(data: bytes, kind: type) -> np.ndarray:
    """The numbers that `dense` wrote."""
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], (len(data) - 1) // data[0])
    whole = np.zeros((parts.shape[1], np.dtype(kind).itemsize), np.uint8)
    for i, part in enumerate(parts):
        whole[:, i] = part
    return whole.view(kind).ravel()


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words and an empty one for the end."""
    return [*(text or "").encode().lower().split(), b""]


def word_pairs(texts: Iterable, langs: list, held_out: list,
               starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[dict[str, bytes]]]:
    """The distinct (word, language, preceding word) of a bundle, sorted by the word's hash.

    Returns the number of tokens of each text, the pair of every token, and `SENT` for each bucket,
    whose hashes begin at `starts`.  The end of a text also stands before its first word.  A bundle has
    millions of tokens, so their pairs are numbered one bucket at a time.
    """
    known, parts = {b"": 0}, []
    for text in texts:
        words = tokens(text)
        parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32,
                                 len(words)))
    sizes, word = np.array([len(p) for p in parts]), np.concatenate(parts)
    del parts
    names, lang = np.unique(np.array([crc32(repr(x).encode()) for x in langs], np.uint32),
                            return_inverse=True)
    lang = np.repeat(lang.astype(np.min_scalar_type(len(names))), sizes)
    learned = np.repeat([not x for x in held_out], sizes)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    by_hash = np.argsort(hashes)
    rank = np.empty(len(known), np.int64)
    rank[by_hash] = np.arange(len(known))
    bucket = (np.searchsorted(starts, hashes, "right") - 1).astype(np.min_scalar_type(len(starts)))[word]
    cuts = np.cumsum([0, *np.bincount(bucket, minlength=len(starts))])
    by_bucket = np.argsort(bucket, kind="stable")
    pair, first, sent = np.empty(len(word), np.int32), 0, []
    for a, b in zip(cuts, cuts[1:]):
        at = by_bucket[a:b]
        codes = (rank[word[at]] * len(names) + lang[at]) * len(known) + word[at - 1]  # texts end with word 0
        codes, place = np.unique(codes, return_inverse=True)
        pair[at] = first + place
        first += len(codes)
        counts = np.bincount(place, learned[at], len(codes))
        entries, held = np.unique(codes // len(known), return_counts=True)
        used, place = np.unique(codes % (len(names) * len(known)), return_inverse=True)
        of, before = np.divmod(used, len(known))
        contexts = ((hashes[before] ^ names[of] * np.uint64(0x9E3779B97F4A7C15))
                    * np.uint64(0xD6E8FEB86659FD93))
        columns = (hashes[by_hash[entries // len(names)]], names[entries % len(names)], held, contexts,
                   np.diff(place, prepend=0), counts)
        sent.append({c: dense(x.astype(t)) for (c, t), x in zip(SENT.items(), columns)})
    return sizes, pair, sent


def merged(rows: pd.DataFrame) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """A bucket's distinct pairs over all bundles, and the pairs of each bundle.

    Pairs have a count, their place among the bucket's `contexts`, and an entry: a word in a
    language.  Entries have a language and a word number.
    """
    sent = {c: [numbers(b, t) for b in rows[c]] for c, t in SENT.items()}
    hashes, langs = np.concatenate(sent["hashes"]), np.concatenate(sent["langs"])
    order = np.lexsort((langs, hashes))
    new_word = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    new_entry = new_word | (np.diff(langs[order], prepend=~langs[order[:1]]) != 0)
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new_entry) - 1
    used, place = np.unique(np.concatenate(sent["contexts"]), return_inverse=True)
    firsts = np.cumsum([0, *map(len, sent["contexts"])])
    places = np.concatenate([place[first + np.cumsum(steps)] for first, steps in zip(firsts, sent["steps"])])
    codes, pair = np.unique(np.repeat(entry, np.concatenate(sent["sizes"])) * len(used) + places,
                            return_inverse=True)
    counts = np.bincount(pair, np.concatenate(sent["counts"]), len(codes)).astype(np.int64)
    ends = np.cumsum([len(steps) for steps in sent["steps"]])
    entry, place = np.divmod(codes, max(1, len(used)))
    return {"count": counts, "place": place, "entry": entry, "contexts": used,
            "lang": langs[order][new_entry], "word": (np.cumsum(new_word) - 1)[new_entry]
            }, np.split(pair, ends[:-1])


def seated(customers: np.ndarray, opening: np.ndarray, discount: float,
           draw: np.random.Generator) -> np.ndarray:
    """Seats customers of one dish each, one after another, and returns the tables they take.

    `opening` is the weight of a new table.  After the first 64 customers, ever larger blocks are
    seated with one probability each, so the work grows with the logarithm of the count.  Measured
    on up to 20,000 customers, this takes 1.3% more tables on average than single seating.
    """
    tables = np.minimum(customers, 1)
    at, live = 1, np.flatnonzero(customers > 1)
    while len(live):
        block = np.minimum(max(1, at // 32), customers[live] - at)
        chance = opening[live] / (opening[live] + at - discount * tables[live])
        tables[live] += draw.binomial(block, chance)
        at += max(1, at // 32)
        live = live[customers[live] > at]
    return tables


@dataclass
class Totals:
    """What the restaurants of languages and their parent hold in all buckets together."""

    tokens: int  # in training texts
    words: int  # distinct ones
    customers: dict[int, int]  # by language
    tables: dict[int, int]
    parent_tables: int
    discount: float

    def share(self, customers: np.ndarray, tables: np.ndarray, spare: np.ndarray | float,
              lower: np.ndarray | float, total: np.ndarray | float) -> np.ndarray:
        """Probability of dishes in restaurants of `total` customers that fall back on `lower`."""
        return ((np.maximum(customers - self.discount * tables, 0) + spare * lower)
                / (STRENGTH + total))

    @staticmethod
    def of(values: dict[int, int], lang: np.ndarray) -> np.ndarray:
        names, place = np.unique(lang, return_inverse=True)
        return np.array([values.get(int(c), 0) for c in names], float)[place]


#: A bucket's arrays: `merged` ones, tables at each level, and summed probabilities of pairs.
ARRAYS = {"count": np.int64, "place": np.int32, "entry": np.int32, "contexts": np.uint64,
          "lang": np.uint32, "word": np.int32, "tables": np.int64, "lang_tables": np.int64,
          "parent": np.int64, "chance": np.float32}
STATE = (f"bucket long, {', '.join(f'{c} binary' for c in ARRAYS)}, "
         "sums array<struct<lang:long,customers:long,tables:long>>, "
         "parent_tables long, tokens long, distinct long, once long, twice long")


def state_row(bucket: int, seats: dict[str, np.ndarray]) -> dict:
    names, place = np.unique(seats["lang"], return_inverse=True)
    customers = np.bincount(seats["entry"], seats["tables"], len(seats["lang"]))
    sums = [{"lang": int(c), "customers": int(n), "tables": int(t)} for c, n, t in
            zip(names, np.bincount(place, customers), np.bincount(place, seats["lang_tables"]))]
    total = np.bincount(seats["word"][seats["entry"]], seats["count"], len(seats["parent"]))
    return {"bucket": bucket, **{c: dense(seats[c].astype(t)) for c, t in ARRAYS.items()},
            "sums": sums, "parent_tables": int(seats["parent"].sum()), "tokens": int(total.sum()),
            "distinct": int((total > 0).sum()), "once": int((total == 1).sum()),
            "twice": int((total == 2).sum())}


def arrays(row: dict) -> dict[str, np.ndarray]:
    return {c: numbers(row[c], t) for c, t in ARRAYS.items()}


def totals_of(state: DataFrame) -> Totals:
    """Adds up the buckets' totals: one row per language comes to the driver."""
    sums = (state.select(F.explode("sums").alias("s")).groupBy("s.lang")
            .agg(F.sum("s.customers").alias("customers"), F.sum("s.tables").alias("tables"))).collect()
    row = state.agg(*(F.coalesce(F.sum(c), F.lit(0))
                      for c in ("tokens", "distinct", "parent_tables", "once", "twice"))).first()
    discount = min(0.95, max(0.05, row[3] / max(1, row[3] + 2 * row[4])))
    return Totals(row[0], row[1], {r["lang"]: r["customers"] for r in sums},
                  {r["lang"]: r["tables"] for r in sums}, row[2], discount)


def context_totals(state: DataFrame, starts: np.ndarray) -> DataFrame:
    """For each bucket the customers and tables that its contexts have in all buckets together."""
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                contexts, place, count, tables = (
                    numbers(row[c], ARRAYS[c]) for c in ("contexts", "place", "count", "tables"))
                held = [np.bincount(place, n, len(contexts)).astype(np.int64) for n in (count, tables)]
                cuts = [*np.searchsorted(contexts, starts), len(contexts)]
                yield pd.DataFrame([(row["bucket"], part, *(dense(c[a:b]) for c in (contexts, *held)))
                                    for part, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                                   columns=["bucket", "part", "contexts", "customers", "tables"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        contexts = [numbers(b, np.uint64) for b in rows["contexts"]]
        _, place = np.unique(np.concatenate(contexts), return_inverse=True)
        ends = np.cumsum([len(c) for c in contexts])[:-1]
        for c in ("customers", "tables"):
            held = np.concatenate([numbers(b, np.int64) for b in rows[c]])
            total = np.bincount(place, held).astype(np.int64)[place]
            rows[c] = [dense(part) for part in np.split(total, ends)]
        return rows[["bucket", "part", "customers", "tables"]]

    sent = state.select("bucket", "contexts", "place", "count", "tables").mapInPandas(
        send, "bucket long, part int, contexts binary, customers binary, tables binary")
    return sent.groupBy("part").applyInPandas(
        add, "bucket long, part int, customers binary, tables binary")


def score_texts(docs: DataFrame, held_out: Column, sweeps: int = 5, burn_in: int = 2,
                bundle_size: int = 16 << 20) -> DataFrame:
    """log10 probabilities of whole texts; the model learns from those not `held_out`.

    Tokens are lower-cased words and one end for each text.  Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one unigrams) and score
    (the Pitman-Yor model).  A null text is just its end; a null language is one of its
    own; repeated rows are scored, and learned from, each.
    """
    docs = docs.select("doc_id", "lang", "text", held_out.alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(8, 2 * -(-size // bundle_size))  # a task holds one, with many working copies
    starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)

    def asked_by(bundle: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        """A row for each bucket, and one of the bundle's own with what its texts need later."""
        table = pa.Table.from_batches(held)
        sizes, pair, sent = word_pairs((text.as_py() for text in table["text"]), table["lang"].to_pylist(),
                                       table["held_out"].to_pylist(), starts)
        ids = table.select(["doc_id", "held_out"]).append_column("n_tokens", pa.array(sizes))
        own = packed(ids.to_batches())["payload"][0].as_py(), dense(pair)
        return pa.record_batch(
            [pa.array([bundle] * (buckets + 1), pa.int64()),
             pa.array([*range(buckets), ~bundle], pa.int64()),
             *(pa.array([*(part.pop(c) for part in sent), None], pa.binary()) for c in SENT),
             *(pa.array([None] * buckets + [x], pa.binary()) for x in own)],
            names=["bundle", "bucket", *SENT, "docs", "pairs"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One batch for each bundle; nothing of a bundle stays in memory while the next one is read."""
        first = TaskContext.get().partitionId() << 32
        return map(asked_by, count(first), in_bundles(batches, bundle_size))

    def open_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        if bucket < 0:
            own = rows[["bundle", "bucket", "docs", "pairs"]].iloc[0].to_dict()
            return pd.DataFrame([dict.fromkeys(columns) | own])
        seats, asked = merged(rows)
        seats["tables"] = np.minimum(seats["count"], 1)
        seats["lang_tables"] = np.minimum(
            np.bincount(seats["entry"], seats["tables"], len(seats["lang"])), 1)
        seats["parent"] = np.minimum(np.bincount(seats["word"], seats["lang_tables"]), 1)
        seats["chance"] = np.zeros(len(seats["count"]))
        row = state_row(bucket, seats) | {"bundles": rows["bundle"].tolist(),
                                          "asked": [dense(p.astype(np.int32)) for p in asked]}
        return pd.DataFrame([dict.fromkeys(columns) | row])

    sent = docs.mapInArrow(ask, "bundle long, bucket long, " + ", ".join(
        f"{c} binary" for c in (*SENT, "docs", "pairs")))
    kept = f"{STATE}, bundle long, docs binary, pairs binary, bundles array<long>, asked array<binary>"
    columns = docs.sparkSession.createDataFrame([], kept).columns
    opened = Steps(docs.sparkSession, "words").save(sent.groupBy("bucket").applyInPandas(open_bucket, kept))
    steps = Steps(docs.sparkSession, "seating")
    state = opened.where("bucket >= 0").drop("bundle", "docs", "pairs", "bundles", "asked")
    totals = totals_of(state)
    for sweep in range(sweeps + 1):  # the last one only adds probabilities
        def reseat(rows: pd.DataFrame, held: pd.DataFrame, *, totals: Totals = totals,
                   sweep: int = sweep) -> pd.DataFrame:
            bucket, seats = int(rows["bucket"].iloc[0]), arrays(rows.iloc[0].to_dict())
            held = held.sort_values("part")
            customers, tables = (np.concatenate([numbers(b, np.int64) for b in held[c]])[seats["place"]]
                                 for c in ("customers", "tables"))
            entry, word, lang, discount = seats["entry"], seats["word"], seats["lang"], totals.discount
            spare = STRENGTH + discount * tables
            lang_spare = STRENGTH + discount * totals.of(totals.tables, lang)
            parent_spare = (STRENGTH + discount * totals.parent_tables) / (totals.words + 1)
            in_lang = np.bincount(entry, seats["tables"], len(lang))
            in_parent = np.bincount(word, seats["lang_tables"], len(seats["parent"]))
            base = totals.share(in_parent, seats["parent"], parent_spare, 1.0,
                                sum(totals.tables.values()))[word]
            alone = totals.share(in_lang, seats["lang_tables"], lang_spare, base,
                                 totals.of(totals.customers, lang))[entry]
            if sweep > burn_in or sweep == sweeps:
                seats["chance"] = seats["chance"] + totals.share(seats["count"], seats["tables"], spare,
                                                                 alone, customers)
            if sweep < sweeps:
                draw = np.random.default_rng([bucket, sweep])
                seats["tables"] = seated(seats["count"], spare * alone, discount, draw)
                in_lang = np.bincount(entry, seats["tables"], len(lang)).astype(np.int64)
                seats["lang_tables"] = seated(in_lang, lang_spare * base, discount, draw)
                in_parent = np.bincount(word, seats["lang_tables"], len(in_parent)).astype(np.int64)
                seats["parent"] = seated(in_parent, np.full(len(in_parent), parent_spare), discount, draw)
            return pd.DataFrame([state_row(bucket, seats)])

        state = state.groupBy("bucket").cogroup(
            context_totals(state, starts).groupBy("bucket")).applyInPandas(reseat, STATE)
        if sweep == sweeps:
            state = state.drop("place", "contexts", "lang", "tables", "lang_tables", "parent")
        state = steps.save(state)
        totals = totals_of(state)
    samples = max(1, sweeps - burn_in)
    train_tokens, train_words = totals.tokens, totals.words

    def reply(rows: pd.DataFrame, seats: pd.DataFrame) -> pd.DataFrame:
        count, entry, word, chance = (numbers(seats[c].iloc[0], ARRAYS[c])
                                      for c in ("count", "entry", "word", "chance"))
        word = word[entry]
        total = np.bincount(word, count)[word].astype(np.int64)
        logs = np.log10(chance / samples).astype(np.float32)
        parts = [numbers(b, np.int32) for b in rows["asked"].iloc[0]]
        return pd.DataFrame({"bundle": rows["bundles"].iloc[0], "bucket": rows["bucket"].iloc[0],
                             "logs": [dense(logs[p]) for p in parts],
                             "totals": [dense(total[p]) for p in parts]})

    asked = opened.where("bucket >= 0").select("bucket", "bundles", "asked")
    chances = state.select("bucket", "count", "entry", "word", "chance")
    replies = steps.save(asked.groupBy("bucket").cogroup(chances.groupBy("bucket")).applyInPandas(
        reply, "bundle long, bucket long, logs binary, totals binary"))
    id_type = dict(docs.dtypes)["doc_id"]

    def score(bundle: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        replies = replies.sort_values("bucket")
        data, pair = unpacked(bundle["docs"].iloc[0]), numbers(bundle["pairs"].iloc[0], np.int32)
        sizes = np.array(data["n_tokens"])
        starts = np.cumsum(sizes) - sizes

        def summed(values: np.ndarray, kind: type) -> np.ndarray:
            """Sums of the pairs' values over each text, a few texts at a time."""
            groups = np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(starts >> 18)) + 1)
            return np.concatenate([np.add.reduceat(
                values[pair[starts[g[0]]:starts[g[-1]] + sizes[g[-1]]]].astype(kind), starts[g] - starts[g[0]])
                for g in groups])

        logs = summed(np.concatenate([numbers(b, np.float32) for b in replies["logs"]]), float)
        totals = np.concatenate([numbers(b, np.int64) for b in replies["totals"]])
        sums = [summed(totals > 0, np.int64),
                summed(np.log10((totals + 1) / (train_tokens + train_words + 1)), float), logs]
        out = pd.DataFrame(dict(zip(["n_tokens", "n_known", "base_score", "score"], [sizes, *sums])))
        out["doc_id"] = pd.array(data["doc_id"], dtype="Int64") if id_type in ("bigint", "int") \
            else data["doc_id"]
        out["held_out"], out["train_tokens"] = data["held_out"], train_tokens
        return out[["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                    "score"]]

    bundles = opened.where("bucket < 0").select("bundle", "docs", "pairs")
    return bundles.groupBy("bundle").cogroup(replies.groupBy("bundle")).applyInPandas(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")
