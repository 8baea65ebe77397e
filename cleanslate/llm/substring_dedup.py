"""Removes passages that an earlier document already holds, by suffix order.

A passage counts from a fixed number of bytes.  Every such window of text is named after the
smallest hash of the shorter grams inside it, so equal windows anywhere in the corpus have equal
names.  A first exchange finds names that several documents share.  A second one brings only the
text around those together, by name, sorts the windows as suffixes and reads off which have an
earlier match.  Text that no other document shares never leaves its bundle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cleanslate.llm.common import bundled, unpacked

#: Bytes of text hashed at once.
BLOCK = 1 << 20
#: Stretches of text whose windows are sorted at once.
PART = 1 << 14
LAST = np.iinfo(np.int64).max


class Passages:
    """The windows of a bundle's documents, in runs of neighbours with the same name."""

    def __init__(self, payload: bytes, least: int):
        data = unpacked(payload)
        self.ids, self.least, self.gram = data["doc_id"], least, max(1, least * 9 // 16)
        self.texts = [(t or "").encode() for t in data["text"]]
        self.order = np.array([LAST if i is None else i for i in self.ids], np.int64)
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.data = np.frombuffer(b"".join(self.texts) + bytes(2 * least), np.uint8)
        self.windows = least - self.gram + 1

    def digests(self) -> np.ndarray:
        """128 bits for each whole text, as two numbers."""
        return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, self.texts)), "<u8").reshape(-1, 2)

    def names(self, start: int, stop: int) -> np.ndarray:
        """The name of the window at each place: the least hash of its grams."""
        hashes = self.data[start:stop + self.least - 1].astype(np.uint64)
        hashes += np.uint64(0x9E3779B97F4A7C15)
        whole, size, width, factor = None, 0, 1, 0xD6E8FEB86659FD93
        while width <= self.gram:  # hashes of doubling widths make up the gram's
            if self.gram & width:
                if whole is None:
                    whole = hashes
                else:
                    whole = whole[:len(hashes) - size] * np.uint64(factor) + hashes[size:]
                size += width
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            factor, width = factor * factor % (1 << 64) | 1, 2 * width
        whole = whole ^ (whole >> np.uint64(31))
        whole *= np.uint64(0xBF58476D1CE4E5B9)
        whole ^= whole >> np.uint64(29)
        left, width = self.windows - 1, 1
        while left:
            step = min(width, left)
            whole = np.minimum(whole[:-step], whole[step:])
            left, width = left - step, 2 * width
        return whole[:stop - start]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring windows of one name: name, first window, how many, document's place."""
        found = []
        for start in range(0, int(self.ends[-1]) if len(self.ends) else 0, BLOCK):
            stop = min(start + BLOCK, int(self.ends[-1]))
            names = self.names(start, stop)
            first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            borders = self.ends[(self.ends > start) & (self.ends < stop)] - start
            first = np.unique(np.concatenate([first, borders]))
            size = np.diff(np.append(first, stop - start))
            extra = (size - 1) // self.windows  # periodic text has longer runs: cut them
            place = np.repeat(np.arange(len(first)), extra + 1)
            nth = np.arange(len(place)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
            first, size = (first[place] + nth * self.windows,
                           np.minimum(size[place] - nth * self.windows, self.windows))
            doc = np.searchsorted(self.ends, first + start, "right")
            size = np.minimum(size, self.ends[doc] - self.least + 1 - first - start)
            full = size > 0
            found.append((names[first[full]], first[full] + start, size[full], doc[full]))
        if not found:
            return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        return tuple(np.concatenate(c) for c in zip(*found))


def local_names(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, and whether several documents of the bundle have each."""
    order = np.lexsort((doc, names))
    names, doc = names[order], doc[order]
    first = np.flatnonzero(np.diff(names, prepend=~names[:1]) != 0)
    if not len(first):
        return names, np.zeros(0, bool)
    last = np.append(first[1:], len(names)) - 1
    return names[first], doc[first] != doc[last]


def slices(names: np.ndarray) -> Iterator[np.ndarray]:
    """Cuts rows into parts of about PART rows, never between rows of one name."""
    order = np.argsort(names, kind="stable")
    start = 0
    while start < len(order):
        last = names[order[min(start + PART, len(order)) - 1]]
        stop = int(np.searchsorted(names[order], last, "right"))
        yield order[start:stop]
        start = stop


def earlier_windows(text: np.ndarray, size: np.ndarray, order: np.ndarray,
                    least: int) -> np.ndarray:
    """Which windows of each stretch of text an earlier document holds, as bits.

    Windows are sorted as suffixes, equal ones by document.  In that order the previous smaller
    position of a window matches it in full if its group of equal windows starts with an earlier
    document; the next smaller one can't, since equal windows stand in document order.
    """
    by_doc = np.argsort(order, kind="stable")
    stretch = np.repeat(by_doc, size[by_doc])
    nth = np.arange(len(stretch)) - np.repeat(np.cumsum(size[by_doc]) - size[by_doc], size[by_doc])
    views = np.lib.stride_tricks.sliding_window_view(text, least, axis=1)
    windows = np.ascontiguousarray(views[stretch, nth]).view(f"S{least}").ravel()
    suffixes = np.argsort(windows, kind="stable")
    windows = windows[suffixes]
    new = np.concatenate([[True], windows[1:] != windows[:-1]])
    docs = order[stretch[suffixes]]
    previous = docs[new][np.cumsum(new) - 1]
    hit = suffixes[docs > previous]
    return np.bincount(stretch[hit], 2.0 ** nth[hit], len(size)).astype(np.int64)


def remove_repeats(docs: DataFrame, least: int = 50, bundle_size: int = 4 << 20) -> DataFrame:
    """Removes every byte covered by `least` bytes that a document with a smaller id also holds.

    Matches are judged on the given texts, not on what is left of them, and never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of the
    remaining bytes).  A null text counts as empty; null ids come after all others; rows of equal
    id never remove each other's text.
    """
    packs = bundled(docs.select("doc_id", "text"), bundle_size)
    buckets = max(8, packs.count() // 2)
    starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)

    def parts(keys: np.ndarray) -> list[slice]:
        """The slice of sorted keys that each bucket gets."""
        cuts = [*np.searchsorted(keys, starts), len(keys)]
        return [slice(a, b) for a, b in zip(cuts, cuts[1:])]

    def ask_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, payload in zip(batch["bundle"].to_pylist(), batch["payload"]):
                passages = Passages(payload.as_py(), least)
                names, _, _, doc = passages.runs()
                names, _ = local_names(names, doc)
                texts = passages.digests()
                at = np.argsort(texts[:, 0], kind="stable")
                low = names.astype(np.uint32)  # the bucket tells the rest of the name well enough
                yield pa.record_batch(
                    [pa.array([bundle] * buckets, pa.int64()), pa.array(range(buckets), pa.int32()),
                     pa.array([low[s].tobytes() for s in parts(names)], pa.binary()),
                     pa.array([texts[at[s]].tobytes() for s in parts(texts[at, 0])], pa.binary()),
                     pa.array([passages.order[at[s]].tobytes() for s in parts(texts[at, 0])],
                              pa.binary())],
                    names=["bundle", "bucket", "names", "texts", "ids"])

    def share_names(rows: pd.DataFrame) -> pd.DataFrame:
        """Marks names that several bundles hold, and texts that an earlier document repeats."""
        names = np.concatenate([np.frombuffer(b, np.uint32) for b in rows["names"]])
        _, place, times = np.unique(names, return_inverse=True, return_counts=True)
        shared = times[place] > 1
        texts = np.frombuffer(b"".join(rows["texts"]), "V16")
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        _, place = np.unique(texts.view("<u8").reshape(-1, 2), axis=0, return_inverse=True)
        first = np.full(len(texts), LAST)
        np.minimum.at(first, place.ravel(), ids)
        copy = ids > first[place.ravel()]
        ends = np.cumsum([0, *(len(b) // 4 for b in rows["names"])])
        text_ends = np.cumsum([0, *(len(b) // 8 for b in rows["ids"])])
        return pd.DataFrame({
            "bundle": rows["bundle"], "bucket": rows["bucket"],
            "shared": [np.packbits(shared[a:b]).tobytes() for a, b in zip(ends, ends[1:])],
            "copies": [copy[a:b].tobytes() for a, b in zip(text_ends, text_ends[1:])]})

    def ask_text(packs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(packs["payload"].iloc[0], least)
        names, first, size, doc = passages.runs()
        known, shared = local_names(names, doc)
        replies = replies.sort_values("bucket")
        shared |= np.concatenate([
            np.unpackbits(np.frombuffer(r, np.uint8), count=s.stop - s.start).astype(bool)
            for r, s in zip(replies["shared"], parts(known))])
        at = np.argsort(passages.digests()[:, 0], kind="stable")
        copy = np.zeros(len(at), bool)
        copy[at] = np.frombuffer(b"".join(replies["copies"]), bool)
        asked = shared[np.searchsorted(known, names)] & ~copy[doc]
        names, first, size, doc = names[asked], first[asked], size[asked], doc[asked]
        order = np.lexsort((passages.order[doc], names))
        names, first, size, doc = names[order], first[order], size[order], doc[order]
        width = least + passages.windows - 1
        text = np.lib.stride_tricks.sliding_window_view(passages.data, width)[first]
        for n in range(least, width):  # bytes after a stretch's last window are not part of it
            text[size <= n - least + 1, n] = 0
        # Of equal stretches in a bundle only the earliest asks; later documents repeat it.
        ids = passages.order[doc]
        _, one, place = np.unique(text.view(f"V{width}").ravel(), return_index=True,
                                  return_inverse=True) if len(text) else (0, ids, ids)
        settled = ids > ids[one][place] if len(text) else np.zeros(0, bool)
        whole = np.flatnonzero(copy & (np.diff(passages.ends, prepend=0) >= least))
        rows = []
        for bucket, s in enumerate(parts(names)):
            done, live = np.flatnonzero(settled[s]) + s.start, np.flatnonzero(~settled[s]) + s.start
            rows.append((packs["bundle"].iloc[0], bucket, names[live].astype(np.uint32).tobytes(),
                         pa.compress(text[live].tobytes(), "zstd", asbytes=True),
                         size[live].astype(np.uint8).tobytes(), ids[live].tobytes(),
                         first[live].tobytes(), first[done].tobytes(),
                         size[done].astype(np.uint8).tobytes(),
                         whole.tobytes() if not bucket else b""))
        return pd.DataFrame(rows, columns=["bundle", "bucket", "names", "text", "size", "ids", "first",
                                           "done", "done_size", "copies"])

    def share_text(rows: pd.DataFrame) -> pd.DataFrame:
        """The windows to remove: where each run of windows starts, and which of them, as bits."""
        size = np.frombuffer(b"".join(rows["size"]), np.uint8).astype(np.int64)
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        width = least + least - max(1, least * 9 // 16)
        text = np.frombuffer(b"".join(
            pa.decompress(t, len(n) * width, "zstd", asbytes=True)
            for t, n in zip(rows["text"], rows["size"])), np.uint8)
        names = np.frombuffer(b"".join(rows["names"]), np.uint32)
        hits = np.zeros(len(size), np.int64)
        for part in slices(names):
            text_part = text.reshape(len(size), width)[part]
            hits[part] = earlier_windows(text_part, size[part], ids[part], least)
        ends, first, bits = np.cumsum([0, *(len(b) for b in rows["size"])]), [], []
        for a, b, at, done, sizes in zip(ends, ends[1:], rows["first"], rows["done"],
                                         rows["done_size"]):
            hit = np.flatnonzero(hits[a:b])
            first.append(np.frombuffer(at, np.int64)[hit].tobytes() + done)
            every = (1 << np.frombuffer(sizes, np.uint8).astype(np.int64)) - 1
            bits.append(hits[a:b][hit].tobytes() + every.tobytes())
        return pd.DataFrame({"bundle": rows["bundle"], "first": first, "bits": bits,
                             "copies": rows["copies"]})

    id_type = dict(docs.dtypes)["doc_id"]

    def cut(packs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        data = unpacked(packs["payload"].iloc[0])
        texts = [(t or "").encode() for t in data["text"]]
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        first = np.frombuffer(b"".join(replies["first"]), np.int64)
        bits = np.frombuffer(b"".join(replies["bits"]), np.int64)
        edges = np.zeros((int(ends[-1]) if len(ends) else 0) + 1, np.int32)
        for n in range(int(bits.max()).bit_length() if len(bits) else 0):
            at = first[(bits >> n) & 1 == 1] + n
            np.add.at(edges, at, 1)
            np.add.at(edges, at + least, -1)
        gone = np.cumsum(edges[:-1]) > 0
        for doc in np.frombuffer(b"".join(replies["copies"]), np.int64):
            gone[ends[doc] - len(texts[doc]):ends[doc]] = True
        rows = []
        for text, end in zip(texts, ends):
            mask = gone[end - len(text):end]
            removed = int(mask.sum())
            spans = int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()) if removed else 0
            kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if removed else text
            rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
        out.insert(0, "doc_id", pd.array(data["doc_id"], dtype="Int64"))
        return out

    shared = (packs.mapInArrow(ask_names, "bundle long, bucket int, names binary, texts binary, "
                                          "ids binary")
              .groupBy("bucket").applyInPandas(share_names, "bundle long, bucket int, "
                                                            "shared binary, copies binary"))
    found = (packs.groupBy("bundle").cogroup(shared.groupBy("bundle")).applyInPandas(
        ask_text, "bundle long, bucket int, names binary, text binary, size binary, ids binary, first binary, "
                  "done binary, done_size binary, copies binary")
             .groupBy("bucket").applyInPandas(share_text, "bundle long, first binary, bits binary, "
                                                          "copies binary"))
    return packs.groupBy("bundle").cogroup(found.groupBy("bundle")).applyInPandas(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
