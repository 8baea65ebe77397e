"""Packs documents into sequences of a fixed number of tokens by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import in_pieces, saved
from cleanslate.llm.tokens import encoder

#: Pieces packed together in one task, and the fill from which a sequence is left alone.
GROUP, FULL = 8192, 0.98


def token_pieces(docs: DataFrame, tokenizer_path: str, room: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids_crc32.

    A document is its token ids and a closing id 0.  Only documents longer than `room` are cut:
    all pieces but the first are full.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows, at = [], []
            for i, ids in enumerate(encoder(tokenizer_path)(batch["text"].to_pylist())):
                ids += bytes(4)
                cuts = [0, *range((len(ids) // 4 - 1) % room + 1, len(ids) // 4 + 1, room)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((k, a, b - a, crc32(ids[4 * a:4 * b])))
                    at.append(i)
            piece, start, length, crc = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(pieces, f"doc_id {rows.dtypes[0][1]}, piece int, start long, "
                                   "length long, ids_crc32 long")


class Bins:
    """Sequences of one group of pieces, and the local search over those with room left."""

    def __init__(self, sizes: list[int], room: int):
        """Starts from best fit, longest pieces first."""
        self.sizes, self.room, self.items = sizes, room, []
        open_bins: list[tuple[int, int]] = []  # free room, bin
        for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            k = bisect_left(open_bins, (sizes[i], -1))
            if k < len(open_bins):
                free, b = open_bins.pop(k)
            else:
                free, b = room, len(self.items)
                self.items.append([])
            self.items[b].append(i)
            if free > sizes[i]:
                insort(open_bins, (free - sizes[i], b))
        self.free = [room - sum(sizes[i] for i in b) for b in self.items]

    def search(self) -> None:
        """Exchanges pieces between sequences with room while this raises the squared fill.

        The emptier one gives one piece or two for a shorter one of the fuller one, or for none.
        The fuller one gains what the emptier one loses, so the sum of squares rises with every
        exchange and the search ends.
        """
        self.holders = defaultdict(set)  # size -> sequences with room that hold such a piece
        self.holders[0] = {b for b, free in enumerate(self.free) if free}
        for b in self.holders[0]:
            for i in self.items[b]:
                self.holders[self.sizes[i]].add(b)
        changed = True
        while changed:
            changed = False
            for giver in sorted(self.holders[0], key=lambda b: (-self.free[b], b)):
                while self.free[giver] and self.items[giver] and self.exchange(giver):
                    changed = True

    def exchange(self, giver: int) -> bool:
        own = self.items[giver]
        most = max((self.free[b] for b in self.holders[0] if b != giver), default=0)
        if not most:
            return False
        # Pieces of one length are alike: one of each length, or two, stands for all.
        alike = defaultdict(list)
        for i in own:
            alike[self.sizes[i]].append(i)
        firsts = [pieces[0] for pieces in alike.values()]
        gifts = [[i] for i in firsts] + [pieces[:2] for pieces in alike.values() if len(pieces) > 1]
        gifts += [[i, j] for n, i in enumerate(firsts) for j in firsts[:n]]
        for gift in sorted(gifts, key=lambda g: -sum(self.sizes[i] for i in g)):
            size = sum(self.sizes[i] for i in gift)
            for gain in range(min(size, most), 0, -1):
                for taker in self.holders.get(size - gain, ()):
                    if taker != giver and gain <= self.free[taker] <= self.free[giver]:
                        self.swap(giver, taker, gift, size - gain)
                        return True
        return False

    def swap(self, giver: int, taker: int, gift: list[int], back: int) -> None:
        returned = [next(i for i in self.items[taker] if self.sizes[i] == back)] if back else []
        for b, out, new in ((giver, gift, returned), (taker, returned, gift)):
            for i in self.items[b]:
                self.holders[self.sizes[i]].discard(b)
            self.items[b] = [i for i in self.items[b] if i not in out] + new
            self.free[b] = self.room - sum(self.sizes[i] for i in self.items[b])
            if self.free[b]:
                self.holders[0].add(b)
                for i in self.items[b]:
                    self.holders[self.sizes[i]].add(b)
            else:
                self.holders[0].discard(b)


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = 2048) -> DataFrame:
    """Places every piece of every document in a sequence of at most `room` tokens.

    Pieces are dealt at random into groups that are packed side by side; sequences that stay
    underfull are opened again and packed with those of other groups.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset (gapless from 0).  A
    null text counts as empty and is a lone closing id; repeated rows are packed each.  An empty
    table gives no rows.
    """
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row").reset_index(drop=True)
        bins = Bins(rows["length"].tolist(), room)
        bins.search()
        sizes, place = rows["length"].tolist(), {}
        for n, items in enumerate(b for b in bins.items if b):
            at = 0
            for i in items:
                place[i] = (n, at)
                at += sizes[i]
        spots = [place[i] for i in range(len(rows))]
        rows["sequence_id"] = [n for n, _ in spots] + rows["group"] * (1 << 20)
        rows["offset"] = [at for _, at in spots]
        rows["fill"] = rows.groupby("sequence_id")["length"].transform("sum")
        return rows

    left = saved(token_pieces(docs, tokenizer_path, room)
                 .withColumn("row", F.monotonically_increasing_id()), "pieces")
    schema = f"{', '.join(f'{n} {t}' for n, t in left.dtypes)}, group long, sequence_id long, " \
             "offset long, fill long"
    done, rows, first_group = [], left.count(), 0
    before = rows  # sequences that hold the pieces at hand
    while True:
        groups = -(-rows // GROUP) or 1
        dealt = left.withColumn("group", F.pmod(F.xxhash64("row", F.lit(first_group)), F.lit(groups))
                                + first_group)
        packed = saved(dealt.groupBy("group").applyInPandas(pack, schema), "packed")
        underfull = F.col("fill") < FULL * room
        first = F.col("offset") == 0  # one for each sequence
        used, open_, again = packed.agg(F.count_if(first), F.count_if(first & underfull),
                                        F.count_if(underfull)).first()
        first_group += groups
        if groups == 1 or not again or used > 0.999 * before:  # mixing groups gains nothing more
            done.append(packed)
            break
        before = open_
        done.append(packed.where(~underfull))
        left, rows = packed.where(underfull).select(left.columns), again
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
