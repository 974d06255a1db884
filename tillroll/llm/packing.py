"""Packing documents into as few training sequences as possible.

What matters about a piece is its length, and there are no more lengths than a
sequence has tokens.  So the plan is made from the counts of each length: the
longest piece left opens a sequence, and one, two or three pieces that fill the gap
exactly close it; if there are none, the longest piece that fits goes in and the
search goes on.  Each such pattern is used as often as the counts allow.  The pieces
then find their places from their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name
from tillroll.llm.tokens import encoded_batches, tokenizer_path
from tillroll.session import checkpoint_root

CAPACITY = 4096
# Pieces of one length are ranked in so many groups.
RANK_GROUPS = 64


class Stock:
    """How many pieces of each length are left.

    Two integers hold the available lengths as bits, upwards and downwards, so that
    one shift finds all pairs of lengths with a given sum.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left, self.capacity, self.up, self.down = [0] * (capacity + 1), capacity, 0, 0
        for length, n in counts.items():
            self.take(length, -n)

    def take(self, length: int, n: int = 1) -> None:
        """Remove ``n`` pieces, or put them back if negative."""
        before, self.left[length] = self.left[length], self.left[length] - n
        if (before > 0) != (self.left[length] > 0):
            self.up ^= 1 << length
            self.down ^= 1 << (self.capacity - length)

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``; 0 if there is none."""
        return max(0, (self.up & ((2 << limit) - 1)).bit_length() - 1)

    def pair(self, total: int) -> list[int]:
        both = self.up & (self.down >> (self.capacity - total))
        if total % 2 == 0 and self.left[total // 2] == 1:
            both &= ~(1 << total // 2)
        longer = both.bit_length() - 1
        return [longer, total - longer] if both else []

    def exact_fill(self, gap: int) -> list[int]:
        """One, two or three available lengths that sum to ``gap``; [] if none do."""
        if self.left[gap]:
            return [gap]
        longest = self.longest(gap)
        if gap <= 2 * longest and (found := self.pair(gap)):
            return found
        first = longest
        while first and 3 * first >= gap:  # the longest of the three
            self.take(first)
            found = self.pair(gap - first)
            self.take(first, -1)
            if found:
                return [first, *found]
            first = self.longest(first - 1)
        return []


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """``(times, {length: pieces})`` for patterns that use up all pieces."""
    stock, patterns = Stock(counts, capacity), []
    while longest := stock.longest(capacity):
        used: Counter = Counter()
        gap = capacity
        while longest:
            used[longest] += 1
            stock.take(longest)
            gap -= longest
            if gap and (found := stock.exact_fill(gap)):
                used.update(found)
                for n in found:
                    stock.take(n)
                gap = 0
            longest = stock.longest(gap) if gap else 0
        more = min(stock.left[n] // k for n, k in used.items())
        for n, k in used.items():
            stock.take(n, more * k)
        patterns.append((more + 1, used))
    return patterns


def _places(patterns: list[tuple[int, Counter]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, pieces a sequence, first sequence, offset)``."""
    rows: dict[int, list] = {}
    next_rank: Counter = Counter()
    sequence = 0
    for times, used in patterns:
        offset = 0
        for length, k in sorted(used.items(), reverse=True):
            rows.setdefault(length, []).append((next_rank[length], k, sequence, offset))
            next_rank[length] += times * k
            offset += length * k
        sequence += times
    return {n: np.array(r, np.int64) for n, r in rows.items()}


def packed(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence.

    Lengths must be 1 to ``capacity``.  ``pieces`` should be stored, as it is read
    twice.  Pieces of equal length may swap places, nothing else is left to chance.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    places = _places(plan(counts, capacity))
    columns = pieces.columns
    group, before, rank = (free_name(pieces, n) for n in ("rank_group", "rank_before", "length_rank"))
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*columns), F.lit(RANK_GROUPS)).cast("int"))
    sizes = dealt.groupBy(length, group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(length).orderBy(group)
    # At most capacity x RANK_GROUPS short rows, on the keys by which the pieces are ranked.
    sizes = sizes.select(length, group, (F.sum("n").over(earlier) - F.col("n")).alias(before))
    order = Window.partitionBy(length, group).orderBy(*columns)
    ranked = dealt.withColumn(rank, F.row_number().over(order)).join(sizes, [length, group])
    ranked = ranked.select(*columns, (F.col(before) + F.col(rank) - 1).alias(rank))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, r = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in (length, rank))
            sequence, offset = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
            for size in np.unique(n):
                at, table = np.flatnonzero(n == size), places[int(size)]
                row = table[np.searchsorted(table[:, 0], r[at], "right") - 1]
                turn = r[at] - row[:, 0]
                sequence[at] = row[:, 2] + turn // row[:, 1]
                offset[at] = row[:, 3] + turn % row[:, 1] * size
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(placed, f"{fields}, sequence_id bigint, offset bigint")


def document_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's ids with the end
    id, cut only where they exceed ``capacity``.  A missing text is the end id alone."""
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoded_batches(batches, path, "text"):
            rows = [(i, k, k * capacity, part) for i, ids in enumerate(texts)
                    for k, part in enumerate(ids[s:s + capacity] for s in range(0, len(ids), capacity))]
            doc, piece, start, parts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(batch.schema.get_field_index("doc_id")).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(map(len, parts), pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {ids}, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most CAPACITY tokens."""
    checkpoint_root(documents.sparkSession)
    return packed(document_pieces(documents, tokenizer).checkpoint())
