"""Packing of tokenised documents into sequences of fixed length.

How documents combine depends on their lengths alone, of which there are at most
``capacity`` different ones. So the lengths are counted over the whole corpus, the
counts are packed, and each document takes a place that the plan has for its
length. Gaps are filled by exact complements first: a single length, a pair or a
triple whose sum is just the gap, as long as such documents are left. A gap without
a complement takes the longest length that fits, and what remains is tried again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import slices, written
from marquee.llm.tokens import encoder, tokenizer_text

_PIECE = ("doc_id long, piece int, start long, length long, ids binary, "
          "part int, number long")
_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids", "part", "number"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """Every text's ids and an end id, cut into pieces of at most ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is a single piece with the end id only. ``number`` counts a task's pieces
    (``part``) of each length, from 0.
    """
    source = tokenizer_text(docs.sparkSession, tokenizer)

    def cut(batches):
        words, part = encoder(source), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for rows in slices(batch):
                pieces = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = words.encode(text, end_id)
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut_ids = ids[start:start + capacity]
                        n = len(cut_ids)
                        pieces.append((doc_id, piece, start, n, cut_ids.tobytes(), part, seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*pieces), _PIECE_TYPES)],
                    names=_PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


class _Gaps:
    """The lengths still to be packed, and which combinations of them sum to a gap."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()

    def single(self, gap: int) -> list[int] | None:
        return [gap] if self.left[gap] else None

    def pair(self, gap: int) -> list[int] | None:
        """Two lengths with sum ``gap``, the longest possible one first."""
        low = np.arange(1, gap // 2 + 1)
        fits = (self.left[low] > 0) & (self.left[gap - low] > 0)
        if gap % 2 == 0 and gap and self.left[gap // 2] < 2:
            fits[-1] = False
        return [gap - int(low[fits.argmax()]), int(low[fits.argmax()])] if fits.any() else None

    def triple(self, gap: int) -> list[int] | None:
        """Three lengths with sum ``gap``: each length in turn, with a pair for the rest."""
        for longest in np.flatnonzero(self.left[:max(gap - 1, 0)])[::-1].tolist():
            if 3 * longest < gap:
                return None
            self.left[longest] -= 1
            rest = self.pair(gap - longest)
            self.left[longest] += 1
            if rest:
                return [longest, *rest]
        return None

    def longest(self, gap: int) -> list[int] | None:
        fits = np.flatnonzero(self.left[:gap + 1])
        return [int(fits[-1])] if len(fits) else None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` for each kind of sequence; ``counts[n]`` documents have length ``n``.

    Sequences start with the longest length left. A kind is used as often as
    its lengths last, so each one uses up a length and kinds stay few.
    """
    gaps, plan = _Gaps(np.asarray(counts, dtype=np.int64)), []
    while gaps.left.any():
        kind, room = [], capacity
        while room:
            lengths = kind and (gaps.single(room) or gaps.pair(room) or gaps.triple(room))
            lengths = lengths or gaps.longest(room)
            if not lengths:
                break
            kind += lengths
            room -= sum(lengths)
            np.subtract.at(gaps.left, lengths, 1)
        used, each = np.unique(kind, return_counts=True)
        more = int((gaps.left[used] // each).min())
        gaps.left[used] -= more * each
        plan.append((1 + more, kind))
    return plan


class _Slots:
    """Which place each document of a length takes, by its number among those of that length."""

    def __init__(self, plan: list[tuple[int, list[int]]]):
        taken, first, rows = {}, 0, []
        for times, kind in plan:
            offset = 0
            for length in kind:
                number = taken.get(length, 0)
                rows.append((length, number, first, offset))
                taken[length] = number + times
                offset += length
            first += times
        order = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
        self.length, self.number, self.sequence, self.offset = order.T.copy()
        self.begin = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of the ``number``-th document of each ``length``."""
        at = np.zeros(len(length), dtype=np.int64)
        for n in np.unique(length).tolist():
            rows, begin, end = length == n, self.begin[n], self.begin[n + 1]
            at[rows] = begin - 1 + np.searchsorted(self.number[begin:end], number[rows], side="right")
        return self.sequence[at] + number - self.number[at], self.offset[at]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one is packed.

    ``pieces`` is a stored table of :func:`tokenised_pieces`. Sequences have no
    gaps before their end and hold at most ``capacity`` ids. What the driver
    plans with is one count for each length, whatever the number of documents.
    """
    by_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    by_task = written(by_task, "lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _Slots(plan_sequences(counts, capacity))

    def placed(batches):
        for batch in batches:
            length, number, first = (batch.column(c).to_numpy() for c in ("length", "number", "before"))
            sequence, offset = slots.place(length, number + first)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _PIECE_NAMES[:5]), pa.array(sequence), pa.array(offset)],
                names=[*_PIECE_NAMES[:5], "sequence_id", "offset"])

    return (pieces.join(by_task, ["part", "length"])
            .select(*_PIECE_NAMES[:5], "number", "before")
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, ids binary, "
                                "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and pack them into as few sequences of ``capacity`` ids as the plan finds."""
    return pack(written(tokenised_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
