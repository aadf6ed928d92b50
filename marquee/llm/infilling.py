"""Fill-in-the-middle training texts, cut at unit ends that a wavelet matrix locates.

A text's bytes are put into four classes: line feeds, spaces, other first bytes of
a character, and bytes that continue one. A wavelet matrix stores the classes in
two bit-planes with counts, so the number of any class before a place takes a few
steps. Summed over the classes that end a unit, these ranks count units; where the
sum reaches a number is found by bisection. Ranks also turn byte places into
numbers of characters.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import slices

CONTINUES, OTHER, SPACE, LINE_FEED = range(4)
# The classes after which a unit of text is complete.
UNITS = {"line": (LINE_FEED,), "word": (LINE_FEED, SPACE)}
# What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

_CLASS = np.full(256, OTHER, dtype=np.uint8)
_CLASS[128:192] = CONTINUES
_CLASS[32], _CLASS[10] = SPACE, LINE_FEED


class ClassMatrix:
    """A wavelet matrix over the character classes of a UTF-8 text."""

    def __init__(self, data: bytes):
        classes = _CLASS[np.frombuffer(data, dtype=np.uint8)]
        self.size = len(classes)
        self.planes = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            words = np.packbits(ones, bitorder="little")
            words = np.pad(words, (0, 8 - len(words) % 8)).view(np.uint64)
            before = np.cumsum(np.append(0, np.bitwise_count(words)), dtype=np.int64)
            self.planes.append((bit, memoryview(words), memoryview(before), self.size - int(before[-1])))
            # The next plane holds the zeros first, then the ones, each in their order.
            classes = np.concatenate((classes[~ones], classes[ones]))
        self.first = [self._place(kind, 0) for kind in range(4)]

    def _place(self, kind: int, place: int) -> int:
        """Where ``place`` lies below the last plane, among the bytes of class ``kind``."""
        for bit, words, before, zeros in self.planes:
            ones = before[place >> 6] + (words[place >> 6] & (1 << (place & 63)) - 1).bit_count()
            place = zeros + ones if kind >> bit & 1 else place - ones
        return place

    def rank(self, kind: int, place: int) -> int:
        """How many bytes of class ``kind`` stand before ``place``."""
        return self._place(kind, place) - self.first[kind]

    def characters(self, place: int) -> int:
        """How many characters begin before ``place``."""
        return place - self.rank(CONTINUES, place)

    def ends(self, kinds: tuple[int, ...], place: int) -> int:
        """How many units end before ``place``."""
        return sum(self.rank(kind, place) for kind in kinds)

    def units(self, kinds: tuple[int, ...]) -> int:
        """The number of units; text after the last end is one more."""
        found = self.ends(kinds, self.size)
        open_end = self.size and self.ends(kinds, self.size - 1) == found
        return found + bool(open_end)

    def cut(self, kinds: tuple[int, ...], units: int) -> int:
        """The place right after the first ``units`` units."""
        if units > self.ends(kinds, self.size):
            return self.size
        return bisect_left(range(self.size + 1), units, key=lambda place: self.ends(kinds, place))


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(data: bytes, draws: list[int], kinds: tuple[int, ...], markers: list[bytes],
               rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, characters of prefix and middle, output)`` of one text."""
    matrix = ClassMatrix(data)
    n = matrix.units(kinds)
    if not data or any(m in data for m in markers) or draws[2] % 100 >= rate:
        return n, "plain", None, None, data
    low, high = (matrix.cut(kinds, k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = data[:low], data[low:high], data[high:]
    before, behind, between = markers
    chars = matrix.characters(low), matrix.characters(high) - matrix.characters(low)
    if draws[3] % 100 < suffix_first:
        return n, "spm", *chars, b"".join([behind, suffix, before, prefix, between, middle])
    return n, "psm", *chars, b"".join([before, prefix, behind, suffix, between, middle])


def restored(output: bytes, form: str, markers: list[bytes]) -> bytes:
    """The text that :func:`rearranged` made ``output`` of."""
    if form == "plain":
        return output
    before, behind, between = markers
    first, second = (before, behind) if form == "psm" else (behind, before)
    head, _, rest = output[len(first):].partition(second)
    tail, _, middle = rest.partition(between)
    prefix, suffix = (head, tail) if form == "psm" else (tail, head)
    return prefix + middle + suffix


def _encoded(markers: tuple[str, str, str]) -> list[bytes]:
    """``markers`` in UTF-8, if no text without them can form one across a seam."""
    for m in markers:
        if not m or any(m[0] in other[1:] for other in markers) or sum(x.startswith(m) for x in markers) > 1:
            raise ValueError("no marker may begin another one, or start with a character found inside one")
    return [m.encode() for m in markers]


def fill_in_middle(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, text)``, one row for each row of ``docs``.

    ``rate`` percent of the texts are cut at two ends of units (lines, or words
    that end after a space or line feed) into prefix, middle and suffix, any of
    which may be empty. The middle goes last; ``suffix_first`` percent of them
    also swap the other two (form ``spm``, else ``psm``). The rest, empty and
    null texts, and texts that contain a marker stay as they are (``plain``, null
    counts, null as the empty text). ``n`` is the number of units. Cuts and forms
    depend on the seed and the id alone; a null id counts as an empty one.
    """
    kinds, marks = UNITS[unit], _encoded(markers)

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                rows = [rearranged(text or b"", _draws(doc_id, seed), kinds, marks, rate, suffix_first)
                        for doc_id, text in zip(*(c.to_pylist() for c in part.columns))]
                columns = list(zip(*rows)) or [[]] * 5
                kinds_of = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds_of))],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text binary"
                           ).withColumn("text", F.col("text").cast("string"))


def with_originals(transformed: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The rows of :func:`fill_in_middle` with the text rebuilt from each as ``original``."""
    marks = _encoded(markers)
    schema = transformed.withColumn("original", F.lit(b"")).withColumn("text", F.lit(b"")).schema

    def rebuilt(batches):
        for batch in batches:
            for part in slices(batch):
                texts, forms = part.column("text").to_pylist(), part.column("form").to_pylist()
                yield part.append_column("original", pa.array(
                    [restored(t, f, marks) for t, f in zip(texts, forms)], pa.binary()))

    found = transformed.withColumn("text", F.col("text").cast("binary")).mapInArrow(rebuilt, schema)
    return found.withColumns({c: F.col(c).cast("string") for c in ("text", "original")})
