"""Groups of documents whose sets of word n-grams overlap almost wholly, found without comparing all pairs.

Two sets that are similar enough differ in at most ``d`` elements, where ``d``
follows from their sizes. Elements are hashed into ``d + 1`` segments, with ``d``
taken for the largest sizes of a band; then at least one segment is the same in
both sets. More than that: if every equal segment were followed by one with two or
more differences, these would number over ``d``. So some equal segment is followed
by one that differs in at most one element.

Sets that share a segment are first compared with a few of them, which connects most
of those that belong together. What is still apart must be compared with all others,
through the cheaper of two kinds of keys:

- the segment alone, where few sets are left;
- otherwise the segment joined with the next one, as it is and with each one of its
  elements left out. Sets one element apart there share such a key.

Every link comes from an exact comparison of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import slices, text_key, word_blocks, written
from marquee.operators.graph import connected_components
from marquee.operators.joins import bounded_broadcast

# Ratio of the sizes at which neighbouring bands begin.
BAND_GROWTH = 1.25
# Making and shuffling a key takes about 3 microseconds, comparing two sketches 0.05.
KEY_COST = 60
# Sets of each key that all others are compared with first.
SAMPLES = 4
# Sets still apart that a task compares with all others of their key.
REST_ROWS = 1_000
_SKETCH = ["s0", "s1", "s2", "s3"]
_ODD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _mixed(values: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values`` that depend on ``salt``."""
    x = (values ^ (salt + _ODD[1])) * _ODD[0]
    x = (x ^ (x >> np.uint64(32))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


def ngrams(data: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    def runs(words: np.ndarray, n: int) -> np.ndarray:
        found = np.zeros(len(words) - n + 1, dtype=np.uint64)
        for i in range(n):
            found = _mixed(words[i:len(words) - n + 1 + i], found)
        return found

    blocks, tail = [], np.zeros(0, dtype=np.uint64)
    for block in word_blocks(data.lower()):
        own = np.fromiter(map(xxhash.xxh64_intdigest, block), dtype=np.uint64, count=len(block))
        words = np.concatenate((tail, own))
        if len(words) >= width:
            blocks.append(runs(words, width))
        tail = words[max(0, len(words) - width + 1):]
    if not blocks and len(tail):
        blocks.append(runs(tail, len(tail)))
    return np.unique(np.concatenate(blocks)) if blocks else tail


class Segments:
    """How sets are cut into segments so that those at least ``percent`` similar share a key."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must be 50 to 100 percent")
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
        self.edges = np.array(edges)
        # One more than the elements in which two similar sets of a band's largest size may differ.
        self.counts = [2 * (above - 1) * (100 - percent) // (100 + percent) + 1 for above in edges[1:]]
        elements = (100 + percent) / max(1, 2 * (100 - percent))
        # With more sets left, comparing each with all others costs more than keys of the next segment's neighbourhood.
        self.plain_rest = int(KEY_COST * (elements + 1))

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """``(band, segments)`` of every band that a similar set at least as large may lie in."""
        band = int(np.searchsorted(self.edges, size, "right")) - 1
        while self.percent * int(self.edges[band]) <= 100 * size or self.edges[band] <= size:
            if self.counts[band] > 1:
                yield band, self.counts[band]
            band += 1

    def cut(self, elements: np.ndarray, band: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(segment of each element, sum of each segment, key of each segment)``."""
        place = (elements % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, dtype=np.uint64)
        np.add.at(sums, place, elements)
        return place, sums, _mixed(sums, np.arange(count, dtype=np.uint64) + np.uint64(band << 40))

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """The key of every segment of a set, in all its bands."""
        found = [self.cut(elements, *band)[2] for band in self.bands(len(elements))]
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)

    def neighbourhoods(self, elements: np.ndarray, common: np.ndarray) -> np.ndarray:
        """For each segment whose key is in ``common``: keys of it with the next one, whole and less one element."""
        found = [np.zeros(0, dtype=np.uint64)]
        for band, count in self.bands(len(elements)):
            place, sums, keys = self.cut(elements, band, count)
            for i in np.flatnonzero(np.isin(keys, common)):
                following = (i + 1) % count
                left_out = np.append(np.uint64(0), elements[place == following])
                found.append(_mixed(sums[following] - left_out, keys[i:i + 1]))
        return np.unique(np.concatenate(found))


def _sketch(elements: np.ndarray) -> np.ndarray:
    """256 parities; those of two sets differ in at most as many places as the sets do."""
    counts = np.bincount((elements >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.packbits(counts & 1).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _longs(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def ngram_sets(docs: DataFrame, segments: Segments, width: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, set_key, keys)`` of every row; equal sets have the same ``set_key``.

    A text without words has no set; its ``set_key`` comes from its id.
    """
    def hashed(batches):
        for batch in batches:
            for part in slices(batch):
                sets = [ngrams(text or b"", width) for text in part.column(2).to_pylist()]
                names = [xxhash.xxh64_intdigest(s.tobytes() if len(s) else f"none {doc_id}")
                         for s, doc_id in zip(sets, part.column(0).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(list(map(len, sets)), pa.int64()), _longs(names),
                     _lists([segments.keys(s) for s in sets])],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "keys"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, n_shingles long, set_key long, keys array<long>")


def _shared(keyed: DataFrame) -> DataFrame:
    """``(key, set_key, holders)`` of keys that two or more sets have."""
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    return keyed.join(counts, "key")


def _elements(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(set_key, size, s0, .., s3, elements)`` of the sets of ``wanted`` (doc_id, text_key, set_key)."""
    def hashed(batches):
        for batch in batches:
            for part in slices(batch):
                sets = [ngrams(text or b"", width) for text in part.column(1).to_pylist()]
                sketches = np.array([_sketch(s) for s in sets]).reshape(-1, len(_SKETCH)).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(map(len, sets)), pa.int64()), *map(pa.array, sketches),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_key", "size", *_SKETCH, "elements"])

    texts = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
                        F.col("text").cast("binary").alias("text")).alias("d")
    wanted = bounded_broadcast(wanted, 1_000_000).alias("w")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key"))
    schema = f"set_key long, size long, {', '.join(f'{s} long' for s in _SKETCH)}, elements binary"
    return (texts.join(wanted, same).select("set_key", "text").mapInArrow(hashed, schema)
            .dropDuplicates(["set_key"]))


def _refined(common: DataFrame, elements: DataFrame, segments: Segments) -> DataFrame:
    """``(key, set_key)``: the neighbourhood keys of the sets that hold ``common`` keys."""
    def keyed(batches):
        for batch in batches:
            for part in slices(batch):
                found = [segments.neighbourhoods(np.frombuffer(e, dtype=np.uint64), np.array(k, dtype=np.int64).view(np.uint64))
                         for e, k in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(found)], names=["set_key", "keys"])

    own = common.groupBy("set_key").agg(F.collect_list("key").alias("common"))
    return (elements.join(own, "set_key").select("set_key", "elements", "common")
            .mapInArrow(keyed, "set_key long, keys array<long>")
            .select(F.explode("keys").alias("key"), "set_key"))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches leave two sets the chance to be similar enough."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    parities = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH)
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * parities <= (100 - percent) * (sizes[0] + sizes[1])))


def _similar(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """The ``(src, dst)`` whose sets are at least ``percent`` similar, compared exactly."""
    def compared(batches):
        for batch in batches:
            for part in slices(batch):
                keep = []
                for a, b in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = elements.select(F.col("set_key").alias("src"), F.col("elements").alias("a"))
    right = elements.select(F.col("set_key").alias("dst"), F.col("elements").alias("b"))
    return (pairs.join(left, "src").join(right, "dst").select("src", "dst", "a", "b")
            .mapInArrow(compared, "src long, dst long"))


def _ordered_pair(a: str, b: str) -> list[Column]:
    ends = F.col(f"{a}.set_key"), F.col(f"{b}.set_key")
    return [F.least(*ends).alias("src"), F.greatest(*ends).alias("dst")]


def _with_samples(members: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: each set and a few others of each of its keys.

    These are the most typical set, whose keys have the most holders, and some
    that a hash of their names picks, the same ones for most keys of a group.
    """
    weights = members.groupBy("set_key").agg(F.sum("holders").alias("weight"))
    orders = [F.col("weight"), *[F.xxhash64(F.lit(i), F.col("set_key")) for i in range(1, SAMPLES)]]
    picked = members.join(weights, "set_key").groupBy("key").agg(
        *[F.max(F.struct(order.alias("order"), "set_key", "size", *_SKETCH)).alias(f"p{i}")
          for i, order in enumerate(orders)])
    picked = picked.select("key", F.explode(F.array([f"p{i}" for i in range(SAMPLES)])).alias("p")).select("key", "p.*")
    return (members.alias("m").join(picked.alias("t"), "key")
            .where((F.col("m.set_key") != F.col("t.set_key")) & _may_be_similar("m", "t", percent))
            .select(*_ordered_pair("m", "t")).distinct())


def _with_rest(members: DataFrame) -> DataFrame:
    """``members`` with each key's most frequent ``group`` as ``main`` and the number of sets outside it as ``rest``.

    Keys whose sets are all in one group are left out.
    """
    sizes = members.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    main = (sizes.groupBy("key").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("holders"))
            .select("key", F.col("most.group").alias("main"), "holders", (F.col("holders") - F.col("most.n")).alias("rest"))
            .where(F.col("rest") > 0))
    return members.join(main, "key")


def _across_groups(members: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: pairs of sets that share a key but are in different groups.

    One side are the sets outside a key's main group. Where there are many, they
    are dealt over several tasks, each with all sets of the key.
    """
    parted = members.withColumn("parts", F.ceil(F.col("rest") / REST_ROWS).cast("int"))
    few = parted.where(F.col("group") != F.col("main")).withColumn(
        "part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    every = parted.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    once = (F.col("b.group") == F.col("b.main")) | (F.col("a.set_key") < F.col("b.set_key"))
    return (few.alias("a").join(every.alias("b"), ["key", "part"])
            .where((F.col("a.group") != F.col("b.group")) & once & _may_be_similar("a", "b", percent))
            .select(*_ordered_pair("a", "b")).distinct())


def links(docs: DataFrame, sets: DataFrame, segments: Segments, width: int) -> DataFrame:
    """``(src, dst)``: enough links between different sets to connect all that similar pairs connect.

    ``sets`` are the stored :func:`ngram_sets` of ``docs``. Links inside a group
    that others already connect may be missing.
    """
    percent = segments.percent
    distinct = sets.where(F.size("keys") > 0).dropDuplicates(["set_key"])
    keyed = distinct.select("doc_id", "text_key", "set_key", F.explode("keys").alias("key"))
    shared = written(_shared(keyed), "shared-segments")
    elements = written(_elements(docs, shared.select("doc_id", "text_key", "set_key").distinct(), width), "elements")
    sketches = elements.drop("elements")
    members = written(shared.select("key", "set_key", "holders").join(sketches, "set_key"), "members")
    first = written(_similar(_with_samples(members, percent), elements, percent), "first-links")
    ends = first.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, first).select(F.col("id").alias("set_key"), F.col("component").alias("group"))
    grouped = members.drop("holders").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    apart = written(_with_rest(grouped), "groups-apart")
    many = F.col("rest") > segments.plain_rest
    refined = _shared(_refined(apart.where(many), elements, segments)).drop("holders").join(
        apart.where(many).select("set_key", "group", "size", *_SKETCH).distinct(), "set_key")
    pairs = _across_groups(apart.where(~many).unionByName(written(_with_rest(refined), "neighbourhoods")), percent)
    return written(first.unionByName(_similar(pairs, elements, percent)), "overlap-links")


def overlap_groups(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Documents are linked when the sets of their runs of ``width`` words, A-Z in
    lower case, share at least ``percent`` of what both have together.
    ``component_id`` is the smallest id that links lead to. ``n_shingles`` is the
    size of the set; a text with fewer words, but not none, is one run. Texts
    without words, null ones included, are linked with nothing. Rows without an
    id belong to groups but never name them.
    """
    segments = Segments(percent)
    sets = written(ngram_sets(docs, segments, width), "ngram-sets")
    found = links(docs, sets, segments, width)
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, found).withColumnRenamed("id", "set_key")
    classes = (sets.groupBy("set_key").agg(F.min("doc_id").alias("least")).join(groups, "set_key", "left")
               .withColumn("component", F.coalesce("component", "set_key")))
    classes = written(classes, "overlap-classes")
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "component").select("set_key", "component_id")
    return sets.join(named, "set_key").select("doc_id", "n_shingles", "component_id")
