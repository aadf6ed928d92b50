"""Removal of passages that repeat anywhere in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere
else. Suffixes that begin with a repeated string are next to each other once all
suffixes are sorted, so they are found by a distributed merge sort. Three steps
keep nearly all suffixes out of it without missing one that repeats:

1.  Equal strings hold equal *anchors*: the place whose next ``length / 2`` bytes
    hash lowest. Starts with the same anchor form a *strip*. A strip whose anchor
    bytes are found once cannot repeat.
2.  Strips that are equal as a whole repeat at every start; one of them stands for
    all in what follows.
3.  Strips with equal anchor bytes but different surroundings are cut into blocks
    of a few starts. A block goes on if the bytes that all its strings share are
    found in another block too.

Where very many blocks share those bytes, as around a passage that much of the
corpus quotes, Spark counts their single strings by a 128-bit hash, so that no task
has to hold them together. The suffixes of all other blocks are sorted in runs. An entry of a run says
how many bytes it shares with the entry before it; the text it is cut from travels
once for each block. Loser trees merge the runs and compare two suffixes only from
where their known common prefix ends.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import slices, text_key, written

LENGTH = 200
# Starts that a block holds at most, and blocks whose suffixes a task sorts and merges at a time.
BLOCK_STARTS, RUN_BLOCKS, BUCKET_BLOCKS = 16, 16_384, 20_000
# Blocks with the same middle are merged up to this part of a bucket, which keeps all buckets near their size.
MIDDLE_SHARE = 16
_DOC = ["doc_id", "text_key"]
_PART_BYTES = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64."""
    steps = np.full(_PART_BYTES + 4 * LENGTH, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _window_hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes of ``data``."""
    octets = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(octets * _powers(pow(_BASE, -1, 1 << 64))[:len(data)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * _powers(_BASE)[:len(sums) - width]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _strips(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first start, starts, anchor place, anchor hash)`` of every strip of ``data``."""
    width = length - length // 2 + 1
    hashes = _window_hashes(data, length // 2)
    # The place in the low bits makes the lowest value the leftmost of the lowest hashes.
    values = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    rows = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchors = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return first, np.diff(np.append(first, starts)), anchors[first], hashes[anchors[first]]


_STRIP = "doc_id long, text_key long, start long, n int, ahead int, core long, strip long"


def _all_strips(docs: DataFrame, length: int) -> DataFrame:
    """One row for each strip; ``ahead`` is how far its anchor lies behind its first start."""
    def cut(batches):
        for batch in batches:
            for rows in slices(batch):
                found = []
                for i, text in enumerate(rows.column(2).to_pylist()):
                    for begin in range(0, len(text or b"") - length + 1, _PART_BYTES):
                        part = text[begin:begin + _PART_BYTES + length - 1]
                        first, n, anchor, core = _strips(part, length)
                        ends = (first + n + length - 1).tolist()
                        whole = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(first.tolist(), ends)]
                        found.append((np.full(len(n), i), first + begin, n, anchor - first,
                                      core.view(np.int64), np.array(whole, dtype=np.uint64).view(np.int64)))
                if found:
                    own, start, n, ahead, core, strip = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(own)), rows.column(1).take(pa.array(own)),
                         pa.array(start), pa.array(n.astype(np.int32)), pa.array(ahead.astype(np.int32)),
                         pa.array(core), pa.array(strip)],
                        names=[*_DOC, "start", "n", "ahead", "core", "strip"])

    return _texts(docs).mapInArrow(cut, _STRIP)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
                       F.col("text").cast("binary").alias("text"))


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The stored ``rows`` whose ``keys`` are found in more than one of them; ``found`` says in how many.

    The keys are counted and stored first: a join of two stored tables is one
    whose frequent keys Spark can split.
    """
    again = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    return rows.join(written(again, f"repeated-{keys[0]}"), [*keys])


_BLOCK = "doc_id long, text_key long, start long, middle long, text binary"


def _blocks(docs: DataFrame, open_strips: DataFrame, length: int) -> DataFrame:
    """The open strips' texts in blocks, cut at the same distances from the anchor in each strip.

    ``middle`` is a hash of the bytes that all strings of a full block share.
    """
    lists = open_strips.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "n", "ahead")).alias("strips"))

    def cut(batches):
        for batch in batches:
            for rows in slices(batch):
                out = []
                for doc_id, key, text, strips in zip(*(c.to_pylist() for c in rows.columns)):
                    for strip in strips:
                        start, end = strip["start"], strip["start"] + strip["n"]
                        anchor = start + strip["ahead"]
                        while start < end:
                            stop = min(end, start + (anchor - start) % BLOCK_STARTS + 1)
                            full = start + (anchor - start) % BLOCK_STARTS
                            middle = xxhash.xxh3_64_intdigest(text[full:full + length - BLOCK_STARTS + 1])
                            out.append((doc_id, key, start, middle - (1 << 63), text[start:stop + length - 1]))
                            start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), _BLOCK_TYPES)], names=_BLOCK_NAMES)

    return (_texts(docs).alias("d").join(lists.alias("s"), _same("d", "s"))
            .select("d.doc_id", "d.text_key", "text", "strips").mapInArrow(cut, _BLOCK))


_BLOCK_NAMES = [*_DOC, "start", "middle", "text"]
_BLOCK_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _same(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
            & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key")))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes ``a`` and ``b`` share, given that ``known`` are equal."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


class Run:
    """A sorted run of suffixes: which block and offset each is cut from, and its common prefix."""

    def __init__(self, texts: list[bytes], entries: np.ndarray, length: int):
        self.texts, self.length = texts, length
        self.entries = entries  # rows of (block, offset, bytes shared with the entry before)
        self.waiting = iter(entries.tolist())

    @classmethod
    def of(cls, texts: list[bytes], length: int) -> Run:
        suffixes = sorted((text[i:i + length], block, i) for block, text in enumerate(texts)
                          for i in range(len(text) - length + 1))
        shared = [0, *(common_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:]))]
        entries = np.array([(b, i, n) for (_, b, i), n in zip(suffixes, shared)], dtype=np.int32)
        return cls(texts, entries.reshape(-1, 3), length)

    def pop(self) -> tuple[int, bytes] | None:
        """``(bytes shared with the last one, suffix)``, or None at the end."""
        head = next(self.waiting, None)
        if head is None:
            return None
        block, offset, shared = head
        return shared, self.texts[block][offset:offset + self.length]


def merge(runs: list[Run]) -> Iterator[tuple[int, int]]:
    """All suffixes in order: ``(bytes shared with the one before, run)``.

    A loser tree: each inner node keeps the loser of its match with the prefix it
    shares with the winner. The contestant that shares more with the last suffix
    given out comes first; only if both share as much are their bytes compared,
    from there on. One equal to the last suffix needs no match at all.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    losers: list = [None] * size

    def match(a, b):
        if a is None or b is None:
            return (a, b) if b is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = common_prefix(a[1], b[1], a[0])
        first, second = (a, b) if a[1][shared:] <= b[1][shared:] else (b, a)
        return first, (shared, second[1], second[2])

    def entry(i):
        head = runs[i].pop() if i < len(runs) else None
        return head and (*head, i)

    level = [entry(i) for i in range(size)]
    while len(level) > 1:
        matches = [match(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[len(matches):2 * len(matches)] = [loser for _, loser in matches]
        level = [winner for winner, _ in matches]
    winner = level[0]
    while winner is not None:
        shared, suffix, run = winner
        yield shared, run
        winner = entry(run)
        while winner is not None and winner[0] == len(suffix):
            yield winner[0], run
            winner = entry(run)
        node = (size + run) // 2
        while node:
            other = losers[node]
            if winner is None or other is not None and other[0] >= winner[0]:
                winner, losers[node] = match(winner, other)
            node //= 2


def _marked(runs: list[Run], length: int) -> Iterator[np.ndarray]:
    """For each run, the sorted ``(block, offset)`` of suffixes that equal a neighbour in the merge."""
    marks = [bytearray(len(run.entries)) for run in runs]
    at, last = [0] * len(runs), None
    for shared, run in merge(runs):
        place = at[run]
        at[run] = place + 1
        if shared == length:
            marks[run][place] = marks[last[0]][last[1]] = 1
        last = run, place
    for run, mark in zip(runs, marks):
        found = run.entries[np.frombuffer(mark, dtype=bool), :2]
        yield found[np.lexsort((found[:, 1], found[:, 0]))]


_RUN = ("bucket long, entries binary, "
        "blocks array<struct<doc_id:long,text_key:long,start:long,text:binary>>")
_ARROW_RUN = pa.schema([
    ("bucket", pa.int64()), ("entries", pa.binary()),
    ("blocks", pa.list_(pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64()),
                                   ("start", pa.int64()), ("text", pa.binary())])))])
_REPEATED = "doc_id long, text_key long, start long, n int"


def _sorted_runs(blocks: DataFrame, buckets: int, length: int) -> DataFrame:
    """Each task's blocks in sorted runs, one for each bucket that equal strings meet in."""
    def sort(batches):
        for batch in batches:
            for rows in slices(batch, RUN_BLOCKS):
                own = rows.select([*_DOC, "start", "text"]).to_pylist()
                by_bucket = defaultdict(list)
                for bucket, block in zip(rows.column("bucket").to_pylist(), own):
                    by_bucket[bucket].append(block)
                runs = [{"bucket": bucket, "blocks": part,
                         "entries": Run.of([b["text"] for b in part], length).entries.tobytes()}
                        for bucket, part in by_bucket.items()]
                yield pa.RecordBatch.from_pylist(runs, schema=_ARROW_RUN)

    return blocks.withColumn("bucket", F.pmod("middle", F.lit(buckets))).mapInArrow(sort, _RUN)


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """The stretches of starts whose suffixes share ``length`` bytes with a neighbour in the merge."""
    def combine(table: pa.Table) -> pa.Table:
        rows = table.select(["blocks", "entries"]).to_pylist()
        tree = [Run([b["text"] for b in r["blocks"]],
                    np.frombuffer(r["entries"], dtype=np.int32).reshape(-1, 3), length) for r in rows]
        out = []
        for row, found in zip(rows, _marked(tree, length)):
            apart = np.any(np.diff(found, axis=0, prepend=-2) != [0, 1], axis=1)
            first = np.flatnonzero(apart)
            for (place, offset), n in zip(found[first].tolist(), np.diff(first, append=len(found)).tolist()):
                block = row["blocks"][place]
                out.append((block["doc_id"], block["text_key"], block["start"] + offset, n))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        return pa.table([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)],
                        names=[*_DOC, "start", "n"])

    return runs.groupBy("bucket").applyInArrow(combine, _REPEATED)


def _counted(blocks: DataFrame, length: int) -> DataFrame:
    """The starts in ``blocks`` whose ``length`` bytes are found at another start too."""
    offsets = F.sequence(F.lit(0), F.octet_length("text") - length)
    string = F.substring("text", F.col("offset") + 1, F.lit(length))
    strings = (blocks.select(*_DOC, "start", "text", F.explode(offsets).alias("offset"))
               .select(*_DOC, (F.col("start") + F.col("offset")).alias("start"),
                       F.xxhash64(string).alias("string"), F.xxhash64(F.lit(1), string).alias("check")))
    return _repeated(strings, "string", "check").select(*_DOC, "start", F.lit(1).alias("n"))


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, text_key, start, n)``: stretches of starts whose ``length`` bytes are found elsewhere."""
    strips = written(_repeated(written(_all_strips(docs, length), "all-strips"), "core").drop("found"), "strips")
    kinds = written(strips.groupBy("core", "strip").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_DOC, "start", "n", "ahead")).alias("first")),
        "strip-kinds")
    whole = strips.join(kinds.where("copies > 1"), ["core", "strip"], "left_semi")
    unlike = _repeated(kinds.select("core", "first"), "core").select("first.*")
    blocks = written(_repeated(written(_blocks(docs, unlike, length), "all-blocks"), "middle"), "blocks")
    common = F.col("found") > BUCKET_BLOCKS // MIDDLE_SHARE
    merged = blocks.where(~common)
    buckets = -(-merged.count() // BUCKET_BLOCKS) or 1
    parts = _merged(_sorted_runs(merged, buckets, length), length)
    return (whole.select(*_DOC, "start", "n").unionByName(parts)
            .unionByName(_counted(blocks.where(common), length)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: every text without its repeated passages.

    Texts are UTF-8 bytes and a null text is empty. ``removed`` lists the
    stretches ``(start, end)`` that went, apart from each other and in order;
    ``kept`` is what is left, joined. Passages are judged on the texts as they
    came, every copy goes, and matches never span two documents.
    """
    spans = (written(repeated_starts(docs, length), "repeated-starts").groupBy(*_DOC)
             .agg(F.collect_list(F.struct("start", "n")).alias("starts")))

    def cut(batches):
        for batch in batches:
            for rows in slices(batch):
                out = []
                for doc_id, text, starts in zip(*(c.to_pylist() for c in rows.columns)):
                    text, removed = text or b"", []
                    for start, end in sorted((s["start"], s["start"] + s["n"] - 1 + length) for s in starts or []):
                        if removed and start <= removed[-1]["end"]:
                            removed[-1]["end"] = max(removed[-1]["end"], end)
                        else:
                            removed.append({"start": start, "end": end})
                    edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append({"doc_id": doc_id, "n_bytes": len(text), "removed": removed, "kept": kept})
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_KEPT)

    return (_texts(docs).alias("d").join(spans.alias("s"), _same("d", "s"), "left")
            .select("d.doc_id", "text", "starts").mapInArrow(cut, _KEPT))


_KEPT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
_ARROW_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
