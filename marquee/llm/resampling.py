"""Draws documents that resemble a target collection, by importance weights over hashed n-grams.

A text's features are its runs of one to three words. Each falls into a bucket by
its CRC-32, and a bucket gains what it is more frequent in the target than in the
documents. A document's weight is the sum of its features' gains; adding Gumbel
noise and taking the highest scores draws without replacement in proportion to
the weights' exponentials (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

CRC-32 is linear: a byte adds a value that depends only on the byte and on its
distance from the end, and the length adds a constant. Both come from tables, so
numpy takes the CRCs of all features of many texts at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import slices, text_key, word_blocks, written
from marquee.operators.summaries import ordered_positions

MAX_WORDS = 3
# Bytes that the tables reach back from the end of a span; longer spans are folded in blocks of this size.
REACH = 128
# Bytes of text and words that are turned into features at a time.
_BLOCK_BYTES = 1 << 15
_BLOCK_WORDS = 1 << 12
# Digits, letters in lower case and all bytes of other characters stay; the rest parts words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _position_table() -> np.ndarray:
    """What a byte adds to the CRC-32 of a string: row ``d`` for the byte with ``d`` bytes after it."""
    table = np.zeros((REACH, 256), dtype=np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for d in range(1, REACH):
        table[d] = (table[d - 1] >> 8) ^ table[0][table[d - 1] & 255]
    return table


_TABLE = _position_table()
_FLAT = _TABLE.reshape(-1)
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def _short_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every ``data[start:end]`` of 1 to :data:`REACH` bytes."""
    sizes = ends - starts
    after = np.cumsum(sizes)
    before = after - sizes
    place = np.arange(after[-1], dtype=np.int32)
    octets = data.take(np.repeat((starts - before).astype(np.int32), sizes) + place)
    # A table row has 256 values, so the distance from the end counts in steps of 256.
    rows = np.repeat((after - 1).astype(np.int32) << 8, sizes) - (place << 8)
    return np.bitwise_xor.reduceat(_FLAT.take(rows + octets), before) ^ _LENGTHS[sizes]


def _followed(crcs: np.ndarray) -> np.ndarray:
    """What the CRCs of strings become when :data:`REACH` bytes follow, before those bytes are added."""
    return (_TABLE[REACH - 1][crcs & 255] ^ _TABLE[REACH - 2][crcs >> 8 & 255]
            ^ _TABLE[REACH - 3][crcs >> 16 & 255] ^ _TABLE[REACH - 4][crcs >> 24])


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of every ``data[start:end]``, none of them empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    done = ends - (ends - starts - 1) // REACH * REACH
    crcs = _short_crcs(data, starts, done)
    left = np.flatnonzero(done < ends)
    while len(left):
        crcs[left] = _followed(crcs[left]) ^ _short_crcs(data, done[left], done[left] + REACH)
        done[left] += REACH
        left = left[done[left] < ends[left]]
    return crcs


def _features(pieces: list[tuple[int, int, int]], words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, number of words, CRC-32)`` of the features of some texts.

    ``pieces`` has the row, the number of ``words`` and how many of them were
    carried over from the piece before, whose features are counted there.
    """
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    rows, sizes, carried = np.array(pieces, dtype=np.int64).T
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows, carried = np.repeat(rows, sizes), np.repeat(carried, sizes)
    last = [np.flatnonzero(place >= np.maximum(carried, n)) for n in range(MAX_WORDS)]
    lengths = np.repeat(np.arange(1, MAX_WORDS + 1), [len(x) for x in last])
    last = np.concatenate(last)
    return rows[last], lengths, span_crcs(data, starts[last - lengths + 1], ends[last])


def text_features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(index of the text, number of words, CRC-32)`` of all features, in blocks of bounded size."""
    pieces: list[tuple[int, int, int]] = []
    words: list[bytes] = []
    for row, text in enumerate(texts):
        tail: list[bytes] = []
        for block in word_blocks((text or b"").translate(_WORDS), _BLOCK_BYTES):
            if block:
                pieces.append((row, len(tail) + len(block), len(tail)))
                words += tail + block
                tail = (tail + block)[1 - MAX_WORDS:]
            if len(words) >= _BLOCK_WORDS:
                yield _features(pieces, words)
                pieces, words = [], []
    if words:
        yield _features(pieces, words)


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, _, crcs in text_features(part.column(0).to_pylist()):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = (docs.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts:
        total[bucket] = n
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequency in the target to that in the documents.

    Every bucket counts once more than it was found, so none has frequency zero.
    """
    smooth_own, smooth_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * smooth_own / ((s + 1.0) * smooth_target)))
                     for s, t in zip(own.tolist(), target.tolist())], dtype=np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, text_key, n_words, n_features, weight)`` of every row; a null text has no words."""
    names = ["doc_id", "text_key", "n_words", "n_features", "weight"]

    def weighed(batches):
        for batch in batches:
            for part in slices(batch):
                found = np.zeros((3, part.num_rows), dtype=np.int64)
                for rows, lengths, crcs in text_features(part.column(2).to_pylist()):
                    found[0] += np.bincount(rows[lengths == 1], minlength=part.num_rows)
                    found[1] += np.bincount(rows, minlength=part.num_rows)
                    # Sums of whole numbers far below 2^53, so doubles hold them exactly.
                    found[2] += np.bincount(rows, gains[crcs % len(gains)], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, found)], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")), F.col("text").cast("binary"))
    return rows.mapInArrow(weighed, ", ".join(f"{name} long" for name in names))


def ranked(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
           buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``(doc_id, text_key, n_features, weight, score, rank)``, one row for each row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn and
    ranked by descending score, ties by id with null ids last; ``rank`` is null
    for all others. The noise depends on ``seed`` and the id alone, so a
    document draws the same on every run; a null id counts as an empty one.
    Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(weights(docs, gains).withColumn("score", F.col("weight") + noise), "importance")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return ordered_positions(scored, order, "place").select(
        "doc_id", "text_key", "n_features", "weight", "score",
        F.when(enough & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`ranked` draws, with all their columns.

    Rows that repeat both id and text of a drawn one come with it.
    """
    drawn = written(ranked(docs, target, percent, **settings).where(F.col("rank").isNotNull())
                    .select("doc_id", "text_key"), "drawn").alias("k")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).alias("r")
    same = (F.col("r.doc.doc_id").cast("long").eqNullSafe(F.col("k.doc_id"))
            & (text_key(F.col("r.doc.text")) == F.col("k.text_key")))
    return rows.join(drawn, same, "left_semi").select("doc.*")
