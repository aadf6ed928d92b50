"""SimHash near-duplicate groups, with pigeonring filtering of candidate pairs.

A fingerprint has 64 bits, split into ``4 * max_distance`` segments on a ring.
If two fingerprints differ in at most ``max_distance`` bits, some segment starts
a chain in which every prefix of ``n`` segments has at most ``n / 4`` differing
bits: none in the first three, at most one in the first seven, and so on.
The first seven segments of such a chain are therefore equal but for one of the
last four, which gives exact join keys (six whole segments, 48 of 64 bits for a
distance of two). Pairs that meet on a key must keep to the budgets of the
chain it is from before their full distance is taken.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import text_key, word_blocks, written
from marquee.operators.graph import connected_components

HASH_SEED = 42
# The bits of every byte value, lowest bit first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(data: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    counts, shingles, tail = np.zeros((8, 8), dtype=np.int64), 0, []
    digest = xxhash.xxh64_digest
    for block in word_blocks(data.lower()):
        words = tail + block
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            spans = zip(starts.tolist(), ends[shingle_words - 1:].tolist())
            counts += _bit_counts([digest(joined[a:b], HASH_SEED) for a, b in spans])
            shingles += len(words) - shingle_words + 1
        tail = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not shingles and tail:
        counts, shingles = _bit_counts([digest(b" ".join(tail), HASH_SEED)]), 1
    bits = (2 * counts > shingles).reshape(64)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _bit_counts(digests: list[bytes]) -> np.ndarray:
    """How often each of the 64 bits is set; row ``i`` holds the bits of the i-th lowest byte."""
    octets = np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 8)[:, ::-1]
    return np.stack([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint long)`` of every whole text; a null text has no words."""
    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t or b"", shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _segments(max_distance: int) -> list[int]:
    """Masks of the ring's segments, which cover the 64 bits without overlap."""
    cuts = np.linspace(0, 64, 4 * max_distance + 1).round().astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _chain_keys(max_distance: int) -> list[tuple[int, int]]:
    """``(first segment, kept bits)`` of every chain: seven segments without one of the last four."""
    ring = _segments(max_distance)
    keys = []
    for first in range(len(ring)):
        chain = [ring[(first + i) % len(ring)] for i in range(min(7, len(ring)))]
        keys += [(first, sum(chain) - chain[odd]) for odd in range(3, len(chain))]
    return keys


def _within_budgets(difference: Column, chain: Column, max_distance: int) -> Column:
    """Whether the chain from segment ``chain`` on keeps to its budgets.

    Only the longest prefix of each budget is tested: 3, 7, 11, ... segments.
    """
    ring, rules = _segments(max_distance), [F.lit(True)]
    for n in range(3, len(ring), 4):
        masks = [sum(ring[(first + i) % len(ring)] for i in range(n)) for first in range(len(ring))]
        mask = F.element_at(F.array(*[F.lit(_signed(m)) for m in masks]), chain + 1)
        rules.append(F.bit_count(difference.bitwiseAND(mask)) <= n // 4)
    return reduce(and_, rules)


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(src, dst)``: every pair of different fingerprints at most ``max_distance`` bits apart."""
    distinct = prints.select("fingerprint").distinct()
    if max_distance < 1:
        return distinct.select(F.col("fingerprint").alias("src"),
                               F.col("fingerprint").alias("dst")).where(F.lit(False))
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(first).alias("chain"),
                              F.col("fingerprint").bitwiseAND(F.lit(_signed(kept))).alias("key"))
                     for i, (first, kept) in enumerate(_chain_keys(max_distance))])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    # Spark takes the table for as small as before its keys were made, and would send them all through the driver.
    other = keyed.select(F.col("fingerprint").alias("dst"), "slot", "key").hint("merge")
    difference = F.col("fingerprint").bitwiseXOR(F.col("dst"))
    return (keyed.join(other, ["slot", "key"])
            .where(F.col("fingerprint") < F.col("dst"))
            .where(_within_budgets(difference, F.col("chain"), max_distance))
            .where(F.bit_count(difference) <= max_distance)
            .select(F.col("fingerprint").alias("src"), "dst").distinct())


def _classes(prints: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``(fingerprint, component)`` of the stored ``prints``, and ``(component, least)``.

    ``least`` has a component's smallest ``doc_id, text_key``, with null ids last.
    """
    found = written(links(prints, max_distance), "links")
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, found)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    classes = (prints.groupBy("fingerprint").agg(F.min(row).alias("least"))
               .join(groups.withColumnRenamed("id", "fingerprint").hint("merge"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = written(classes.select("fingerprint", "component", "least"), "classes")
    return named.select("fingerprint", "component"), named.groupBy("component").agg(F.min("least").alias("least"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links lead
    to. Copies share a fingerprint and enter the search once. Texts without
    words have fingerprint zero and are linked like any other. Rows without an
    id keep their place in a group but never name it.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    classes, lowest = _classes(prints, max_distance)
    # Both sides grow with the documents, and files full of copies look far smaller than the rows that a broadcast holds.
    names = (classes.join(lowest.hint("merge"), "component")
             .select("fingerprint", F.col("least.doc_id").alias("component_id")))
    return prints.join(names.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of its smallest id.

    Rows without an id come last. Different texts under one id are told apart,
    so each stays unless it is itself a near copy.
    """
    _, lowest = _classes(written(fingerprints(docs, shingle_words), "fingerprints"), max_distance)
    kept = written(lowest.select("least.doc_id", "least.text_key"), "kept").alias("k")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"))
    same = (F.col("r.doc_id").eqNullSafe(F.col("k.doc_id"))) & (F.col("r.text_key") == F.col("k.text_key"))
    return (rows.alias("r").join(kept.hint("merge"), same, "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("doc.*"))
