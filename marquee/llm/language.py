"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. A three-letter sequence
is the product of its letters' vectors, each rotated by its position; a text is
the sum over its sequences, and a language the sum over its texts' unit vectors.
A text belongs to the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import slices

DIMENSIONS = 1024
MAX_TRAINING_ROWS = 20_000
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
# Sequences whose vectors a task holds at a time, and characters it cuts apart at a time.
_CHUNK, _BLOCK_CHARS = 4096, 1 << 20


@functools.lru_cache(maxsize=8192)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.float32), DIMENSIONS)


def _sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different three-letter sequences of a text, as numbers, and how often each occurs."""
    found, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for start in range(0, len(text), _BLOCK_CHARS):
        letters = _NOT_LETTERS.sub(" ", f" {text[max(0, start - 2):start + _BLOCK_CHARS].lower()} ")
        codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
        triples = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        new, n = np.unique(triples, return_counts=True)
        found, place = np.unique(np.concatenate([found, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    return found, counts


def text_vectors(texts: list[str]) -> np.ndarray:
    """The unit vectors of ``texts``, one row each; zero for an empty text."""
    parts = [_sequences(t) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.concatenate([p[1] for p in parts])
    total = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(0, len(codes) + _CHUNK, _CHUNK))
    mask = np.uint64((1 << 21) - 1)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        chunk, own = codes[i * _CHUNK:(i + 1) * _CHUNK], order[a:b]
        product = 1
        for position, shift in enumerate((42, 21, 0)):
            used, at = np.unique(chunk >> np.uint64(shift) & mask, return_inverse=True)
            vectors = np.stack([np.roll(_letter(c), 2 - position) for c in used.tolist()])
            product = product * vectors[at]
        weights = np.zeros((len(texts), len(chunk)), dtype=np.float32)
        weights[rows[own], place[own] - i * _CHUNK] = counts[own]
        total += weights @ product
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def train_profiles(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A unit vector for each ``lang``, from about ``max_rows`` of the ``docs`` that have one.

    Where there are more, every language gets the same share of ``max_rows``, so
    that a rare one keeps all its texts. Rows are picked by a hash of their id.
    Tasks add up their texts' vectors and Spark adds those sums, so only one
    vector for each language is collected.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if sum(counts.values()) > max_rows:
        share = max_rows / len(counts)
        limits = [(lang, min(int(share / n * 2**64), 2**64 - 1) - 2**63) for lang, n in counts.items()]
        # One row for each language.
        limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, highest long"))
        known = known.join(limits, "lang").where(F.xxhash64("doc_id") <= F.col("highest"))

    def summed(batches):
        for batch in batches:
            for rows in slices(batch):
                pairs = [(t, x) for t, x in zip(*(c.to_pylist() for c in rows.columns)) if _has_letter(t)]
                langs, own = np.unique([x for _, x in pairs] or np.zeros(0, str), return_inverse=True)
                if not pairs:
                    continue
                sums = np.zeros((len(langs), DIMENSIONS))
                np.add.at(sums, own, text_vectors([t for t, _ in pairs]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs.tolist(), pa.string()), pa.array(sums.tolist(), pa.list_(pa.float64()))],
                    names=["lang", "vector"])

    sums = (known.select("text", "lang").mapInArrow(summed, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    profiles = {row["lang"]: np.zeros(DIMENSIONS, dtype=np.float32) for row in sums}
    for row in sums:
        profiles[row["lang"]][row["place"]] = row["value"]
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row's whole text.

    ``score`` is the cosine, or 0 if it is negative. Texts that are null or have
    no letter are ``und`` with score 0, as are all texts if there are no profiles.
    """
    names = np.array(list(profiles), dtype=object)
    matrix = np.array(list(profiles.values()), dtype=np.float32).reshape(-1, DIMENSIONS).T

    def predicted(batches):
        for batch in batches:
            for rows in slices(batch):
                texts = rows.column(1).to_pylist()
                lang = np.full(len(texts), UNKNOWN, dtype=object)
                score = np.zeros(len(texts))
                own = np.flatnonzero([len(names) > 0 and _has_letter(t) for t in texts])
                if len(own):
                    cosines = text_vectors([texts[i] for i in own]) @ matrix
                    lang[own] = names[cosines.argmax(axis=1)]
                    score[own] = cosines.max(axis=1).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(lang, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")
