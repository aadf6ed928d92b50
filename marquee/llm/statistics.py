"""Counts over whole texts that quality models and rules are learned from."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import BLOCK_BYTES, word_blocks

REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_bytes", "n_words", "word_chars", "n_letters", "n_upper", "n_digits", "n_symbols",
          "n_marks", "n_lines", "n_dup_lines", "n_distinct_words", "n_repeat_words"]
# Odd multiplier that folds the words of a window into one 64-bit value.
_FOLD = np.uint64(0x9E3779B97F4A7C15)

_byte = np.arange(256)
_upper = (_byte >= 65) & (_byte <= 90)
_letter = _upper | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 192)
_digit = (_byte >= 48) & (_byte <= 57)
_space = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
_symbol = np.isin(_byte, list(SYMBOLS))
# Classes of bytes; a UTF-8 sequence counts once, by its first byte.
_CLASSES = np.stack([(~_space) & ((_byte < 128) | (_byte >= 192)), _letter, _upper, _digit, _symbol,
                     (_byte > 32) & (_byte < 127) & ~_letter & ~_digit & ~_symbol], axis=1)


def _repeated_words(ids: np.ndarray, width: int) -> int:
    """Words inside windows of ``width`` words that are found twice or more."""
    if len(ids) <= width:
        return 0
    windows = np.zeros(len(ids) - width + 1, dtype=np.uint64)
    for i in range(width):
        windows = windows * _FOLD + ids[i:len(ids) - width + 1 + i]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.zeros(len(ids) + 1, dtype=np.int64)
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts[:len(windows)] += again
    starts[width:width + len(windows)] -= again
    return int((np.cumsum(starts) > 0).sum())


def text_counts(data: bytes) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one UTF-8 text."""
    octets = np.frombuffer(data, dtype=np.uint8)
    by_value = np.zeros(256, dtype=np.int64)
    for start in range(0, len(octets), BLOCK_BYTES):
        by_value += np.bincount(octets[start:start + BLOCK_BYTES], minlength=256)
    chars, letters, upper, digits, symbols, marks = (by_value @ _CLASSES).tolist()
    ids: dict[bytes, int] = {}
    blocks = [np.array([ids.setdefault(w, len(ids)) for w in block], dtype=np.uint64)
              for block in word_blocks(data)]
    words = np.concatenate(blocks) if blocks else np.zeros(0, dtype=np.uint64)
    lines, seen, repeated = data.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return (len(data), len(words), chars, letters, upper, digits, symbols, marks, len(lines),
            repeated, len(ids), _repeated_words(words, REPEAT_WORDS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`COUNTS` (all long) of every row; a null text counts as empty."""
    def counted(batches):
        for batch in batches:
            rows = [text_counts(t or b"") for t in batch.column(1).to_pylist()]
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", *COUNTS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        counted, schema)


# Length-free features: the first count over the second.
RATIOS = {
    "word_length": ("word_chars", "n_words"), "letters": ("n_letters", "word_chars"),
    "upper": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"),
    "symbols": ("n_symbols", "word_chars"), "marks": ("n_marks", "word_chars"),
    "line_words": ("n_words", "n_lines"), "dup_lines": ("n_dup_lines", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"), "repeat_words": ("n_repeat_words", "n_words"),
}


def shares(counts: pd.DataFrame) -> pd.DataFrame:
    """The number of words and all :data:`RATIOS` of :data:`COUNTS`; a zero below counts as one."""
    ratios = {name: counts[a] / counts[b].clip(lower=1) for name, (a, b) in RATIOS.items()}
    return pd.DataFrame({"n_words": counts["n_words"], **ratios}).astype("float64")


def share(name: str) -> Column:
    """The column of one feature of :func:`shares`, from columns of :data:`COUNTS`."""
    if name not in RATIOS:
        return F.col(name).cast("double")
    above, below = RATIOS[name]
    return F.col(above) / F.greatest(F.col(below), F.lit(1))


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """:data:`COUNTS` and ``label`` (0/1) of a sample of about ``max_rows`` labelled documents.

    Rows are picked by a hash of their id, so the sample is the same on every
    run. An id labelled twice counts once, with its lower label; unlabelled ids
    and null labels are left out.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label")))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
                            < F.lit(int(1_000_000 * max_rows / total)))
    texts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left_semi"))
    counts = text_statistics(texts).join(F.broadcast(known), "doc_id")
    return counts.toPandas().sort_values(["doc_id", *COUNTS], ignore_index=True)
