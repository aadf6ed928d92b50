"""Shared helpers: reading tables, keeping intermediate tables, cutting texts into words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir

# ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows that a task holds the results of at a time.
SLICE_ROWS = 256
_GAP = re.compile(rb"[ \t-\r]")
# Bytes of text that a task takes apart at a time, so that one long text stays in bounds.
BLOCK_BYTES = 1 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Later steps then start from files that every executor can reach, and a
    lost executor costs only its own running tasks.
    """
    path = fresh_dir(df.sparkSession, f"llm/{job}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart texts filed under the same document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``rows`` rows."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def word_blocks(data: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``data`` between ASCII white space, in lists of about ``block_bytes``."""
    start = 0
    while start < len(data):
        end = start + block_bytes
        gap = _GAP.search(data, end) if end < len(data) else None
        end = gap.start() if gap else len(data)
        yield data[start:end].split()
        start = end
