"""Helpers shared by the jobs: table loading, run folders and time buckets."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir
from marquee.sources.tables import read_table

log = logging.getLogger("marquee")


def load(spark: SparkSession, data_dir: str, table: str, *cols: str) -> DataFrame:
    """Read an input table with its declared schema, keeping only ``cols``."""
    df = read_table(spark, data_dir, table)
    return df.select(*cols) if cols else df


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Folder for this run's written tables: ``out_dir`` or a new one."""
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, job)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket (aligned to the epoch) holding an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(step)) * F.lit(step))
