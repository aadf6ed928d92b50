"""Table writers. Every write goes to a new folder and never replaces one."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.session import fresh_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder (fails if it exists) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, which cuts its plan off."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, fresh_dir(spark, job)))


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` to a new folder in ``buckets`` files by the hash of ``keys`` and read it back.

    Joins and aggregates on the keys then take the table as it lies, without a
    shuffle. The name that the catalog needs for this is dropped at once; the
    files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.write.mode("errorifexists").option("path", path).format("parquet")
     .bucketBy(buckets, *keys).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one string column as plain text lines, in the DataFrame's order."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


def write_similarities(sims: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a similarity matrix ordered by ``(item_a, item_b)``.

    The order is a range-partitioned sort, so part files are ordered among
    themselves and within each file, without funnelling rows through one task.
    """
    ordered = sims.orderBy("item_a", "item_b")
    writer = ordered.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path
