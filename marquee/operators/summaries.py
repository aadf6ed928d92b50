"""Keyed summaries, filters and ordered cuts.

All aggregates here are algebraic (sum, count, min, max), so Spark plans them
as a partial aggregate before the shuffle and a final one after: a key that
holds a large share of the rows is collapsed on the map side and never
reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (every row counts, repeats included)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total_by_key(df: DataFrame, key: str, amount: str, name: str = "total") -> DataFrame:
    """Sum of non-null ``amount`` per key; keys whose amounts are all null are left out.

    On a ``decimal(p, s)`` column the sum is an exact ``decimal(p + 10, s)``.
    """
    return (df.where(F.col(amount).isNotNull())
            .groupBy(key).agg(F.sum(amount).alias(name)))


def max_by_key(df: DataFrame, key: str, value: str, name: str = "max_value") -> DataFrame:
    """Largest non-null ``value`` per key."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.max(value).alias(name)))


def readings_of_kind(readings: DataFrame, kind: str = "PRCP") -> DataFrame:
    """Readings of one element kind (exact, case-sensitive match)."""
    return readings.where(F.col("kind") == F.lit(kind))


def sort_rows(df: DataFrame, by: Sequence[Column | str], descending: bool = False) -> DataFrame:
    """A total order on the given columns (a range-partitioned sort)."""
    cols = _cols(by)
    return df.orderBy(*[c.desc() if descending else c.asc() for c in cols])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those reach the final merge, so no global sort happens.
    """
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of an ordered listing (same plan as :func:`top_k`)."""
    return top_k(df, order, n)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group under ``order``.

    ``row_number() <= k`` lets the optimizer insert a per-partition group
    limit before the shuffle, so a group with a huge number of candidates
    sends at most k rows per map task to the task that ranks it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def rows_at_minimum(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the smallest ``value`` (ties all kept).

    The minimum is one global aggregate (partial per task, then one row),
    joined back as a single-row broadcast.
    """
    low = df.agg(F.min(value).alias("_min"))
    return (df.join(F.broadcast(low), F.col(value) == F.col("_min"), "inner")
            .drop("_min"))


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """``df`` plus 1-based positions under ``order``, without a single-task window.

    The rows are range-partitioned and sorted, then checkpointed so both
    passes below see the same partitions. The row count of each partition
    (one small row per partition) gives its starting offset; within a
    partition, ``monotonically_increasing_id`` follows the sorted order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, start = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], start))
        start += row["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    # One row per partition: small by construction.
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranked.join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_part", "_row", "_offset"))
