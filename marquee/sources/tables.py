"""Declared schemas of the input tables.

Tables are read with their schema declared up front rather than inferred, so
that a file with a drifted schema fails at the scan instead of producing
silently different columns downstream. Only the columns a job selects are
read: Parquet column pruning and filter pushdown apply to every reader here.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "purchases": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]),
    "weather_readings": T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]),
    "book_lines": T.StructType([
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "graph_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "name_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "regression_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_files(df: DataFrame) -> list[str]:
    """The files that ``df`` reads, in order, under names that Spark's readers take.

    Spark lists them URL-encoded, a blank as ``%20``, but opens only plain names.
    """
    return sorted(unquote(name) for name in df.inputFiles())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
