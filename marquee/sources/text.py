"""Distributed readers for raw text formats: delimited files, quoted catalogs,
adjacency and name files, labelled points and word lists.

Each reader is one scan plus column expressions, so it splits across files
and blocks like any Spark read; nothing is loaded on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import adjacency_tokens, name_line_id, name_line_name


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value)`` per line of a text file or folder of files."""
    return spark.read.text(path)


def _required(col: Column, name: str) -> Column:
    """Fail the task when a required field is missing or unparsable."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"missing or bad field: {name}"))).otherwise(col)


def read_delimited(spark: SparkSession, path: str,
                   fields: Sequence[tuple[int, str, str]], sep: str = ",",
                   header: bool = False, required: bool = True) -> DataFrame:
    """Headerless (or headed) delimited file, fields picked by position.

    ``fields`` lists ``(position, name, spark_type)``. Extra trailing fields
    are ignored. With ``required`` a short row or a bad number fails the job,
    otherwise it reads as NULL.
    """
    width = max(pos for pos, _, _ in fields) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.csv(path, schema=schema, sep=sep, header=header, mode="PERMISSIVE")
    cols = []
    for pos, name, dtype in fields:
        value = F.col(f"_c{pos}").try_cast(dtype)
        cols.append((_required(value, name) if required else value).alias(name))
    return raw.select(*cols)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings CSV with a header: user id, movie id, rating and epoch-second time.

    A missing or unparsable field fails the job.
    """
    return read_delimited(
        spark, path,
        [(0, "user_id", "bigint"), (1, "movie_id", "bigint"), (2, "rating", "double"),
         (3, "epoch", "bigint")],
        header=True,
    ).select("user_id", "movie_id", "rating",
             F.timestamp_seconds("epoch").alias("rated_at"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Movie catalog CSV with a header and quoted titles.

    Doubled quotes inside a quoted title are unescaped, blank lines skipped
    and invalid UTF-8 bytes replaced by U+FFFD.
    """
    schema = "movie_id bigint, title string, genres string"
    return spark.read.csv(path, schema=schema, header=True, quote='"', escape='"',
                          encoding="UTF-8", multiLine=False)


def read_piped_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated catalog without header; lines with fewer than two fields are dropped."""
    raw = spark.read.csv(path, schema="movie_id string, title string", sep="|",
                         header=False, quote="")
    return (raw.select(F.col("movie_id").try_cast("bigint").alias("movie_id"), "title")
            .where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text: ``(id, neighbors)`` per valid line; an id may span lines."""
    tokens = adjacency_tokens(F.col("value"))
    return (spark.read.text(path)
            .select(tokens.alias("t"))
            .where(F.col("t").isNotNull())
            .select(F.col("t")[0].alias("id"), F.slice("t", 2, F.size("t")).alias("neighbors")))


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """Name file of lines ``id "NAME"``; malformed lines are dropped."""
    return (spark.read.text(path)
            .select(name_line_id("value").alias("id"), name_line_name("value").alias("name"))
            .where(F.col("id").isNotNull() & F.col("name").isNotNull()))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """Comma file of ``label,x`` points (label first), as doubles; a bad number fails the job."""
    return read_delimited(spark, path, [(0, "label", "double"), (1, "x", "double")])


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One word per line, as stored (no trimming), without repeats."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Spark's own stop words of a language, one ``word`` per row."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(w,) for w in words], "word string")
