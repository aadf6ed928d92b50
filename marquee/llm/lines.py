"""Removal of lines that many documents share, from levelled sorted runs of line hashes.

Each batch of documents becomes a sorted run: one row for each line key with the
number of documents that have it. A key that a stored run already shows to be
common is anti-joined away before a batch adds its own run. When a level holds
``fanout`` runs they are merged into one run of the next level. A key's count is
the sum over all runs, whatever batch or level they are in.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import WHITE_SPACE, lower_ascii, text_key, written
from marquee.session import fresh_dir

_RUN = "high long, low long, n_docs long"


def _lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """What is compared of a line: no white space at either end, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed(keys: DataFrame, min_chars: int) -> DataFrame:
    """``keys`` with the 128-bit hash of each ``key``; those below ``min_chars`` go."""
    return (keys.where(F.length("key") >= min_chars)
            .withColumn("high", F.xxhash64("key"))
            .withColumn("low", F.xxhash64(F.lit(1), F.col("key"))).drop("key"))


class LineRuns:
    """Sorted runs of line keys below ``folder``, for documents that arrive in batches."""

    def __init__(self, spark: SparkSession, folder: str | None = None, min_docs: int = 10,
                 min_chars: int = 1, fanout: int = 4):
        self.spark, self.min_docs, self.min_chars, self.fanout = spark, min_docs, min_chars, fanout
        self.folder = folder or fresh_dir(spark, "llm/line-runs")
        self.levels: dict[int, list[str]] = defaultdict(list)
        self._written = 0

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_RUN).parquet(*paths)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self._written:05d}"
        counts.sortWithinPartitions("high", "low").write.mode("errorifexists").parquet(path)
        self._written += 1
        self.levels[level].append(path)

    def _paths(self) -> list[str]:
        return [path for paths in self.levels.values() for path in paths]

    def add(self, docs: DataFrame) -> None:
        """Add a batch; a line counts once for each document (row) that has it."""
        keys = F.array_distinct(F.transform(_lines(F.col("text")), _key))
        counts = (_hashed(docs.select(F.explode(keys).alias("key")), self.min_chars)
                  .groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs")))
        if self._paths():
            common = self._read(self._paths()).where(F.col("n_docs") >= self.min_docs)
            counts = counts.join(common, ["high", "low"], "left_anti")
        self._write(counts, 0)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._read(self.levels[level]).groupBy("high", "low").agg(
                F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1

    def common(self) -> DataFrame:
        """``(high, low)`` of every key found in at least ``min_docs`` documents."""
        if not self._paths():
            return self.spark.createDataFrame([], "high long, low long")
        return (self._read(self._paths()).groupBy("high", "low").agg(F.sum("n_docs").alias("n"))
                .where(F.col("n") >= self.min_docs).select("high", "low"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``(doc, n_lines, n_dropped)``: ``docs`` without the lines of common keys.

        ``doc`` is a struct of all columns of ``docs``, so that no name can
        clash; its ``text`` is what stays, joined by line feeds, or the text as
        it was (null included) when no line goes. One row for each row of
        ``docs``, repeated rows included.
        """
        common = written(self.common(), "common-lines")
        places = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                             F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        places = _hashed(places.withColumn("key", _key(F.col("line"))).drop("line"),
                         self.min_chars)
        dropped = (places.join(common, ["high", "low"]).groupBy("doc_id", "text_key")
                   .agg(F.sort_array(F.collect_set("place")).alias("places")))
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        same = (F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                & (text_key(F.col("doc.text")) == F.col("text_key")))
        lines = _lines(F.col("doc.text"))
        return (rows.join(dropped, same, "left")
                .withColumn("n_lines", F.size(lines).cast("long"))
                .withColumn("n_dropped", F.coalesce(F.size("places"), F.lit(0)).cast("long"))
                .withColumn("doc", F.when(F.col("places").isNull(), F.col("doc")).otherwise(
                    F.col("doc").withField("text", F.array_join(_kept(lines, F.col("places")), "\n"))))
                .select("doc", "n_lines", "n_dropped"))


def _kept(lines: Column, places: Column) -> Column:
    """``lines`` without those at the sorted 0-based ``places``: the stretches between them."""
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    stretches = F.transform(
        F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("before"),
                     F.slice(edges, 2, F.size(edges) - 1).alias("after")),
        lambda e: F.slice(lines, e["before"] + 2, e["after"] - e["before"] - 1))
    return F.flatten(stretches)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without every line whose key is found in at least ``min_docs`` documents.

    The columns stay as they are, but ``n_chars``, if there is one, is the new
    length of a text that lost lines. A text that loses all lines is empty.
    """
    runs = LineRuns(docs.sparkSession, min_docs=min_docs, min_chars=min_chars)
    runs.add(docs)
    cleaned = runs.clean(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("doc", F.when(F.col("n_dropped") == 0, F.col("doc")).otherwise(
            F.col("doc").withField("n_chars", F.length("doc.text").cast(kind))))
    return cleaned.select("doc.*")
