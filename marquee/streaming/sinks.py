"""Idempotent micro-batch sinks and the stream runner."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.rounds import RoundStore


# Tables of single micro-batches that a log keeps before it merges them.
MERGED_BATCHES = 100


class BatchLog:
    """A table appended to once per micro-batch, exactly once per batch id.

    A replayed batch whose output is already committed is skipped; a batch
    that died half-written left no marker and is written again in a new
    attempt folder. Every row carries the id of the batch that wrote it. Old
    batches are merged, ``merged_batches`` tables at a time, so that a job that
    runs for months lists and reads few tables.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merged_batches: int | None = None):
        self.merged_batches = merged_batches or MERGED_BATCHES
        self.store = RoundStore(spark, path)
        self.spark = spark
        self.schema = schema

    def committed(self, batch_id: int) -> bool:
        return self.store.find(batch_id) is not None

    def append(self, df: DataFrame, batch_id: int, metrics: dict | None = None) -> dict:
        """Commit ``df`` as batch ``batch_id`` unless already committed; returns its metrics."""
        done = self.store.find(batch_id)
        if done is None:
            done = self.store.write(batch_id, df.withColumn("batch_id", F.lit(batch_id).cast("long")),
                                    metrics)
            self.store.merge(self.merged_batches)
        return done.metrics

    def forget(self, before: int) -> None:
        """Leave batches before ``before`` out of later reads; their files stay."""
        done = self.store.completed()
        kept = [r for r in done if r.number >= before] or done[-1:]
        if len(kept) < len(done):
            self.store.replace(kept)

    def read(self, batch_id: int | None = None,
             batches: Iterable[int] | None = None) -> DataFrame:
        """All committed batches, only ``batch_id``, or only the ids in ``batches``."""
        done, schema = self.store.completed(), f"{self.schema}, batch_id long"
        if batch_id is not None:
            batches = [batch_id]
        if batches is None:
            return self.store.read(done, schema)
        wanted = sorted(set(batches))
        done = [r for r in done if bisect_right(wanted, r.number) > bisect_left(wanted, r.first_number)]
        rows = self.store.read(done, schema)
        return rows.where(F.col("batch_id").isin(wanted)) if any(r.level for r in done) else rows


@dataclass
class RunningTable:
    """A stream job that keeps running, and the table it maintains."""
    query: StreamingQuery
    read: Callable[[], DataFrame]   # the table as of the last committed micro-batch

    def stop(self) -> None:
        self.query.stop()


def output(query: StreamingQuery, read: Callable[[], DataFrame],
           processing_time: str | None) -> DataFrame | RunningTable:
    """What a stream job returns: its table once all input is taken, or a handle if it runs on."""
    return RunningTable(query, read) if processing_time else read()


def run_stream(df: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Run ``df`` with a ``foreachBatch`` handler and a checkpoint folder.

    Without ``processing_time`` it processes what is available and returns when
    that is done (``availableNow``); with it, it returns at once and starts a
    micro-batch that often until the query is stopped. A restart with the same
    checkpoint resumes from the last committed batch.
    """
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query
