"""Sliding-window counts from panes.

A sliding window of length ``window`` advancing by ``slide`` is the sum of
``window / slide`` consecutive panes of length ``slide``. The stream counts
panes only and logs, with each micro-batch, the panes that changed; a pane's
count never falls, so its largest logged count is the current one. Panes that
lie further back than the allowed lateness are final. Each micro-batch writes
the windows that became final with it, and windows still open are derived from
the same log, so the input is never read a second time. Compared with letting
the stream aggregate every overlapping window, state and shuffled rows shrink
by the factor ``window / slide`` (300 for five minutes sliding by a second).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.summaries import top_k_per_group
from marquee.session import checkpoint_root
from marquee.streaming.sinks import BatchLog, run_stream

US = 1_000_000


def pane_start(ts: Column, pane_seconds: int) -> Column:
    """Start (epoch microseconds) of the epoch-aligned pane holding ``ts``."""
    step = pane_seconds * US
    return F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step)


def windows_from_panes(panes: DataFrame, key: str, window_seconds: int, slide_seconds: int,
                       end_after: int | None, end_upto: int | None,
                       order: Sequence[Column] | None = None, k: int | None = None,
                       block_seconds: int | None = None, task_panes: int = 5_000) -> DataFrame:
    """``(window_start, window_end, [rank,] key, n)`` for windows ending in ``(end_after, end_upto]``.

    ``panes`` holds ``(pane_start long micros, key, c)``. Window starts are
    cut into blocks (an hour, or one window if longer, by default) and each
    pane is routed to the one or two blocks whose windows it feeds. A key's count
    changes only where a pane enters or leaves the window, so it is summed there and then
    repeated for the windows up to the next change. The keys of a block are split
    over as many tasks as its panes need, about ``task_panes`` for each, so a burst that
    puts most rows in one hour is shared. With ``k``, each task keeps its
    k best keys per window before the rows are shuffled by window for the
    final ranking; few tasks for a block thus mean few rows to rank.
    """
    width, step = window_seconds * US, slide_seconds * US
    block = (block_seconds or max(3600, window_seconds) // slide_seconds * slide_seconds) * US
    if block % step or block < width:
        raise ValueError("a block must be a multiple of the slide and at least one window long")
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(panes.sparkSession)
    first = F.col("pane_start") - F.lit(width - step)
    routed = (panes.checkpoint(eager=True).select(key, "c", "pane_start", F.explode(F.sequence(
        F.floor(first / F.lit(block)), F.floor(F.col("pane_start") / F.lit(block)))).alias("block")))
    most = routed.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    shares = F.pmod(F.xxhash64(key), F.lit(1 + most // task_panes))
    low = F.greatest(first, F.col("block") * F.lit(block))
    high = F.least(F.col("pane_start"), (F.col("block") + 1) * F.lit(block) - F.lit(step))
    changes = F.array(F.struct(low.alias("ws"), F.col("c").alias("change")),
                      F.struct((high + F.lit(step)).alias("ws"), (-F.col("c")).alias("change")))
    by_key = Window.partitionBy("block", "share", key).orderBy("ws")
    levels = (routed.withColumn("share", shares).repartition(parts, "block", "share")
              .select("block", "share", key, F.inline(changes))
              .groupBy("block", "share", key, "ws").agg(F.sum("change").alias("change"))
              .select("block", key, "ws", F.sum("change").over(by_key).cast("bigint").alias("n"),
                      F.lead("ws").over(by_key).alias("next")).where(F.col("n") > 0))
    counts = levels.select("block", key, "n", F.explode(
        F.sequence("ws", F.col("next") - F.lit(step), F.lit(step))).alias("ws"))
    if end_after is not None:
        counts = counts.where(F.col("ws") + F.lit(width) > F.lit(end_after))
    if end_upto is not None:
        counts = counts.where(F.col("ws") + F.lit(width) <= F.lit(end_upto))
    cols = [F.timestamp_micros("ws").alias("window_start"),
            F.timestamp_micros(F.col("ws") + F.lit(width)).alias("window_end")]
    if k:
        ranked = top_k_per_group(counts, ["block", "ws"], order, k)
        return ranked.select(*cols, F.col("rank").cast("int"), key, "n")
    return counts.select(*cols, key, "n")


def sliding_counts(events: DataFrame, time_col: str, key: str, window_seconds: int,
                   slide_seconds: int, k: int | None = None,
                   order: Sequence[Column] | None = None) -> DataFrame:
    """Counts per key in every sliding window of a batch of events, optionally top k.

    The batch counterpart of :class:`PaneWindows`: events are summed into
    panes one slide long, then spread over their windows.
    """
    panes = (events.groupBy(pane_start(F.col(time_col), slide_seconds).alias("pane_start"), key)
             .agg(F.count(F.lit(1)).alias("c")))
    return windows_from_panes(panes, key, window_seconds, slide_seconds, None, None, order, k)


@dataclass
class PaneWindows:
    """A windowed count (optionally top-k per window) maintained from a stream.

    ``prepare`` turns input rows into ``(time_col, key)`` events; it is applied
    after the watermark, so it may drop duplicates with state bounded by it.
    Without ``lateness_seconds`` no row is late and no window ever final.
    """

    spark: SparkSession
    state_dir: str
    time_col: str
    key: str
    window_seconds: int
    slide_seconds: int
    lateness_seconds: int | None
    prepare: Callable[[DataFrame], DataFrame]
    order: Sequence[Column] | None = None
    k: int | None = None

    key_type: str = "string"

    def __post_init__(self):
        if self.window_seconds % self.slide_seconds:
            raise ValueError("the window length must be a multiple of the slide")
        self._logs(self.key_type)
        self._known = None

    # ------------------------------------------------------------ helpers

    def _logs(self, key_type: str):
        self.panes = BatchLog(self.spark, f"{self.state_dir}/panes",
                              f"pane_start long, {self.key} {key_type}, c long")
        cols = "window_start timestamp, window_end timestamp"
        ranked = ", rank int" if self.k else ""
        self.windows = BatchLog(self.spark, f"{self.state_dir}/windows",
                                f"{cols}{ranked}, {self.key} {key_type}, n long")
        self.frontiers = BatchLog(self.spark, f"{self.state_dir}/frontiers", "newest long, frontier long")

    def _windows(self, panes: DataFrame, end_after: int | None,
                 end_upto: int | None) -> DataFrame:
        return windows_from_panes(panes, self.key, self.window_seconds, self.slide_seconds,
                                  end_after, end_upto, self.order, self.k)

    def _marks(self) -> tuple[int | None, dict[int, int]]:
        """The frontier, and the newest pane of each batch that can still feed an open window.

        Without a frontier every window is open, and no batch is listed.
        Read once, then replaced as a whole, so that a caller who reads windows
        while the stream runs sees both as of the same batch.
        """
        if self._known is None:
            marks = self.frontiers.read()
            frontier = marks.agg(F.max("frontier")).first()[0]
            fed = [] if frontier is None else marks.where(
                F.col("newest") >= frontier - self.window_seconds * US).collect()
            self._known = frontier, {r["batch_id"]: r["newest"] for r in fed}
        return self._known

    def current_panes(self, low: int | None = None, batches: Iterable[int] = ()) -> DataFrame:
        """``(pane_start, key, c)``: the counts so far, of all panes or of those from ``low`` (microseconds) on.

        With ``low``, only ``batches`` are read: those that changed such a pane.
        """
        if low is None:
            rows = self.panes.read()
        else:
            rows = self.panes.read(batches=batches).where(F.col("pane_start") >= F.lit(low))
        return rows.groupBy("pane_start", self.key).agg(F.max("c").alias("c"))

    # ------------------------------------------------------------ stream

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.frontiers.committed(batch_id):
            return
        panes = batch.select(F.unix_micros("window.start").alias("pane_start"), self.key, F.col("c"))
        seen = self.panes.append(panes, batch_id, {"newest": F.max("pane_start")})
        newest = (seen["newest"] if "newest" in seen
                  else self.panes.read(batch_id).agg(F.max("pane_start")).first()[0])
        if newest is None:
            return
        before, fed = self._marks()
        fed, frontier = {**fed, batch_id: newest}, before
        if self.lateness_seconds is not None:
            final = newest - self.lateness_seconds * US
            frontier = final if before is None else max(before, final)
        if frontier != before:
            low = None if before is None else before - self.window_seconds * US
            self.windows.append(self._windows(self.current_panes(low, fed), before, frontier), batch_id)
        self.frontiers.append(self.spark.createDataFrame(
            [(newest, frontier)], "newest long, frontier long"), batch_id)
        self._known = frontier, {} if frontier is None else {
            b: n for b, n in fed.items() if n >= frontier - self.window_seconds * US}

    def run(self, source: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Consume ``source``, resuming from the checkpoint.

        Takes what is there now, or with ``processing_time`` (the time between
        micro-batches) returns a query that runs until it is stopped.
        """
        lateness = self.lateness_seconds if self.lateness_seconds is not None else 36500 * 86400
        # Spark drops rows at the watermark itself; a slide more keeps those of the newest pane.
        events = self.prepare(source.withWatermark(self.time_col, f"{lateness + self.slide_seconds} seconds"))
        panes = (events.groupBy(F.window(self.time_col, f"{self.slide_seconds} seconds"), self.key)
                 .agg(F.count(F.lit(1)).alias("c")))
        return run_stream(panes, self._on_batch, f"{self.state_dir}/checkpoint", output_mode="update",
                          processing_time=processing_time)

    def all_windows(self) -> DataFrame:
        """Every window so far: those written as final and, from the same panes, those still open."""
        frontier, fed = self._marks()
        if frontier is None:
            return self._windows(self.current_panes(), None, None)
        still_open = self._windows(self.current_panes(frontier - self.window_seconds * US, fed), frontier, None)
        # A batch that is being written may have stored windows beyond this frontier already.
        final = self.windows.read().where(F.unix_micros("window_end") <= F.lit(frontier))
        return final.drop("batch_id").unionByName(still_open)


@dataclass
class PaneBursts(PaneWindows):
    """Panes in which a key is found far more often than in the panes before, maintained from a stream.

    A window is a pane together with those it is compared with, so it becomes
    final with that pane. ``n`` is the key's count in the pane and ``n_before`` in
    the others; a burst has at least ``min_count`` and more than ``rise`` times the
    mean of the others. Panes without the key count as zero.
    """

    min_count: int = 10
    rise: int = 3

    def _logs(self, key_type: str):
        super()._logs(key_type)
        self.windows = BatchLog(self.spark, f"{self.state_dir}/windows", "window_start timestamp, "
                                f"window_end timestamp, {self.key} {key_type}, n long, n_before long")

    def _windows(self, panes: DataFrame, end_after: int | None, end_upto: int | None) -> DataFrame:
        step, before = self.slide_seconds * US, self.window_seconds // self.slide_seconds - 1
        earlier = Window.partitionBy(self.key).orderBy("pane_start").rangeBetween(-before * step, -1)
        end = F.col("pane_start") + F.lit(step)
        found = (panes.withColumn("n_before", F.coalesce(F.sum("c").over(earlier), F.lit(0)))
                 .where((F.col("c") >= self.min_count) & (F.col("c") * before > F.col("n_before") * self.rise)))
        if end_after is not None:
            found = found.where(end > F.lit(end_after))
        if end_upto is not None:
            found = found.where(end <= F.lit(end_upto))
        return found.select(F.timestamp_micros("pane_start").alias("window_start"),
                            F.timestamp_micros(end).alias("window_end"), self.key, F.col("c").alias("n"), "n_before")
