"""Structured Streaming jobs.

Each job reads an input table as a file stream, keeps its state in a
checkpoint below ``state_dir`` and writes its output once per micro-batch
id, so stopping and rerunning a job with the same ``state_dir`` resumes
where it stopped with nothing repeated or lost. A job consumes what is available
now and returns its output table. With ``processing_time``, the time between
micro-batches, it returns at once with a :class:`RunningTable`, which reads the
table as it grows and stops the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import hashtags
from marquee.operators.joins import attach_names
from marquee.plans.common import load, run_dir
from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import BatchLog, RunningTable, output, run_stream
from marquee.streaming.sources import read_table_stream
from marquee.streaming.windows import PaneBursts, PaneWindows

HOUR = 3600
DAY = 86400


def _tag_events(time_col: str):
    """Distinct posts (copies share post_id and time) exploded into ``(time_col, tag)``."""

    def prepare(posts: DataFrame) -> DataFrame:
        distinct = posts.dropDuplicates(["post_id", time_col])
        return distinct.select(time_col, F.explode(hashtags("text")).alias("tag"))

    return prepare


def _tag_windows(spark: SparkSession, data_dir: str, job: str, time_col: str, window: int,
                 slide: int, lateness: int | None, k: int | None, state_dir: str | None,
                 max_files_per_trigger: int | None, processing_time: str | None) -> DataFrame | RunningTable:
    order = [F.col("n").desc(), F.col("tag").asc()]
    panes = PaneWindows(spark, run_dir(spark, job, state_dir), time_col, "tag", window, slide,
                        lateness, _tag_events(time_col), order if k else None, k)
    query = panes.run(read_table_stream(spark, data_dir, "posts", max_files_per_trigger), processing_time)
    return output(query, panes.all_windows, processing_time)


def trending_hashtags(spark: SparkSession, data_dir: str, window_seconds: int = 300,
                      slide_seconds: int = 1, k: int = 10, lateness_seconds: int = 3 * HOUR,
                      state_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> DataFrame | RunningTable:
    """Top k tags of every sliding window of post creation time, from the post stream."""
    return _tag_windows(spark, data_dir, "trending_hashtags", "created_at", window_seconds,
                        slide_seconds, lateness_seconds, k, state_dir, max_files_per_trigger, processing_time)


def trending_hashtags_arrival(spark: SparkSession, data_dir: str, window_seconds: int = 300,
                              slide_seconds: int = 1, k: int = 10, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> DataFrame | RunningTable:
    """Top k tags of every sliding window of arrival time (no row is ever late)."""
    return _tag_windows(spark, data_dir, "trending_hashtags_arrival", "received_at",
                        window_seconds, slide_seconds, 0, k, state_dir, max_files_per_trigger, processing_time)


def hashtag_counts_per_minute(spark: SparkSession, data_dir: str, lateness_seconds: int = 3 * HOUR,
                              state_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> DataFrame | RunningTable:
    """Tag counts in one-minute tumbling windows of creation time, from the post stream."""
    return _tag_windows(spark, data_dir, "hashtag_counts_per_minute", "created_at", 60, 60,
                        lateness_seconds, None, state_dir, max_files_per_trigger, processing_time)


def trending_hashtags_panes(spark: SparkSession, data_dir: str, lateness_seconds: int = 3 * HOUR,
                            state_dir: str | None = None, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> DataFrame | RunningTable:
    """Tag counts of every second of creation time, from which longer windows can be added up."""
    panes = PaneWindows(spark, run_dir(spark, "trending_hashtags_panes", state_dir), "created_at",
                        "tag", 1, 1, lateness_seconds, _tag_events("created_at"))
    query = panes.run(read_table_stream(spark, data_dir, "posts", max_files_per_trigger), processing_time)
    return output(query, lambda: panes.current_panes().select(
        F.timestamp_micros("pane_start").alias("pane_start"), "tag", F.col("c").alias("n")), processing_time)


def bursting_hashtags(spark: SparkSession, data_dir: str, window_seconds: int = 300, windows_before: int = 12,
                      min_count: int = 10, rise: int = 3, lateness_seconds: int = 3 * HOUR,
                      state_dir: str | None = None, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> DataFrame | RunningTable:
    """``(window_start, tag, n, n_before)``: tags used far above their own usual level, from the post stream.

    A burst is a window with at least ``min_count`` uses of a tag and more than
    ``rise`` times its mean over the ``windows_before`` before; those hold
    ``n_before`` uses together. A window's bursts are written once it closes.
    """
    bursts = PaneBursts(spark, run_dir(spark, "bursting_hashtags", state_dir), "created_at", "tag",
                        window_seconds * (windows_before + 1), window_seconds, lateness_seconds,
                        _tag_events("created_at"), min_count=min_count, rise=rise)
    query = bursts.run(read_table_stream(spark, data_dir, "posts", max_files_per_trigger), processing_time)
    return output(query, lambda: bursts.all_windows().drop("window_end"), processing_time)


_WINDOW_TAGS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, {t} AS t, text FROM posts),
tags AS (SELECT t, tag FROM (SELECT t, unnest(string_split(text, ' ')) AS tag FROM p) WHERE starts_with(tag, '#')),
w AS (SELECT to_timestamp(s) AS window_start, to_timestamp(s + {w}) AS window_end, tag
      FROM (SELECT tag, unnest(generate_series(
                   (floor(epoch(t) / {s}) * {s} - {w} + {s})::BIGINT,
                   (floor(epoch(t) / {s}) * {s})::BIGINT, {s})) AS s FROM tags)),
c AS (SELECT window_start, window_end, tag, count(*)::BIGINT AS n FROM w GROUP BY ALL)
"""

_RANKED_SQL = """
SELECT window_start, window_end, rank::INTEGER AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM c)
WHERE rank <= 10
"""

TRENDING_HASHTAGS_SQL = _WINDOW_TAGS_SQL.format(t="created_at", w=300, s=1) + _RANKED_SQL
TRENDING_HASHTAGS_ARRIVAL_SQL = _WINDOW_TAGS_SQL.format(t="received_at", w=300, s=1) + _RANKED_SQL
TRENDING_HASHTAGS_PANES_SQL = (_WINDOW_TAGS_SQL.format(t="created_at", w=1, s=1)
                               + "SELECT window_start AS pane_start, tag, n FROM c")
BURSTING_HASHTAGS_SQL = _WINDOW_TAGS_SQL.format(t="created_at", w=300, s=300) + """
SELECT window_start, tag, n, n_before FROM (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY tag ORDER BY window_start
                                  RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0)::BIGINT
              AS n_before FROM c)
WHERE n >= 10 AND 4 * n > n_before
"""
HASHTAG_COUNTS_PER_MINUTE_SQL = _WINDOW_TAGS_SQL.format(t="created_at", w=60, s=60) + "SELECT * FROM c"


def trending_movies_stream(spark: SparkSession, data_dir: str, window_days: int = 7,
                           slide_days: int = 1, k: int = 10, lateness_seconds: int | None = None,
                           state_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> DataFrame | RunningTable:
    """Most-rated movies of every sliding window of rating time, with titles.

    Windows start at UTC midnights. Ratings arrive in user order, not time
    order, so by default no lateness bound applies and windows are final only
    once the input is consumed.
    """
    order = [F.col("n").desc(), F.col("movie_id").desc()]
    panes = PaneWindows(spark, run_dir(spark, "trending_movies_stream", state_dir), "rated_at",
                        "movie_id", window_days * DAY, slide_days * DAY, lateness_seconds,
                        lambda df: df.select("rated_at", "movie_id"), order, k,
                        key_type="long")
    query = panes.run(read_table_stream(spark, data_dir, "ratings", max_files_per_trigger), processing_time)
    return output(query, lambda: attach_names(
        panes.all_windows(), load(spark, data_dir, "movies", "movie_id", "title")).select(
            "window_start", "window_end", "rank", "movie_id", "title", "n"), processing_time)


TRENDING_MOVIES_STREAM_SQL = """
WITH w AS (SELECT to_timestamp(s) AS window_start, to_timestamp(s + 604800) AS window_end, movie_id
           FROM (SELECT movie_id, unnest(generate_series(
                        (floor(epoch(rated_at) / 86400) * 86400 - 518400)::BIGINT,
                        (floor(epoch(rated_at) / 86400) * 86400)::BIGINT, 86400)) AS s FROM ratings)),
c AS (SELECT window_start, window_end, movie_id, count(*)::BIGINT AS n FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id DESC) AS rank FROM c)
SELECT r.window_start, r.window_end, r.rank::INTEGER AS rank, r.movie_id, m.title, r.n
FROM r LEFT JOIN movies m USING (movie_id) WHERE r.rank <= 10
"""


# ---------------------------------------------------------------- running tables

# Micro-batches between snapshots of a running table.
SNAPSHOT_BATCHES = 20


def _running_table(spark: SparkSession, folder: str, stream: DataFrame, keys: Sequence[str],
                   aggs: Sequence[Column], schema: str, processing_time: str | None = None,
                   snapshot_batches: int = SNAPSHOT_BATCHES) -> DataFrame | RunningTable:
    """Maintain per-key aggregates from ``stream`` and return the current table.

    The aggregate runs in update mode: the state store holds the running
    value of every key and each micro-batch emits the keys it changed. Those
    rows are logged once per batch id; the current table is each key's row
    from its latest batch. A snapshot of it every ``snapshot_batches`` batches
    takes the place of all updates before it.
    """
    updates = BatchLog(spark, f"{folder}/updates", schema)
    snapshots = BatchLog(spark, f"{folder}/snapshots", schema)

    def current(upto: int | None = None) -> DataFrame:
        # Updates first: those that a newer snapshot replaces meanwhile are then in that snapshot.
        live = updates.store.completed()
        last = max((r.number for r in snapshots.store.completed() if upto is None or r.number < upto), default=-1)
        later = updates.store.read([r for r in live if r.number > last], f"{schema}, batch_id long")
        rows = later.where(F.col("batch_id") > last).unionByName(snapshots.read(last))
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        latest = F.max_by(F.struct(*values), "batch_id").alias("v")
        return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        updates.append(batch, batch_id)
        if batch_id % snapshot_batches == snapshot_batches - 1:
            snapshots.append(current(batch_id), batch_id)
            snapshots.forget(batch_id)
            updates.forget(batch_id)

    query = run_stream(stream.groupBy(*keys).agg(*aggs), on_batch, f"{folder}/checkpoint",
                       output_mode="update", processing_time=processing_time)
    return output(query, current, processing_time)


def rating_counts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> DataFrame | RunningTable:
    """Running number of rating rows per movie, maintained from the ratings stream."""
    folder = run_dir(spark, "rating_counts_stream", state_dir)
    stream = read_table_stream(spark, data_dir, "ratings", max_files_per_trigger)
    return _running_table(spark, folder, stream, ["movie_id"], [F.count(F.lit(1)).alias("n")],
                          "movie_id long, n long", processing_time)


RATING_COUNTS_STREAM_SQL = "SELECT movie_id, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id"


def purchase_totals_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> DataFrame | RunningTable:
    """Running exact spend per customer, maintained from the purchases stream."""
    folder = run_dir(spark, "purchase_totals_stream", state_dir)
    stream = (read_table_stream(spark, data_dir, "purchases", max_files_per_trigger)
              .where(F.col("amount").isNotNull()))
    return _running_table(spark, folder, stream, ["customer_id"],
                          [F.sum("amount").alias("total")], "customer_id long, total decimal(28,2)",
                          processing_time)


PURCHASE_TOTALS_STREAM_SQL = """
SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
"""


def station_maximum_stream(spark: SparkSession, data_dir: str, kind: str = "PRCP",
                           state_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> DataFrame | RunningTable:
    """Running maximum of one element kind per station, from the readings stream."""
    folder = run_dir(spark, "station_maximum_stream", state_dir)
    stream = (read_table_stream(spark, data_dir, "weather_readings", max_files_per_trigger)
              .where((F.col("kind") == F.lit(kind)) & F.col("value").isNotNull()))
    return _running_table(spark, folder, stream, ["station_id"],
                          [F.max("value").alias("max_value")], "station_id string, max_value double",
                          processing_time)


STATION_MAXIMUM_STREAM_SQL = """
SELECT station_id, max(value) AS max_value FROM weather_readings
WHERE kind = 'PRCP' AND value IS NOT NULL GROUP BY station_id
"""


# ---------------------------------------------------------------- ingest

def ingest_posts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame | RunningTable:
    """Land the post stream in a table holding one row per post_id.

    Each micro-batch drops copies within itself, then drops posts already
    stored: copies share their creation time, so only stored rows within the
    batch's creation-time range are read (row-group statistics prune the
    rest). Output is committed once per batch id.
    """
    folder = run_dir(spark, "ingest_posts_stream", state_dir)
    schema = "post_id long, author_id long, created_at timestamp, received_at timestamp, text string"
    sink = BatchLog(spark, f"{folder}/posts", schema)
    spans = BatchLog(spark, f"{folder}/spans", "low timestamp, high timestamp")

    def record_span(posts: DataFrame, batch_id: int) -> None:
        low, high = posts.agg(F.min("created_at"), F.max("created_at")).first()
        if low is not None:
            spans.append(spark.createDataFrame([(low, high)], "low timestamp, high timestamp"), batch_id)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            # The last run may have stopped between storing the posts and storing their span.
            if not spans.committed(batch_id):
                record_span(sink.read(batch_id), batch_id)
            return
        fresh = batch.dropDuplicates(["post_id"]).persist()
        low, high = fresh.agg(F.min("created_at"), F.max("created_at")).first()
        if low is not None:
            # Only stored batches whose creation-time span overlaps this one can hold copies.
            near = spans.read().where((F.col("low") <= F.lit(high)) & (F.col("high") >= F.lit(low)))
            overlapping = [r["batch_id"] for r in near.select("batch_id").collect()]
            stored = (sink.read(batches=overlapping)
                      .where(F.col("created_at").between(low, high)).select("post_id"))
            sink.append(fresh.join(stored, "post_id", "left_anti"), batch_id)
            record_span(fresh, batch_id)
        fresh.unpersist()

    stream = read_table_stream(spark, data_dir, "posts", max_files_per_trigger)
    query = run_stream(stream.select(*SCHEMAS["posts"].fieldNames()), on_batch, f"{folder}/checkpoint",
                       processing_time=processing_time)
    return output(query, lambda: sink.read().drop("batch_id"), processing_time)


INGEST_POSTS_STREAM_SQL = """
SELECT DISTINCT ON (post_id) post_id, author_id, created_at, received_at, text FROM posts
"""
