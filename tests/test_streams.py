"""Stream jobs: equal to their batch definition across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import streams as ST
from tests.compare import assert_same_rows


def split_table(source_dir: str, target_dir: str, name: str, parts: int, sort_by: str | None,
                first: int | None = None) -> None:
    """Copy table ``name`` into ``target_dir/name.parquet/`` as ``parts`` files (the first ``first``)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        part = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), part)
        # Files with equal time stamps may arrive in any order, and then hold late rows.
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))


def stage(tmp_path, data_dir, name, sort_by, parts, first):
    target = str(tmp_path / "tables")
    split_table(data_dir, target, name, parts, sort_by, first)
    for other in ("movies",):
        src = os.path.join(data_dir, f"{other}.parquet")
        if not os.path.exists(os.path.join(target, f"{other}.parquet")):
            shutil.copy(src, os.path.join(target, f"{other}.parquet"))
    return target


CASES = [
    ("trending_hashtags", "posts", "received_at"),
    ("hashtag_counts_per_minute", "posts", "received_at"),
    ("trending_hashtags_panes", "posts", "received_at"),
    ("trending_hashtags_arrival", "posts", "received_at"),
    ("bursting_hashtags", "posts", "received_at"),
    ("trending_movies_stream", "ratings", None),
    ("rating_counts_stream", "ratings", None),
    ("purchase_totals_stream", "purchases", None),
    ("station_maximum_stream", "weather_readings", None),
    ("ingest_posts_stream", "posts", "received_at"),
]


@pytest.mark.parametrize("job,table,order", CASES, ids=[c[0] for c in CASES])
def test_restart_equals_batch(spark, data_dir, tmp_path, job, table, order):
    fn = getattr(ST, job)
    state = str(tmp_path / "state")
    target = stage(tmp_path, data_dir, table, order, parts=4, first=2)
    fn(spark, target, state_dir=state, max_files_per_trigger=1).count()
    stage(tmp_path, data_dir, table, order, parts=4, first=None)
    result = fn(spark, target, state_dir=state, max_files_per_trigger=1)
    duck = duck_for_split(target)
    assert_same_rows(result, duck.sql(getattr(ST, f"{job.upper()}_SQL")))
    again = fn(spark, target, state_dir=state, max_files_per_trigger=1)
    assert again.count() == result.count()


def duck_for_split(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in os.listdir(folder):
        name = entry.replace(".parquet", "")
        path = os.path.join(folder, entry)
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def test_a_small_block_of_windows_is_counted_in_one_task(spark):
    from marquee.streaming.windows import US, windows_from_panes

    rows = [(t, f"#{tag}", 1 + (t + tag) % 3) for t in range(3600, 3640) for tag in range(30) if (t * tag) % 4 < 3]
    panes = spark.createDataFrame([(t * US, tag, c) for t, tag, c in rows], "pane_start long, tag string, c long")
    expected = {}
    for t, tag, c in rows:
        for start in range(t - 4, t + 1):
            expected[start, tag] = expected.get((start, tag), 0) + c
    for task_panes in (5000, 100):
        found = windows_from_panes(panes, "tag", 5, 1, None, None, task_panes=task_panes).select(
            F.unix_seconds("window_start").alias("start"), "tag", "n", F.spark_partition_id().alias("task")).collect()
        assert {(r["start"], r["tag"]): r["n"] for r in found} == expected and len(found) == len(expected)
        tasks = {r["task"] for r in found if r["start"] >= 3600}
        assert len(tasks) == 1 if task_panes == 5000 else len(tasks) > 1


def test_sliding_counts_fixture(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import hashtags
    from marquee.streaming.windows import sliding_counts

    posts = spark.createDataFrame([(0, "#a #A #a"), (200, "x#a #a, #"), (300, "#a")], "s long, text string")
    events = posts.select(F.timestamp_seconds("s").alias("ts"), F.explode(hashtags("text")).alias("tag"))
    counts = sliding_counts(events, "ts", "tag", 300, 100)
    got = {(r["window_start"].timestamp(), r["tag"]): r["n"] for r in counts.collect()}
    assert {t: n for (s, t), n in got.items() if s == 0} == {"#a": 2, "#A": 1, "#a,": 1, "#": 1}
    assert {t: n for (s, t), n in got.items() if s == 100} == {"#a": 1, "#a,": 1, "#": 1}


def test_late_post_is_dropped_consistently(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    base = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    schema = pa.schema([("post_id", pa.int64()), ("author_id", pa.int64()),
                        ("created_at", pa.timestamp("us", tz="UTC")),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("text", pa.string())])
    # Made-up posts: two on-time files, then a file with one post created six hours earlier.
    files = [
        [(1, 1, base, base, "#x #y"), (2, 1, base + dt.timedelta(seconds=30), base + dt.timedelta(seconds=31), "#x")],
        [(3, 2, base + dt.timedelta(hours=5), base + dt.timedelta(hours=5), "#z")],
        [(4, 3, base - dt.timedelta(hours=1), base + dt.timedelta(hours=5, minutes=1), "#late"),
         (5, 3, base + dt.timedelta(hours=5, seconds=10), base + dt.timedelta(hours=5, seconds=11), "#z")],
    ]
    folder = tmp_path / "tables" / "posts.parquet"
    folder.mkdir(parents=True)
    for i, rows in enumerate(files):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        part = folder / f"part-{i:05d}.parquet"
        pq.write_table(table, str(part))
        # Files are taken by their age; those written within a millisecond would come in any order.
        os.utime(part, (base.timestamp() + i, base.timestamp() + i))
    got = ST.trending_hashtags(spark, str(tmp_path / "tables"), state_dir=str(tmp_path / "state"),
                               max_files_per_trigger=1)
    duck = duck_for_split(str(tmp_path / "tables"))
    with_late = ST.TRENDING_HASHTAGS_SQL
    without_late = with_late.replace("FROM posts)", "FROM posts WHERE post_id <> 4)")
    assert_same_rows(got, duck.sql(without_late))


def test_ingest_survives_a_stop_between_its_commits(spark, tmp_path, small_dir, monkeypatch):
    target, state = stage(tmp_path, small_dir, "posts", "received_at", 2, 1), str(tmp_path / "state")
    append = ST.BatchLog.append

    def stopped(log, df, batch_id, metrics=None):
        if "spans" in log.store.state_dir:
            raise RuntimeError("made-up stop")
        return append(log, df, batch_id, metrics)

    monkeypatch.setattr(ST.BatchLog, "append", stopped)
    with pytest.raises(Exception, match="made-up stop"):
        ST.ingest_posts_stream(spark, target, state_dir=state, max_files_per_trigger=1)
    monkeypatch.undo()
    # Every post is delivered again.
    first = os.path.join(target, "posts.parquet", "part-00000.parquet")
    shutil.copy(first, first.replace("00000", "00009"))
    posts = ST.ingest_posts_stream(spark, target, state_dir=state, max_files_per_trigger=1)
    assert posts.count() == posts.select("post_id").distinct().count() > 0


def test_running_table_reads_snapshots(spark, tmp_path, small_dir):
    from pyspark.sql import functions as F

    from marquee.streaming.sources import read_table_stream

    target = stage(tmp_path, small_dir, "ratings", None, 5, None)
    folder = str(tmp_path / "state")

    def run():
        stream = read_table_stream(spark, target, "ratings", 1)
        return ST._running_table(spark, folder, stream, ["movie_id"], [F.count(F.lit(1)).alias("n")],
                                 "movie_id long, n long", snapshot_batches=2)

    table = run()
    replaced = [t for t in os.listdir(f"{folder}/updates/tables") if t < "r00004"]
    assert len(replaced) == 4 and not any(t in f for t in replaced for f in table.inputFiles())
    duck = duck_for_split(target)
    assert_same_rows(table, duck.sql(ST.RATING_COUNTS_STREAM_SQL))
    assert_same_rows(run(), duck.sql(ST.RATING_COUNTS_STREAM_SQL))


@pytest.mark.parametrize("job,table,order", [c for c in CASES if c[0] in {
    "trending_hashtags", "trending_hashtags_arrival", "ingest_posts_stream"}])
def test_merged_batches_change_no_result(spark, small_dir, tmp_path, monkeypatch, job, table, order):
    from marquee.streaming import sinks

    monkeypatch.setattr(sinks, "MERGED_BATCHES", 2)
    fn, state = getattr(ST, job), str(tmp_path / "state")
    target = stage(tmp_path, small_dir, table, order, parts=7, first=4)
    fn(spark, target, state_dir=state, max_files_per_trigger=1).count()
    stage(tmp_path, small_dir, table, order, parts=7, first=None)
    result = fn(spark, target, state_dir=state, max_files_per_trigger=1)
    assert_same_rows(result, duck_for_split(target).sql(getattr(ST, f"{job.upper()}_SQL")))


def test_a_log_of_many_batches_lists_few_tables(spark, tmp_path):
    from marquee.streaming.sinks import BatchLog

    def log():
        return BatchLog(spark, str(tmp_path / "log"), "x long", merged_batches=3)

    first = log()
    for batch in range(11):
        first.append(spark.range(batch, batch + 1).withColumnRenamed("id", "x"), batch)
    again = log()
    # Steps 0-8 were merged twice, 9 and 10 not yet.
    assert [(r.first_number, r.number) for r in again.store.completed()] == [(0, 8), (9, 9), (10, 10)]
    assert sorted(map(tuple, again.read().collect())) == [(i, i) for i in range(11)]
    assert {r["x"] for r in again.read(batches=[4, 10, 99]).collect()} == {4, 10}
    assert again.committed(5) and not again.committed(11)
    again.append(spark.range(1).withColumnRenamed("id", "x"), 5)
    again.forget(10)
    assert again.read().count() == log().read().count() == 1


def test_posts_that_arrive_together_count_in_every_batch(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    folder = tmp_path / "landing zone" / "posts.parquet"
    folder.mkdir(parents=True)
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    counts = []
    for i in range(3):
        pq.write_table(pa.table({"post_id": pa.array([i]), "author_id": pa.array([1]), "text": ["#tag"],
                                 "created_at": pa.array([at], pa.timestamp("us", "UTC")),
                                 "received_at": pa.array([at], pa.timestamp("us", "UTC"))}),
                       folder / f"part-{i}.parquet")
        rows = ST.trending_hashtags_arrival(spark, str(tmp_path / "landing zone"), state_dir=str(tmp_path / "state"))
        counts.append({r["n"] for r in rows.collect()})
    assert counts == [{1}, {2}, {3}]


def test_a_single_file_below_a_folder_with_a_blank_is_streamed(spark, tmp_path, small_dir):
    from marquee.streaming.sources import read_table_stream

    target = tmp_path / "with blank"
    target.mkdir()
    shutil.copy(os.path.join(small_dir, "posts.parquet"), target / "posts.parquet")
    posts = read_table_stream(spark, str(target), "posts")
    query = posts.writeStream.format("memory").queryName("blank_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("blank_folder").count() == pq.read_table(target / "posts.parquet").num_rows


def test_a_running_job_takes_new_files_until_it_is_stopped(spark, tmp_path, small_dir):
    import time

    target = stage(tmp_path, small_dir, "ratings", None, 2, 1)
    job = ST.rating_counts_stream(spark, target, state_dir=str(tmp_path / "state"), processing_time="200 milliseconds")
    try:
        job.query.processAllAvailable()
        first = job.read().groupBy().sum("n").first()[0]
        stage(tmp_path, small_dir, "ratings", None, 2, None)
        deadline = time.time() + 60
        while job.read().groupBy().sum("n").first()[0] == first and time.time() < deadline:
            time.sleep(0.5)
        job.query.processAllAvailable()
        assert job.query.isActive and first > 0
        assert_same_rows(job.read(), duck_for_split(target).sql(ST.RATING_COUNTS_STREAM_SQL))
    finally:
        job.stop()
    assert not job.query.isActive


def test_bursts_are_measured_against_the_hour_before(spark, tmp_path):
    import datetime as dt

    # Made-up posts: a tag at 4 uses in each of twelve windows, then at 12 (no burst) or 13 (a burst).
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    uses = [("#steady", w, 4) for w in range(12)] + [("#steady", 12, 12)]
    uses += [("#rising", w, 4) for w in range(12)] + [("#rising", 12, 13), ("#Rising", 12, 9), ("#late", 30, 10)]
    times = sorted((start + dt.timedelta(seconds=300 * w + i), tag) for tag, w, n in uses for i in range(n))
    rows = [(i, 1, at, at, f"so {tag}") for i, (at, tag) in enumerate(times)]
    schema = "post_id long, author_id long, created_at timestamp, received_at timestamp, text string"
    source, state = str(tmp_path / "posts.parquet"), str(tmp_path / "state")
    for part in (rows[:60], rows[60:90], rows[90:]):
        spark.createDataFrame(part + part[:3], schema).coalesce(1).write.mode("append").parquet(source)
        got = ST.bursting_hashtags(spark, str(tmp_path), lateness_seconds=600, state_dir=state)
    assert sorted((r["tag"], r["n"], r["n_before"]) for r in got.collect()) == [("#late", 10, 0), ("#rising", 13, 48)]
