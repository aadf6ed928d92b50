"""Rating and catalog jobs against their reference SQL, on normal and odd tables."""

from __future__ import annotations

import re

import pytest

from marquee.plans import ratings as R
from tests.compare import assert_same_rows

CASES = [
    (R.rating_history_features, R.RATING_HISTORY_FEATURES_SQL, False),
    (R.popular_movies, R.POPULAR_MOVIES_SQL, True),
    (R.popular_movies_named, R.POPULAR_MOVIES_NAMED_SQL, True),
    (R.popular_by_distinct_raters, R.POPULAR_BY_DISTINCT_RATERS_SQL, False),
    (R.top_rated_movies, R.TOP_RATED_MOVIES_SQL, False),
    (R.movie_rating_stats, R.MOVIE_RATING_STATS_SQL, False),
    (R.user_activity, R.USER_ACTIVITY_SQL, False),
    (R.monthly_rating_counts, R.MONTHLY_RATING_COUNTS_SQL, False),
    (R.rating_histogram, R.RATING_HISTOGRAM_SQL, False),
    (R.user_history, R.USER_HISTORY_SQL, False),
    (R.popular_movies_per_genre, R.POPULAR_MOVIES_PER_GENRE_SQL, False),
    (R.genre_rating_counts, R.GENRE_RATING_COUNTS_SQL, False),
    (R.release_year_popularity, R.RELEASE_YEAR_POPULARITY_SQL, False),
    (R.cold_start_movies, R.COLD_START_MOVIES_SQL, False),
    (R.orphan_ratings, R.ORPHAN_RATINGS_SQL, False),
    (R.latest_ratings, R.LATEST_RATINGS_SQL, False),
    (R.upsert_ratings, R.LATEST_RATINGS_SQL, False),
    (R.rater_retention, R.RATER_RETENTION_SQL, False),
    (R.load_ratings, R.LOAD_RATINGS_SQL, False),
    (R.load_movie_catalog, R.LOAD_MOVIE_CATALOG_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, data_dir), duck.sql(sql), ordered=ordered)


def test_popularity_leaders_counts(spark, data_dir, duck):
    got = R.popularity_leaders(spark, data_dir).collect()
    counts = dict(duck.sql("SELECT movie_id, count(*) FROM ratings GROUP BY 1").fetchall())
    tenth = sorted(counts.values(), reverse=True)[9]
    assert len(got) == 10
    assert all(r["n"] == counts[r["movie_id"]] and r["n"] >= tenth for r in got)


def test_upsert_is_idempotent(spark, data_dir, tmp_path):
    table = R.StoredRatings(spark, str(tmp_path / "stored"))
    R.upsert_ratings(spark, data_dir, out_dir=str(tmp_path / "stored"))
    first = table.read().collect()
    table.merge(R.load(spark, data_dir, "ratings"))
    assert first and sorted(table.read().collect()) == sorted(first)


def _exact_distinct(duck, key, value):
    return dict(duck.sql(f"SELECT {key}, count(DISTINCT {value}) FROM ratings GROUP BY 1").fetchall())


def test_approx_distinct_raters_within_bound(spark, data_dir, duck):
    exact = _exact_distinct(duck, "movie_id", "user_id")
    got = {r["movie_id"]: r["raters_estimate"] for r in R.approx_distinct_raters(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_median_within_rank_bound(spark, data_dir, duck):
    values = {}
    for m, v in duck.sql("SELECT movie_id, list(rating ORDER BY rating) FROM ratings "
                         "WHERE rating IS NOT NULL GROUP BY 1").fetchall():
        values[m] = v
    got = {r["movie_id"]: r["median_estimate"] for r in R.approx_median_rating(spark, data_dir).collect()}
    assert set(got) == set(values)
    for m, v in values.items():
        n = len(v)
        r, d = -(-n // 2), int(0.01 * n)
        assert v[max(1, r - d) - 1] <= got[m] <= v[min(n, r + d) - 1], m


def test_load_ratings_report_covers_input(spark, data_dir, duck, tmp_path):
    clean = R.load_ratings(spark, data_dir, out_dir=str(tmp_path / "run"))
    report = spark.read.parquet(str(tmp_path / "run" / "report")).first()
    assert report["read"] == duck.sql("SELECT count(*) FROM ratings").fetchall()[0][0]
    assert report["written"] == clean.count()
    quarantined = spark.read.parquet(str(tmp_path / "run" / "quarantine")).count()
    assert report["quarantined"] == quarantined
    assert clean.count() == clean.distinct().count()


def test_merging_twice_changes_nothing(spark, small_dir, tmp_path):
    from marquee.plans import ratings as R

    first = sorted(map(tuple, R.upsert_ratings(spark, small_dir, out_dir=str(tmp_path / "t")).collect()))
    again = sorted(map(tuple, R.upsert_ratings(spark, small_dir, out_dir=str(tmp_path / "t")).collect()))
    assert first == again and first


def test_a_gap_of_a_day_opens_a_session(spark, tmp_path):
    from pyspark.sql import functions as F

    from marquee.plans import ratings as R

    rows = [(1, 5, 0), (1, 6, 86399), (1, 6, 86399 + 86400), (1, 7, 86399 + 86400), (2, 5, 7), (2, 5, 7)]
    (spark.createDataFrame(rows, "user_id long, movie_id long, s long")
     .select("user_id", "movie_id", F.lit(3.0).alias("rating"), F.timestamp_seconds("s").alias("rated_at"))
     .write.parquet(str(tmp_path / "ratings.parquet")))
    got = R.rating_sessions(spark, str(tmp_path)).select("user_id", "n_ratings", "n_movies").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 2), (1, 2, 2), (2, 1, 1)]


def test_no_task_gets_all_rows_of_a_very_active_user(spark, tmp_path, monkeypatch, capsys):
    from pyspark.sql import functions as F

    (spark.range(4000).select(F.lit(7).cast("long").alias("user_id"), F.col("id").alias("movie_id"),
                              F.lit(3.0).alias("rating"), F.timestamp_seconds(F.col("id") * 60).alias("rated_at"))
     .write.parquet(str(tmp_path / "ratings.parquet")))
    table = R.StoredRatings(spark, str(tmp_path / "stored"), buckets=2)
    table.merge(R.load(spark, str(tmp_path), "ratings"))
    assert table.read().select(F.input_file_name()).distinct().count() > 1
    sessions = R.rating_sessions(spark, str(tmp_path))
    assert [(r["n_ratings"], r["n_movies"]) for r in sessions.collect()] == [(4000, 4000)]
    sessions.explain("formatted")
    assert "Sessions" not in capsys.readouterr().out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_over_several_days_count_a_movie_once(spark, tmp_path):
    from pyspark.sql import functions as F

    day = 86400
    rows = [(1, 5, day - 10), (1, 5, day + 10), (1, 6, day + 20), (1, 5, 2 * day + 15), (1, 7, 9 * day), (2, 5, 3)]
    (spark.createDataFrame(rows, "user_id long, movie_id long, s long")
     .select("user_id", "movie_id", F.lit(3.0).alias("rating"), F.timestamp_seconds("s").alias("rated_at"))
     .write.parquet(str(tmp_path / "ratings.parquet")))
    found = R.rating_sessions(spark, str(tmp_path))
    got = found.select("user_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "n_ratings", "n_movies")
    assert sorted(map(tuple, got.collect())) == [(1, day - 10, 2 * day + 15, 4, 2), (1, 9 * day, 9 * day, 1, 1), (2, 3, 3, 1, 1)]
    # The ratings lie in their slots' buckets and are not shuffled again.
    assert not re.search(r"Exchange hashpartitioning\(user_id#\d+L, slot#", _plan(found))


def test_history_of_busy_movies_and_users(spark, small_dir):
    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    found = R.rating_history_features(spark, small_dir)
    # No shuffle only to drop repeated rows, and none that brings rows and their totals together again.
    assert _plan(found).count("Exchange hashpartitioning") <= 8
    assert rows(found) == rows(R.rating_history_features(spark, small_dir, busy_rows=20))
