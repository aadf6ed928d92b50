"""Similarity, regression and recommendation jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import similarity as S
from marquee.operators.models import elastic_net_line, fit_linear
from marquee.plans import recommend as RC
from marquee.plans import regression as RG
from marquee.plans import similarity as SM
from tests.compare import assert_same_rows

CASES = [
    (SM.similar_movies, SM.SIMILAR_MOVIES_SQL),
    (SM.pearson_similar_movies, SM.PEARSON_SIMILAR_MOVIES_SQL),
    (SM.all_pairs_cosine, SM.ALL_PAIRS_COSINE_SQL),
    (SM.similar_movies_all, SM.SIMILAR_MOVIES_ALL_SQL),
    (RC.item_based_recommendations, RC.ITEM_BASED_RECOMMENDATIONS_SQL),
    (RG.fit_linear_model, RG.FIT_LINEAR_MODEL_SQL),
    (RG.holdout_predictions, RG.HOLDOUT_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.sql(sql), rel=1e-7)


# Invented co-ratings (user, item, rating) with hand-checked scores.
SMALL = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 3.0), (2, 20, 2.0), (2, 30, 3.0),
         (3, 10, 4.0), (3, 20, 5.0), (4, 10, 1.0), (4, 40, 0.0)]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, "user_id long, movie_id long, rating double")


def test_cosine_and_pearson_fixture(small):
    cos = {(r["item_a"], r["item_b"]): (round(r["score"], 6), r["strength"])
           for r in S.cosine_similarity(S.co_ratings(small)).collect()}
    assert cos[(10, 20)] == (0.969765, 3) and cos[(10, 30)] == (0.970143, 2)
    assert cos[(10, 40)] == (0.0, 1) and cos[(20, 30)] == (0.948683, 2)
    pear = {(r["item_a"], r["item_b"]): round(r["score"], 6)
            for r in S.pearson_similarity(S.co_ratings(small)).collect()}
    assert pear == {(10, 20): 0.654654, (10, 30): 0.0, (10, 40): 0.0, (20, 30): 0.0}


def test_salting_keeps_every_pair(spark, data_dir):
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    plain = S.cosine_similarity(S.co_ratings(ratings))
    salted = S.cosine_similarity(S.co_ratings(ratings, hot_user_rows=20))
    a = {(r[0], r[1]): (r[2], r[3]) for r in plain.collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in salted.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][1] == b[k][1] and math.isclose(a[k][0], b[k][0], rel_tol=1e-9, abs_tol=1e-12) for k in a)


def test_tasks_follow_the_number_of_co_ratings(spark):
    ratings = spark.range(2000).select((F.col("id") % 50).alias("user_id"), F.col("id").alias("movie_id"),
                                       F.lit(3.0).alias("rating"))
    pairs = S.co_ratings(ratings, task_pairs=1000)
    assert pairs.count() == 50 * 40 * 39 // 2
    # 39,000 pairs are made in 40 tasks, though the ratings themselves would fit one.
    assert "user_id" in pairs.columns and pairs.rdd.getNumPartitions() == 40


def test_co_ratings_of_an_item_pair_share_a_task(spark):
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(60) for m in range(12) if (u * m) % 7 < 5]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    pairs = S.co_ratings(ratings, hot_user_rows=5, task_pairs=200)
    places = (pairs.groupBy("item_a", "item_b", F.spark_partition_id().alias("place")).count()
              .groupBy("item_a", "item_b").agg(F.count("place").alias("places"), F.sum("count").alias("n")).collect())
    assert len(places) == 12 * 11 // 2 and {r["places"] for r in places} == {1}
    of = {}
    for u, m, _ in rows:
        of.setdefault(m, set()).add(u)
    assert all(r["n"] == len(of[r["item_a"]] & of[r["item_b"]]) for r in places)


def test_target_path_equals_all_pairs(spark, data_dir):
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    target = SM.most_rated_movie(ratings)
    single = {r["movie_id"]: (r["score"], r["strength"])
              for r in SM.similar_movies(spark, data_dir, min_score=0.0, min_strength=0, k=100000).collect()}
    allp = SM.pair_similarities(spark, data_dir)
    mirrored = S.both_directions(allp).where(f"movie_id = {target}").collect()
    full = {r["other_id"]: (r["score"], r["strength"]) for r in mirrored if r["score"] > 0}
    assert single.keys() == full.keys()
    assert all(math.isclose(single[m][0], full[m][0], rel_tol=1e-9) and single[m][1] == full[m][1] for m in full)


def test_ml_fit_matches_closed_form(spark, data_dir):
    points = spark.read.parquet(f"{data_dir}/regression_points.parquet").dropna(subset=["x", "label"])
    closed = elastic_net_line(points).first()
    model = fit_linear(points, ["x"])
    assert math.isclose(model.coefficients[0], closed["slope"], rel_tol=1e-4)
    assert math.isclose(model.intercept, closed["intercept"], rel_tol=1e-4, abs_tol=1e-6)


def test_recommendations_are_ranked_and_complete(spark, data_dir):
    recs = RC.user_recommendations(spark, data_dir).collect()
    rated = spark.read.parquet(f"{data_dir}/ratings.parquet").where("user_id = 1 and rating is not null")
    assert sorted(r["rank"] for r in recs) == ([] if rated.isEmpty() else list(range(1, 11)))
    scores = [r["score"] for r in sorted(recs, key=lambda r: r["rank"])]
    assert scores == sorted(scores, reverse=True)


def test_every_user_gets_ranked_recommendations(spark, small_dir):
    recs = RC.recommendations_all_users(spark, small_dir, k=3, rank=4, iterations=3).collect()
    rated = spark.read.parquet(f"{small_dir}/ratings.parquet").where("rating is not null")
    titles = {r["movie_id"]: r["title"] for r in spark.read.parquet(f"{small_dir}/movies.parquet").collect()}
    per_user = {}
    for r in sorted(recs, key=lambda r: (r["user_id"], r["rank"])):
        assert r["title"] == titles.get(r["movie_id"])
        per_user.setdefault(r["user_id"], []).append((r["rank"], -r["score"]))
    assert set(per_user) == {r["user_id"] for r in rated.select("user_id").distinct().collect()}
    assert all([n for n, _ in rows] == [1, 2, 3] and rows == sorted(rows, key=lambda x: x[1])
               for rows in per_user.values())


def test_holdout_error_beats_mean(spark, tmp_path):
    # Made-up ratings that follow from one trait of the user and one of the movie.
    rows = [(u, m, float((1 + u % 3) * (1 + m % 2))) for u in range(40) for m in range(30)]
    (spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
     .selectExpr("*", "timestamp'2020-01-01' AS rated_at").write.parquet(str(tmp_path / "ratings.parquet")))
    row = RC.als_holdout_error(spark, str(tmp_path)).first()
    assert row["train_rows"] > row["test_rows"] > 0
    assert row["rmse"] < row["baseline_rmse"] / 2


def test_factor_model_jobs_take_large_ids(spark, tmp_path):
    far = 2**40
    # Made-up ratings that follow from one trait of the user and one of the movie.
    rows = [(far + u, far + m, float((1 + u % 3) * (1 + m % 2))) for u in range(30) for m in range(20)]
    (spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
     .selectExpr("*", "timestamp'2020-01-01' AS rated_at").write.parquet(str(tmp_path / "ratings.parquet")))
    spark.createDataFrame([(far + m, f"Movie {m}", "Drama") for m in range(20)],
                          "movie_id long, title string, genres string").write.parquet(str(tmp_path / "movies.parquet"))
    error = RC.als_holdout_error(spark, str(tmp_path), iterations=3).first()
    assert error["test_rows"] > 0 and error["rmse"] < error["baseline_rmse"]
    one = RC.user_recommendations(spark, str(tmp_path), user_id=far + 1, k=5, iterations=3).collect()
    assert [r["rank"] for r in sorted(one, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
    assert all(r["title"] == f"Movie {r['movie_id'] - far}" and r["movie_id"] % 2 for r in one)
    everyone = RC.recommendations_all_users(spark, str(tmp_path), k=3, iterations=3).collect()
    assert {(r["user_id"], r["rank"]) for r in everyone} == {(far + u, n) for u in range(30) for n in (1, 2, 3)}
    assert all(r["title"] == f"Movie {r['movie_id'] - far}" for r in everyone)


def test_recommendation_scores_are_factor_products(spark, data_dir):
    from pyspark.sql import functions as F

    from marquee.operators.models import recommend, train_recommender

    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    model = train_recommender(ratings, rank=4, iterations=5)
    users = ratings.select("user_id").distinct().orderBy("user_id").limit(5)
    recs = recommend(model, users, k=7)
    uf = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), F.col("features").alias("u"))
    itf = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("v"))
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    rows = recs.join(uf, "user_id").join(itf, "movie_id").select("user_id", "rank", "score", dot.alias("d")).collect()
    assert rows and all(abs(r["score"] - r["d"]) < 1e-4 for r in rows)
    per_user = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        per_user.setdefault(r["user_id"], []).append(r["score"])
    assert all(len(s) == 7 and s == sorted(s, reverse=True) for s in per_user.values())


def test_items_with_too_few_rows_take_no_pair_along(spark):
    # User 1 rated item 10 three times, so its single row of item 20 makes three co-ratings.
    rows = [(1, 10, 3.0)] * 3 + [(1, 20, 4.0), (2, 30, 1.0), (2, 20, None), (3, 40, 2.0), (3, 50, 2.0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    assert {r["movie_id"] for r in S.with_enough_rows(ratings, 2).collect()} == {10, 20}


def test_item_based_recommendations_leave_out_what_was_seen(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2024, 1, 1)
    rows = [(u, m, 4.0, at) for u in range(60) for m in (1, 2)] + [(100, 1, 2.0, at), (101, 1, 5.0, at), (101, 2, None, at)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp").write.parquet(
        str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(2, "Two (1999)", "Drama")], "movie_id long, title string, genres string").write.parquet(
        str(tmp_path / "movies.parquet"))
    got = [tuple(r) for r in RC.item_based_recommendations(spark, str(tmp_path)).collect()]
    assert got == [(100, 1, 2, "Two (1999)", 2.0, 1)]


def test_item_based_offers_are_not_shuffled_and_slices_change_nothing(spark, small_dir):
    ratings = spark.read.parquet(f"{small_dir}/ratings.parquet")
    whole, sliced = (RC._item_based(ratings, 0.5, 2, 5, slice_rows=rows) for rows in (10**6, 500))
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    want, got = ({(r["user_id"], r["rank"]): (r["movie_id"], r["support"], round(r["prediction"], 5)) for r in rows.collect()}
                 for rows in (whole, sliced))
    assert want and got == want


def test_tuning_stores_the_best_model_and_takes_large_ids(spark, tmp_path, small_dir):
    from pyspark.ml.recommendation import ALSModel
    from pyspark.sql import functions as F

    far = 2**40
    (spark.read.parquet(f"{small_dir}/ratings.parquet").withColumns(
        {"user_id": F.col("user_id") + far, "movie_id": F.col("movie_id") + far})
     .write.parquet(str(tmp_path / "ratings.parquet")))
    out = str(tmp_path / "run")
    rows = RC.tune_recommender(spark, str(tmp_path), iterations=3, out_dir=out).collect()
    current = RC.latest_per_pair(spark.read.parquet(str(tmp_path / "ratings.parquet"))).toPandas()
    import hashlib

    held = [int(hashlib.md5(f"{u}:{m}".encode()).hexdigest()[:8], 16) % 100 < 20
            for u, m in zip(current["user_id"], current["movie_id"])]
    train = current[[not h for h in held]]
    test = current[held]
    test = test[test["user_id"].isin(train["user_id"]) & test["movie_id"].isin(train["movie_id"])]
    baseline = ((test["rating"] - train["rating"].mean()) ** 2).mean() ** 0.5
    assert len(rows) == 6 and {r["n_test"] for r in rows} == {len(test)}
    assert all(r["baseline_rmse"] == pytest.approx(baseline) for r in rows)
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["rmse"] == min(r["rmse"] for r in rows)
    model, users = ALSModel.load(f"{out}/model"), spark.read.parquet(f"{out}/users")
    assert model.rank == chosen[0]["rank"] and model.userFactors.count() == current["user_id"].nunique()
    assert users.where(F.col("user_id") > far).count() == current["user_id"].nunique()


def test_backtest_matches_reference_sql(spark, data_dir, duck, tmp_path):
    out = str(tmp_path / "run")
    rows = RC.recommender_backtest(spark, data_dir, iterations=3, out_dir=out)
    assert_same_rows(rows.drop("model_hits"), duck.sql(RC.RECOMMENDER_BACKTEST_SQL))
    assert rows.where("model_hits < 0 or model_hits > least(liked, 10)").isEmpty()
    means = spark.read.parquet(f"{out}/means").first()
    counted = rows.toPandas()
    assert means["users"] == len(counted)
    assert means["model_hits"] == pytest.approx(counted["model_hits"].mean()) and means["model_hits"] > 0


def test_unseen_recommendations_are_the_best_of_the_rest(spark, small_dir):
    import numpy as np

    ratings = RC.latest_per_pair(spark.read.parquet(f"{small_dir}/ratings.parquet"))
    model = RC.train_recommender(ratings, iterations=2)
    pairs = ratings.select("user_id", "movie_id").checkpoint()
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    seen, got = {}, {}
    for u, m in pairs.collect():
        seen.setdefault(u, set()).add(m)
    for r in RC.recommend_unseen(model, pairs, 5).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["movie_id"], r["score"]))
    for u, known in seen.items():
        want = sorted((float(users[u] @ f) for m, f in items.items() if m not in known), reverse=True)[:5]
        assert [s for _, s in got.get(u, [])] == pytest.approx(want, abs=1e-4)
        assert not known & {m for m, _ in got.get(u, [])}


def test_backtest_without_later_ratings_is_empty(spark, small_dir):
    assert RC.recommender_backtest(spark, small_dir, cutoff="2100-01-01T00:00:00Z").count() == 0


def test_settings_are_tried_at_the_same_time(spark, tmp_path, monkeypatch):
    from itertools import count
    from threading import Barrier

    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(1, 13) for m in range(1, 9)]
    (spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
     .withColumn("rated_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(str(tmp_path / "ratings.parquet")))
    both, calls, train = Barrier(2, timeout=60), count(), RC.train_recommender

    def meet(*args):
        if next(calls) < 2:
            both.wait()
        return train(*args)

    monkeypatch.setattr(RC, "train_recommender", meet)
    found = RC.tune_recommender(spark, str(tmp_path), ranks=(2,), regs=(0.1, 0.3), iterations=1).collect()
    assert [(r["rank"], r["reg"]) for r in found] == [(2, 0.1), (2, 0.3)] and sum(r["chosen"] for r in found) == 1
