"""Recommendation jobs built on an explicit-feedback ALS factor model."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, attach_names, bounded_broadcast
from marquee.operators.models import (dense_codes, large_ids, recommend, recommend_all, recommend_unseen, rmse,
                                      split_by_hash, train_recommender)
from marquee.operators.similarity import both_directions
from marquee.operators.summaries import count_by_key, ordered_positions, top_k_per_group
from marquee.plans.common import load, run_dir
from marquee.plans.ratings import LATEST_RATINGS_SQL, latest_per_pair
from marquee.plans.similarity import ALL_PAIRS_COSINE_SQL, strong_pairs
from marquee.sources.sinks import stored, write_table


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load(spark, data_dir, "ratings", "user_id", "movie_id", "rating")
            .where(F.col("rating").isNotNull()))


def _stored_codes(pairs: DataFrame, folder: str, columns: Iterable[str] = ("user_id", "movie_id")) -> dict[str, DataFrame]:
    """The tables ``users`` and ``movies`` below ``folder``: a 32-bit code for every id of ``pairs``."""
    spark, names = pairs.sparkSession, {"user_id": "users", "movie_id": "movies"}
    return {column: spark.read.parquet(write_table(dense_codes(pairs.select(column), column), f"{folder}/{names[column]}"))
            for column in columns}


def _needed_codes(rated: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Codes for those id columns of ``rated`` that don't fit the 32 bits a factor model takes."""
    return _stored_codes(rated, folder, large_ids(rated, ["user_id", "movie_id"]))


def _coded(rows: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with codes in place of ids."""
    for column, table in codes.items():
        if column in rows.columns:
            rows = rows.join(bounded_broadcast(table), column).drop(column).withColumnRenamed("code", column)
    return rows


def _decoded(rows: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ids in place of codes."""
    for column, table in codes.items():
        rows = rows.withColumnRenamed(column, "code").join(bounded_broadcast(table), "code").drop("code")
    return rows


def user_recommendations(spark: SparkSession, data_dir: str, user_id: int = 1, k: int = 10,
                         rank: int = 8, iterations: int = 10, reg: float = 0.01,
                         seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """``(rank, movie_id, title, score)``: a user's k best predicted movies.

    The user's own ratings are listed too: they are written with titles
    next to the recommendations, so suggestions can be read against them. Rated movies are not
    excluded from the suggestions and scores are not clipped.
    """
    folder = run_dir(spark, "user_recommendations", out_dir)
    titles = load(spark, data_dir, "movies", "movie_id", "title")
    history = load(spark, data_dir, "ratings").where(F.col("user_id") == F.lit(user_id))
    write_table(attach_names(history, titles).select("movie_id", "title", "rating", "rated_at"),
                f"{folder}/history")
    rated = _rated(spark, data_dir)
    codes = _needed_codes(rated, folder)
    model = train_recommender(_coded(rated, codes), rank, iterations, reg, seed)
    users = spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
    recs = _decoded(recommend(model, _coded(users, codes), k), codes)
    named = attach_names(recs, titles, small_left=True)
    return named.select("rank", "movie_id", "title", "score")


def recommendations_all_users(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 8,
                              iterations: int = 10, reg: float = 0.01, seed: int = 0,
                              out_dir: str | None = None) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)``: top k movies for every user, written."""
    folder = run_dir(spark, "recommendations_all_users", out_dir)
    rated = _rated(spark, data_dir)
    codes = _needed_codes(rated, folder)
    model = train_recommender(_coded(rated, codes), rank, iterations, reg, seed)
    recs = attach_names(_decoded(recommend_all(model, k), codes), load(spark, data_dir, "movies", "movie_id", "title"))
    write_table(recs.select("user_id", "rank", "movie_id", "title", "score"), f"{folder}/recommendations")
    return spark.read.parquet(f"{folder}/recommendations")


def als_holdout_error(spark: SparkSession, data_dir: str, train_percent: int = 80, rank: int = 8,
                      iterations: int = 10, reg: float = 0.1, seed: int = 0) -> DataFrame:
    """One row: training and test sizes, the model's test RMSE and the mean baseline's on the same rows.

    Ratings are split by a stable hash of ``(user_id, movie_id)``, so every
    rating of a pair (re-ratings too) falls on the same side. Test rows whose
    user or movie has no training rating are not scored and count in neither error.
    """
    rated = _rated(spark, data_dir)
    train, test = split_by_hash(rated, ["user_id", "movie_id"], train_percent)
    codes = _needed_codes(rated, run_dir(spark, "als_holdout_error", None))
    model = train_recommender(_coded(train, codes), rank, iterations, reg, seed)
    scored = rmse(model, _coded(test, codes)).first()
    fit = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("mu")).first()
    scorable = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi")
    baseline = scorable.agg(F.sqrt(F.avg((F.col("rating") - F.lit(fit["mu"])) ** 2))).first()[0]
    return spark.createDataFrame(
        [(fit["rows"], scored["n"], scored["rmse"], baseline)],
        "train_rows long, test_rows long, rmse double, baseline_rmse double")


def _item_based(ratings: DataFrame, min_score: float, min_strength: int, k: int, users: DataFrame | None = None,
                slice_rows: int = DEFAULT_BROADCAST_ROWS, task_rows: int = 4_000_000) -> DataFrame:
    """``(user_id, movie_id, prediction, support, rank)`` for all users, or for those in ``users``.

    A rating offers all neighbours of its movie, which makes far more rows than there are ratings.
    So each user's ratings are brought together first, and what they offer is summed and ranked
    where it is made, about ``task_rows`` at a time. Neighbours go to the tasks in slices of about
    ``slice_rows``; all that is offered of one movie is in one slice.
    """
    near = stored(both_directions(strong_pairs(ratings, min_score, min_strength))
                  .select("movie_id", "other_id", "score"), "neighbours")
    if users is not None:
        ratings = ratings.join(users, "user_id", "left_semi")
    # Every candidate also leads to itself, without a score: that marks it as seen.
    steps = stored(near.unionByName(near.select(F.col("other_id").alias("movie_id"), "other_id").distinct(),
                                    allowMissingColumns=True), "neighbours")
    offers = count_by_key(ratings, "movie_id").join(count_by_key(steps, "movie_id", "steps"), "movie_id")
    offered = offers.agg(F.sum(F.col("n") * F.col("steps"))).first()[0] or 0
    slices = max(1, -(-steps.count() // slice_rows))
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-offered // (task_rows * slices)))
    # A null rating predicts nothing, but its movie was seen.
    latest = F.max(F.when(F.col("rating").isNotNull(), F.struct("rated_at", "rating")))["rating"]
    current = (ratings.select("user_id", "movie_id", "rating", "rated_at").repartition(tasks, "user_id")
               .groupBy("user_id", "movie_id").agg(latest.alias("rating")))
    order = [F.round("prediction", 6).desc(), F.col("support").desc(), F.col("movie_id").asc()]
    best = []
    for number in range(slices):
        part = steps.where(F.pmod(F.xxhash64("other_id"), F.lit(slices)) == number)
        found = (current.join(F.broadcast(part), "movie_id")
                 .where(F.col("score").isNull() | F.col("rating").isNotNull())
                 .select("user_id", F.col("other_id").alias("movie_id"), "score",
                         (F.col("score") * F.col("rating")).alias("weighted"))
                 .groupBy("user_id", "movie_id")
                 .agg((F.sum("weighted") / F.sum("score")).alias("prediction"), F.count("score").alias("support"),
                      F.count(F.lit(1)).alias("steps"))
                 .where(F.col("steps") == F.col("support")).drop("steps"))
        best.append(top_k_per_group(found, ["user_id"], order, k))
    if slices == 1:
        return best[0]
    return top_k_per_group(reduce(DataFrame.unionByName, [stored(b.drop("rank"), "offered") for b in best]),
                           ["user_id"], order, k)


def item_based_recommendations(spark: SparkSession, data_dir: str, min_score: float = 0.97,
                               min_strength: int = 50, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """``(user_id, rank, movie_id, title, prediction, support)``: unseen movies like those a user rated, written.

    A prediction is the mean of the user's current ratings of similar movies,
    weighted by similarity; ``support`` is their number.
    """
    folder = run_dir(spark, "item_based_recommendations", out_dir)
    ranked = _item_based(load(spark, data_dir, "ratings"), min_score, min_strength, k)
    named = attach_names(ranked, load(spark, data_dir, "movies", "movie_id", "title"))
    write_table(named.select("user_id", F.col("rank").cast("int"), "movie_id", "title", "prediction", "support"),
                f"{folder}/recommendations")
    return spark.read.parquet(f"{folder}/recommendations")


ITEM_BASED_RECOMMENDATIONS_SQL = """
WITH s AS (""" + ALL_PAIRS_COSINE_SQL + """),
k AS (SELECT * FROM s WHERE score > 0.97 AND strength > 50),
b AS (SELECT item_a AS near, item_b AS movie_id, score FROM k UNION ALL SELECT item_b, item_a, score FROM k),
l AS (""" + LATEST_RATINGS_SQL + """),
p AS (SELECT l.user_id, b.movie_id, sum(b.score * l.rating) / sum(b.score) AS prediction, count(*)::BIGINT AS support
      FROM l JOIN b ON b.near = l.movie_id GROUP BY 1, 2),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM ratings r WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, support DESC, movie_id) AS rank
      FROM u)
SELECT r.user_id, r.rank::INTEGER AS rank, r.movie_id, m.title, r.prediction, r.support
FROM r LEFT JOIN movies m USING (movie_id) WHERE rank <= 10
"""


def tune_recommender(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (4, 8),
                     regs: tuple[float, ...] = (0.01, 0.1, 0.3), iterations: int = 10, held_out_percent: int = 20,
                     seed: int = 0, out_dir: str | None = None, at_once: int = 3) -> DataFrame:
    """``(rank, reg, n_test, rmse, baseline_rmse, chosen)``: the error of each setting on held-out ratings.

    All settings share one split by a stable hash of user and movie. Models are trained ``at_once``
    at a time, as the short steps of a single one leave many cores idle. The setting with
    the smallest error is trained again on all current ratings and stored as
    ``model``, next to ``users`` and ``movies``, which map the ids, of up to 64
    bits, to the codes that the model knows them by.
    """
    folder = run_dir(spark, "tune_recommender", out_dir)
    current = stored(latest_per_pair(load(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating"), "tuning")
    held, train = (stored(part, "tuning") for part in split_by_hash(current, ["user_id", "movie_id"], held_out_percent))
    codes = _stored_codes(train.select("user_id", "movie_id").unionByName(held.select("user_id", "movie_id")), folder)
    known = held.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi")
    test, fit = stored(_coded(known, codes), "tuning"), stored(_coded(train, codes), "tuning")
    mean = fit.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]

    def attempt(setting: tuple[int, float]) -> tuple:
        error = rmse(train_recommender(fit, setting[0], iterations, setting[1], seed), test).first()
        return *setting, error["n"], error["rmse"], baseline

    with ThreadPool(at_once) as pool:
        tried = pool.map(inheritable_thread_target(spark)(attempt), [(rank, reg) for rank in ranks for reg in regs], 1)
    best = min(tried, key=lambda row: (row[3] is None, row[3]))
    train_recommender(fit.unionByName(_coded(held, codes)), best[0], iterations, best[1], seed).save(f"{folder}/model")
    return spark.createDataFrame([(*row, row is best) for row in tried],
                                 "rank int, reg double, n_test long, rmse double, baseline_rmse double, chosen boolean")


def _popular_hits(known: DataFrame, seen: DataFrame, liked: DataFrame, k: int) -> DataFrame:
    """The ``liked`` pairs whose movie is among the k most rated ones that its user has not seen.

    That place is the movie's place among all movies, less the better placed ones
    that the user has seen, so no list of popular movies is made for anybody.
    """
    counts = known.groupBy("movie_id").agg(F.sum("n").alias("n"))
    places = ordered_positions(counts, [F.col("n").desc(), F.col("movie_id").desc()], "place").select("movie_id", "place")
    both = seen.withColumn("seen", F.lit(1)).unionByName(liked.withColumn("seen", F.lit(0)))
    better = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (both.join(bounded_broadcast(places), "movie_id").withColumn("better", F.sum("seen").over(better))
            .where((F.col("seen") == 0) & (F.col("place") - F.col("better") <= k)).select("user_id", "movie_id"))


def recommender_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01T00:00:00Z", k: int = 10,
                         liked_from: float = 4.0, min_score: float = 0.97, min_strength: int = 50, rank: int = 8,
                         iterations: int = 10, reg: float = 0.01, seed: int = 0,
                         out_dir: str | None = None) -> DataFrame:
    """``(user_id, liked, item_hits, popular_hits, model_hits)``: do personal recommendations find more liked movies?

    Three methods see the ratings before ``cutoff`` and recommend k movies that a user
    has not rated by then: those similar to what the user rated, the most rated ones, and those that a factor
    model rates highest. Hits are the recommended movies that the user rates
    ``liked_from`` or more afterwards; ``liked`` counts all such movies. Users who rated
    nothing before or like nothing new afterwards are left out. The
    mean hits of each method are written as ``means`` next to the table.
    """
    folder = run_dir(spark, "recommender_backtest", out_dir)
    ratings, moment = load(spark, data_dir, "ratings"), F.lit(cutoff).cast("timestamp")
    pair = ["user_id", "movie_id"]
    past = ratings.where(F.col("rated_at") < moment)
    known = stored(past.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated")), "backtest")
    later = ratings.where((F.col("rated_at") >= moment) & (F.col("rating") >= liked_from)).select(*pair).distinct()
    raters = known.where("rated > 0").select("user_id").distinct()
    liked = stored(later.join(known, pair, "left_anti").join(raters, "user_id", "left_semi"), "backtest")
    users = stored(liked.select("user_id").distinct(), "backtest")
    seen = stored(known.select(*pair).join(users, "user_id", "left_semi"), "backtest")
    found = {"item_hits": _item_based(past, min_score, min_strength, k, users),
             "popular_hits": _popular_hits(known, seen, liked, k)}
    if not liked.isEmpty():
        codes = _stored_codes(known.select(*pair), folder)
        model = train_recommender(stored(_coded(latest_per_pair(past), codes), "backtest"), rank, iterations, reg, seed)
        found["model_hits"] = _decoded(recommend_unseen(model, stored(_coded(seen, codes), "backtest"), k), codes)
    marked = liked.withColumn("liked", F.lit(1))
    for name, rows in found.items():
        marked = marked.unionByName(rows.select(*pair, F.lit(1).alias(name)), allowMissingColumns=True)
    methods = ["item_hits", "popular_hits", "model_hits"]
    marked = marked.withColumns({m: F.lit(None).cast("int") for m in methods if m not in found})
    hits = (marked.groupBy(*pair).agg(*[F.max(c).alias(c) for c in ["liked", *methods]]).where("liked = 1")
            .groupBy("user_id").agg(*[F.count(c).alias(c) for c in ["liked", *methods]]))
    table = spark.read.parquet(write_table(hits, f"{folder}/hits"))
    write_table(table.agg(F.count(F.lit(1)).alias("users"), *[F.avg(m).alias(m) for m in methods]), f"{folder}/means")
    return table


RECOMMENDER_BACKTEST_SQL = """
WITH everything AS (SELECT * FROM ratings),
past AS (SELECT * FROM everything WHERE rated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
liked AS (SELECT DISTINCT user_id, movie_id FROM everything e
          WHERE rated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND rating >= 4
            AND NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = e.user_id AND p.movie_id = e.movie_id)
            AND user_id IN (SELECT user_id FROM past WHERE rating IS NOT NULL)),
item AS (WITH ratings AS (SELECT * FROM past) SELECT * FROM (""" + ITEM_BASED_RECOMMENDATIONS_SQL + """)),
counts AS (SELECT movie_id, count(*) AS n FROM past GROUP BY movie_id),
popular AS (SELECT user_id, movie_id FROM (
  SELECT u.user_id, c.movie_id, row_number() OVER (PARTITION BY u.user_id ORDER BY c.n DESC, c.movie_id DESC) AS place
  FROM (SELECT DISTINCT user_id FROM liked) u CROSS JOIN counts c
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = u.user_id AND p.movie_id = c.movie_id)) WHERE place <= 10)
SELECT l.user_id, count(*)::BIGINT AS liked, count(i.movie_id)::BIGINT AS item_hits,
       count(p.movie_id)::BIGINT AS popular_hits
FROM liked l LEFT JOIN item i USING (user_id, movie_id) LEFT JOIN popular p USING (user_id, movie_id)
GROUP BY l.user_id
"""
