"""Movie-to-movie similarity jobs (cosine and Pearson over co-ratings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import attach_names
from marquee.operators.similarity import (
    DEFAULT_HOT_USER_ROWS,
    both_directions,
    co_ratings,
    cosine_similarity,
    pearson_similarity,
    strong_matches,
    target_co_ratings,
    with_enough_rows,
)
from marquee.operators.summaries import count_by_key, top_k, top_k_per_group
from marquee.plans.common import load, run_dir
from marquee.sources.sinks import write_similarities


def most_rated_movie(ratings: DataFrame) -> int | None:
    """Id of the movie with the most rating rows (ties: larger id); the default target."""
    best = top_k(count_by_key(ratings.select("movie_id"), "movie_id"),
                 [F.col("n").desc(), F.col("movie_id").desc()], 1).collect()
    return best[0]["movie_id"] if best else None


def _similar_to(spark: SparkSession, data_dir: str, target: int | None, metric: str,
                min_score: float, min_strength: int, k: int) -> DataFrame:
    ratings = load(spark, data_dir, "ratings", "user_id", "movie_id", "rating")
    if target is None:
        target = most_rated_movie(ratings)
    pairs = target_co_ratings(ratings, target).select(
        F.lit(target).alias("item_a"), F.col("item").alias("item_b"),
        F.col("x").alias("rating_a"), F.col("y").alias("rating_b"))
    scores = (cosine_similarity(pairs) if metric == "cosine" else pearson_similarity(pairs))
    kept = strong_matches(scores, min_score, min_strength)
    best = top_k(kept, [F.col("score").desc(), F.col("strength").desc(),
                        F.col("item_b").asc()], k)
    named = attach_names(best.select(F.col("item_b").alias("movie_id"), "score", "strength"),
                         load(spark, data_dir, "movies", "movie_id", "title"))
    return named.select("movie_id", "title", "score", "strength")


def similar_movies(spark: SparkSession, data_dir: str, target: int | None = None,
                   min_score: float = 0.97, min_strength: int = 50, k: int = 10) -> DataFrame:
    """Movies most like ``target`` by cosine over common raters, above both thresholds.

    Without a target, the most-rated movie is used. Only the target's raters
    are joined to the ratings, so the job is linear in the ratings.
    """
    return _similar_to(spark, data_dir, target, "cosine", min_score, min_strength, k)


_TARGET_PAIRS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
tgt AS (SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id DESC LIMIT 1),
p AS (SELECT o.movie_id, t.rating AS x, o.rating AS y
      FROM r t JOIN r o ON t.user_id = o.user_id
      WHERE t.movie_id = (SELECT movie_id FROM tgt) AND o.movie_id <> (SELECT movie_id FROM tgt))
"""

SIMILAR_MOVIES_SQL = _TARGET_PAIRS_SQL + """,
s AS (SELECT movie_id, coalesce(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 0) AS score,
             count(*)::BIGINT AS strength FROM p GROUP BY movie_id)
SELECT s.movie_id, m.title, s.score, s.strength FROM s LEFT JOIN movies m USING (movie_id)
WHERE s.score > 0.97 AND s.strength > 50 ORDER BY s.score DESC, s.strength DESC, s.movie_id LIMIT 10
"""


def pearson_similar_movies(spark: SparkSession, data_dir: str, target: int | None = None,
                           min_score: float = 0.97, min_strength: int = 50,
                           k: int = 10) -> DataFrame:
    """Movies most like ``target`` by Pearson correlation over common raters."""
    return _similar_to(spark, data_dir, target, "pearson", min_score, min_strength, k)


PEARSON_SIMILAR_MOVIES_SQL = _TARGET_PAIRS_SQL + """,
s AS (SELECT movie_id,
             CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN 0
                  ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS score,
             count(*)::BIGINT AS strength FROM p GROUP BY movie_id)
SELECT s.movie_id, m.title, s.score, s.strength FROM s LEFT JOIN movies m USING (movie_id)
WHERE s.score > 0.97 AND s.strength > 50 ORDER BY s.score DESC, s.strength DESC, s.movie_id LIMIT 10
"""


def pair_similarities(spark: SparkSession, data_dir: str,
                      hot_user_rows: int = DEFAULT_HOT_USER_ROWS) -> DataFrame:
    """``(item_a, item_b, score, strength)`` for every co-rated pair ``item_a < item_b``."""
    ratings = load(spark, data_dir, "ratings", "user_id", "movie_id", "rating")
    return cosine_similarity(co_ratings(ratings, hot_user_rows=hot_user_rows))


def strong_pairs(ratings: DataFrame, min_score: float, min_strength: int,
                 hot_user_rows: int = DEFAULT_HOT_USER_ROWS) -> DataFrame:
    """``(item_a, item_b, score, strength)`` of the pairs above both thresholds.

    Movies with too few ratings to reach ``min_strength`` go before any pair is made.
    """
    ratings = with_enough_rows(ratings.select("user_id", "movie_id", "rating"), min_strength)
    return strong_matches(cosine_similarity(co_ratings(ratings, hot_user_rows=hot_user_rows)), min_score, min_strength)


def all_pairs_cosine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     hot_user_rows: int = DEFAULT_HOT_USER_ROWS) -> DataFrame:
    """Write the whole similarity matrix ordered by pair and return it."""
    folder = run_dir(spark, "all_pairs_cosine", out_dir)
    write_similarities(pair_similarities(spark, data_dir, hot_user_rows), f"{folder}/matrix",
                       fmt="parquet")
    return spark.read.parquet(f"{folder}/matrix")


ALL_PAIRS_COSINE_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
p AS (SELECT a.movie_id AS item_a, b.movie_id AS item_b, a.rating AS x, b.rating AS y
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)
SELECT item_a, item_b,
       coalesce(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 0) AS score,
       count(*)::BIGINT AS strength
FROM p GROUP BY item_a, item_b
"""


def similar_movies_all(spark: SparkSession, data_dir: str, min_score: float = 0.97,
                       min_strength: int = 50, k: int = 10, out_dir: str | None = None,
                       hot_user_rows: int = DEFAULT_HOT_USER_ROWS) -> DataFrame:
    """For every movie, its k best neighbours above both thresholds; written as a table.

    Only strong pairs are mirrored and ranked.
    """
    folder = run_dir(spark, "similar_movies_all", out_dir)
    strong = strong_pairs(load(spark, data_dir, "ratings"), min_score, min_strength, hot_user_rows)
    ranked = top_k_per_group(both_directions(strong), ["movie_id"],
                             [F.col("score").desc(), F.col("strength").desc(),
                              F.col("other_id").asc()], k)
    table = ranked.select("movie_id", F.col("rank").cast("int"), "other_id", "score", "strength")
    table.write.mode("errorifexists").parquet(f"{folder}/neighbours")
    return spark.read.parquet(f"{folder}/neighbours")


SIMILAR_MOVIES_ALL_SQL = """
WITH s AS (""" + ALL_PAIRS_COSINE_SQL + """),
k AS (SELECT * FROM s WHERE score > 0.97 AND strength > 50),
b AS (SELECT item_a AS movie_id, item_b AS other_id, score, strength FROM k
      UNION ALL SELECT item_b, item_a, score, strength FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, strength DESC, other_id) AS rank FROM b)
SELECT movie_id, rank::INTEGER AS rank, other_id, score, strength FROM r WHERE rank <= 10
"""
