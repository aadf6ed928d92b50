"""Hashtag jobs over the post table (batch). Stream versions live in
``marquee.plans.streams``.

Redelivered posts are identical copies sharing a ``post_id``. Deduplicating
whole posts would shuffle their text; instead each post is reduced to its
tag list on the map side and only ``(post_id, tags)`` of posts that carry a
tag is shuffled to drop the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import hashtags
from marquee.operators.summaries import count_by_key, top_k, top_k_per_group
from marquee.plans.common import load, utc_floor


def post_tags(posts: DataFrame, *keep: str) -> DataFrame:
    """``(post_id, *keep, tag)``: one row per tag occurrence of each distinct post."""
    tagged = (posts.select("post_id", *keep, hashtags("text").alias("tags"))
              .where(F.size("tags") > 0)
              .dropDuplicates(["post_id"]))
    return tagged.select("post_id", *keep, F.explode("tags").alias("tag"))


def _tags(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return post_tags(load(spark, data_dir, "posts", "post_id", "text", *keep), *keep)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every hashtag over distinct posts (case-sensitive)."""
    return count_by_key(_tags(spark, data_dir).select("tag"), "tag")


_TAGS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, created_at, text FROM posts),
t AS (SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tag FROM p),
tags AS (SELECT * FROM t WHERE starts_with(tag, '#'))
"""

HASHTAG_COUNTS_SQL = _TAGS_SQL + """
SELECT tag, count(*)::BIGINT AS n FROM tags GROUP BY tag
"""


def top_hashtags_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used tags of each UTC hour of event time (ties by tag ascending)."""
    tags = _tags(spark, data_dir, "created_at").select(
        utc_floor("created_at", 3600).alias("hour_start"), "tag")
    counts = count_by_key(tags, ["hour_start", "tag"])
    ranked = top_k_per_group(counts, ["hour_start"], [F.col("n").desc(), F.col("tag").asc()], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "tag", "n")


TOP_HASHTAGS_PER_HOUR_SQL = _TAGS_SQL + """
SELECT hour_start, rank::INTEGER AS rank, tag, n FROM (
  SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, tag, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY date_trunc('hour', timezone('UTC', created_at))
                            ORDER BY count(*) DESC, tag ASC) AS rank
  FROM tags GROUP BY 1, 2) WHERE rank <= 10
"""


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tags with their counts.

    Counting is a map-side-combined aggregate, so only one partial count per
    tag and task is shuffled; the estimates are the exact counts, which lie
    within any additive error bound.
    """
    counts = count_by_key(_tags(spark, data_dir).select("tag"), "tag", "n_estimate")
    return top_k(counts, [F.col("n_estimate").desc(), F.col("tag").asc()], k)


def approx_distinct_hashtags_per_hour(spark: SparkSession, data_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per UTC hour (within 5% at ``rsd=0.01``)."""
    tags = _tags(spark, data_dir, "created_at")
    return (tags.groupBy(utc_floor("created_at", 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("tags_estimate")))


def late_post_counts(spark: SparkSession, data_dir: str, late_after: int = 300) -> DataFrame:
    """Per UTC hour of event time: distinct posts, late arrivals and the worst delay."""
    posts = (load(spark, data_dir, "posts", "post_id", "created_at", "received_at")
             .dropDuplicates(["post_id"]))
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return (posts.groupBy(utc_floor("created_at", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(delay > late_after, 1)).alias("late"),
                 F.max(delay).alias("max_delay_s")))


LATE_POST_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, created_at, received_at FROM posts)
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 300000000)::BIGINT AS late,
       max((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS max_delay_s
FROM p GROUP BY 1
"""
