"""Physical plan shape: pruning, pushdown, top-k, broadcasts, no Python or Cartesian nodes."""

from __future__ import annotations

import re

import pytest

from marquee.plans import books, graph, posts, purchases, ratings, similarity, weather

LAZY_JOBS = [
    ratings.popular_movies, ratings.popular_movies_named, ratings.movie_rating_stats,
    ratings.popular_movies_per_genre, ratings.genre_rating_counts, ratings.orphan_ratings,
    purchases.customer_spend_top, purchases.customer_purchase_stats,
    weather.station_maximum, weather.station_monthly_summary, weather.daily_temperature_range,
    books.top_words, books.top_words_per_book, posts.hashtag_counts, posts.top_hashtags_per_hour,
    similarity.similar_movies, graph.most_connected, graph.strongest_links, graph.graph_degrees,
]


def shuffles(plan: str) -> int:
    """Number of shuffle exchanges in the tree part of a formatted plan."""
    tree = plan.split("\n\n")[0]
    return len(re.findall(r"(?<![A-Za-z])Exchange \(", tree))


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_or_cartesian_nodes(spark, folder, job, capsys):
    plan = plan_of(job(spark, folder), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_top_k_is_not_a_global_sort(spark, folder, capsys):
    plan = plan_of(ratings.popular_movies(spark, folder), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_filter_and_columns_reach_the_scan(spark, folder, capsys):
    plan = plan_of(weather.station_precip_leaders(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,PRCP), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<station_id:string,kind:string,value:double>" in plan


def test_catalog_lookup_is_broadcast(spark, folder, capsys):
    plan = plan_of(ratings.popular_movies_named(spark, folder), capsys)
    assert "BroadcastHashJoin" in plan


def test_target_raters_are_broadcast(spark, folder, capsys):
    plan = plan_of(similarity.similar_movies(spark, folder), capsys)
    assert "BroadcastHashJoin" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, folder, capsys):
    plan = plan_of(books.top_words_per_book(spark, folder), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_station_rollup_shuffles_once(spark, folder, capsys):
    plan = plan_of(weather.station_monthly_summary(spark, folder), capsys)
    assert shuffles(plan) == 1


def test_rounds_do_not_reshuffle_edges(spark, folder, capsys):
    from pyspark.sql import functions as F

    from marquee.operators import graph as G

    edges = G.edges_from_adjacency(G.parse_adjacency(spark.read.parquet(f"{folder}/graph_lines.parquet")))
    index = G.partitioned_edges(edges)
    frontier = index.expand(spark.range(50).select(F.col("id").alias("src")))
    plan = plan_of(index.edges.join(frontier.hint("shuffle_merge"), ["src", "salt"]), capsys)
    assert shuffles(plan) == 1


def test_short_list_naming_streams_the_catalog_once(spark, folder, capsys):
    plan = plan_of(graph.most_connected(spark, folder), capsys)
    assert "SortMergeJoin" not in plan
    assert "LeftSemi" in plan
