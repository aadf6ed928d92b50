"""The corpus queries against plain restatements of their results, on small made-up tables."""

from __future__ import annotations

import pytest

from marquee.llm import queries
from tests.llm import brute
from tests.llm.test_operators import DOCS, ITEMS

# Longer than the block that a task takes apart at a time.
LONG = " ".join(f"{a} old stone{a % 97}" for a in range(90_000))
TEXTS = [*DOCS, (900, LONG), (901, LONG[5000:])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose name holds a blank and a percent sign."""
    path = tmp_path_factory.mktemp("tables") / "with blank 5%"
    spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def rows_by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("query", [
    queries.common_lines, queries.benchmark_contamination, queries.near_duplicates, queries.repeated_spans,
    queries.token_shards, queries.importance_draw, queries.infilling_texts, queries.overlapping_documents],
    ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0


def test_common_lines(spark, folder):
    assert rows_by_id(queries.common_lines(spark, folder)) == {
        k: (n, gone, brute.sha(text)) for k, (n, gone, text) in brute.common_lines(TEXTS).items()}


def test_benchmark_contamination(spark, folder):
    assert rows_by_id(queries.benchmark_contamination(spark, folder)) == {
        k: (n, hit, len(ids), brute.sha(",".join(ids)), bad)
        for k, (n, hit, ids, bad) in brute.contamination(TEXTS, ITEMS).items()}


def test_near_duplicates(spark, folder):
    assert rows_by_id(queries.near_duplicates(spark, folder)) == {
        k: (f"{value:016x}", group) for k, (value, group) in brute.near_duplicates(TEXTS).items()}


def test_importance_draw(spark, folder):
    want = brute.importance(TEXTS, [text for _, text in ITEMS])
    assert rows_by_id(queries.importance_draw(spark, folder)) == want
    assert any(row[3] for row in want.values())


def test_infilling_texts(spark, folder):
    texts = dict(TEXTS)
    assert rows_by_id(queries.infilling_texts(spark, folder)) == {
        k: (*row, brute.sha(output), brute.sha(texts[k] or ""))
        for k, (*row, output) in brute.infilling(TEXTS).items()}


def test_overlapping_documents(spark, folder):
    want = brute.overlaps(TEXTS)
    assert rows_by_id(queries.overlapping_documents(spark, folder)) == want
    assert sum(group != k for k, (_, group) in want.items()) >= 4
