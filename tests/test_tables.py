"""Purchase, weather, book and post jobs against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import books as B
from marquee.plans import posts as P
from marquee.plans import purchases as U
from marquee.plans import weather as W
from tests.compare import assert_same_rows

CASES = [
    (U.customer_spend, U.CUSTOMER_SPEND_SQL),
    (U.customer_spend_top, U.CUSTOMER_SPEND_TOP_SQL),
    (U.customer_purchase_stats, U.CUSTOMER_PURCHASE_STATS_SQL),
    (U.product_revenue, U.PRODUCT_REVENUE_SQL),
    (U.load_purchases, U.LOAD_PURCHASES_SQL),
    (W.station_maximum, W.STATION_MAXIMUM_SQL),
    (W.station_precip_leaders, W.STATION_PRECIP_LEADERS_SQL),
    (W.station_extremes, W.STATION_EXTREMES_SQL),
    (W.station_monthly_summary, W.STATION_MONTHLY_SUMMARY_SQL),
    (W.daily_temperature_range, W.DAILY_TEMPERATURE_RANGE_SQL),
    (W.wettest_day_per_station, W.WETTEST_DAY_PER_STATION_SQL),
    (W.readings_quality_report, W.READINGS_QUALITY_REPORT_SQL),
    (W.load_weather_readings, W.LOAD_WEATHER_READINGS_SQL),
    (B.top_words, B.TOP_WORDS_SQL),
    (B.word_counts, B.WORD_COUNTS_SQL),
    (B.word_counts_per_book, B.WORD_COUNTS_PER_BOOK_SQL),
    (B.top_words_per_book, B.TOP_WORDS_PER_BOOK_SQL),
    (U.products_bought_together, U.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (W.suspicious_readings, W.SUSPICIOUS_READINGS_SQL),
    (B.common_phrases, B.COMMON_PHRASES_SQL),
    (W.dry_spells, W.DRY_SPELLS_SQL),
    (B.distinctive_words_per_book, B.DISTINCTIVE_WORDS_PER_BOOK_SQL),
    (P.hashtag_counts, P.HASHTAG_COUNTS_SQL),
    (P.top_hashtags_per_hour, P.TOP_HASHTAGS_PER_HOUR_SQL),
    (P.late_post_counts, P.LATE_POST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.sql(sql))


def test_word_pairs_cross_line_and_block_breaks_but_not_books(spark):
    lines = spark.createDataFrame([(1, 0, ["a", "b"]), (1, 3, ["c"]), (1, 4, ["d", "d", "d"]), (2, 0, ["x"])],
                                  "book_id long, line_no long, words array<string>")
    want = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "d"), ("d", "d")]
    for block_lines in (1, 2, 4, 100):
        assert sorted(map(tuple, B._word_pairs(lines, block_lines).collect())) == want


def test_suspicious_readings_stand_out_from_their_month(spark, tmp_path):
    # Made-up readings: one far value among steady ones, once marked by a flag already.
    rows = [("s", f"202401{d:02d}", "TMAX", 10.0 + d % 3, None) for d in range(1, 13)]
    rows += [("s", "20240120", "TMAX", 90.0, None)] * 2 + [("s", "20240121", "TMAX", 95.0, "X")]
    rows += [("t", "20240101", "TMAX", 0.0, None), ("t", "20240102", "TMAX", 500.0, None)]
    spark.createDataFrame(rows, "station_id string, day string, kind string, value double, q_flag string").write.parquet(
        str(tmp_path / "weather_readings.parquet"))
    got = W.suspicious_readings(spark, str(tmp_path)).collect()
    assert [(r["station_id"], str(r["day"]), r["value"], r["usual"], r["spread"]) for r in got] == [
        ("s", "2024-01-20", 90.0, 11.0, 1.0)]


def test_customer_spend_is_ordered(spark, data_dir):
    totals = [r["total"] for r in U.customer_spend(spark, data_dir).collect()]
    assert totals == sorted(totals)


def test_spend_report_lines(spark, data_dir, duck):
    got = U.spend_report_lines(spark, data_dir).orderBy("pos").collect()
    totals = dict(duck.sql("SELECT customer_id, sum(amount) FROM purchases "
                           "WHERE amount IS NOT NULL GROUP BY 1").fetchall())
    assert [r["pos"] for r in got] == list(range(1, len(totals) + 1))
    seen = []
    for r in got:
        _, cid, _, amount = r["line"].split(" ")
        assert totals[int(cid)] == __import__("decimal").Decimal(amount)
        seen.append(totals[int(cid)])
    assert seen == sorted(seen)


def test_spend_quantiles_within_rank_bound(spark, data_dir, duck):
    totals = sorted(float(v) for (v,) in duck.sql(
        "SELECT sum(amount) FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id").fetchall())
    n = len(totals)
    got = {r["q"]: r["value"] for r in U.approx_spend_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        r, d = -(-int(q * n * 1000000) // 1000000), int(0.01 * n)
        assert totals[max(1, r - d) - 1] <= v <= totals[min(n, r + d) - 1]


def test_approx_distinct_words(spark, data_dir, duck):
    exact = dict(duck.sql(B._TOKENS_SQL + "SELECT book_id, count(DISTINCT word) FROM w GROUP BY 1").fetchall())
    got = {r["book_id"]: r["words_estimate"] for r in B.approx_distinct_words(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_approx_top_hashtags(spark, data_dir, duck):
    exact = dict(duck.sql(P.HASHTAG_COUNTS_SQL).fetchall())
    got = P.approx_top_hashtags(spark, data_dir).collect()
    total = sum(exact.values())
    e = 0.001 * total
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    names = {r["tag"] for r in got}
    assert all(exact[r["tag"]] <= r["n_estimate"] <= exact[r["tag"]] + e for r in got)
    assert all(t in names for t, c in exact.items() if c > c20 + e)
    assert all(exact[t] >= c20 - e for t in names)


def test_approx_distinct_hashtags_per_hour(spark, data_dir, duck):
    exact = dict(duck.sql(P._TAGS_SQL + "SELECT date_trunc('hour', timezone('UTC', created_at)), "
                          "count(DISTINCT tag) FROM tags GROUP BY 1").fetchall())
    got = {r["hour_start"].replace(tzinfo=None): r["tags_estimate"]
           for r in P.approx_distinct_hashtags_per_hour(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_customer_spend_reports_null_amounts(spark, data_dir, duck, tmp_path):
    U.customer_spend(spark, data_dir, out_dir=str(tmp_path / "run"))
    reported = spark.read.parquet(str(tmp_path / "run" / "report")).first()["null_amounts"]
    assert reported == duck.sql("SELECT count(*) FROM purchases WHERE amount IS NULL").fetchall()[0][0]


def test_product_pairs_are_counted_where_they_are_made(spark, tmp_path):
    # Made-up purchases: product p is bought by the customers that p + 2 does not divide.
    rows = [(c, p) for c in range(40) for p in range(6) if c % (p + 2)]
    (spark.createDataFrame(rows, "customer_id long, product_id long").selectExpr("*", "cast(1 AS decimal(18, 2)) AS amount")
     .write.parquet(str(tmp_path / "purchases.parquet")))
    found = U.products_bought_together(spark, str(tmp_path))
    assert {(r["product_id"], r["other_id"]): r["customers"] for r in found.collect()} == {
        (p, o): sum(1 for c in range(40) if c % (p + 2) and c % (o + 2)) for p in range(6) for o in range(6) if p != o}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "direct_shuffle_partition_id(task" in plan and "hashpartitioning(item_a" not in plan
