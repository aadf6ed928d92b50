"""Purchase jobs: spend per customer, revenue per product, profiles, loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.formatting import plain_decimal
from marquee.operators.joins import bounded_broadcast
from marquee.operators.similarity import by_pair, co_ratings
from marquee.operators.summaries import ordered_positions, top_k, total_by_key
from marquee.plans.common import load, log, run_dir
from marquee.sources.sinks import stored, write_lines, write_table


def _purchases(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "purchases", *cols)


def spend_totals(purchases: DataFrame) -> DataFrame:
    """``(customer_id, total)``: exact decimal sum of non-null amounts, returns included."""
    return total_by_key(purchases, "customer_id", "amount")


def customer_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total per customer, smallest first; writes the totals and a null-amount report."""
    folder = run_dir(spark, "customer_spend", out_dir)
    nulls = Observation("null_amounts")
    purchases = (_purchases(spark, data_dir, "customer_id", "amount")
                 .observe(nulls, F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts")))
    write_table(spend_totals(purchases).orderBy("total"), f"{folder}/totals")
    count = nulls.get["null_amounts"]
    write_table(spark.createDataFrame([(count,)], "null_amounts long"), f"{folder}/report")
    log.info("customer_spend: %s rows with a null amount", count)
    return spark.read.parquet(f"{folder}/totals").orderBy("total")


CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id ORDER BY total
"""


def customer_spend_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the largest total; equal totals go to the larger id."""
    totals = spend_totals(_purchases(spark, data_dir, "customer_id", "amount"))
    return top_k(totals, [F.col("total").desc(), F.col("customer_id").desc()], k)


CUSTOMER_SPEND_TOP_SQL = """
SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
ORDER BY total DESC, customer_id DESC LIMIT 10
"""


def customer_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, total, mean, largest amount, returns and null amounts per customer."""
    a = F.col("amount")
    stats = (_purchases(spark, data_dir, "customer_id", "amount").groupBy("customer_id")
             .agg(F.count(a).alias("lines"), F.sum(a).alias("total"), F.max(a).alias("max_amount"),
                  F.count(F.when(a < 0, 1)).alias("returns"),
                  F.count(F.when(a.isNull(), 1)).alias("null_amounts")))
    mean = F.when(F.col("lines") > 0, F.col("total").cast("double") / F.col("lines"))
    return stats.select("customer_id", "lines", "total", mean.alias("mean_amount"),
                        "max_amount", "returns", "null_amounts")


CUSTOMER_PURCHASE_STATS_SQL = """
SELECT customer_id, count(amount)::BIGINT AS lines, sum(amount)::DECIMAL(28,2) AS total,
       CASE WHEN count(amount) > 0 THEN sum(amount)::DOUBLE / count(amount) END AS mean_amount,
       max(amount) AS max_amount, count(*) FILTER (WHERE amount < 0)::BIGINT AS returns,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amounts
FROM purchases GROUP BY customer_id
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines and exact revenue per product (returns subtract)."""
    return (_purchases(spark, data_dir, "product_id", "amount")
            .where(F.col("amount").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))


PRODUCT_REVENUE_SQL = """
SELECT product_id, count(*)::BIGINT AS lines, sum(amount)::DECIMAL(28,2) AS revenue
FROM purchases WHERE amount IS NOT NULL GROUP BY product_id
"""


def approx_spend_quantiles(spark: SparkSession, data_dir: str,
                           probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 1_000) -> DataFrame:
    """Approximate quantiles of customer totals, one row per probability.

    The quantile sketch is merged from per-task summaries; its rank error is
    at most ``1/accuracy`` of the customers.
    """
    totals = spend_totals(_purchases(spark, data_dir, "customer_id", "amount"))
    qs = F.percentile_approx(F.col("total").cast("double"), list(probabilities), accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (totals.agg(qs.alias("values"))
            .select(F.explode(F.arrays_zip(probs.alias("q"), F.col("values").alias("value")))
                    .alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.value").alias("value")))


def spend_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``Customer <id> spent <total>`` lines numbered by ascending total, written as text."""
    folder = run_dir(spark, "spend_report_lines", out_dir)
    totals = spend_totals(_purchases(spark, data_dir, "customer_id", "amount"))
    numbered = ordered_positions(totals, [F.col("total").asc()], "pos")
    line = F.concat(F.lit("Customer "), F.col("customer_id").cast("string"), F.lit(" spent "),
                    plain_decimal("total"))
    lines = numbered.select(F.col("pos").cast("int").alias("pos"), line.alias("line"))
    write_table(lines, f"{folder}/lines")
    report = spark.read.parquet(f"{folder}/lines")
    write_lines(report.orderBy("pos"), "line", f"{folder}/text")
    return report


def load_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases with an amount to the clean table and the rest to a quarantine.

    Repeated lines are kept: identical purchases are legitimate.
    """
    folder = run_dir(spark, "load_purchases", out_dir)
    purchases = _purchases(spark, data_dir)
    write_table(purchases.where(F.col("amount").isNull())
                .withColumn("reason", F.lit("null amount")), f"{folder}/quarantine")
    write_table(purchases.where(F.col("amount").isNotNull()), f"{folder}/clean")
    return spark.read.parquet(f"{folder}/clean")


LOAD_PURCHASES_SQL = """
SELECT customer_id, product_id, amount FROM purchases WHERE amount IS NOT NULL
"""


def products_bought_together(spark: SparkSession, data_dir: str, min_customers: int = 5) -> DataFrame:
    """``(product_id, other_id, customers, confidence, lift)``: products with at least ``min_customers`` in common.

    Returns alone and repeated purchases do not count. ``lift`` is how much more
    often the two are bought by the same customer than if they were bought
    independently. Products with too few buyers go before any pair is made, and
    customers with very many products are spread over several tasks.
    """
    kept = F.coalesce(F.col("amount") >= 0, F.lit(True))
    baskets = stored(_purchases(spark, data_dir).where(kept).select("customer_id", "product_id").distinct(), "baskets")
    customers = baskets.select("customer_id").distinct().count()
    buyers = stored(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
                    .where(F.col("buyers") >= min_customers), "buyers")
    often = baskets.join(bounded_broadcast(buyers), "product_id").withColumn("bought", F.lit(1))
    pairs = (by_pair(co_ratings(often, "customer_id", "product_id", "bought"))
             .agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other_id")))).alias("p"), "customers")
    other = buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("customers") / F.col("buyers")
    return (both.select("p.*", "customers").join(bounded_broadcast(buyers), "product_id")
            .join(bounded_broadcast(other), "other_id")
            .select("product_id", "other_id", "customers", confidence.alias("confidence"),
                    (confidence * customers / F.col("other_buyers")).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE amount IS NULL OR amount >= 0),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_id, count(*)::BIGINT AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_id, p.other_id, p.customers, p.customers / n.buyers AS confidence,
       p.customers / n.buyers * (SELECT count(DISTINCT customer_id) FROM b) / o.buyers AS lift
FROM p JOIN n ON n.product_id = p.product_id JOIN n o ON o.product_id = p.other_id
"""
