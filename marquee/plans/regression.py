"""Elastic-net line fitting on the regression points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.models import elastic_net_line, predict_line, split_by_hash
from marquee.plans.common import load


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load(spark, data_dir, "regression_points", "point_id", "label", "x")
            .where(F.col("label").isNotNull() & F.col("x").isNotNull()))


def fit_linear_model(spark: SparkSession, data_dir: str, reg: float = 0.3,
                     l1_ratio: float = 0.8) -> DataFrame:
    """One row ``(n, intercept, slope)``: the elastic-net line over all complete points."""
    return elastic_net_line(_points(spark, data_dir), reg=reg, l1_ratio=l1_ratio)


_STATS_SQL = """
SELECT count(*)::BIGINT AS n, avg(x) AS mx, avg(label) AS my, stddev_samp(x) AS sx,
       stddev_samp(label) AS sy, corr(x, label) AS r
FROM {points} WHERE label IS NOT NULL AND x IS NOT NULL
"""

_LINE_SQL = """
WITH s AS ({stats}),
b AS (SELECT *, sign(r) * greatest((n - 1.0) / n * abs(r) - 0.3 / sy * 0.8, 0)
                / ((n - 1.0) / n + 0.3 / sy * 0.2) * sy / sx AS slope FROM s)
"""

FIT_LINEAR_MODEL_SQL = _LINE_SQL.format(stats=_STATS_SQL.format(points="regression_points")) + """
SELECT n, my - slope * mx AS intercept, slope FROM b
"""


def holdout_predictions(spark: SparkSession, data_dir: str, train_percent: int = 70,
                        reg: float = 0.3, l1_ratio: float = 0.8) -> DataFrame:
    """Fit on the stable-hash training part, predict every held-out point."""
    train, test = split_by_hash(_points(spark, data_dir), "point_id", train_percent)
    line = elastic_net_line(train, reg=reg, l1_ratio=l1_ratio)
    return predict_line(test, line).select("point_id", "label", "x", "prediction")


HOLDOUT_PREDICTIONS_SQL = """
WITH p AS (SELECT *, ('0x' || substr(md5(point_id::VARCHAR), 1, 8))::BIGINT % 100 AS pct
           FROM regression_points WHERE label IS NOT NULL AND x IS NOT NULL),
s AS (SELECT count(*)::BIGINT AS n, avg(x) AS mx, avg(label) AS my, stddev_samp(x) AS sx,
             stddev_samp(label) AS sy, corr(x, label) AS r FROM p WHERE pct < 70),
b AS (SELECT *, sign(r) * greatest((n - 1.0) / n * abs(r) - 0.3 / sy * 0.8, 0)
                / ((n - 1.0) / n + 0.3 / sy * 0.2) * sy / sx AS slope FROM s)
SELECT p.point_id, p.label, p.x, (b.my - b.slope * b.mx) + b.slope * p.x AS prediction
FROM p CROSS JOIN b WHERE p.pct >= 70
"""
