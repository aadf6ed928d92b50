"""Matrix-factorisation recommendations and elastic-net linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.hashing import stable_percent
from marquee.operators.summaries import ordered_positions, top_k_per_group

INT_MAX = 2**31 - 1


# ---------------------------------------------------------------- splits

def split_by_hash(df: DataFrame, key: str | Sequence[str],
                  train_percent: int = 70) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: a row is in training when ``stable_percent(key) < train_percent``.

    Several key columns are joined with ``:`` before hashing. The split is
    disjoint, covers every row and does not depend on partitioning.
    """
    cols = [key] if isinstance(key, str) else list(key)
    text = F.concat_ws(":", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0])
    bucket = stable_percent(text)
    return df.where(bucket < train_percent), df.where(bucket >= train_percent)


# ---------------------------------------------------------------- ALS

def large_ids(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, int]]:
    """The columns with ids beyond the 32-bit range that ALS takes, and their ranges (one aggregate pass)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    row = df.agg(*aggs).first()
    ranges = {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in cols}
    return {c: (lo, hi) for c, (lo, hi) in ranges.items() if lo is not None and (lo < 0 or hi > INT_MAX)}


def check_int_ids(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail unless every id fits the 32-bit range that ALS requires."""
    for c, (lo, hi) in large_ids(df, cols).items():
        raise ValueError(f"{c} ranges over [{lo}, {hi}], beyond the 32-bit ids ALS accepts")


def dense_codes(ids: DataFrame, column: str) -> DataFrame:
    """``(column, code)``: every distinct id with a number from 1 on that fits the 32 bits ALS takes."""
    numbered = ordered_positions(ids.select(column).distinct(), [F.col(column)], "code")
    return numbered.withColumn("code", F.col("code").cast("int"))


def train_recommender(ratings: DataFrame, rank: int = 8, iterations: int = 10,
                      reg: float = 0.01, seed: int = 0, user: str = "user_id",
                      item: str = "movie_id", rating: str = "rating") -> ALSModel:
    """Explicit-feedback ALS on the non-null ratings.

    Blocked ALS partitions users and items into blocks and exchanges factor
    blocks each iteration; with a checkpoint folder set it also truncates
    the lineage every few iterations.
    """
    rated = ratings.where(F.col(rating).isNotNull())
    check_int_ids(rated, [user, item])
    data = rated.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item),
                        F.col(rating).cast("float").alias(rating))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol=user,
              itemCol=item, ratingCol=rating, implicitPrefs=False, nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=5)
    return als.fit(data)


def _explode_recs(recs: DataFrame, user: str, item: str) -> DataFrame:
    return recs.select(
        F.col(user).cast("bigint").alias(user),
        F.posexplode("recommendations").alias("pos", "rec")).select(
        user, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item}").cast("bigint").alias(item),
        F.col("rec.rating").cast("double").alias("score"))


def recommend(model: ALSModel, users: DataFrame, k: int = 10, user: str = "user_id",
              item: str = "movie_id") -> DataFrame:
    """``(user, rank, item, score)``: the k highest predicted ratings of each given user.

    Items the user already rated are not excluded and scores are not clipped.
    """
    subset = users.select(F.col(user).cast("int").alias(user)).distinct()
    return _explode_recs(model.recommendForUserSubset(subset, k), user, item)


def recommend_all(model: ALSModel, k: int = 10, user: str = "user_id",
                  item: str = "movie_id") -> DataFrame:
    """``(user, rank, item, score)`` for every user of the model."""
    return _explode_recs(model.recommendForAllUsers(k), user, item)


def recommend_unseen(model: ALSModel, seen: DataFrame, k: int = 10, user: str = "user_id",
                     item: str = "movie_id") -> DataFrame:
    """``(user, rank, item, score)``: the k best items for each user of ``seen`` that are not in it.

    ``seen`` holds each pair once, in a stored table. Of a user with s seen items the best s + k hold
    the answer. Users go in bands of up to four times as many seen items as the
    last, so the rows made stay in proportion to those of ``seen``.
    """
    sizes = seen.groupBy(user).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    most, items = sizes.agg(F.max("n")).first()[0] or 0, model.itemFactors.count()
    low, high, best = 0, 16, None
    while best is None or low < most:
        band = sizes.where((F.col("n") > low) & (F.col("n") <= high))
        found = recommend(model, band, min(high + k, items), user, item)
        best = found if best is None else best.unionByName(found)
        low, high = high, 4 * high
    new = best.drop("rank").join(seen, [user, item], "left_anti")
    return (top_k_per_group(new, [user], [F.col("score").desc(), F.col(item).asc()], k)
            .select(user, "rank", item, "score"))


def rmse(model: ALSModel, test: DataFrame, user: str = "user_id", item: str = "movie_id",
         rating: str = "rating") -> DataFrame:
    """One row ``(n, rmse)`` over test rows whose user and item the model knows."""
    rated = test.where(F.col(rating).isNotNull()).select(
        F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item),
        F.col(rating).alias(rating))
    scored = model.transform(rated)
    err = F.col("prediction") - F.col(rating)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


# ---------------------------------------------------------------- regression

def elastic_net_line(points: DataFrame, x: str = "x", label: str = "label",
                     reg: float = 0.3, l1_ratio: float = 0.8) -> DataFrame:
    """One row ``(n, intercept, slope)``: the elastic-net fit of ``label`` on one feature.

    With intercept and standardisation, the one-feature elastic-net problem
    has a closed form in the count, means, sample deviations and correlation,
    which one aggregate pass computes exactly: with ``c = (n-1)/n`` and
    ``e = reg / sy``, ``b = sign(r) * max(c|r| - e*a, 0) / (c + e(1-a))``,
    ``slope = b * sy / sx``, ``intercept = my - slope * mx``.
    """
    complete = points.where(F.col(x).isNotNull() & F.col(label).isNotNull())
    stats = complete.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"),
                         F.avg(label).alias("my"), F.stddev_samp(x).alias("sx"),
                         F.stddev_samp(label).alias("sy"), F.corr(x, label).alias("r"))
    c = (F.col("n") - 1) / F.col("n")
    e = F.try_divide(F.lit(reg), F.col("sy"))
    b = F.try_divide(F.signum("r") * F.greatest(c * F.abs("r") - e * F.lit(l1_ratio), F.lit(0.0)),
                     c + e * F.lit(1.0 - l1_ratio))
    # A constant feature or label explains nothing: its line is flat.
    slope = F.when((F.col("sx") > 0) & (F.col("sy") > 0), b * F.col("sy") / F.col("sx")).otherwise(0.0)
    return (stats.select("n", "mx", "my", slope.alias("slope"))
            .select("n", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "slope"))


def fit_linear(train: DataFrame, features: Sequence[str], label: str = "label",
               reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 100,
               tol: float = 1e-6) -> LinearRegressionModel:
    """Elastic-net ``LinearRegression`` over several feature columns.

    Uses the L-BFGS/OWL-QN solver, which standardises with sample deviations
    and agrees with :func:`elastic_net_line` on one feature; each iteration is
    one tree-aggregated pass over the data. (The normal-equation solver
    standardises differently and lands on a slightly different optimum.)
    """
    complete = train.dropna(subset=[label, *features])
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(complete)
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                          elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol,
                          fitIntercept=True, standardization=True, solver="l-bfgs")
    return lr.fit(assembled)


def predict_line(points: DataFrame, coefficients: DataFrame, x: str = "x") -> DataFrame:
    """``points`` plus ``prediction = intercept + slope * x`` from a one-row fit."""
    row = coefficients.first()
    return points.withColumn(
        "prediction", F.lit(row["intercept"]) + F.lit(row["slope"]) * F.col(x))


def predict(model: LinearRegressionModel, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score held-out rows with an ML model: ``test`` plus ``prediction``."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="skip").transform(test)
    return model.transform(assembled).drop("features")
