"""Item-to-item similarity over co-ratings.

A co-rating of items ``a < b`` is a pair of rating rows by the same user,
one for each item. Scores are folded into sums during one hash aggregate per
item pair (map-side partial sums, then a final merge); the co-ratings of a
pair are never collected into a list.

All co-ratings of an item pair are made in one task, that of the item with fewer
ratings, so their sums need no further shuffle. What is shuffled instead are the
users' lists of items: a user's list goes once to every task that holds one of its
items, and only from that item on, with the least-rated items first. A list is thus
never sent more often than the user has items, however many pairs they make, and an item
that very many rated meets only those that even more rated.

A user's pairs are quadratic in their row count. The lists of users above
``hot_user_rows`` are therefore sent by ``ceil(rows / hot_user_rows)`` tasks, each to its share
of the receivers. For the same reason the number of tasks follows the number of pairs, so
what a task sums fits its memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from marquee.operators.joins import bounded_broadcast

DEFAULT_HOT_USER_ROWS = 2_000


def _rated(ratings: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    return (ratings.where(F.col(rating).isNotNull())
            .select(F.col(user).alias("user_id"), F.col(item).alias("item"),
                    F.col(rating).alias("rating")))


def with_enough_rows(ratings: DataFrame, min_strength: int, user: str = "user_id", item: str = "movie_id",
                     rating: str = "rating") -> DataFrame:
    """``ratings`` without the items that no other can share more than ``min_strength`` co-ratings with.

    Repeated rows multiply, so an item's bound is the sum over its rows of the
    most rows that their user gave any one item.
    """
    counts = (ratings.where(F.col(rating).isNotNull()).select(user, item).repartition(user)
              .groupBy(user, item).agg(F.count(F.lit(1)).alias("rows")))
    most = F.max("rows").over(Window.partitionBy(user))
    kept = (counts.withColumn("most", most).groupBy(item).agg(F.sum(F.col("rows") * F.col("most")).alias("bound"))
            .where(F.col("bound") > min_strength).select(item))
    return ratings.join(bounded_broadcast(kept, materialize=True), item, "left_semi")


def co_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
               rating: str = "rating", hot_user_rows: int = DEFAULT_HOT_USER_ROWS,
               max_broadcast_rows: int = 2_000_000, task_pairs: int = 2_000_000) -> DataFrame:
    """Every co-rating ``(user_id, item_a, item_b, rating_a, rating_b, task)`` with ``item_a < item_b``.

    Rows with a null rating are skipped; repeated rows are not removed, so
    repeats multiply. A user's two rows of one item never pair. A task makes about
    ``task_pairs`` co-ratings, and all those of an item pair; :func:`by_pair` groups them there.
    """
    rated = _rated(ratings, user, item, rating).where(F.col("user_id").isNotNull())
    # Users heavy enough to be spread: at most (rows / hot_user_rows) of them.
    made = Observation()
    hot = (rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
           .observe(made, F.sum(F.col("rows") * (F.col("rows") - 1) / 2).alias("pairs"))
           .where(F.col("rows") > hot_user_rows)
           .select("user_id",
                   F.ceil(F.col("rows") / F.lit(hot_user_rows)).cast("int").alias("senders")))
    hot = bounded_broadcast(hot, max_broadcast_rows, materialize=True)
    tasks = max(rated.sparkSession.sparkContext.defaultParallelism, int((made.get["pairs"] or 0) // task_pairs) + 1)
    raters = bounded_broadcast(rated.groupBy("item").agg(F.count(F.lit(1)).alias("raters")), max_broadcast_rows,
                               materialize=True)

    def task_of(item: Column) -> Column:
        return F.pmod(F.hash(item), F.lit(tasks))

    lists = (rated.join(raters, "item").join(hot, "user_id", "left")
             .withColumn("senders", F.coalesce("senders", F.lit(1)))
             .select("user_id", "senders", F.explode(F.sequence(F.lit(0), F.col("senders") - 1)).alias("sender"),
                     F.struct("raters", "item", "rating").alias("row"))
             .repartition(tasks, "user_id", "sender").groupBy("user_id", "senders", "sender")
             .agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .select("user_id", "senders", "sender", F.col("rows.item").alias("items"),
                     F.col("rows.rating").alias("ratings"), F.transform("rows.item", task_of).alias("tasks")))
    first, length = F.array_position("tasks", F.col("task")).cast("int"), F.size("items")
    sent = (lists.select("*", F.explode(F.array_distinct("tasks")).alias("task"))
            .where((F.pmod("task", "senders") == F.col("sender")) & (first < length))
            .select("user_id", "task", F.slice("items", first, length).alias("items"),
                    F.slice("ratings", first, length).alias("ratings"))
            .repartitionById(tasks, "task"))
    one = (sent.select("*", F.posexplode("items").alias("i", "item")).where(task_of(F.col("item")) == F.col("task")))
    both = (one.select("user_id", "task", "item", "i", "ratings",
                       F.posexplode(F.slice("items", F.col("i") + 2, length)).alias("j", "other"))
            .where(F.col("item") != F.col("other")))
    x, y = F.get("ratings", F.col("i")), F.get("ratings", F.col("i") + F.col("j") + 1)
    ordered = F.col("item") < F.col("other")
    return both.select("user_id", F.least("item", "other").alias("item_a"), F.greatest("item", "other").alias("item_b"),
                       F.when(ordered, x).otherwise(y).alias("rating_a"),
                       F.when(ordered, y).otherwise(x).alias("rating_b"), "task")


def by_pair(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> GroupedData:
    """Co-ratings grouped by item pair, in the tasks that made them if they come from :func:`co_ratings`."""
    return pairs.groupBy(*[c for c in ("task", a, b) if c in pairs.columns])


def cosine_similarity(pairs: DataFrame, a: str = "item_a", b: str = "item_b",
                      x: str = "rating_a", y: str = "rating_b") -> DataFrame:
    """``(a, b, score, strength)``: cosine over co-raters only, 0 for a zero norm."""
    sums = by_pair(pairs, a, b).agg(
        F.sum(F.col(x) * F.col(y)).alias("sxy"),
        F.sum(F.col(x) * F.col(x)).alias("sxx"),
        F.sum(F.col(y) * F.col(y)).alias("syy"),
        F.count(F.lit(1)).alias("strength"))
    cosine = F.coalesce(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), F.lit(0.0))
    # Rounding may lift the quotient of equal directions just above 1.
    score = F.least(cosine, F.lit(1.0))
    return sums.select(a, b, score.alias("score"), "strength")


def pearson_similarity(pairs: DataFrame, a: str = "item_a", b: str = "item_b",
                       x: str = "rating_a", y: str = "rating_b") -> DataFrame:
    """``(a, b, score, strength)``: correlation centred on the pair's own co-rating means.

    0 when either side is constant (including a single co-rating). Uses
    population covariance and variances, which Spark merges exactly across
    partial aggregates, and returns 0 instead of failing on a zero variance.
    """
    stats = by_pair(pairs, a, b).agg(
        F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.count(F.lit(1)).alias("strength"))
    denom = F.sqrt(F.col("vx") * F.col("vy"))
    score = F.when((F.col("vx") == 0) | (F.col("vy") == 0), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("cov"), denom), F.lit(0.0)))
    return stats.select(a, b, score.alias("score"), "strength")


def target_co_ratings(ratings: DataFrame, target: int, user: str = "user_id",
                      item: str = "movie_id", rating: str = "rating",
                      max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Co-ratings ``(item, x, y)`` of one target item with every other item.

    Only the target's raters are joined to the ratings, so the cost is linear
    in the ratings rather than quadratic. The target's rows are broadcast
    when their count is within the bound (the ratings are then scanned
    without any shuffle); otherwise both sides are shuffled on the user and
    AQE splits an oversized user partition.
    """
    rated = _rated(ratings, user, item, rating)
    target_rows = (rated.where(F.col("item") == F.lit(target))
                   .select("user_id", F.col("rating").alias("x")))
    others = (rated.where(F.col("item") != F.lit(target))
              .select("user_id", "item", F.col("rating").alias("y")))
    return others.join(bounded_broadcast(target_rows, max_broadcast_rows, materialize=True),
                       "user_id")


def strong_matches(scores: DataFrame, min_score: float, min_strength: int) -> DataFrame:
    """Scores strictly above both thresholds."""
    return scores.where((F.col("score") > F.lit(min_score))
                        & (F.col("strength") > F.lit(min_strength)))


def both_directions(sims: DataFrame) -> DataFrame:
    """``(movie_id, other_id, score, strength)`` with each pair listed from both ends."""
    ends = [F.struct(F.col(x).alias("movie_id"), F.col(y).alias("other_id"))
            for x, y in (("item_a", "item_b"), ("item_b", "item_a"))]
    # One pass: a union would compute the scores once for each end.
    return sims.select(F.explode(F.array(*ends)).alias("ends"), "score", "strength").select("ends.*", "score", "strength")
