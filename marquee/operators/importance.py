"""Importance of vertices, where links from important vertices weigh more than links from obscure ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import partitioned_edges
from marquee.session import fresh_dir
from marquee.sources.rounds import RoundStore

_STATE = ("id long, edges_out long, importance double, aim double, before double, change double, "
          "weight double, first double")


def importance(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tolerance: float = 1e-3,
               state_dir: str | None = None) -> DataFrame:
    """``(id, importance)``: each vertex gets ``reset`` and a share of those that link to it.

    A vertex hands on ``1 - reset`` of its importance, in equal parts along its
    edges (repeated edges count again), or to all vertices alike if it has none.
    The mean is 1.

    Rounds repeat this until no value changes by more than ``tolerance * reset``.
    Then each value is within ``tolerance`` of the solution, relative to it: what
    later rounds can add is the change handed on again and again, and ``reset``
    handed on again and again is the solution itself. Each round is written, and a
    run with the ``state_dir`` of a stopped one continues after its last round.

    Where most links are mutual, a round gets further if it starts beyond the last values, on the
    line from those before (Chebyshev's semi-iterative method; Golub and Varga, 1961). One-way links
    may keep this from settling. Rounds start at the last values as soon as changes shrink
    more slowly than these would let them.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, state_dir or fresh_dir(spark, "importance"))
    done = store.completed()
    if not done:
        leaving = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("edges_out"))
        mean = leaving.agg(F.sum("edges_out")).first()[0] or 1
        total = vertices.count()
        # Where most links are mutual, importance roughly follows the number of edges.
        guess, none = reset + (1 - reset) * F.col("edges_out") * total / mean, F.lit(None).cast("double")
        done = [store.write(0, vertices.select("id").distinct().join(leaving, "id", "left").fillna(0, ["edges_out"])
                            .select("id", "edges_out", guess.alias("importance"), guess.alias("aim"), guess.alias("before"),
                                    none.alias("change"), F.lit(2.0).alias("weight"), none.alias("first")))]
    index = None
    while True:
        number, state = done[-1].number, store.read([done[-1]], _STATE)
        total, idle, change, weight, first = state.agg(
            F.count(F.lit(1)), F.sum(F.when(F.col("edges_out") == 0, F.col("aim"))), F.max("change"),
            F.max("weight"), F.max("first")).first()
        if total == 0 or (change is not None and change <= tolerance * reset):
            return state.select("id", "importance")
        first = change if first is None else first
        if number == 0 or weight == 1 or change > 4 * first * (1 - reset) ** (number - 1):
            ahead = 1.0
        else:
            ahead = 1 / (1 - (1 - reset) ** 2 * weight / 4)
        index = index or partitioned_edges(edges)
        shares = state.where(F.col("edges_out") > 0).select(
            F.col("id").alias("src"), (F.col("aim") / F.col("edges_out")).alias("share"))
        received = index.edges.join(index.expand(shares), ["src", "salt"]).select(
            F.col("dst").alias("id"), (F.col("share") * F.col("entries")).alias("received"))
        known = state.select("id", F.lit(0.0).alias("received"), "edges_out", F.col("aim").alias("start"), "before")
        value = reset + (1 - reset) * ((idle or 0.0) / total + F.col("received"))
        done.append(store.write(number + 1, (
            known.unionByName(received, allowMissingColumns=True).groupBy("id")
            .agg(F.sum("received").alias("received"), F.max("edges_out").alias("edges_out"), F.max("start").alias("start"),
                 F.max("before").alias("before"))
            .select("id", "edges_out", value.alias("importance"),
                    (F.col("before") + ahead * (value - F.col("before"))).alias("aim"), F.col("start").alias("before"),
                    F.abs(value - F.col("start")).alias("change"),
                    # The first round starts at its values; the next ones weigh as the method has it.
                    F.lit(2.0 if number == 0 else ahead).alias("weight"), F.lit(first).cast("double").alias("first")))))
