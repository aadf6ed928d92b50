"""Closeness of vertices: how few hops lead from each to all the others."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import partitioned_edges
from marquee.operators.joins import bounded_broadcast
from marquee.operators.summaries import top_k
from marquee.session import fresh_dir
from marquee.sources.rounds import RoundStore
from marquee.sources.sinks import stored

_STATE = "id long, sketch binary, reached long, closeness double, grown boolean"

# Largest standard error, relative to the sum, at which a sum over drawn vertices is taken.
SAMPLING_ERROR = 0.01


def closeness(vertices: DataFrame, edges: DataFrame, max_hops: int = 10, precision: int = 14,
              state_dir: str | None = None, drawn: int = 2048) -> DataFrame:
    """``(id, closeness)``: the sum of ``1 / hops`` over all other vertices within ``max_hops``.

    The hops to ``drawn`` vertices, drawn evenly, are found for all vertices at once. Where the
    mean over them is certain to ``SAMPLING_ERROR``, it gives the sum; with no more vertices
    than that it is exact. A vertex that reaches only a part of the graph may meet too few of
    them. Such vertices lead to few others, and among these the sums come from
    sketches of all that each one reaches. Vertices that reach no other one get 0;
    repeated edges and self-loops change nothing.

    Each round is written, and a run with the ``state_dir`` of a stopped one, over the
    same graph, continues after its last round.
    """
    folder = state_dir or fresh_dir(edges.sparkSession, "closeness")
    edges = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    found = _to_drawn(vertices, edges, max_hops, f"{folder}/drawn", drawn)
    rest = found.where(F.col("closeness").isNull()).select("id")
    if rest.isEmpty():
        return found
    needed = further = stored(rest, "closeness-rest")
    for _ in range(max_hops):
        further = stored(edges.join(further.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"))
                         .distinct().join(needed, "id", "left_anti"), "closeness-rest")
        if further.isEmpty():
            break
        needed = needed.unionByName(further)
    within = edges.join(bounded_broadcast(needed.withColumnRenamed("id", "src")), "src", "left_semi")
    sketched = _from_sketches(needed, within, max_hops, precision, f"{folder}/sketches-{max_hops}")
    return (found.join(sketched.withColumnRenamed("closeness", "sketched"), "id", "left")
            .select("id", F.coalesce("closeness", "sketched").alias("closeness")))


def _against(edges: DataFrame):
    """The edges stored by the vertex they lead to, since what is reached travels against them."""
    return partitioned_edges(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _to_drawn(vertices: DataFrame, edges: DataFrame, max_hops: int, state_dir: str, drawn: int) -> DataFrame:
    """``(id, closeness)`` from the hops to ``drawn`` vertices; NULL where these leave it uncertain.

    Each drawn vertex is one bit. A round hands the bits that a vertex met in the last
    round to those with an edge to it, so each bit passes an edge once.
    """
    spark = edges.sparkSession
    words = range(-(-drawn // 64))
    met, new = [f"met{w}" for w in words], [f"new{w}" for w in words]
    schema = ("id long, own boolean, hits long, total double, squares double, "
              + ", ".join(f"{c} long" for c in [*met, *new]))
    store = RoundStore(spark, state_dir)
    done = [r for r in store.completed() if r.number <= max_hops]
    if not done:
        ids = vertices.select("id").distinct()
        chosen = top_k(ids, [F.xxhash64("id"), F.col("id")], drawn).collect()
        bits = spark.createDataFrame([(r["id"], i) for i, r in enumerate(chosen)], "id long, bit int")
        word = [F.when(F.floor(F.col("bit") / 64) == w, F.expr("shiftleft(1L, bit % 64)")).otherwise(F.lit(0).cast("long"))
                for w in words]
        done = [store.write(0, ids.join(F.broadcast(bits), "id", "left").select(
            "id", F.col("bit").isNotNull().alias("own"), F.col("bit").isNotNull().cast("long").alias("hits"),
            F.lit(0.0).alias("total"), F.lit(0.0).alias("squares"),
            *[c.alias(n) for names in (met, new) for c, n in zip(word, names)]))]
    index = None
    while done[-1].number < max_hops:
        hops, state = done[-1].number + 1, store.read([done[-1]], schema)
        grown = state.where("hits > 0")
        if grown.isEmpty():
            break
        index = index or _against(edges)
        sent = index.expand(grown.select(F.col("id").alias("src"), *new))
        received = (index.edges.join(sent, ["src", "salt"]).groupBy(F.col("dst").alias("id"))
                    .agg(*[F.bit_or(n).alias(f"got{w}") for w, n in zip(words, new)]))
        fresh = state.drop(*new).join(received, "id", "left").select(
            "id", "own", "total", "squares", *met,
            *[F.coalesce(F.col(f"got{w}").bitwiseAND(F.bitwise_not(m)), F.lit(0)).alias(n)
              for w, m, n in zip(words, met, new)])
        counted = fresh.withColumn("hits", reduce(add, [F.bit_count(n) for n in new]).cast("long"))
        done.append(store.write(hops, counted.select(
            "id", "own", "hits", (F.col("total") + F.col("hits") / hops).alias("total"),
            (F.col("squares") + F.col("hits") / hops ** 2).alias("squares"),
            *[F.col(m).bitwiseOR(F.col(n)).alias(m) for m, n in zip(met, new)], *new)))
    others = done[0].rows - 1
    # A vertex is no other one to itself, so a drawn one has one fewer to meet.
    seen = F.lit(min(drawn, others + 1)) - F.col("own").cast("int")
    mean = F.col("total") / seen
    variance = F.greatest(F.col("squares") / seen - mean * mean, F.lit(0.0)) / seen * (1 - seen / F.lit(max(others, 1)))
    certain = (F.col("total") > 0) & (F.sqrt(variance) <= SAMPLING_ERROR * mean)
    value = F.col("total") if others < drawn else F.when(certain, mean * others)
    return store.read([done[-1]], schema).select("id", value.alias("closeness"))


def _from_sketches(vertices: DataFrame, edges: DataFrame, max_hops: int, precision: int, state_dir: str) -> DataFrame:
    """``(id, closeness)`` from sketches of the vertices that each one reaches.

    What a vertex reaches within h hops is what its neighbours reach within h - 1.
    Each vertex keeps these sets as one HyperLogLog sketch of at most
    ``2 ** precision`` bytes, so a round hands one sketch along each edge, whatever
    the number of vertices (Boldi and Vigna, "In-Core Computation of Geometric
    Centralities with HyperBall", 2013). Only sketches that grew in the last round
    are handed on. With a precision of 14 the standard error is below 1%, and sets of
    up to about two thousand vertices are counted almost exactly.
    """
    store = RoundStore(edges.sparkSession, state_dir)
    done = [r for r in store.completed() if r.number <= max_hops]
    if not done:
        alone = vertices.groupBy("id").agg(F.hll_sketch_agg("id", F.lit(precision)).alias("sketch"))
        done = [store.write(0, alone.select("id", "sketch", F.lit(1).cast("long").alias("reached"),
                                            F.lit(0.0).alias("closeness"), F.lit(True).alias("grown")))]
    index = None
    while True:
        hops, state = done[-1].number, store.read([done[-1]], _STATE)
        if hops >= max_hops or state.where("grown").isEmpty():
            return state.select("id", "closeness")
        index = index or _against(edges)
        sent = index.expand(state.where("grown").select(F.col("id").alias("src"), "sketch"))
        received = index.edges.join(sent, ["src", "salt"]).select(F.col("dst").alias("id"), "sketch")
        merged = (state.select("id", "sketch", F.col("reached").alias("before"), "closeness")
                  .unionByName(received, allowMissingColumns=True).groupBy("id")
                  .agg(F.hll_union_agg("sketch").alias("sketch"), F.max("before").alias("before"),
                       F.max("closeness").alias("closeness"))
                  .withColumn("reached", F.greatest(F.hll_sketch_estimate("sketch"), F.col("before"))))
        new = F.col("reached") - F.col("before")
        done.append(store.write(hops + 1, merged.select(
            "id", "sketch", "reached", (F.col("closeness") + new / F.lit(hops + 1)).alias("closeness"),
            (new > 0).alias("grown"))))
