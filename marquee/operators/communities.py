"""Communities: groups of vertices with far more links inside than chance would give.

Modularity is the share of links inside groups less the share expected if links
fell at random between vertices of the same degrees. Vertices move to the group of
a neighbour while that raises it; then each group becomes one vertex of a smaller
graph, and the same starts anew (Blondel et al., "Fast unfolding of communities in
large networks", 2008). Here a changing half of the vertices moves at a time, all
at once, so that two neighbours do not keep swapping groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import undirected_weights
from marquee.session import fresh_dir
from marquee.sources.rounds import RoundStore
from marquee.sources.sinks import stored

_LEVEL = "id long, community long"


def _contracted(weights: DataFrame, membership: DataFrame) -> DataFrame:
    """``(a, b, weight)`` between communities, ``a <= b``; links inside one have ``a = b``."""
    ends = [membership.select(F.col("id").alias(c), F.col("community").alias(f"{c}_to")) for c in "ab"]
    return (weights.join(ends[0], "a").join(ends[1], "b")
            .groupBy(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .agg(F.sum("weight").alias("weight")))


def _strengths(graph: DataFrame) -> DataFrame:
    """``(id, strength)``: the weight of all link ends at a vertex, two for a link to itself."""
    return (graph.select(F.explode(F.array("a", "b")).alias("id"), "weight")
            .groupBy("id").agg(F.sum("weight").alias("strength")))


def modularity(graph: DataFrame) -> float:
    """The modularity of a graph whose vertices are the communities; 0 without links."""
    inside = graph.where("a = b").select(F.col("a").alias("id"), F.col("weight").alias("inside"))
    total = graph.agg(F.sum("weight")).first()[0]
    if not total:
        return 0.0
    share = F.coalesce("inside", F.lit(0)) / total - (F.col("strength") / (2.0 * total)) ** 2
    return _strengths(graph).join(inside, "id", "left").agg(F.sum(share)).first()[0]


def _regrouped(graph: DataFrame, turns: int) -> DataFrame:
    """``(id, community)`` after up to ``turns`` turns in which vertices join the best neighbouring group."""
    links = graph.where("a <> b")
    links = links.select(F.col("a").alias("id"), F.col("b").alias("other"), "weight").unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"), "weight"))
    nodes = stored(_strengths(graph).withColumns({"community": F.col("id"), "moved": F.lit(False)}), "community-turns")
    total = nodes.agg(F.sum("strength")).first()[0]
    if not total:
        return nodes.select("id", "community")
    size, quiet = nodes.count(), 0
    for turn in range(turns):
        volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
        groups = nodes.select(F.col("id").alias("other"), "community")
        own = nodes.select("id", "strength", F.col("community").alias("own"))
        # The own group is an option even without links to it.
        options = (links.join(groups, "other").select("id", "community", "weight")
                   .unionByName(nodes.select("id", "community", F.lit(0).cast("long").alias("weight")))
                   .groupBy("id", "community").agg(F.sum("weight").alias("weight"))
                   .join(volumes, "community").join(own, "id"))
        stays = F.col("community") == F.col("own")
        others = F.col("volume") - F.when(stays, F.col("strength")).otherwise(0)
        gain = F.col("weight") - F.col("strength") * others / float(total)
        best = (options.withColumn("gain", gain).groupBy("id", "strength", "own")
                .agg(F.max(F.struct("gain", "community")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay")))
        moves = ((F.pmod(F.xxhash64("id", F.lit(turn // 2)), F.lit(2)) == turn % 2)
                 & (F.col("best.gain") > F.col("stay") + 1e-9))
        chosen = F.when(moves, F.col("best.community")).otherwise(F.col("own"))
        nodes = stored(best.select("id", "strength", chosen.alias("community"), moves.alias("moved")), "community-turns")
        quiet = quiet + 1 if nodes.where("moved").count() * 100 <= size else 0
        if quiet == 2:
            break
    return nodes.select("id", "community")


def communities(vertices: DataFrame, edges: DataFrame, min_gain: float = 1e-4, turns: int = 10,
                state_dir: str | None = None) -> DataFrame:
    """``(id, community)``: each vertex and the smallest id of its community.

    Edge directions do not matter, repeated edges weigh more and self-loops are
    ignored; a vertex without links is its own community. Levels follow each other
    until one adds less than ``min_gain`` to the modularity. Each level is written,
    and a run with the ``state_dir`` of a stopped one continues after its last level.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, state_dir or fresh_dir(spark, "communities"))
    done = store.completed()
    if not done:
        ids = vertices.select("id").distinct()
        done = [store.write(0, ids.select("id", F.col("id").alias("community")))]
    weights = stored(undirected_weights(edges), "link-weights")
    membership = store.read([done[-1]], _LEVEL)
    graph = stored(_contracted(weights, membership), "community-graphs")
    reached = modularity(graph)
    while True:
        joined = _regrouped(graph, turns).select(F.col("id").alias("community"), F.col("community").alias("joined"))
        level = stored(membership.join(joined, "community", "left")
                       .select("id", F.coalesce("joined", "community").alias("community")), "community-levels")
        graph = stored(_contracted(weights, level), "community-graphs")
        now = modularity(graph)
        if now - reached < min_gain:
            break
        done.append(store.write(done[-1].number + 1, level))
        membership, reached = store.read([done[-1]], _LEVEL), now
    names = membership.groupBy("community").agg(F.min("id").alias("least"))
    return membership.join(names, "community").select("id", F.col("least").alias("community"))
