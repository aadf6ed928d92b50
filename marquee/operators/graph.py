"""Co-appearance graph: parsing, edges, degrees, traversal and components.

Iterative work (breadth-first search, connected components) runs one Spark
job per round. Each round's result is written as a table below a state
folder, followed by a one-row marker; a rerun with the same state folder
reads the markers and continues after the last completed round, so a lost
driver or executor costs at most one round. The edge table is stored in
buckets by its source once per run, so rounds join a small frontier against it
without reshuffling the edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import adjacency_tokens, name_line_id, name_line_name
from marquee.operators.joins import bounded_broadcast
from marquee.session import checkpoint_root, fresh_dir
from marquee.sources.rounds import Round, RoundStore
from marquee.sources.sinks import stored, write_bucketed

# Frontiers up to this many vertices are broadcast to the edge scan.
FRONTIER_BROADCAST_ROWS = 2_000_000


# ---------------------------------------------------------------- parsing

def parse_adjacency(graph_lines: DataFrame) -> DataFrame:
    """``(line_no, id, neighbors)`` for every valid adjacency line."""
    return (graph_lines.select("line_no", adjacency_tokens("line").alias("t"))
            .where(F.col("t").isNotNull())
            .select("line_no", F.col("t")[0].alias("id"),
                    F.slice("t", 2, F.size("t")).alias("neighbors")))


def adjacency_rejects(graph_lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` of every invalid or empty adjacency line."""
    return graph_lines.where(adjacency_tokens("line").isNull()).select("line_no", "line")


def vertex_names(name_lines: DataFrame) -> DataFrame:
    """``(id, name)``: one name per id from its valid line with the smallest line_no."""
    parsed = (name_lines.select("line_no", name_line_id("line").alias("id"),
                                name_line_name("line").alias("name"))
              .where(F.col("id").isNotNull() & F.col("name").isNotNull()))
    return parsed.groupBy("id").agg(F.min_by("name", "line_no").alias("name"))


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one directed edge per neighbour entry, repeats and self-loops kept."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def graph_vertex_ids(adjacency: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``(id)``: line ids, neighbours and (optionally) named ids, each once."""
    ids = adjacency.select(F.explode(F.array_prepend("neighbors", F.col("id"))).alias("id"))
    if names is not None:
        ids = ids.unionByName(names.select("id"))
    return ids.distinct()


def graph_vertices(adjacency: DataFrame, names: DataFrame, default: str = "Nobody") -> DataFrame:
    """``(id, name, named)`` for every vertex; unnamed vertices get ``default``."""
    ids = graph_vertex_ids(adjacency, names)
    return (ids.join(names, "id", "left")
            .select("id", F.coalesce("name", F.lit(default)).alias("name"),
                    F.col("name").isNotNull().alias("named")))


def valid_vertices(names: DataFrame, id_below: int) -> DataFrame:
    """Named vertices whose id is strictly below ``id_below`` (edges are never filtered)."""
    return names.where(F.col("id") < F.lit(id_below))


def distance_to(distances: DataFrame, target: int) -> DataFrame:
    """The ``(id, distance)`` row of one vertex in a traversal result."""
    return distances.where(F.col("id") == F.lit(target)).select("id", "distance")


# ---------------------------------------------------------------- degrees

def connection_counts(adjacency: DataFrame) -> DataFrame:
    """``(id, connections)``: neighbour entries over all lines of an id; a bare id adds 0."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("connections"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: in-degree plus out-degree, repeats counted, a self-loop twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def undirected_weights(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)`` with ``a < b``: edges between two vertices in either direction."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")))


def circles(edges: DataFrame) -> DataFrame:
    """``(id, circle, links)``: how many ids are linked to each, and how many pairs of those are linked.

    Each link points from its end with fewer links to the other one. A triangle
    then has one corner with two outgoing links, and with m links in all no id has
    more than the root of 2 m of them, so hubs make few pairs. An id without links has no row.
    """
    links = stored(undirected_weights(edges).select("a", "b"), "graph-links")
    sizes = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("circle"))
    ends = (links.join(sizes.select(F.col("id").alias("a"), F.struct("circle", F.col("id")).alias("u")), "a")
            .join(sizes.select(F.col("id").alias("b"), F.struct("circle", F.col("id")).alias("v")), "b"))
    aimed = stored(ends.select(F.least("u", "v")["id"].alias("low"), F.greatest("u", "v")["id"].alias("high")),
                   "graph-aimed-links")
    pairs = aimed.withColumnRenamed("high", "x").join(aimed.withColumnRenamed("high", "y"), "low").where("x < y")
    corners = pairs.join(links, (F.col("x") == F.col("a")) & (F.col("y") == F.col("b")), "left_semi")
    closed = (corners.select(F.explode(F.array("low", "x", "y")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    return sizes.join(closed, "id", "left").fillna(0, ["links"])


def missing_reverse(edges: DataFrame) -> DataFrame:
    """``(src, dst, entries)`` for edges whose reverse edge is absent (self-loops excluded)."""
    counted = (edges.where(F.col("src") != F.col("dst"))
               .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("entries")))
    reverse = counted.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return counted.join(reverse, ["src", "dst"], "left_anti")


# ---------------------------------------------------------------- rounds

# Sources with more out-edges than this are spread over several partitions.
HOT_SOURCE_EDGES = 200_000


@dataclass
class EdgeIndex:
    """Distinct edges stored by ``(src, salt)``, and the salt count of hot sources."""
    edges: DataFrame   # (src, salt, dst, entries), bucketed
    salts: DataFrame   # (src, salts) for sources with more than the hot threshold

    def expand(self, frontier: DataFrame) -> DataFrame:
        """Rows with a ``src``, one per salt of their source, ready to join the edges."""
        return (frontier.join(self.salts, "src", "left")
                .select(*frontier.columns,
                        F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)).alias("salt")))


def partitioned_edges(edges: DataFrame, hot_source_edges: int = HOT_SOURCE_EDGES) -> EdgeIndex:
    """Distinct ``(src, dst)`` with the number of their ``entries``, stored in buckets by source.

    Later joins on the source take the buckets as they lie, so the edges are
    shuffled once per run, not once per round. A hub's edges are split over
    ``ceil(out-degree / hot_source_edges)`` salts by destination hash so that
    no bucket holds a hub whole.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = edges.select("src", "dst")
    salts = bounded_broadcast(
        pairs.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
        .where(F.col("out") > hot_source_edges)
        .select("src", F.ceil(F.col("out") / F.lit(hot_source_edges)).cast("int").alias("salts")),
        materialize=True)
    salted = (pairs.join(salts, "src", "left")
              .select("src", F.pmod(F.xxhash64("dst"), F.coalesce("salts", F.lit(1))).cast("int")
                      .alias("salt"), "dst"))
    counted = (salted.repartition(parts, "src", "salt").groupBy("src", "salt", "dst")
               .agg(F.count(F.lit(1)).alias("entries")))
    return EdgeIndex(write_bucketed(counted, fresh_dir(spark, "edges"), ["src", "salt"], parts), salts)


@dataclass
class Traversal:
    """Result of a breadth-first search: levels table and stopping facts."""
    levels: DataFrame          # (id, distance) of every reached vertex
    rounds: list[Round]
    store: RoundStore
    target_round: int | None   # distance at which the target was reached


def breadth_first(edges: DataFrame, source: int, max_hops: int = 10,
                  state_dir: str | None = None, target: int | None = None) -> Traversal:
    """Unweighted shortest hop counts from ``source`` along edge direction.

    One round per level: the frontier is joined to the edges, new vertices are
    those not yet visited (anti-join), and the level is written. The search
    stops after ``max_hops`` levels, when a level is empty, or when ``target``
    (if given) has been reached. A ``state_dir`` belongs to one source; levels
    that an earlier run stored beyond ``max_hops`` are left out.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, state_dir or fresh_dir(spark, "traversal"))
    done = store.completed()
    if not done:
        seed = spark.range(1).select(F.lit(source).cast("bigint").alias("id"),
                                     F.lit(0).cast("int").alias("distance"))
        done = [store.write(0, seed)]
    start = store.read(done[:1]).first()["id"]
    if start != source:
        raise ValueError(f"{state_dir} holds a search from vertex {start}, not {source}")
    done = [r for r in done if r.number <= max_hops]

    def reached(rounds: list[Round]) -> int | None:
        if target is None:
            return None
        hit = store.read(rounds).where(F.col("id") == F.lit(target)).select("distance").take(1)
        return hit[0]["distance"] if hit else None

    found = reached(done)
    adjacency = None
    while found is None and done[-1].rows > 0 and done[-1].number < max_hops:
        if adjacency is None:
            adjacency = partitioned_edges(edges)
        last = done[-1]
        frontier = adjacency.expand(store.read([last]).select(F.col("id").alias("src")))
        if last.rows <= FRONTIER_BROADCAST_ROWS:
            frontier = F.broadcast(frontier)
        candidates = (adjacency.edges.join(frontier, ["src", "salt"])
                      .select(F.col("dst").alias("id")).distinct())
        visited = store.read(done).select("id")
        new = (candidates.join(visited, "id", "left_anti")
               .select("id", F.lit(last.number + 1).cast("int").alias("distance")))
        hit = {} if target is None else {
            "hit": F.max((F.col("id") == F.lit(target)).cast("int"))}
        done.append(store.write(last.number + 1, new, hit))
        if target is not None and done[-1].metrics.get("hit") == 1:
            found = done[-1].number
    return Traversal(store.read(done), done, store, found)


def hop_distances(vertices: DataFrame, edges: DataFrame, source: int, max_hops: int = 10,
                  state_dir: str | None = None) -> DataFrame:
    """``(id, distance)`` for every vertex; NULL when not reached within ``max_hops``."""
    levels = breadth_first(edges, source, max_hops, state_dir).levels
    return vertices.select("id").join(levels, "id", "left")


def separation(edges: DataFrame, source: int, target: int, max_hops: int = 10,
               state_dir: str | None = None) -> DataFrame:
    """One row ``(distance, directions)`` between two vertices.

    ``directions`` counts the edges (repeats included) into the target from
    vertices one hop nearer to the source; ``(0, 0)`` when source equals
    target and ``(NULL, 0)`` when the target is not reached.
    """
    spark = edges.sparkSession
    schema = "distance int, directions bigint"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    run = breadth_first(edges, source, max_hops, state_dir, target=target)
    if run.target_round is None:
        return spark.createDataFrame([(None, 0)], schema)
    d = run.target_round
    previous = run.store.read([r for r in run.rounds if r.number == d - 1])
    into = (edges.where(F.col("dst") == F.lit(target))
            .join(previous.select(F.col("id").alias("src")), "src"))
    return into.agg(F.lit(d).cast("int").alias("distance"),
                    F.count(F.lit(1)).alias("directions"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` for every undirected pair ``(a, b)``, in both directions."""
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of each vertex to that vertex's smallest neighbour."""
    both = _both_ways(pairs)
    # Stored first: Spark splits a frequent centre only in a join of plain tables.
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(pairs).where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    spokes = (smaller.join(low, "u").where(F.col("v") != F.col("m"))
              .select(F.col("v").alias("a"), F.col("m").alias("b")))
    return spokes.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every leaf ``a`` has one centre ``b < a`` and no centre is a leaf."""
    two_centres = pairs.groupBy("a").count().where(F.col("count") > 1).limit(1).count()
    if two_centres:
        return False
    centres = pairs.select(F.col("b").alias("a")).distinct()
    return centres.join(pairs.select("a"), "a", "left_semi").isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         state_dir: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """``(id, component)``: the smallest vertex id reachable ignoring edge direction.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) contract each component into
    a star around its smallest vertex in O(log^2 n) rounds, whatever the
    diameter. Every step keeps connectivity; the run ends when the pairs form
    a star forest, which is checked exactly. Each round's pairs are written
    and the run resumes from the last completed round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    store = RoundStore(spark, state_dir or fresh_dir(spark, "components"))
    done = store.completed()
    if not done:
        seed = (edges.where(F.col("src") != F.col("dst"))
                .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                .distinct())
        done = [store.write(0, seed)]
    while max_rounds is None or done[-1].number < max_rounds:
        pairs = store.read([done[-1]], "a long, b long")
        if _is_star_forest(pairs):
            break
        done.append(store.write(done[-1].number + 1, _small_star(_large_star(pairs))))
    centres = store.read([done[-1]], "a long, b long")
    return (vertices.select("id").join(centres.select(F.col("a").alias("id"), "b"), "id", "left")
            .select("id", F.coalesce("b", "id").alias("component")))
