"""Co-appearance graph jobs over the raw adjacency and name files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import communities as C
from marquee.operators import graph as G
from marquee.operators.closeness import closeness
from marquee.operators.importance import importance
from marquee.operators.joins import attach_names
from marquee.operators.summaries import count_by_key, rows_at_minimum, top_k
from marquee.plans.common import load, run_dir
from marquee.sources.sinks import write_table

# Default vertices for the traversal jobs: a hub and a vertex a few hops away.
DEFAULT_SOURCE = 1
DEFAULT_TARGET = 110


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.parse_adjacency(load(spark, data_dir, "graph_lines"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertex_names(load(spark, data_dir, "name_lines"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edges_from_adjacency(_adjacency(spark, data_dir))


def _named(df: DataFrame, names: DataFrame, small: bool = False) -> DataFrame:
    return attach_names(df, names, on="id", name="name", small_left=small)


_EDGES_SQL = """
WITH a AS (SELECT line_no, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS t,
                  regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS trimmed
           FROM graph_lines),
adj AS (SELECT line_no, TRY_CAST(t[1] AS BIGINT) AS id,
               list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
        FROM a WHERE trimmed <> ''
          AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                 AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adj),
nl AS (SELECT line_no, TRY_CAST(regexp_extract(line, '^[ \t]*([+-]?[0-9]+)[ \t]+"([^"]*)"', 1) AS BIGINT) AS id,
              regexp_extract(line, '^[ \t]*([+-]?[0-9]+)[ \t]+"([^"]*)"', 2) AS name
       FROM name_lines WHERE regexp_matches(line, '^[ \t]*([+-]?[0-9]+)[ \t]+"([^"]*)"')),
names AS (SELECT id, arg_min(name, line_no) AS name FROM nl WHERE id IS NOT NULL GROUP BY id)
"""


# ---------------------------------------------------------------- parsing

def parse_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected lines and the parsed ``(line_no, id, neighbors)`` table."""
    folder = run_dir(spark, "parse_adjacency", out_dir)
    lines = load(spark, data_dir, "graph_lines")
    write_table(G.adjacency_rejects(lines), f"{folder}/rejects")
    write_table(G.parse_adjacency(lines), f"{folder}/adjacency")
    return spark.read.parquet(f"{folder}/adjacency")


PARSE_ADJACENCY_SQL = _EDGES_SQL + "SELECT line_no, id, neighbors FROM adj"


def parse_vertex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per vertex id from well-formed lines (smallest line_no wins)."""
    return _names(spark, data_dir)


PARSE_VERTEX_NAMES_SQL = _EDGES_SQL + "SELECT id, name FROM names"


def edge_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the directed edge multiset ``(src, dst)``."""
    folder = run_dir(spark, "edge_list", out_dir)
    write_table(_edges(spark, data_dir), f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


EDGE_LIST_SQL = _EDGES_SQL + "SELECT src, dst FROM edges"


def graph_vertices_named(spark: SparkSession, data_dir: str, default_name: str = "Nobody") -> DataFrame:
    """Every vertex (named, line id or edge end) with its name or ``default_name``."""
    return G.graph_vertices(_adjacency(spark, data_dir), _names(spark, data_dir), default_name)


GRAPH_VERTICES_NAMED_SQL = _EDGES_SQL + """,
ids AS (SELECT id FROM adj UNION SELECT dst FROM edges UNION SELECT id FROM names)
SELECT ids.id, coalesce(n.name, 'Nobody') AS name, n.name IS NOT NULL AS named
FROM ids LEFT JOIN names n USING (id)
"""


# ---------------------------------------------------------------- degrees

def most_connected(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k ids with the most neighbour entries (ties: larger id), named after ranking."""
    counts = G.connection_counts(_adjacency(spark, data_dir))
    best = top_k(counts, [F.col("connections").desc(), F.col("id").desc()], k)
    return _named(best, _names(spark, data_dir), small=True).select("id", "name", "connections")


_CONNECTIONS_SQL = _EDGES_SQL + """,
c AS (SELECT id, sum(len(neighbors))::BIGINT AS connections FROM adj GROUP BY id)
"""

MOST_CONNECTED_SQL = _CONNECTIONS_SQL + """
SELECT c.id, n.name, c.connections FROM c LEFT JOIN names n USING (id)
ORDER BY c.connections DESC, c.id DESC LIMIT 10
"""


def least_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line id whose neighbour entries equal the minimum, with names."""
    counts = G.connection_counts(_adjacency(spark, data_dir))
    return _named(rows_at_minimum(counts, "connections"), _names(spark, data_dir)).select(
        "id", "name", "connections")


LEAST_CONNECTED_SQL = _CONNECTIONS_SQL + """
SELECT c.id, n.name, c.connections FROM c LEFT JOIN names n USING (id)
WHERE c.connections = (SELECT min(connections) FROM c)
"""


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree plus out-degree of every vertex with an edge."""
    return G.degrees(_edges(spark, data_dir))


_DEGREES_SQL = _EDGES_SQL + """,
deg AS (SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
"""

GRAPH_DEGREES_SQL = _DEGREES_SQL + "SELECT id, degree FROM deg"


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices have each total degree."""
    deg = G.degrees(_edges(spark, data_dir))
    return count_by_key(deg.select("degree"), "degree", "vertices")


DEGREE_DISTRIBUTION_SQL = _DEGREES_SQL + "SELECT degree, count(*)::BIGINT AS vertices FROM deg GROUP BY degree"


def strongest_links(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k vertex pairs with the most edges between them (either direction), named."""
    weights = G.undirected_weights(_edges(spark, data_dir))
    best = top_k(weights, [F.col("weight").desc(), F.col("a").asc(), F.col("b").asc()], k)
    names = _names(spark, data_dir)
    named = attach_names(best, names.select(F.col("id").alias("a"), F.col("name").alias("name_a")),
                         on="a", name="name_a", small_left=True)
    named = attach_names(named, names.select(F.col("id").alias("b"), F.col("name").alias("name_b")),
                         on="b", name="name_b", small_left=True)
    return named.select("a", "b", "name_a", "name_b", "weight")


STRONGEST_LINKS_SQL = _EDGES_SQL + """,
w AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*)::BIGINT AS weight
      FROM edges WHERE src <> dst GROUP BY 1, 2 ORDER BY weight DESC, a, b LIMIT 20)
SELECT w.a, w.b, na.name AS name_a, nb.name AS name_b, w.weight
FROM w LEFT JOIN names na ON na.id = w.a LEFT JOIN names nb ON nb.id = w.b
"""


def asymmetric_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``src -> dst`` entries (not self-loops) whose reverse entry is missing."""
    return G.missing_reverse(_edges(spark, data_dir))


ASYMMETRIC_LINKS_SQL = _EDGES_SQL + """,
c AS (SELECT src, dst, count(*)::BIGINT AS entries FROM edges WHERE src <> dst GROUP BY 1, 2)
SELECT c.src, c.dst, c.entries FROM c
WHERE NOT EXISTS (SELECT 1 FROM c r WHERE r.src = c.dst AND r.dst = c.src)
"""


# ---------------------------------------------------------------- traversal

def hop_distances(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                  max_hops: int = 10, state_dir: str | None = None) -> DataFrame:
    """Hop count from ``source`` to every vertex (NULL beyond ``max_hops``).

    Pass the same ``state_dir`` to resume a stopped run after its last
    completed round.
    """
    adjacency = _adjacency(spark, data_dir)
    vertices = G.graph_vertex_ids(adjacency, _names(spark, data_dir))
    return G.hop_distances(vertices, G.edges_from_adjacency(adjacency), source, max_hops, state_dir)


_BFS_SQL = _EDGES_SQL + """,
bfs AS (WITH RECURSIVE walk(id, d) AS (
          SELECT 1::BIGINT, 0 UNION SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.d < 10)
        SELECT id, min(d)::INTEGER AS distance FROM walk GROUP BY id)
"""

HOP_DISTANCES_SQL = _BFS_SQL + """,
ids AS (SELECT id FROM adj UNION SELECT dst FROM edges UNION SELECT id FROM names)
SELECT ids.id, bfs.distance FROM ids LEFT JOIN bfs USING (id)
"""


def hop_level_sizes(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                    max_hops: int = 10, state_dir: str | None = None) -> DataFrame:
    """Number of vertices at each hop distance from ``source`` (the source alone at 0)."""
    run = G.breadth_first(_edges(spark, data_dir), source, max_hops, state_dir)
    sizes = [(r.number, r.rows) for r in run.rounds if r.rows > 0]
    return spark.createDataFrame(sizes, "distance int, vertices long")


HOP_LEVEL_SIZES_SQL = _BFS_SQL + """
SELECT distance, count(*)::BIGINT AS vertices FROM bfs GROUP BY distance
"""


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                          target: int = DEFAULT_TARGET, max_hops: int = 10,
                          state_dir: str | None = None) -> DataFrame:
    """``(distance, directions)`` from ``source`` to ``target``; stops on the first hit."""
    return G.separation(_edges(spark, data_dir), source, target, max_hops, state_dir)


DEGREES_OF_SEPARATION_SQL = _BFS_SQL + """
SELECT (SELECT distance FROM bfs WHERE id = 110) AS distance,
       coalesce((SELECT count(*) FROM edges e JOIN bfs b ON b.id = e.src
                 WHERE e.dst = 110 AND b.distance = (SELECT distance FROM bfs WHERE id = 110) - 1), 0)::BIGINT
         AS directions
"""


def network_profile(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                    max_hops: int = 10, id_below: int | None = None,
                    state_dir: str | None = None, out_dir: str | None = None,
                    chosen: int = DEFAULT_TARGET) -> DataFrame:
    """Per named vertex: total degree and hop distance from ``source``.

    Also writes the job's three listings next to the profile: the ten named
    vertices of highest degree, a hundred named vertices with their distance
    and the distance of the ``chosen`` vertex. Unnamed vertices still add
    degree and carry paths.
    """
    folder = run_dir(spark, "network_profile", out_dir)
    adjacency = _adjacency(spark, data_dir)
    edges = G.edges_from_adjacency(adjacency)
    names = _names(spark, data_dir)
    if id_below is not None:
        names = G.valid_vertices(names, id_below)
    levels = G.breadth_first(edges, source, max_hops, state_dir).levels
    profile = (names.join(G.degrees(edges), "id", "left").join(levels, "id", "left")
               .select("id", "name", "degree", "distance"))
    write_table(profile, f"{folder}/profile")
    table = spark.read.parquet(f"{folder}/profile")
    write_table(top_k(table.where(F.col("degree").isNotNull()),
                      [F.col("degree").desc(), F.col("id").asc()], 10), f"{folder}/top_degree")
    write_table(top_k(table.where(F.col("distance").isNotNull()),
                      [F.col("distance").asc(), F.col("id").asc()], 100), f"{folder}/distances")
    write_table(G.distance_to(table, chosen), f"{folder}/chosen")
    return table


NETWORK_PROFILE_SQL = _BFS_SQL + _DEGREES_SQL.replace(_EDGES_SQL, "") + """
SELECT n.id, n.name, deg.degree, bfs.distance
FROM names n LEFT JOIN deg USING (id) LEFT JOIN bfs USING (id)
"""


def connected_components(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Smallest vertex id of each vertex's undirected component (bare ids are their own)."""
    adjacency = _adjacency(spark, data_dir)
    return G.connected_components(G.graph_vertex_ids(adjacency),
                                  G.edges_from_adjacency(adjacency), state_dir)


CONNECTED_COMPONENTS_SQL = _EDGES_SQL + """,
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
ids AS (SELECT id FROM adj UNION SELECT dst FROM edges),
cc AS (WITH RECURSIVE reach(id, r) AS (
         SELECT id, id FROM ids UNION SELECT u.b, reach.r FROM reach JOIN und u ON u.a = reach.id)
       SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id, component FROM cc
"""


def graph_importance(spark: SparkSession, data_dir: str, reset: float = 0.15,
                     state_dir: str | None = None) -> DataFrame:
    """``(id, name, importance)``: links from important characters weigh more than links from obscure ones.

    The mean importance is 1; each value is within a thousandth of the exact one.
    """
    adjacency = _adjacency(spark, data_dir)
    found = importance(G.graph_vertex_ids(adjacency), G.edges_from_adjacency(adjacency), reset,
                       tolerance=5e-4, state_dir=state_dir)
    return _named(found, _names(spark, data_dir)).select("id", "name", "importance")


def graph_closeness(spark: SparkSession, data_dir: str, max_hops: int = 10,
                    state_dir: str | None = None) -> DataFrame:
    """``(id, name, closeness)``: how few hops separate a character from all the others.

    Each other character counts 1 / hops, and 0 beyond ``max_hops``. The hops to
    characters are estimated in bulk; sums are within a few hundredths of the exact ones.
    """
    adjacency = _adjacency(spark, data_dir)
    found = closeness(G.graph_vertex_ids(adjacency), G.edges_from_adjacency(adjacency), max_hops, state_dir=state_dir)
    return _named(found, _names(spark, data_dir)).select("id", "name", "closeness")


def graph_communities(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """``(id, name, community, members)``: characters that appear with each other far more than with others.

    ``community`` is the smallest id in it and ``members`` its size.
    """
    adjacency = _adjacency(spark, data_dir)
    found = C.communities(G.graph_vertex_ids(adjacency), G.edges_from_adjacency(adjacency), state_dir=state_dir)
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return (_named(found.join(sizes, "community"), _names(spark, data_dir))
            .select("id", "name", "community", "members"))


def graph_circle_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, name, circle, links, density)``: how many of those a character appears with also meet each other.

    ``density`` is the share of all pairs in the circle; NULL for fewer than two ids.
    """
    adjacency = _adjacency(spark, data_dir)
    found = (G.graph_vertex_ids(adjacency).join(G.circles(G.edges_from_adjacency(adjacency)), "id", "left")
             .fillna(0, ["circle", "links"]))
    pairs = F.col("circle") * (F.col("circle") - 1) / 2
    density = F.when(F.col("circle") >= 2, F.col("links") / pairs)
    return _named(found, _names(spark, data_dir)).select("id", "name", "circle", "links", density.alias("density"))


GRAPH_CIRCLE_DENSITY_SQL = _EDGES_SQL + """,
ids AS (SELECT id FROM adj UNION SELECT dst FROM edges),
l AS (SELECT src AS x, dst AS y FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
c AS (SELECT x AS id, count(*)::BIGINT AS circle FROM l GROUP BY x),
t AS (SELECT p.x AS id, count(*)::BIGINT AS links FROM l p JOIN l q ON q.x = p.x AND p.y < q.y
      JOIN l r ON r.x = p.y AND r.y = q.y GROUP BY p.x)
SELECT ids.id, names.name, coalesce(circle, 0)::BIGINT AS circle, coalesce(links, 0)::BIGINT AS links,
       CASE WHEN circle >= 2 THEN coalesce(links, 0) / (circle * (circle - 1) / 2) END AS density
FROM ids LEFT JOIN names USING (id) LEFT JOIN c USING (id) LEFT JOIN t USING (id)
"""
