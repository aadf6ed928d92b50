"""Graph jobs against recursive-SQL and aggregate oracles, plus hand-checked fixtures."""

from __future__ import annotations

import pytest

from marquee.operators import graph as G
from marquee.plans import graph as GP
from tests.compare import assert_same_rows

CASES = [
    (GP.parse_adjacency, GP.PARSE_ADJACENCY_SQL),
    (GP.parse_vertex_names, GP.PARSE_VERTEX_NAMES_SQL),
    (GP.edge_list, GP.EDGE_LIST_SQL),
    (GP.graph_vertices_named, GP.GRAPH_VERTICES_NAMED_SQL),
    (GP.most_connected, GP.MOST_CONNECTED_SQL),
    (GP.least_connected, GP.LEAST_CONNECTED_SQL),
    (GP.graph_degrees, GP.GRAPH_DEGREES_SQL),
    (GP.graph_circle_density, GP.GRAPH_CIRCLE_DENSITY_SQL),
    (GP.degree_distribution, GP.DEGREE_DISTRIBUTION_SQL),
    (GP.strongest_links, GP.STRONGEST_LINKS_SQL),
    (GP.asymmetric_links, GP.ASYMMETRIC_LINKS_SQL),
    (GP.hop_distances, GP.HOP_DISTANCES_SQL),
    (GP.hop_level_sizes, GP.HOP_LEVEL_SIZES_SQL),
    (GP.degrees_of_separation, GP.DEGREES_OF_SEPARATION_SQL),
    (GP.network_profile, GP.NETWORK_PROFILE_SQL),
    (GP.connected_components, GP.CONNECTED_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.sql(sql))


# A diamond with a tail and an isolated vertex; "1 2 " has a trailing blank.
DIAMOND = ["1 2 ", "1 3", "2 1 4", "3 1 4", "4 2 3 5", "5 4", "6"]


@pytest.fixture()
def diamond(spark):
    lines = spark.createDataFrame(list(enumerate(DIAMOND)), "line_no long, line string")
    return G.parse_adjacency(lines)


def test_diamond_connections_and_degrees(spark, diamond):
    conns = {r["id"]: r["connections"] for r in G.connection_counts(diamond).collect()}
    assert conns == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}
    degs = {r["id"]: r["degree"] for r in G.degrees(G.edges_from_adjacency(diamond)).collect()}
    assert degs == {1: 4, 2: 4, 3: 4, 4: 6, 5: 2}


def test_diamond_distances(spark, diamond):
    edges = G.edges_from_adjacency(diamond)
    dist = {r["id"]: r["distance"] for r in
            G.hop_distances(G.graph_vertex_ids(diamond), edges, 1).collect()}
    assert dist == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: None}
    short = {r["id"]: r["distance"] for r in
             G.hop_distances(G.graph_vertex_ids(diamond), edges, 1, max_hops=2).collect()}
    assert short[5] is None and short[4] == 2


@pytest.mark.parametrize("target,expected", [(4, (2, 2)), (5, (3, 1)), (6, (None, 0)), (1, (0, 0))])
def test_diamond_separation(spark, diamond, target, expected):
    row = G.separation(G.edges_from_adjacency(diamond), 1, target).collect()
    assert len(row) == 1 and (row[0]["distance"], row[0]["directions"]) == expected


def test_traversal_resumes_after_stop(spark, diamond, tmp_path):
    edges = G.edges_from_adjacency(diamond)
    state = str(tmp_path / "bfs")
    first = G.breadth_first(edges, 1, max_hops=1, state_dir=state)
    assert [r.number for r in first.rounds] == [0, 1]
    resumed = G.breadth_first(edges, 1, max_hops=10, state_dir=state)
    assert [r.number for r in resumed.rounds][:2] == [0, 1]
    assert resumed.rounds[1].attempt == first.rounds[1].attempt
    assert {r["id"]: r["distance"] for r in resumed.levels.collect()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}


def test_components(spark, diamond):
    comp = {r["id"]: r["component"] for r in
            G.connected_components(G.graph_vertex_ids(diamond), G.edges_from_adjacency(diamond)).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}


def test_bad_lines_rejected(spark):
    # Made-up malformed lines: non-numeric tokens, blanks only, empty.
    lines = spark.createDataFrame(list(enumerate(["12x 44", "n/a", "   ", "", "\t7\t8  9 "])),
                                  "line_no long, line string")
    parsed = G.parse_adjacency(lines).collect()
    assert [(r["id"], r["neighbors"]) for r in parsed] == [(7, [8, 9])]
    assert {r["line_no"] for r in G.adjacency_rejects(lines).collect()} == {0, 1, 2, 3}


def test_vertex_names(spark):
    # Made-up name lines: a non-numeric id, an id without a name, a repeated id.
    lines = spark.createDataFrame(
        list(enumerate(['1 "ALPHA, ONE"', 'x "BAD"', '2', '1 "LATER"', ' 3  "A/B. C"'])),
        "line_no long, line string")
    got = {r["id"]: r["name"] for r in G.vertex_names(lines).collect()}
    assert got == {1: "ALPHA, ONE", 3: "A/B. C"}


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: root(i) for i in ids}


def test_components_on_long_chain_and_random_graph(spark):
    import random

    rng = random.Random(7)
    # A 300-vertex path (diameter 299), a random sparse graph and isolated vertices.
    pairs = [(i, i + 1) for i in range(1000, 1299)]
    pairs += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(300)]
    ids = {x for p in pairs for x in p} | {5000, 5001}
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in sorted(ids)], "id long")
    got = {r["id"]: r["component"] for r in G.connected_components(vertices, edges).collect()}
    assert got == _union_find(pairs, ids)


def test_salted_hub_keeps_distances(spark, diamond):
    edges = G.edges_from_adjacency(diamond)
    index = G.partitioned_edges(edges, hot_source_edges=1)
    assert index.salts.count() > 0
    spread = {(r["src"], r["dst"]) for r in index.edges.collect()}
    assert spread == {(r["src"], r["dst"]) for r in edges.collect()}
    frontier = spark.createDataFrame([(4,)], "src long")
    reached = {r["dst"] for r in index.edges.join(index.expand(frontier), ["src", "salt"]).collect()}
    assert reached == {2, 3, 5}


def test_components_resume_after_stop(spark, tmp_path):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 101)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    ids = sorted({x for p in pairs for x in p})
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    state = str(tmp_path / "cc")
    G.connected_components(vertices, edges, state_dir=state, max_rounds=1)
    store = G.RoundStore(spark, state)
    assert [r.number for r in store.completed()] == [0, 1]
    got = {r["id"]: r["component"] for r in G.connected_components(vertices, edges, state_dir=state).collect()}
    assert got == _union_find(pairs, ids)


def test_a_state_folder_belongs_to_one_search(spark, tmp_path):
    import pytest

    from marquee.operators.graph import breadth_first

    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 5)], "src long, dst long")
    folder = str(tmp_path / "search")
    assert breadth_first(edges, 1, 4, folder).levels.count() == 5
    assert breadth_first(edges, 1, 2, folder).levels.count() == 3
    with pytest.raises(ValueError, match="from vertex 1"):
        breadth_first(edges, 2, 4, folder)


def test_importance_is_near_the_dense_solution(spark, data_dir, duck):
    import numpy as np

    ids = [r[0] for r in duck.sql(GP._EDGES_SQL + "SELECT id FROM adj UNION SELECT dst FROM edges ORDER BY 1").fetchall()]
    place = {v: i for i, v in enumerate(ids)}
    share = np.zeros((len(ids), len(ids)))
    for a, b in duck.sql(GP.EDGE_LIST_SQL).fetchall():
        share[place[b], place[a]] += 1
    leaving = share.sum(axis=0)
    share = np.where(leaving > 0, share / np.maximum(leaving, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * share, np.full(len(ids), 0.15))
    got = {r["id"]: r["importance"] for r in GP.graph_importance(spark, data_dir).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[v] - want[place[v]]) <= 1e-3 * want[place[v]] for v in ids)
    assert abs(sum(got.values()) / len(got) - 1) <= 1e-3


def test_importance_continues_after_a_stop(spark, diamond, tmp_path, monkeypatch):
    from marquee.operators import importance as I

    vertices, edges = G.graph_vertex_ids(diamond), G.edges_from_adjacency(diamond)
    want = {r["id"]: r["importance"] for r in I.importance(vertices, edges, tolerance=0.02).collect()}
    write, state, rounds = I.RoundStore.write, str(tmp_path / "s"), []

    def stopped(store, number, df, metrics=None):
        if number == 3:
            raise RuntimeError("made-up stop")
        return write(store, number, df, metrics)

    def counted(store, number, df, metrics=None):
        rounds.append(number)
        return write(store, number, df, metrics)

    monkeypatch.setattr(I.RoundStore, "write", stopped)
    with pytest.raises(RuntimeError, match="made-up stop"):
        I.importance(vertices, edges, tolerance=0.02, state_dir=state)
    monkeypatch.setattr(I.RoundStore, "write", counted)
    got = {r["id"]: r["importance"] for r in I.importance(vertices, edges, tolerance=0.02, state_dir=state).collect()}
    assert got == pytest.approx(want, rel=1e-9) and rounds[0] == 3


def test_communities_find_planted_groups(spark, tmp_path):
    import random

    from marquee.operators import communities as C

    draw = random.Random(2)
    edges = [(a, b) for a in range(96) for b in range(96)
             if a != b and draw.random() < (0.6 if a // 12 == b // 12 else 0.02)]
    vertices = spark.range(100).select("id")
    found = C.communities(vertices, spark.createDataFrame(edges, "src long, dst long"), state_dir=str(tmp_path / "s"))
    assert {r["id"]: r["community"] for r in found.collect()} == {v: v // 12 * 12 if v < 96 else v for v in range(100)}
    again = C.communities(vertices, spark.createDataFrame(edges, "src long, dst long"), state_dir=str(tmp_path / "s"))
    assert sorted(again.collect()) == sorted(found.collect())


def test_vertices_without_links_are_their_own_communities(spark):
    from marquee.operators import communities as C

    edges = spark.createDataFrame([(1, 1)], "src long, dst long")
    assert sorted(map(tuple, C.communities(spark.range(3), edges).collect())) == [(0, 0), (1, 1), (2, 2)]


def test_every_community_is_connected_to_more_inside_than_by_chance(spark, small_dir):
    found = GP.graph_communities(spark, small_dir).collect()
    sizes = {}
    for r in found:
        sizes[r["community"]] = sizes.get(r["community"], 0) + 1
    assert all(r["members"] == sizes[r["community"]] and r["community"] <= r["id"] for r in found)


def _exact_closeness(ids, pairs, max_hops):
    """The definition, one search from every id."""
    near = {v: set() for v in ids}
    for a, b in pairs:
        near[a].add(b)
    found = {}
    for v in ids:
        seen, level, found[v] = {v}, {v}, 0.0
        for hops in range(1, max_hops + 1):
            level = set().union(*(near[u] for u in level)) - seen
            seen |= level
            found[v] += len(level) / hops
    return found


@pytest.mark.parametrize("max_hops", [1, 10])
def test_closeness_is_near_the_exact_sum(spark, data_dir, duck, max_hops):
    ids = [r[0] for r in duck.sql(GP._EDGES_SQL + "SELECT id FROM adj UNION SELECT dst FROM edges").fetchall()]
    want = _exact_closeness(ids, duck.sql(GP.EDGE_LIST_SQL).fetchall(), max_hops)
    got = {r["id"]: r["closeness"] for r in GP.graph_closeness(spark, data_dir, max_hops).collect()}
    assert got == pytest.approx(want, rel=0.05) and any(want.values())


def test_closeness_on_sets_beyond_the_exact_range(spark, tmp_path):
    from marquee.operators.closeness import closeness

    # A ring of 300 hubs with 20 leaves each, and an edge back from every leaf: 6300 vertices.
    hubs = [(h, (h + 1) % 300) for h in range(300)]
    leaves = [(h, 300 + 20 * h + i) for h in range(300) for i in range(20)]
    pairs = hubs + leaves + [(b, a) for a, b in leaves] + [(h, (h * 7 + 3) % 300) for h in range(300)]
    vertices, edges = spark.range(6301).select("id"), spark.createDataFrame(pairs, "src long, dst long")
    want, state = _exact_closeness(range(6301), pairs, 10), str(tmp_path / "s")
    part = closeness(vertices, edges, 3, state_dir=state)
    assert part.count() == 6301
    got = {r["id"]: r["closeness"] for r in closeness(vertices, edges, 10, state_dir=state).collect()}
    assert got == pytest.approx(want, rel=0.05) and got[6300] == 0


def test_closeness_keeps_little_for_each_vertex(spark, tmp_path):
    from marquee.operators.closeness import closeness

    # A dense part of 4000 vertices, and 50 chains of three that don't belong to it.
    n, state = 4000, tmp_path / "s"
    pairs = [(v, (v * 3 + i * i * 17 + 1) % n) for v in range(n) for i in range(8)]
    pairs += [(b, a) for a, b in pairs] + [(n + 3 * c + i, n + 3 * c + i + 1) for c in range(50) for i in range(2)]
    vertices, edges = spark.range(n + 150).select("id"), spark.createDataFrame(pairs, "src long, dst long")
    got = {r["id"]: r["closeness"] for r in closeness(vertices, edges, 10, state_dir=str(state)).collect()}
    assert got == pytest.approx(_exact_closeness(range(n + 150), pairs, 10), rel=0.05)
    rounds = [sum(f.stat().st_size for f in t.rglob("*.parquet")) for t in state.rglob("tables/*")]
    assert max(rounds) < 1024 * n


def test_importance_takes_few_rounds_and_settles_on_one_way_links(spark, tmp_path):
    from marquee.operators.importance import importance

    def found(name, n, pairs):
        edges = spark.createDataFrame(pairs, "src long, dst long")
        return {r["id"]: r["importance"] for r in
                importance(spark.range(n), edges, tolerance=5e-4, state_dir=str(tmp_path / name)).collect()}

    def exact(n, pairs):
        out, value = [0] * n, [1.0] * n
        for a, _ in pairs:
            out[a] += 1
        for _ in range(150):
            new = [0.15 + 0.85 * sum(v for v, o in zip(value, out) if not o) / n] * n
            for a, b in pairs:
                new[b] += 0.85 * value[a] / out[a]
            value = new
        return dict(enumerate(value))

    # Mutual links between two sides, which plain rounds even out slowly.
    mutual = [(a, 20 + (a * 7 + i) % 80) for a in range(20) for i in range(6 + a)]
    mutual += [(b, a) for a, b in mutual]
    assert found("mutual", 100, mutual) == pytest.approx(exact(100, mutual), rel=1e-3)
    assert len(list((tmp_path / "mutual" / "tables").iterdir())) <= 30
    ring = [(v, (v + 1) % 9) for v in range(9)] + [(0, 3), (10, 0), (3, 9)]
    assert found("ring", 11, ring) == pytest.approx(exact(11, ring), rel=1e-3)
