"""Follow-graph jobs against exact computations in plain Python on the same edges."""

from collections import deque

import numpy as np
import pytest
from textweave.operators import graph as G
from textweave.session import cut_lineage


def _bfs(adj, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        u = q.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


def test_source_batches_do_not_change_results(spark):
    # A small made-up graph with a cycle, a chain and an isolated pair.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "y")],
                                  "src string, dst string")
    one = {r["node"]: r["betweenness"] for r in G.betweenness(edges).collect()}
    many = {r["node"]: r["betweenness"] for r in G.betweenness(edges, max_pairs=14).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-12 for k in one)
    c1 = {r["node"]: r["closeness"] for r in G.closeness_incoming(edges).collect()}
    c2 = {r["node"]: r["closeness"] for r in G.closeness_incoming(edges, max_pairs=14).collect()}
    assert all(abs(c1[k] - c2.get(k, 0.0)) < 1e-12 for k in c1)


def test_betweenness_stores_nothing_for_pairs(spark, monkeypatch):
    """A made-up ring of 300 nodes: what is stored grows with nodes and links, not with pairs or rounds."""
    sizes = []
    monkeypatch.setattr(G, "cut_lineage", lambda df: sizes.append((kept := cut_lineage(df)).count()) or kept)
    n = 300
    edges = spark.createDataFrame([(f"n{i}", f"n{(i + j) % n}") for i in range(n) for j in (1, 20)], "src string, dst string")
    reach = _bfs({i: [(i + 1) % n, (i + 20) % n] for i in range(n)}, 0)
    # All nodes look alike, so each lies on as many paths as the nodes between the ends of all paths, shared out.
    want = sum(d - 1 for d in reach.values() if d) / ((n - 1) * (n - 2))
    got = {r["node"]: r["betweenness"] for r in G.betweenness(edges).collect()}
    assert len(got) == n and all(abs(x - want) < 1e-12 for x in got.values())
    assert max(sizes) <= 2 * n and len(sizes) < 10


def test_undirected_betweenness_equals_both_directions(spark):
    # A made-up undirected graph with a triangle, a tail and a square.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "f"),
                                   ("f", "g"), ("g", "d")], "src string, dst string")
    und = {r["node"]: r["betweenness"] for r in G.betweenness(edges, directed=False).collect()}
    both = {r["node"]: r["betweenness"] for r in G.betweenness(G.both_directions(edges).distinct()).collect()}
    assert und.keys() == both.keys()
    assert all(abs(und[k] - both[k]) < 1e-12 for k in und)
    eu = {(r["src"], r["dst"]): r["betweenness"]
          for r in G.betweenness(edges, directed=False, normalized=False, edge_scores=True).collect()}
    eb = {(r["src"], r["dst"]): r["betweenness"]
          for r in G.betweenness(G.both_directions(edges).distinct(), normalized=False, edge_scores=True).collect()}
    assert eu.keys() == eb.keys() and all(abs(eu[k] - eb[k]) < 1e-12 for k in eu)


def test_louvain_separates_two_triangles(spark):
    """Mutual follows count once, both in the search and in the score."""
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "c"),
                                   ("d", "e"), ("e", "f"), ("f", "d")], "src string, dst string")
    found = {r["node"]: r["community"] for r in G.louvain(edges).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}
    score = G.modularity(edges, spark.createDataFrame(list(found.items()), "node string, community string")).first()[0]
    assert score == pytest.approx(6 / 7 - 1 / 2)


@pytest.mark.parametrize("find", [G.louvain, G.label_propagation])
def test_communities_settle_where_neighbours_would_swap(spark, find):
    """Each pair is one community, also where both accounts fall into the same half."""
    pairs = [(f"a{i}", f"b{i}") for i in range(12)]
    found = {r["node"]: r["community"] for r in find(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert len(found) == 24
    assert all(found[a] == found[b] for a, b in pairs) and len(set(found.values())) == 12


def test_eigenvector_stores_few_rounds(spark, monkeypatch):
    """A made-up ring with a chord needs dozens of rounds, most of which are never written."""
    stored = []
    monkeypatch.setattr(G, "cut_lineage", lambda df: stored.append(1) or cut_lineage(df))
    edges = spark.createDataFrame([(f"n{i}", f"n{(i + 1) % 6}") for i in range(6)] + [("n0", "n3")], "src string, dst string")
    got = {r["node"]: r["eigenvector"] for r in G.eigenvector_centrality(edges).collect()}
    assert sum(x * x for x in got.values()) == pytest.approx(1)
    assert len(stored) < 20


def test_closeness_over_many_tiles(spark):
    """A made-up ring with shortcuts, whose nodes all look alike and fill several tiles."""
    n = 700
    edges = spark.createDataFrame([(i, (i + j) % n) for i in range(n) for j in (1, 30, 211)], "src long, dst long")
    reach = _bfs({i: [(i - j) % n for j in (1, 30, 211)] for i in range(n)}, 0)
    want = (n - 1) / sum(reach.values())
    got = {r["node"]: r["closeness"] for r in G.closeness_incoming(edges, max_pairs=300 * 512).collect()}
    assert len(got) == n and all(abs(x - want) < 1e-12 for x in got.values())
