"""Lightest paths against Dijkstra in plain Python."""

import heapq

from tests.conftest import data_root
from textweave.operators import graph as G
from textweave.plans import mail


def _dijkstra(edges, source):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, w in adj.get(u, ()):
            if du + w < dist.get(v, float("inf")) - 1e-15:
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    return dist


def test_small_graph_paths_and_ties(spark):
    # A made-up graph: two equal-length routes to "d", a zero-weight edge, a cycle
    # and a node the source cannot reach.
    rows = [("a", "b", 1.0), ("a", "c", 1.0), ("b", "d", 1.0), ("c", "d", 1.0), ("d", "e", 0.0),
            ("e", "a", 2.0), ("a", "e", 5.0), ("x", "a", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, w double")
    got = {r["node"]: r for r in G.shortest_paths(edges, "a", weight="w").collect()}
    assert {k: r["dist"] for k, r in got.items()} == _dijkstra(rows, "a")
    assert got["d"]["pred"] == "b" and got["e"]["hops"] == 3 and got["a"]["pred"] is None
    path = [(r["node"], r["dist"]) for r in G.path_to(G.shortest_paths(edges, "a", weight="w"), "e").collect()]
    assert path == [("a", 0.0), ("b", 1.0), ("d", 2.0), ("e", 2.0)]
    assert G.path_to(G.shortest_paths(edges, "a", weight="w"), "x").count() == 0


def test_mail_paths_match_dijkstra(spark):
    root = data_root("sf0.001")
    edges = [(r["src"], r["dst"], 1.0 / r["weight"]) for r in mail.mail_interaction_edges(spark, root).collect()
             if r["src"] != r["dst"]]
    got = {r["node"]: r["dist"] for r in mail.mail_shortest_paths(spark, root).collect()}
    source = [k for k, v in got.items() if v == 0.0][0]
    want = _dijkstra(edges, source)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
