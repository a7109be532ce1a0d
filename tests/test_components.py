"""Components and diameters on long chains and random graphs, against plain-Python searches."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from textweave.operators import graph as G


@pytest.fixture
def calls(monkeypatch):
    """How often the graph operators wrote a table or searched, and from how many nodes."""
    seen = defaultdict(int)
    cut, search = G.cut_lineage, G.bfs_hops

    def counted_cut(df):
        seen["tables"] += 1
        return cut(df)

    def counted_search(edges, sources):
        seen["sources"] += sources.count()
        return search(edges, sources)

    monkeypatch.setattr(G, "cut_lineage", counted_cut)
    monkeypatch.setattr(G, "bfs_hops", counted_search)
    return seen


def distances(edges, start):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    hops, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for w in near[v] - hops.keys():
            hops[w] = hops[v] + 1
            queue.append(w)
    return hops


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def test_long_chain_takes_few_rounds(spark, calls):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(2).shuffle(names)
    got = G.connected_components(frame(spark, list(zip(names, names[1:])))).collect()
    assert {(r.component, r.component_size) for r in got} == {("n0000", 1000)} and len(got) == 1000
    # Two tables come before the first round, and each round writes three.
    assert (calls["tables"] - 2) / 3 < 15


def test_diameter_of_a_long_path_takes_few_searches(spark, calls):
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(16)] + [("x", "y")]
    comps = G.connected_components(frame(spark, edges))
    got = {r.component: (r.component_size, r.diameter) for r in G.component_diameters(frame(spark, edges), comps).collect()}
    assert got == {"p00": (17, 16), "x": (2, 1)}
    assert calls["sources"] <= 6


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(f"v{rng.randrange(60)}", f"v{rng.randrange(60)}") for _ in range(50)]
    comps = G.connected_components(frame(spark, edges))
    nodes = {v for e in edges for v in e}
    reach = {v: distances(edges, v) for v in nodes}
    assert {r.node: (r.component, r.component_size) for r in comps.collect()} == {v: (min(reach[v]), len(reach[v])) for v in nodes}
    want = {min(reach[v]): max(max(reach[w].values()) for w in reach[v]) for v in nodes}
    assert {r.component: r.diameter for r in G.component_diameters(frame(spark, edges), comps).collect()} == want
