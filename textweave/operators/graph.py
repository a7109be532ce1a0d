"""Graph analytics as DataFrame jobs.

A graph is an edge DataFrame with columns ``src`` and ``dst`` (and, where it
matters, ``weight``) plus a vertex DataFrame with column ``node``.  Every algorithm
is a loop of joins and aggregations; only convergence numbers reach the driver.
Loops cut their lineage with reliable checkpoints so a lost executor recomputes at
most a few rounds.

Betweenness searches from one source after the other in each task and stores nothing for pairs of nodes.
Closeness holds one bit per pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.operators.table import row_index, top_k_per_group
from textweave.session import cut_lineage, ship_with_tasks

#: Sources whose reach is kept together, and links that are followed at once, about.
SOURCES, LINKS = 512, 1 << 20


# ---------------------------------------------------------------- construction

def simple_directed(edges: DataFrame, src: str = "src", dst: str = "dst",
                    drop_self_loops: bool = True) -> DataFrame:
    """One edge per distinct (src, dst) pair; names compared exactly."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    e = e.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if drop_self_loops:
        e = e.filter(F.col("src") != F.col("dst"))
    return e.distinct()


def vertices_of(edges: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """All names at either end of an edge, plus any given isolated nodes."""
    v = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if extra is not None:
        v = v.union(extra.select("node"))
    return v.distinct()


def undirected(edges: DataFrame, weight: str | None = None, merge=F.max) -> DataFrame:
    """Merge opposite edges into one (least, greatest) edge; weights combine with
    ``merge``.  Self-loops are dropped."""
    e = edges.filter(F.col("src") != F.col("dst"))
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    if weight:
        return e.groupBy(a.alias("src"), b.alias("dst")).agg(merge(weight).alias(weight))
    return e.select(a.alias("src"), b.alias("dst")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed ones."""
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with both ends in ``nodes``."""
    n = nodes.select(F.col("node"))
    return (edges.join(n.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(n.withColumnRenamed("node", "dst"), "dst", "left_semi"))


# ---------------------------------------------------------------- counts and degrees

def graph_metrics(edges: DataFrame, directed: bool = True) -> DataFrame:
    """One row: node count n, distinct edge count m and density m / (n(n-1)),
    doubled when undirected; 0 when n < 2."""
    pairs = edges.select("src", "dst").distinct()
    n = vertices_of(pairs).agg(F.count("*").alias("num_nodes"))
    m = pairs.agg(F.count("*").alias("num_edges"))
    factor = 1.0 if directed else 2.0
    one = n.withColumn("__k", F.lit(1)).join(m.withColumn("__k", F.lit(1)), "__k").drop("__k")
    return one.select(
        F.col("num_nodes").cast("bigint"), F.col("num_edges").cast("bigint"),
        F.when(F.col("num_nodes") < 2, F.lit(0.0))
        .otherwise(F.lit(factor) * F.col("num_edges") / (F.col("num_nodes") * (F.col("num_nodes") - 1)))
        .alias("density"))


def _with_node_count(df: DataFrame, vertices: DataFrame) -> DataFrame:
    n = vertices.agg(F.count("*").alias("__n")).withColumn("__k", F.lit(1))
    return df.withColumn("__k", F.lit(1)).join(F.broadcast(n), "__k").drop("__k")


def node_degrees(edges: DataFrame, vertices: DataFrame | None = None,
                 weight: str | None = None) -> DataFrame:
    """Distinct neighbours in and out per node (a self-loop counts once each way),
    weighted degrees when ``weight`` is given, and degree centrality
    (in + out) / (n - 1), 0 when n = 1."""
    vertices = vertices if vertices is not None else vertices_of(edges)
    in_aggs = [F.countDistinct("src").alias("in_degree")]
    out_aggs = [F.countDistinct("dst").alias("out_degree")]
    if weight:
        in_aggs.append(F.sum(weight).alias("in_weight"))
        out_aggs.append(F.sum(weight).alias("out_weight"))
    ins = edges.groupBy(F.col("dst").alias("node")).agg(*in_aggs)
    outs = edges.groupBy(F.col("src").alias("node")).agg(*out_aggs)
    d = vertices.join(ins, "node", "left").join(outs, "node", "left")
    fill = {"in_degree": 0, "out_degree": 0}
    if weight:
        fill.update({"in_weight": 0, "out_weight": 0})
    d = _with_node_count(d.na.fill(fill), vertices)
    cols = [F.col("node"), F.col("in_degree").cast("bigint"), F.col("out_degree").cast("bigint")]
    if weight:
        cols += [F.col("in_weight").cast("bigint"), F.col("out_weight").cast("bigint")]
    cent = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise(
        (F.col("in_degree") + F.col("out_degree")) / (F.col("__n") - 1))
    return d.select(*cols, cent.alias("degree_centrality"))


# ---------------------------------------------------------------- iterative scores

def pagerank(edges: DataFrame, vertices: DataFrame | None = None, damping: float = 0.85,
             weight: str | None = None, rel_tol: float = 5e-8, max_iter: int = 400,
             check_every: int = 1) -> DataFrame:
    """PageRank with uniform start and teleport; the rank of nodes without out-edges
    is spread evenly over all nodes.

    Iterates until the largest relative change of any node's rank in one round is
    below ``rel_tol`` (the remaining error of each node is then within a few times
    ``rel_tol`` of its rank, whatever the graph size) or ``max_iter`` rounds.

    Edges are partitioned by source once and reused by every round; the rank vector
    is re-joined to them by node, so each round shuffles only the contributions.
    Every ``check_every``-th round is written to the checkpoint folder and the rounds
    between are persisted, so lineage never spans more than ``check_every`` rounds
    and a lost executor costs at most that many rounds of recomputation.  The rank
    table is small next to the edges, so writing it every round (the default) is
    cheaper than caching it.
    """
    spark = edges.sparkSession
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    # The input is read once: node list and transition table both come from this copy.
    given = cut_lineage(edges.select("src", "dst", w.alias("w")))
    vertices = vertices if vertices is not None else vertices_of(given)
    e = given.filter(F.col("w") > 0)
    out_w = e.groupBy("src").agg(F.sum("w").alias("__out"))
    e = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("__out")).alias("p")))
    e = e.repartition("src").persist()
    v = cut_lineage(vertices.select("node").join(
        out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.col("dangling").isNull().alias("dangling")))
    n = v.count()
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank double")
    ranks = v.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n

    def step(r: DataFrame, dangling_mass: float) -> DataFrame:
        contrib = (e.join(r.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("__in")))
        spread = base + damping * dangling_mass / n
        return (r.select("node", "dangling", F.col("rank").alias("prev"))
                .join(contrib, "node", "left")
                .select("node", "dangling", "prev",
                        (F.lit(spread) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank")))

    ranks = cut_lineage(ranks)
    dm = ranks.filter("dangling").agg(F.sum("rank")).first()[0] or 0.0
    held = None
    for i in range(1, max_iter + 1):
        nxt = step(ranks.select("node", "dangling", "rank"), dm)
        nxt = cut_lineage(nxt) if i % check_every == 0 else nxt.persist()
        # One small job per round computes the round and gives the next dangling mass
        # and the largest relative change.
        stats = nxt.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm"),
                        F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("rel")).first()
        if held is not None:
            held.unpersist()
        held = nxt if i % check_every else None
        ranks = nxt
        dm = stats["dm"] or 0.0
        if (stats["rel"] or 0.0) < rel_tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iter} rounds")
    e.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("pagerank"))


def eigenvector_centrality(edges: DataFrame, vertices: DataFrame | None = None,
                           tol: float = 1e-10, max_iter: int = 1000, check_every: int = 8) -> DataFrame:
    """Principal eigenvector of the in-link matrix, by power iteration on A^T + I
    (the shift keeps the iteration from oscillating and leaves the eigenvector
    unchanged), scaled to unit Euclidean length.

    The shift is a link from every node to itself, so a round is one join and one sum, and ``check_every``
    rounds run as one job.  Links stay where they are; a round moves only what nodes pass on."""
    spark = edges.sparkSession
    given = cut_lineage(edges.select("src", "dst"))
    vertices = vertices if vertices is not None else vertices_of(given)
    nodes = cut_lineage(row_index(vertices.select("node"), [F.col("node")], "no"))
    n = nodes.count()
    number = lambda end: nodes.select(F.col("node").alias(end), F.col("no").alias(f"{end}_no"))
    links = given.join(number("src"), "src").join(number("dst"), "dst").select(
        F.col("src_no").alias("src"), F.col("dst_no").alias("dst"), F.lit(False).alias("own"))
    links = links.union(nodes.select(F.col("no").alias("src"), F.col("no").alias("dst"), F.lit(True).alias("own")))
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    x = nodes.select(F.col("no").alias("src"), F.lit(1.0 / n if n else 0.0).alias("x"))
    done, delta = 0, math.inf if n else 0.0
    while delta >= tol:
        if done >= max_iter:
            raise RuntimeError(f"eigenvector centrality did not settle in {max_iter} rounds")
        for _ in range(min(check_every, max_iter - done)):
            done += 1
            x = links.join(x.select("src", "x").hint("shuffle_hash"), "src").groupBy(F.col("dst").alias("src")).agg(
                F.sum("x").alias("x"), F.max(F.when(F.col("own"), F.col("x"))).alias("prev"))
        x = cut_lineage(x)
        norm, before = x.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))) for c in ("x", "prev")]).first()
        x = x.select("src", (F.col("x") / F.lit(norm)).alias("x"), (F.col("prev") / F.lit(before)).alias("prev"))
        delta = x.agg(F.sum(F.abs(F.col("x") - F.col("prev")))).first()[0]
    links.unpersist()
    return nodes.join(x.select(F.col("src").alias("no"), "x"), "no").select("node", F.col("x").alias("eigenvector"))


# ---------------------------------------------------------------- suggestions

def suggested(near: pa.Table, lists: pa.Table, k: int, n_nodes: int) -> pa.Table:
    """(node, rank, suggestion, n_shared) for the nodes of one block: ``near`` holds each node with those it links
    to, ``lists`` what those link to themselves, all as numbers in the order of their names."""
    out = lists["out"].combine_chunks()
    first = np.append(0, np.cumsum(out.value_lengths().to_numpy()))
    values, via = out.flatten().to_numpy(), lists["via"].to_numpy()
    order = np.argsort(via)
    rows = []
    for node, links in zip(near["node"].to_numpy(), near["links"].combine_chunks()):
        own = links.values.to_numpy()
        place = np.minimum(np.searchsorted(via, own, sorter=order), max(0, len(via) - 1))
        at = order[place[via[order[place]] == own]] if len(via) else []
        counts = np.zeros(n_nodes, np.int64)
        for i in at:
            # A node's links are distinct, so each adds one.
            counts[values[first[i]:first[i + 1]]] += 1
        counts[own] = counts[node] = 0
        found = np.flatnonzero(counts)
        best = found[np.argsort(-counts[found], kind="stable")[:k]]
        rows.append((np.full(len(best), node), np.arange(1, len(best) + 1), best, counts[best]))
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0)] * 4
    return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, ("int64", "int32", "int64", "int64"))], names=["node", "rank", "suggestion", "n_shared"])


def suggest_links(edges: DataFrame, k: int = 10, block_nodes: int = 2000) -> DataFrame:
    """For each node the ``k`` nodes it could link to next: those that most of the nodes it links
    to already link to.  Rows (node, rank, suggestion, n_shared); smaller names win ties.

    edges: distinct, without self-loops.  Nodes are counted in blocks of about ``block_nodes``.  A block gets the links
    of each node that it links to once, however many of its nodes do, so the two-step paths are never stored.
    """
    ship_with_tasks()
    edges = cut_lineage(edges.select("src", "dst"))
    nodes = cut_lineage(row_index(vertices_of(edges), [F.col("node")], "no"))
    n = nodes.count()
    number = lambda end, name: nodes.select(F.col("node").alias(end), F.col("no").alias(name))
    block = F.pmod("s", F.lit(n // block_nodes + 1)).alias("block")
    e = cut_lineage(edges.join(number("src", "s"), "src").join(number("dst", "d"), "dst").select(block, "s", "d"))
    near = e.groupBy("block", F.col("s").alias("node")).agg(F.collect_list("d").alias("links"))
    out = e.groupBy(F.col("s").alias("via")).agg(F.collect_list(F.col("d").cast("int")).alias("out"))
    lists = e.select(F.col("block").alias("of"), F.col("d").alias("via")).distinct().join(out, "via")
    best = near.groupBy("block").cogroup(lists.groupBy("of")).applyInArrow(
        lambda a, b: suggested(a, b, k, n), "node long, rank int, suggestion long, n_shared long")
    named = lambda c: nodes.select(F.col("no").alias(c), F.col("node").alias(f"{c}_name"))
    return best.join(named("node"), "node").join(named("suggestion"), "suggestion").select(
        F.col("node_name").alias("node"), "rank", F.col("suggestion_name").alias("suggestion"), "n_shared")


# ---------------------------------------------------------------- reachability

def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Weakly connected components, each labelled by its smallest node name.

    Every node points at a smaller node of its component, at first at itself.  Each round a node
    and the one it points at take the smallest node that any neighbour reaches in two steps, and
    all pointers are doubled, so that rounds grow with the logarithm of a component's length
    (Zhang, Azad and Hu 2020).  Edges stay where they are; only pointers move.
    """
    e = cut_lineage(both_directions(edges.select("src", "dst")).distinct())
    vertices = vertices if vertices is not None else vertices_of(e)
    nodes = cut_lineage(vertices.select("node", F.col("node").alias("one"), F.col("node").alias("two")))
    while True:
        near = (e.join(nodes.select(F.col("node").alias("src"), "two"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("two").alias("near")))
        seen = cut_lineage(nodes.join(near, "node", "left"))
        hooks = seen.groupBy(F.col("one").alias("node")).agg(F.min("near").alias("hook"))
        moved = cut_lineage(seen.join(hooks, "node", "left").select(
            "node", F.least("one", "two", "near", "hook").alias("one"), F.struct("one", "two").alias("before")))
        nodes = cut_lineage(moved.join(moved.select(F.col("node").alias("one"), F.col("one").alias("two")), "one").select(
            "node", "one", "two", (F.struct("one", "two") != F.col("before")).alias("changed")))
        if nodes.filter("changed").isEmpty():
            break
    size = nodes.groupBy("one").agg(F.count("*").alias("component_size"))
    return nodes.select("node", "one").join(size, "one").select("node", F.col("one").alias("component"), "component_size")


def bfs_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Hop distance from each source (column ``source``) to every node it reaches
    along directed edges: rows (source, node, hops)."""
    e = edges.select("src", "dst")
    reached = cut_lineage(sources.select("source", F.col("source").alias("node"), F.lit(0).alias("hops")))
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (frontier.join(e, frontier["node"] == e["src"])
               .select("source", F.col("dst").alias("node")).distinct()
               .join(reached.select("source", "node"), ["source", "node"], "left_anti")
               .select("source", "node", F.lit(level).alias("hops")))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = cut_lineage(reached.union(nxt))
        frontier = nxt
    return reached


def shortest_paths(edges: DataFrame, source: str, weight: str | None = None) -> DataFrame:
    """Lightest directed paths from ``source`` to every node it reaches:
    (node, dist, hops, pred), the source with dist 0 and no predecessor.

    Frontier relaxation (Bellman-Ford restricted to nodes whose distance just
    improved): each round joins the improved nodes to their out-edges, keeps the
    best offer per node, and keeps it where it beats the known distance.  Weights
    must be non-negative; unweighted edges count 1.  On equal distance the path
    with fewer hops wins, then the smaller predecessor name, so results do not
    depend on partitioning."""
    spark = edges.sparkSession
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = cut_lineage(edges.select("src", "dst", w.alias("w")).filter(F.col("w").isNotNull()))
    if e.filter(F.col("w") < 0).limit(1).count():
        raise ValueError("shortest_paths needs non-negative weights")
    best = cut_lineage(spark.createDataFrame([(source, 0.0, 0, None)],
                                             "node string, dist double, hops int, pred string"))
    frontier = best
    while True:
        offers = (frontier.join(e, frontier["node"] == e["src"])
                  .select(F.col("dst").alias("node"),
                          F.struct((F.col("dist") + F.col("w")).alias("dist"), (F.col("hops") + 1).alias("hops"),
                                   F.col("src").alias("pred")).alias("o"))
                  .groupBy("node").agg(F.min("o").alias("o")))
        known = best.select("node", F.struct("dist", "hops", "pred").alias("k"))
        improved = cut_lineage(offers.join(known, "node", "left")
                               .filter(F.col("k").isNull() | (F.col("o") < F.col("k")))
                               .select("node", "o.dist", "o.hops", "o.pred"))
        if improved.limit(1).count() == 0:
            break
        best = cut_lineage(best.join(improved.select("node"), "node", "left_anti").unionByName(improved))
        frontier = improved
    return best


def path_to(paths: DataFrame, target: str, max_len: int = 100000) -> DataFrame:
    """The nodes of the lightest path to ``target`` in a ``shortest_paths`` table, in
    order from the source, as (step, node, dist); empty if unreachable.  One
    predecessor lookup per step on the small paths table."""
    spark = paths.sparkSession
    steps = []
    node = target
    for _ in range(max_len):
        row = paths.filter(F.col("node") == node).select("dist", "pred").first()
        if row is None:
            return spark.createDataFrame([], "step int, node string, dist double")
        steps.append((node, row["dist"]))
        if row["pred"] is None:
            break
        node = row["pred"]
    steps.reverse()
    return spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(steps)],
                                 "step int, node string, dist double")


def _first_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles in which each node is reached by itself alone."""
    for batch in batches:
        for i in range(batch.num_rows):
            source = batch["source"][i].values.to_numpy()
            sets = np.zeros((len(source), SOURCES // 8), np.uint8)
            sets[np.arange(len(source)), source // 8] = 1 << source % 8
            yield pa.RecordBatch.from_pydict({
                "part": batch["part"].slice(i, 1), "block": batch["block"].slice(i, 1), "at": batch["at"].slice(i, 1), "sets": pa.array([sets.tobytes()]),
                "reached": pa.array([np.ones(len(source), np.int64)]), "before": pa.array([np.zeros(len(source), np.int64)]), "changed": pa.array([True])})


def _passed_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For tiles that meet the links of their nodes: what each linked node gets."""
    for batch in batches:
        for i in range(batch.num_rows):
            at, src, dst = (batch[c][i].values.to_numpy() for c in ("at", "src", "dst"))
            row = np.full(max(at.max(), src.max()) + 1, -1)
            row[at] = np.arange(len(at))
            known = row[src] >= 0
            src, dst = row[src[known]], dst[known]
            if len(src):
                sets = np.frombuffer(batch["sets"][i].as_buffer(), np.uint64).reshape(len(at), -1)
                first = np.flatnonzero(np.diff(dst, prepend=-1))
                yield pa.RecordBatch.from_pydict({"part": batch["part"].slice(i, 1), "block": batch["to"].slice(i, 1), "at": pa.array([dst[first]], pa.list_(pa.int32())),
                                                  "sets": pa.array([np.bitwise_or.reduceat(sets[src], first, axis=0).tobytes()])})


def _merged(tiles: pa.Table) -> pa.Table:
    """One tile of all rows for it: the tile so far, which alone has counts, and what its nodes get."""
    lists = [at.values.to_numpy() for at in tiles["at"]]
    at = np.unique(np.concatenate(lists))
    sets, before, old = np.zeros((len(at), SOURCES // 64), np.uint64), np.zeros(len(at), np.int64), 0
    for own, held, reached, earlier in zip(lists, tiles["sets"], tiles["reached"], tiles["before"]):
        place = np.searchsorted(at, own)
        sets[place] |= np.frombuffer(held.as_buffer(), np.uint64).reshape(len(own), -1)
        if reached.is_valid:
            before[place] = earlier.values.to_numpy() + reached.values.to_numpy()
            old = reached.values.to_numpy().sum()
    reached = np.bitwise_count(sets).sum(axis=1, dtype=np.int64)
    return pa.table({"part": tiles["part"][:1], "block": tiles["block"][:1], "at": pa.array([at], pa.list_(pa.int32())), "sets": pa.array([sets.tobytes()]),
                     "reached": pa.array([reached]), "before": pa.array([before]), "changed": pa.array([bool(reached.sum() > old)])})


def closeness_incoming(edges: DataFrame, vertices: DataFrame | None = None,
                       max_pairs: int = 50_000_000) -> DataFrame:
    """Closeness by incoming distances: for node v, r nodes reach it (itself
    included) with hop sum s; closeness = ((r-1)/s) * ((r-1)/(n-1)), 0 when r = 1.

    The nodes that reach each node are kept as sets of bits, in tiles of ``SOURCES`` sources by a block of nodes,
    ``max_pairs`` bits at most.  Each round every node passes its set on along its links, until no set grows.  A node at
    distance d is missing from the first d sets, so the sizes of the sets give the sum of distances.  All tiles together hold
    n * n bits."""
    ship_with_tasks()
    vertices = vertices if vertices is not None else vertices_of(edges)
    nodes = cut_lineage(row_index(vertices.select("node"), [F.col("node")], "no"))
    n, size = nodes.count(), max(1, max_pairs // SOURCES)
    block, at = lambda c: F.floor(F.col(c) / size).cast("int"), lambda c: (F.col(c) % size).cast("int")
    number = lambda end: nodes.select(F.col("node").alias(end), F.col("no").alias(f"{end}_no"))
    e = cut_lineage(edges.select("src", "dst").join(number("src"), "src").join(number("dst"), "dst").select("src_no", "dst_no"))
    piece = F.pmod(F.xxhash64("dst_no"), F.lit(e.count() // LINKS + 1))
    links = e.groupBy(block("src_no").alias("block"), block("dst_no").alias("to"), piece.alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct(at("dst_no").alias("dst"), at("src_no").alias("src")))).alias("l"))
    links = cut_lineage(links.select("block", "to", F.col("l.src").alias("src"), F.col("l.dst").alias("dst")))
    own = nodes.groupBy(F.floor(F.col("no") / SOURCES).cast("int").alias("part"), block("no").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(at("no").alias("at"), (F.col("no") % SOURCES).cast("int").alias("source")))).alias("l"))
    schema = "part int, block int, at array<int>, sets binary, reached array<long>, before array<long>, changed boolean"
    tiles = cut_lineage(own.select("part", "block", F.col("l.at").alias("at"), F.col("l.source").alias("source")).mapInArrow(_first_sets, schema))
    rounds = 0
    while not tiles.where("changed").isEmpty():
        given = tiles.where("changed").join(links, "block").select("part", "to", "at", "sets", "src", "dst").mapInArrow(
            _passed_on, "part int, block int, at array<int>, sets binary")
        tiles = cut_lineage(tiles.drop("changed").unionByName(given, allowMissingColumns=True).groupBy("part", "block").applyInArrow(_merged, schema))
        rounds += 1
    found = tiles.select((F.col("block").cast("long") * size).alias("first"), F.explode(F.arrays_zip("at", "reached", "before")).alias("t"))
    sums = found.groupBy((F.col("first") + F.col("t.at")).alias("no")).agg(
        F.sum("t.reached").alias("r"), F.sum(rounds * F.col("t.reached") - F.col("t.before")).alias("s"))
    return nodes.join(sums, "no").select("node", F.when(F.col("r") <= 1, F.lit(0.0)).otherwise(
        ((F.col("r") - 1) / F.col("s")) * ((F.col("r") - 1) / F.lit(float(max(n - 1, 1))))).alias("closeness"))


def component_diameters(edges: DataFrame, components: DataFrame,
                        max_pairs: int = 50_000_000) -> DataFrame:
    """Largest hop distance within each weakly connected component, edges taken as
    undirected; 0 for a single node.

    A search from one node bounds how far every other node can see (Takes and Kosters 2011).  All components
    are searched at once, by turns from nodes that may see farthest and from central ones, until no
    node could see farther than the longest distance found.  Searches double each round, up to
    ``max_pairs`` rows (source, node).
    """
    und = cut_lineage(both_directions(edges.select("src", "dst")).distinct())
    degrees = und.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))
    nodes = cut_lineage(components.select("node", "component", F.col("component_size").cast("bigint").alias("component_size"))
                        .join(degrees, "node", "left")
                        .withColumns({"least": F.lit(0), "most": (F.col("component_size") - 1).cast("int")}))
    limit, searches, central = max(1, max_pairs // max(1, nodes.count())), 1, True
    while True:
        found = nodes.groupBy("component").agg(F.max("least").alias("diameter"))
        order = [F.asc("least"), F.desc("degree")] if central else [F.desc("most"), F.asc("degree")]
        sources = cut_lineage(top_k_per_group(nodes.join(found, "component").filter("most > diameter"), "component", searches,
                                              [*order, F.asc("node")]).select(F.col("node").alias("source")))
        if sources.isEmpty():
            break
        hops = bfs_hops(und, sources)
        far = hops.groupBy("source").agg(F.max("hops").alias("far"))
        bounds = hops.join(far, "source").groupBy("node").agg(
            F.max(F.greatest("hops", F.col("far") - F.col("hops"))).alias("l"), F.min(F.col("far") + F.col("hops")).alias("m"))
        nodes = cut_lineage(nodes.join(bounds, "node", "left").select(
            "node", "component", "component_size", "degree", F.greatest("least", "l").alias("least"), F.least("most", "m").alias("most")))
        searches, central = min(2 * searches, limit), not central
    return nodes.groupBy("component").agg(F.max("component_size").alias("component_size"), F.max("least").alias("diameter"))


def _links_by_end(near: np.ndarray, far: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, ends): node i is linked to ends[first[i]:first[i + 1]].  After all links stands a node n, whose value is
    always 0, so that sums over the links of the last nodes have a place to start."""
    return np.append(0, np.cumsum(np.bincount(near, minlength=n))), np.append(far[np.argsort(near, kind="stable")], n).astype(np.int64)


def _received(values: np.ndarray, at: np.ndarray, given: tuple[np.ndarray, np.ndarray], taken: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What each node gets if the nodes ``at``, which alone have values, pass them on along all their links.

    given: links by the node that passes on; taken: the same links by the node that gets."""
    first, ends = given
    count = first[at + 1] - first[at]
    total = int(count.sum())
    if 2 * total < len(ends):
        place = np.arange(total) + np.repeat(first[at] - np.cumsum(count) + count, count)
        return np.bincount(ends[place], np.repeat(values[at], count), minlength=len(values))
    first, ends = taken
    sums = np.add.reduceat(values[ends], first[:-1])
    sums[first[1:] == first[:-1]] = 0.0
    return np.append(sums, 0.0)


def paths_through(src: np.ndarray, dst: np.ndarray, sources: range, n: int, edge_scores: bool = False) -> np.ndarray:
    """For each of n nodes (or each link in the order of ``src``, then as given), the sum over ``sources`` and all targets of
    the share of shortest paths that lead through it (Brandes 2001).  One source is searched at a time."""
    out, back = _links_by_end(src, dst, n), _links_by_end(dst, src, n)
    starts = np.repeat(np.arange(n), np.diff(out[0]))
    total = np.zeros(len(src) if edge_scores else n + 1)
    for source in sources:
        at, levels = np.array([source]), []
        paths = np.zeros(n + 1)
        paths[source] = 1.0
        new = paths.copy()
        while len(at):
            levels.append(at)
            new = _received(new, at, out, back)
            new[paths > 0] = 0.0
            at = np.flatnonzero(new)
            paths += new
        through = np.zeros(n + 1)
        # The source itself lies between no two nodes, but its links do carry paths.
        for k in range(len(levels) - 1, 0 if edge_scores else 1, -1):
            at, before = levels[k], levels[k - 1]
            share = np.zeros(n + 1)
            share[at] = (1.0 + through[at]) / paths[at]
            if edge_scores:
                own = np.zeros(n + 1)
                own[before] = paths[before]
                total += own[starts] * share[out[1][:-1]]
            through[before] = _received(share, at, back, out)[before] * paths[before]
        if not edge_scores:
            total += through
    return total if edge_scores else total[:n]


def betweenness(edges: DataFrame, vertices: DataFrame | None = None, normalized: bool = True,
                directed: bool = True, max_pairs: int = 1 << 33,
                edge_scores: bool = False) -> DataFrame:
    """Betweenness over unweighted shortest paths (Brandes 2001).

    Sources are dealt to parts of at most about ``max_pairs`` pairs of source and node.  Each part gets all links once, as
    numbers, and searches from one of its sources after the other, so that it holds a few numbers for each link and node
    and none for pairs.  The work grows with nodes times links.  Sums run over ordered pairs (an undirected graph is
    walked in both directions) and are divided by (n-1)(n-2) when ``normalized``.  With ``edge_scores`` the result holds
    raw per-edge scores (src, dst, betweenness) instead.
    """
    ship_with_tasks()
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    e = cut_lineage(e if directed else both_directions(e).distinct())
    vertices = vertices if vertices is not None else vertices_of(e)
    nodes = cut_lineage(row_index(vertices_of(e, vertices), [F.col("node")], "no"))
    n = nodes.count()
    number = lambda end: nodes.select(F.col("node").alias(end), F.col("no").cast("int").alias(f"{end}_no"))
    links = cut_lineage(e.join(number("src"), "src").join(number("dst"), "dst").select("src_no", "dst_no"))
    parts = max(min(4 * spark.sparkContext.defaultParallelism, n // 64 + 1), n * n // max_pairs + 1)
    packed = links.groupBy(F.pmod(F.xxhash64("src_no", "dst_no"), F.lit(16 * links.count() // LINKS + 1))).agg(
        F.collect_list("src_no").alias("src"), F.collect_list("dst_no").alias("dst"))
    dealt = packed.select("src", "dst", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).repartitionByRange(parts, "part")

    def searched(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        src, dst = (pieces[c].combine_chunks().flatten().to_numpy() for c in ("src", "dst"))
        order = np.lexsort((dst, src))
        src, dst = src[order], dst[order]
        found = paths_through(src, dst, range(key[0].as_py(), n, parts), n, edge_scores)
        return pa.table({"src": src, "dst": dst, "b": found} if edge_scores else {"no": np.arange(n, dtype=np.int32), "b": found})

    found = dealt.groupBy("part").applyInArrow(searched, "src int, dst int, b double" if edge_scores else "no int, b double")
    if edge_scores:
        named = lambda end: nodes.select(F.col("no").alias(end), F.col("node").alias(f"{end}_name"))
        return cut_lineage(found.groupBy("src", "dst").agg(F.sum("b").alias("b"))).join(named("src"), "src").join(named("dst"), "dst").select(
            F.col("src_name").alias("src"), F.col("dst_name").alias("dst"), F.col("b").alias("betweenness"))
    scale = 1.0 if not normalized else 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    totals = nodes.join(cut_lineage(found.groupBy("no").agg(F.sum("b").alias("b"))), "no").select("node", "b")
    return vertices.select("node").join(totals, "node", "left").select(
        "node", (F.coalesce("b", F.lit(0.0)) * F.lit(scale)).alias("betweenness"))


# ---------------------------------------------------------------- communities

def modularity(edges: DataFrame, communities: DataFrame, resolution: float = 1.0,
               weight: str | None = None) -> DataFrame:
    """Modularity of a partition of an undirected graph: sum over communities of
    L_c/m - resolution * (D_c / 2m)^2, with L_c the inner edge weight and D_c the
    total degree.  Returns one row with column ``modularity``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = undirected(edges.select("src", "dst", w.alias("w")), weight="w")
    lab = communities.select("node", "community")
    ends = (e.join(lab.select(F.col("node").alias("src"), F.col("community").alias("cs")), "src")
            .join(lab.select(F.col("node").alias("dst"), F.col("community").alias("cd")), "dst"))
    inner = ends.filter(F.col("cs") == F.col("cd")).groupBy(F.col("cs").alias("community")) \
        .agg(F.sum("w").alias("L"))
    deg = (ends.select(F.col("cs").alias("community"), "w")
           .union(ends.select(F.col("cd").alias("community"), "w"))
           .groupBy("community").agg(F.sum("w").alias("D")))
    m = e.agg(F.sum("w").alias("m")).withColumn("__k", F.lit(1))
    per = deg.join(inner, "community", "left").withColumn("__k", F.lit(1)).join(F.broadcast(m), "__k")
    q = per.select((F.coalesce("L", F.lit(0.0)) / F.col("m")
                    - F.lit(resolution) * F.pow(F.col("D") / (2 * F.col("m")), 2)).alias("q"))
    return q.agg(F.coalesce(F.sum("q"), F.lit(0.0)).alias("modularity"))


def label_propagation(edges: DataFrame, vertices: DataFrame | None = None,
                      patience: int = 4) -> DataFrame:
    """Communities by repeated majority vote: each round a node takes the label most
    frequent among its neighbours (smallest label on a tie), until every node has it.
    Nodes update in two alternating halves (by a hash of the name).  Neighbours in one
    half can swap labels forever, so once ``patience`` rounds have not lowered the number
    of nodes that want to change, only one of two neighbours changes in a round, by an
    order that each round draws anew.  Each change
    then adds edges within communities, or keeps their number and takes a smaller label,
    so the rounds end."""
    vertices = vertices if vertices is not None else vertices_of(edges)
    e = cut_lineage(both_directions(undirected(edges.select("src", "dst"))))
    labels = cut_lineage(vertices.select("node", F.col("node").alias("label"),
                                         (F.abs(F.hash("node")) % 2).alias("half")))
    fewest, stale = math.inf, 0
    for i in itertools.count():
        votes = (e.join(labels.select(F.col("node").alias("src"), "label"), "src")
                 .groupBy(F.col("dst").alias("node"), "label").agg(F.count("*").alias("votes")))
        best = votes.groupBy("node").agg(
            F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).alias("best"))
        nxt = cut_lineage(labels.join(best, "node", "left").withColumn(
            "wants", F.coalesce(F.col("best") != F.col("label"), F.lit(False))))
        wanting = nxt.filter("wants")
        n = wanting.count()
        if not n:
            break
        if stale < patience:
            fewest, stale = min(fewest, n), 0 if n < fewest else stale + 1
            moves = F.col("wants") & (F.col("half") == i % 2)
        else:
            turn = F.struct(F.xxhash64("node", F.lit(i)).alias("draw"), "node")
            first = (e.join(wanting.select(F.col("node").alias("src"), turn.alias("turn")), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.min("turn").alias("first")))
            nxt = nxt.join(first, "node", "left")
            moves = F.col("wants") & (F.col("first").isNull() | (turn < F.col("first")))
        labels = cut_lineage(nxt.select("node", F.when(moves, F.col("best")).otherwise(F.col("label")).alias("label"), "half"))
    return labels.select("node", F.col("label").alias("community"))


def louvain(edges: DataFrame, vertices: DataFrame | None = None, resolution: float = 1.0,
            patience: int = 4) -> DataFrame:
    """Communities by modularity optimisation (Blondel et al. 2008), as joins.

    Local moves: every round each node computes, for each neighbouring community c,
    the gain k_i,c - resolution * tot_c * k_i / (2m) (its own community counted
    without itself) and moves to the best one if that beats staying.  Only one half
    of the nodes (alternating, by a hash of the name) may move per round.  Neighbours
    in one half can still swap back and forth, so once ``patience`` rounds have not
    lowered the number of nodes that want to move, each community takes part in one
    move per round, the one that gains most.
    Every such round raises the modularity, so the moves end.  Then communities are
    contracted into single nodes with summed edge weights and the moves repeat on the
    smaller graph, until no nodes join.  Each community is labelled by its smallest
    node name.
    """
    vertices = vertices if vertices is not None else vertices_of(edges)
    e0 = undirected(edges.select("src", "dst", F.lit(1.0).alias("w")), weight="w")
    g = cut_lineage(e0.union(e0.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")))
    membership = cut_lineage(vertices.select("node", F.col("node").alias("super")))
    two_m = g.agg(F.sum("w")).first()[0] or 0.0
    if two_m == 0:
        return vertices.select("node", F.col("node").alias("community"))
    while True:
        k = g.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k"))
        nodes = membership.select(F.col("super").alias("node")).distinct()
        state = cut_lineage(nodes.join(k, "node", "left").select(
            "node", F.coalesce("k", F.lit(0.0)).alias("k"), F.col("node").alias("comm"),
            F.pmod(F.hash("node"), F.lit(2)).alias("half")))
        links = cut_lineage(g.filter(F.col("src") != F.col("dst")))
        fewest, stale = math.inf, 0
        for r in itertools.count():
            tot = state.groupBy("comm").agg(F.sum("k").alias("tot"))
            kin = (links.join(state.select(F.col("node").alias("dst"), F.col("comm").alias("c")), "dst")
                   .groupBy(F.col("src").alias("node"), "c").agg(F.sum("w").alias("kin")))
            # Every node's own community is a candidate too, with its inner weight or 0.
            own = state.select("node", F.col("comm").alias("c"), F.lit(0.0).alias("kin"))
            cand = (kin.unionByName(own).groupBy("node", "c").agg(F.sum("kin").alias("kin"))
                    .join(state, "node").join(tot.withColumnRenamed("comm", "c"), "c")
                    .withColumn("gain", F.round(F.col("kin") - F.lit(resolution / two_m) * F.col("k") *
                                                F.when(F.col("c") == F.col("comm"), F.col("tot") - F.col("k"))
                                                .otherwise(F.col("tot")), 12)))
            best = cand.groupBy("node", "comm", "k", "half").agg(
                F.max_by("c", F.struct("gain", (F.col("c") == F.col("comm")), F.col("c"))).alias("best_c"),
                F.max("gain").alias("best_gain"),
                F.max(F.when(F.col("c") == F.col("comm"), F.col("gain"))).alias("stay_gain"))
            nxt = cut_lineage(best.withColumn("more", F.col("best_gain") - F.col("stay_gain")))
            wants = F.col("more") > 1e-12 * F.greatest("k", F.lit(1.0))
            wanting = nxt.filter(wants)
            n = wanting.count()
            if not n:
                break
            if stale < patience:
                fewest, stale = min(fewest, n), 0 if n < fewest else stale + 1
                moves = wants & (F.col("half") == r % 2)
            else:
                # A move goes ahead if it is the first choice of both communities it changes.
                sides = wanting.select("node", "more", F.explode(F.array("comm", "best_c")).alias("c"))
                chosen = (sides.groupBy("c").agg(F.max_by("node", F.struct("more", "node")).alias("node"))
                          .groupBy("node").agg((F.count("*") == 2).alias("chosen")))
                nxt = nxt.join(chosen, "node", "left")
                moves = F.coalesce("chosen", F.lit(False))
            state = cut_lineage(nxt.select("node", "k", F.when(moves, F.col("best_c")).otherwise(F.col("comm")).alias("comm"), "half"))
        if state.select("comm").distinct().count() == state.count():
            break
        cmap = state.select("node", "comm")
        membership = cut_lineage(membership.join(cmap.withColumnRenamed("node", "super"), "super")
                                 .select("node", F.col("comm").alias("super")))
        g = cut_lineage(g.join(cmap.select(F.col("node").alias("src"), F.col("comm").alias("cs")), "src")
                        .join(cmap.select(F.col("node").alias("dst"), F.col("comm").alias("cd")), "dst")
                        .groupBy(F.col("cs").alias("src"), F.col("cd").alias("dst")).agg(F.sum("w").alias("w")))
    label = membership.groupBy("super").agg(F.min("node").alias("community"))
    return membership.join(label, "super").select("node", "community")
