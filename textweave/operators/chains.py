"""Chains: rows that point to one other row, followed to their end in few rounds.

Every round doubles how far a row can see, so a chain of n rows takes about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.session import cut_lineage


def chain_roots(pointers: DataFrame) -> DataFrame:
    """(node, root, depth) for (node, next): the last node of each node's chain and the steps to it.

    A node is a root if its ``next`` is null or no node itself; its depth is 0.  Nodes whose chain
    runs into a circle have no root and no row.
    """
    known = pointers.select(F.col("node").alias("next"), F.lit(True).alias("stored"))
    ends = F.col("stored").isNull()
    state = cut_lineage(pointers.join(known, "next", "left").select(
        "node", F.when(ends, F.col("node")).otherwise(F.col("next")).alias("at"), F.when(ends, 0).otherwise(1).alias("depth"), ends.alias("done")))
    done, rest = state.where("done"), state.where("not done")
    left = rest.count()
    while left:
        # A node that points to a finished one is finished by it; the others look twice as far.
        seen = done.union(rest).select(F.col("node").alias("at"), F.col("at").alias("further"), F.col("depth").alias("more"), F.col("done").alias("ended"))
        moved = cut_lineage(rest.join(seen, "at").select("node", F.col("further").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")))
        done, rest = done.union(moved.where("done")), moved.where("not done")
        before, left = left, rest.count()
        # The nearest of the unfinished nodes end in each round, unless all of them run into circles.
        if left == before:
            break
    return done.select("node", F.col("at").alias("root"), "depth")


def follow_chains(starts: DataFrame, pointers: DataFrame, max_steps: int) -> DataFrame:
    """(start, step, node) of all nodes on the way from each start, which is step 1.

    starts: start, which is a node; pointers: (node, next), one row per node.  A chain ends after a node whose
    next is null or no node, before a node that it already holds, or after ``max_steps`` nodes.
    """
    nodes = pointers.select(F.col("node").alias("next"))
    jump = cut_lineage(pointers.where("next is not null").join(nodes, "next").select("node", "next"))
    way = cut_lineage(starts.select("start", F.lit(1).alias("step"), F.col("start").alias("node")).join(
        pointers.select("node"), "node", "left_semi").select("start", "step", "node"))
    covered, size = 1, way.count()
    while covered < max_steps:
        ahead = way.join(jump, "node").select("start", (F.col("step") + covered).alias("step"), F.col("next").alias("node"))
        # A node met again is kept at its first step; if no chain got longer, all have ended.
        way = cut_lineage(way.union(ahead.where(F.col("step") <= max_steps)).groupBy("start", "node").agg(F.min("step").alias("step"))
                          .select("start", "step", "node"))
        before, size = size, way.count()
        if size == before:
            break
        covered *= 2
        further = jump.select(F.col("node").alias("next"), F.col("next").alias("further"))
        jump = cut_lineage(jump.join(further, "next").select("node", F.col("further").alias("next")))
    return way
