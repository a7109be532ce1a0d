"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it reaches.

    Each round hangs every node's current root under the smallest root among its
    neighbours, then halves the paths to the roots, so chains take a logarithmic number of
    rounds. Null ends are ignored.
    """
    ends = links.where("a is not null and b is not null and a <> b").select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(ends.union(ends.select("other", "node")).distinct(), "links")
    roots = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component"))
    while True:
        roots = stored(roots, "roots")
        near = (both.join(roots.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        moved = roots.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        hung = moved.groupBy(F.col("component").alias("root")).agg(F.min("low").alias("low")).where("low < root")
        hung = stored(hung, "hung")
        if hung.isEmpty():
            return roots
        # A root moves under the smallest root next to its tree; a node follows its root, then that root's root.
        step = (roots.join(hung.withColumnRenamed("root", "component"), "component", "left")
                .select("node", F.coalesce("low", "component").alias("component")))
        over = hung.select(F.col("root").alias("component"), F.col("low").alias("next"))
        roots = (step.join(over, "component", "left").select("node", F.coalesce("next", "component").alias("component")))
