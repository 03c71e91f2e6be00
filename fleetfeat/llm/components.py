"""Connected components of an edge table by min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeat.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node
    that can be reached.

    Each pass gives a node the smallest root among its neighbours and then that
    root's own root, so chains shrink exponentially.  Every pass is written out,
    and ends when no root has changed.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    links = materialise(both.where("a <> b").distinct(), "links")
    roots = materialise(links.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        near = (links.join(roots, links.b == roots.node).groupBy("a").agg(F.min("root").alias("near")))
        lower = (roots.join(near, roots.node == near.a)
                 .select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        step = materialise(lower.join(above, "root", "left")
                           .select("node", "old", F.least("root", "top").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("root <> old").isEmpty():
            return roots
