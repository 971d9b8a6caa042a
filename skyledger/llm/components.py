"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node, `root`, for every `node` of the links (a, b).

    Each turn gives every node the smallest root among its neighbours and then
    that root's own root, which about halves the distance left to go.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a")
                .agg(F.min("root").alias("near")))
        nearer = roots.join(near, roots["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        step = stored(nearer.join(above, nearer["root"] == above["up"]).select(
            "node", "old", F.least("root", "top").alias("root")), "roots")
        roots = step.drop("old")
        if step.where("root < old").isEmpty():
            return roots
