"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import checkpoint_root, materialize


def _nearest(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: the larger ones, or the smaller ones and the node itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger \
        else moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node.

    Large and small stars alternate until every node hangs on its root, which
    takes a number of turns that grows with the logarithm of the largest
    component.  Each turn is a grouped minimum and an equi-join, and its result
    is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        before = state
        edges = materialize(_nearest(_nearest(edges, larger=True), larger=False))
