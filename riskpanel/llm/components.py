"""Connected components of a graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import ensure_checkpoint_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect the larger (or the smaller) neighbours of each node to its least neighbour."""
    pairs = edges.union(edges.select("low", "high")) if large else edges
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    joined = pairs.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
    if large:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low")))
    return moved.where("high != low").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) of every node with an edge; the root is the least node of its component.

    Nodes are whole numbers; edges with a null end and loops are ignored. Each round halves
    the distance to the root at least, so their number grows with the logarithm of the
    longest path, and every round is a checkpoint that outlives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("high", "low"), F.lit(2**31)))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct())
