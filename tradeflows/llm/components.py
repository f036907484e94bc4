"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflows.runtime import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node that has an edge to another node.

    ``edges`` has two columns of one type, read as an undirected graph; edges
    with a null end and loops are ignored.  ``component`` is the smallest node
    of the component.

    Each round merges every node into the neighbour that comes first.  Even
    rounds take the smallest, which gathers stars at once; odd rounds go by an
    order drawn anew, which shrinks the number of nodes by a constant factor in
    expectation, whatever the shape of the graph (randomised contraction).  The rounds are then undone to find each node's last
    representative.  No step gathers the neighbours of a node.
    """
    first, second = edges.columns
    pairs = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b")
    pairs = stage_table(pairs.distinct(), "edges")
    merges = []
    while not pairs.isEmpty():
        turn = len(merges)

        def order(node: str) -> Column:
            rank = F.xxhash64(F.lit(turn), F.col(node)) if turn % 2 else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("b"))

        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        into = F.least("near", order("a"))["b"]
        merged = stage_table(nearest.select(F.col("a").alias("node"), into.alias("into")), "merges")
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        pairs = stage_table(
            pairs.join(left, "a").join(right, "b").where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "edges",
        )
    if not merges:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = merges[-1]
    for merged in reversed(merges[:-1]):
        after = last.select(F.col("node").alias("into"), F.col("into").alias("last"))
        last = merged.join(after, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    last = stage_table(last, "representatives")
    smallest = last.groupBy("into").agg(F.min("node").alias("component"))
    return last.join(smallest, "into").select("node", "component")
