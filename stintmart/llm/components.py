"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintmart.llm import texts


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum over them: equal before and after a round that changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until no edge changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself to the smallest. Paths shorten by a constant factor a round, so
    long chains take few rounds. Every round is a combined minimum and a join,
    written to the shared folder; nothing is gathered per component. NULL
    nodes and self-links are left out; an edge table without rows gives none.
    """
    hold = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    hold = texts.stage(hold, "components")
    before = _state(hold)
    while before[0]:
        both = hold.unionByName(hold.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = texts.stage(large.where("a <> b"), "components")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("m").alias("b")).where("a <> b")
        hold = texts.stage(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "components")
        after = _state(hold)
        if after == before:
            break
        before = after
    return hold.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        hold.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
