"""Connected components of a graph whose edges are a table.

Every edge is replaced, round after round, by one to the least node its end can see, until
each component is a star around its least node. Nodes' least neighbours are aggregated before
they are shuffled and stored, so Spark can split the join of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.session import materialize


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links the neighbours of each node (larger ones if ``both_ways``, else smaller) to its least neighbour."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = materialize(edges.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")), "least-neighbours")
    joined = edges.join(least, F.col("high") == F.col("node"))
    if both_ways:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return materialize(moved.where("high != low").distinct(), "component-edges")


def components(edges: DataFrame) -> DataFrame:
    """Per node of some edge (columns a and b, not null): node and component, the least node it can reach."""
    now = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "component-edges")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).alias("state")
    before, after = None, now.select(state).first()["state"]
    while before != after and after[0]:
        now = _towards_least(_towards_least(now, True), False)
        before, after = after, now.select(state).first()["state"]
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
