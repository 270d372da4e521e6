"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import common


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or the smaller) neighbours of each node to its smallest one.

    Only the smallest neighbour is gathered per node, so a node with very many is
    no burden for a task.
    """
    if larger:
        edges = edges.union(edges.select("low", "high")).toDF("node", "other")
    else:
        edges = edges.toDF("node", "other")
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = edges.join(least, "node")
    if larger:
        found = joined.where("other > node").select("other", "least")
    else:
        found = joined.select("other", "least").union(least.select("node", "least"))
    return found.toDF("high", "low").where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as node and component.

    ``edges`` holds two columns of integers.  Large and small stars are taken in
    turn until every node is linked straight to the smallest of its component,
    which takes few rounds even for long chains.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    edges, before = common.written(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = common.written(_stars(_stars(edges, larger=True), larger=False), "edges")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
