"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of the edges (``a``, ``b``).

    Every node takes the smallest label among its neighbours, then the label of the
    node that its label names, until nothing changes; the second step halves the way
    to go each time.  Minima are combined before each shuffle, and each round joins
    written tables, whose hot keys adaptive execution splits.
    """
    both = stored(edges.where("a <> b").select(F.explode(F.expr(
        "array(struct(a AS node, b AS other), struct(b AS node, a AS other))")).alias("e")).select("e.*").distinct())
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    total = None
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):
        seen = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "component")
        near = stored(seen.unionByName(labels).groupBy("node").agg(F.min("component").alias("component")))
        named = near.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(near.join(named, "component").select("node", F.col("next").alias("component")))
    return labels
