"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.llm.staging import stage


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``edges`` run from the larger node ``a`` to the smaller ``b``. One way looks
    at smaller neighbours only, both ways links larger ones.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if both_ways:
        linked = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, component).

    ``links`` has two long columns, a and b. Two steps alternate until nothing
    changes: each node links its larger neighbours to the smallest one it knows,
    then its smaller ones. Long chains shrink by half or more each time, and the
    number of links never grows. Links stay in Spark tables throughout; only
    their checksum reaches the driver. Nodes without links are not returned.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        edges = stage(_to_smallest(_to_smallest(edges, True), False), "links")
