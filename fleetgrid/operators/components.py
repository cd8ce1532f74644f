"""Connected components of a graph, across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.sources.tables import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches, as node and root.

    Nodes may be of any type that can be ordered. Every round links each
    node's larger neighbours, then its smaller ones, to the smallest neighbour.
    Components become stars around their smallest node in a number of rounds
    that grows with the logarithm of their size. All steps are aggregates and
    joins, so no node's neighbours are gathered in one place. Each round's
    edges are written to the shared folder.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs = stored(spark, pairs, "components")
    while True:
        # Every neighbour above a node goes to the smallest neighbour of that node.
        around = pairs.union(pairs.select("root", "node")).toDF("center", "other")
        least = around.groupBy("center").agg(F.min("other").alias("low")).select("center", F.least("center", "low").alias("low"))
        large = pairs.join(least, pairs["root"] == least["center"]).select("node", F.col("low").alias("root")).distinct()
        # A node and its neighbours below it go to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(lowest.select("node", "low")).distinct())
        following = stored(spark, small, "components")
        # Done when every node has one edge, to a node that has none below it.
        nodes = following.select(F.col("node").alias("root"))
        if following.join(nodes, "root", "left_semi").isEmpty():
            if following.groupBy("node").count().filter("count > 1").isEmpty():
                return following
        pairs = following
