"""Connected components of very large graphs by alternating star steps.

Each step replaces edges so that every node moves closer to the smallest node that it can reach;
after a number of steps that grows with the logarithm of the graph, every edge leads from a node
straight to the smallest node of its component.  Only grouped minima and joins on nodes are
used, and edges are written to the shared folder between the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import join_facts, written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (join_facts(both.where("b > a"), lowest, "a")
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = join_facts(edges, lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns ``a, b``); the component is its smallest node.

    Edges may be repeated, in either direction, or lead from a node to itself; edges with a null
    end are left out, and a node without an edge to another one does not appear.
    """
    edges = written(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = written(spark, _small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
