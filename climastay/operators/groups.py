"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.sources.tables import written


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links`` (``a, b``); a group is named by its smallest node.

    Each node takes the smallest name known among its neighbours, then the name which the node of
    that name has by now.  The second step lets names travel ever farther, so long chains need few
    rounds.  Links count in both directions and may be repeated.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(
        links.select("a", F.col("a").alias("b"))).unionByName(links.select(F.col("b").alias("a"), "b")).distinct()
    both = written(spark, both.dropna(), "links")
    names = written(spark, both.groupBy("a").agg(F.min("b").alias("group")).withColumnRenamed("a", "node"), "groups")
    while True:
        seen = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        onward = names.select(F.col("node").alias("near"), F.col("group").alias("far"))
        moved = written(spark, seen.join(onward, "near").join(names, F.col("a") == F.col("node")).select(
            "node", F.least("near", "far").alias("group"), (F.least("near", "far") < F.col("group")).alias("moved")), "groups")
        names = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return names
