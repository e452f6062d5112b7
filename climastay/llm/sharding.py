"""Even shards by consistent hashing with bounded loads.

Every shard owns many virtual nodes on a ring of hash values; a row belongs to the first node
at or after its own hash.  A shard takes its own rows up to its capacity.  Rows beyond it
continue clockwise to the next nodes of shards that have room.  Capacities add up to the number
of rows and differ by one at most, so all shards end equally full, and only the surplus of
overfull shards moves away from its place on the ring.

Where rows overflow to is worked out on counts per node: a table of ``shards * nodes`` rows,
whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.llm.common import text_or_empty, written

# Virtual nodes of each shard, and places on the ring.
NODES = 128
PLACES = 1 << 16


def _place(*of: Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(PLACES)).cast("int")


def ring(spark: SparkSession, shards: int, nodes: int = NODES) -> DataFrame:
    """``place, arc, shard``: for each place on the ring the first node at or after it, and its shard.

    Where two nodes fall on one place, the smaller shard keeps it.  The nodes of a shard do not
    depend on how many other shards there are.
    """
    owners = (
        spark.range(shards * nodes).select(
            (F.col("id") % shards).cast("int").alias("shard"),
            _place(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)).alias("place"))
        .groupBy("place").agg(F.min("shard").alias("shard"))
        .withColumn("node", F.struct(F.col("place").alias("arc"), "shard")).drop("shard"))
    onwards = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        spark.range(PLACES).select(F.col("id").cast("int").alias("place")).join(owners, "place", "left")
        .withColumn("next", F.last("node", ignorenulls=True).over(onwards))
        .withColumn("lowest", F.min("node").over(Window.partitionBy()))
        .select("place", F.coalesce("next", "lowest").alias("node")).select("place", "node.*"))


def overflow_pieces(counts: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each arc go: ``arc, first, past, shard, slot``.

    ``counts`` has one row per arc: ``arc, shard, n``.  Rows ``first`` to ``past - 1`` of an arc, in
    order of their hash, go to ``shard`` and take its places from ``slot`` on.
    """
    every = Window.partitionBy()
    own = Window.partitionBy("shard").orderBy("arc")
    ring = Window.orderBy("arc")
    total = F.sum("n").over(every)
    arcs = (
        counts.withColumn("capacity", F.floor(total / shards) + (F.col("shard") < total % shards).cast("long"))
        .withColumn("before", F.sum("n").over(own) - F.col("n"))
        .withColumn("kept", F.greatest(F.lit(0), F.least("n", F.col("capacity") - F.col("before"))))
        .withColumn("surplus", F.col("n") - F.col("kept"))
        # A shard's free room is dealt evenly over its nodes.
        .withColumn("room", F.greatest(F.lit(0), F.col("capacity") - F.sum("n").over(Window.partitionBy("shard"))))
        .withColumn("nodes", F.count("*").over(Window.partitionBy("shard")))
        .withColumn("free", F.floor(F.col("room") / F.col("nodes"))
                    + (F.row_number().over(own) <= F.col("room") % F.col("nodes")).cast("long"))
        # The walk starts where nothing is carried over from before: after the lowest point of surplus minus room.
        .withColumn("level", F.sum(F.col("surplus") - F.col("free")).over(ring))
        .withColumn("lowest", F.min_by("arc", F.struct("level", "arc")).over(every))
        .withColumn("turn", F.struct(F.col("arc") <= F.col("lowest"), F.col("arc"))))
    walk = Window.orderBy("turn")
    arcs = (
        arcs.withColumn("came", F.sum("surplus").over(walk))
        .withColumn("depth", F.sum(F.col("surplus") - F.col("free")).over(walk))
        .withColumn("carried", F.col("depth") - F.least(F.lit(0), F.min("depth").over(walk)))
        .withColumn("settled", F.col("came") - F.col("carried"))
        .withColumn("settled_before", F.coalesce(F.lag("settled").over(walk), F.lit(0)))
        .select("arc", "shard", "n", "kept", "surplus", "came", "settled", "settled_before"))
    stay = arcs.where("kept > 0").select(
        "arc", F.lit(0).cast("long").alias("first"), F.col("kept").alias("past"), "shard", F.lit(0).alias("moved"))
    leaving = arcs.where("surplus > 0").select(
        "arc", "kept", (F.col("came") - F.col("surplus")).alias("from"), F.col("came").alias("to"))
    taking = arcs.where("settled > settled_before").select("shard", "settled", "settled_before")
    move = leaving.join(taking, (F.col("from") < F.col("settled")) & (F.col("settled_before") < F.col("to"))).select(
        "arc",
        (F.col("kept") + F.greatest("from", "settled_before") - F.col("from")).alias("first"),
        (F.col("kept") + F.least("to", "settled") - F.col("from")).alias("past"),
        "shard", F.lit(1).alias("moved"))
    places = Window.partitionBy("shard").orderBy("moved", "arc", "first")
    length = F.col("past") - F.col("first")
    return stay.unionByName(move).withColumn("slot", F.sum(length).over(places) - length)


def shard(spark: SparkSession, docs: DataFrame, shards: int = 24, nodes: int = NODES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, home`` for every row of ``docs``.

    Row counts of any two shards differ by one at most; slots number the rows of a shard from 0
    without gaps.  ``home`` is the shard whose node the row's hash belongs to.  Size is the UTF-8
    length of the text plus 8; a null text has no bytes.  Repeated rows get slots of their own,
    a row without ``doc_id`` is placed by its text, and an empty table gives an empty result.
    """
    text = text_or_empty()
    # The ring and the pieces have a fixed size, so both can be sent to every task.
    places = F.broadcast(written(spark, ring(spark, shards, nodes).withColumnRenamed("shard", "home"), "ring"))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit("row"), F.coalesce(F.col("doc_id"), F.xxhash64(text))).alias("hash"))
    rows = rows.withColumn("place", F.pmod("hash", F.lit(PLACES)).cast("int")).join(places, "place")
    counts = places.groupBy("arc", F.col("home").alias("shard")).agg(F.lit(0).cast("long").alias("n")).unionByName(
        rows.groupBy("arc", F.col("home").alias("shard")).agg(F.count("*").alias("n")))
    counts = written(spark, counts.groupBy("arc", "shard").agg(F.sum("n").alias("n")), "ring-counts")
    pieces = F.broadcast(written(spark, overflow_pieces(counts, shards), "ring-pieces").withColumnRenamed("arc", "of"))

    in_arc = Window.partitionBy("arc").orderBy("hash", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_arc) - 1)
    found = (F.col("arc") == F.col("of")) & (F.col("first") <= F.col("rank")) & (F.col("rank") < F.col("past"))
    return ranked.join(pieces, found).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"), "home")
