"""Nearest vectors by inner product through collision counting on sorted projections.

Each vector is projected on random directions, and each projection is kept as a sorted array.
Around a query's own projections windows are opened; a vector collides once for every window
that it lies in.  Vectors with enough collisions are verified with the exact inner product.  As
long as too few are found, the windows are widened (virtual rehashing), with no new index.

Largest inner product becomes smallest distance by one more coordinate that gives all vectors
the same length.  Where lengths differ widely, this coordinate would outweigh all others, so
vectors are cut into blocks of similar length and bounded size.  Every block of queries meets
every block of vectors in a task of its own, and the best of each block are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.llm.common import written

PROJECTIONS = 64
# Share of the projections in which a vector has to collide, and share of a block to be verified at least.
COLLISIONS = 0.76
VERIFIED = 0.15
# Half-width of the first windows in standard deviations of the projections, and the widening factor.
FIRST_WIDTH = 1.5
WIDEN = 1.06
VECTOR_BLOCK = 16_384
# Ranges of length for each doubling of the length.
RANGES = 2
QUERY_BLOCK = 4_096


class CollisionIndex:
    """Sorted projections of one block of vectors, none of them zero."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        # Scaled, so that squares of very large or small values stay in range.
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled ** 2).sum(axis=1)
        self.longest = math.sqrt(squares.max())
        rest = np.sqrt(squares.max() - squares)
        rng = np.random.default_rng(seed)
        # Orthogonal directions, in as many rounds as needed, tell more than independent ones.
        size = vectors.shape[1] + 1
        rounds = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(math.ceil(PROJECTIONS / size))]
        self.directions = np.hstack(rounds)[:, :PROJECTIONS]
        projected = np.hstack([scaled, rest[:, None]]) @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        self.spread = self.longest / math.sqrt(size)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Places of the vectors that collide often enough with a query, ``wanted`` at least if there are so many."""
        count, query = len(self.ids), query / np.abs(query).max()
        centre = (query * (self.longest / np.linalg.norm(query))) @ self.directions[:-1]
        wanted, width = min(count, max(wanted, math.ceil(VERIFIED * count))), FIRST_WIDTH * self.spread
        allowed = math.floor((1 - COLLISIONS) * PROJECTIONS)
        if wanted == count:
            return np.arange(count)
        while True:
            # Counting the few vectors outside each window gives the collisions as well.
            outside = []
            for values, order, at in zip(self.sorted, self.order, centre, strict=True):
                low, high = np.searchsorted(values, (at - width, at + width))
                outside += [order[:low], order[high:]]
            found = np.flatnonzero(np.bincount(np.concatenate(outside), minlength=count) <= allowed)
            if len(found) >= wanted:
                return found
            width *= WIDEN

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, the query's own row left out; ties go to smaller ids."""
        found = self.candidates(query, 50 * k)
        found = found[self.ids[found] != query_id]
        # Summed row by row, so equal vectors get equal scores.
        scores = (self.vectors[found] * query).sum(axis=1)
        if len(found) > k:
            kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[kept], scores[kept]
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest of all other vectors found.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Nearest means largest inner
    product, computed in double precision on the vectors as given.  Rows without id, and vectors
    that are null, zero or of another dimension than most, or hold nulls or values that are not
    finite, take no part.  Of rows repeated with one ``vec_id`` the largest vector counts.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    in_range = F.greatest(F.lit(1e-300), F.least(F.lit(1e300), square))
    clean = written(spark, valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn(
        "range", F.round(F.log2(in_range) / 2 * RANGES).cast("int")), "vectors")
    sizes = written(spark, clean.groupBy(F.size("embedding").alias("size"), "range").agg(
        F.count("*").alias("n"), F.sum((F.col("vec_id") % every == 0).cast("long")).alias("queries")), "vector-lengths")
    usual = sizes.groupBy("size").agg(F.sum("n").alias("n"), F.sum("queries").alias("queries")).orderBy(
        F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("embedding") == usual["size"])
    blocks = sizes.where(F.col("size") == usual["size"]).select(
        "range", F.ceil(F.col("n") / VECTOR_BLOCK).cast("int").alias("blocks"))
    query_blocks = max(1, math.ceil(usual["queries"] / QUERY_BLOCK))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(queries):
            index = CollisionIndex(block["vec_id"].to_numpy(), _matrix(block["embedding"]))
            for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), strict=True):
                ids, scores = index.nearest(query_id, query, k)
                out.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def every_block(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    def block_of(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    data = clean.join(F.broadcast(blocks), "range").select(
        "vec_id", "embedding", "range", block_of(F.col("blocks")).alias("b"), every_block(F.lit(query_blocks)).alias("q"))
    queries = clean.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"), block_of(F.lit(query_blocks)).alias("q")).crossJoin(
        F.broadcast(blocks.select("range", every_block(F.col("blocks")).alias("b"))))
    keys = ("range", "b", "q")
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
