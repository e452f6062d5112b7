"""Exact duplicates of texts: a two-pass Bloom filter decides which rows have to be compared at all.

First pass: 64-bit hashes of the texts go to one task per range of hashes, which inserts them
into a Bloom filter and copies every hash that it finds already present into a second filter.
Second pass: each row is tested against that second filter.  Only rows that test positive are
shuffled and compared by SHA-256; the others have no copy and pass straight through.  A Bloom
filter has no false negatives, so no copy is missed; a false positive only costs the shuffle
of one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import join_facts, text_or_empty, written

# The second filter is cut into this many slices by the top byte of the hash.
SLICES = 256
# Bits of one slice: 256 slices of 2**20 bits are 32 MiB, whatever the size of the corpus.
SLICE_BITS = 1 << 20
PROBES = 4


def _places(hashes: np.ndarray, slice_bits: int) -> np.ndarray:
    """The bits that each hash sets within its slice, one row per probe."""
    u = hashes.view(np.uint64)
    start, step = u & np.uint64(0xFFFFFFF), (u >> np.uint64(28)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((start + probes * step) & np.uint64(slice_bits - 1)).astype(np.int64)


def _slice_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(56)).astype(np.int64)


def _at_most_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward a hash at most twice per batch, so a text with very many copies sends few rows."""
    for batch in batches:
        values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(values, np.minimum(counts, 2)))], ["h"])


def _repeated_slices(slice_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            slices = _slice_of(hashes)
            for s in np.unique(slices):
                own = slices == s
                first = seen.setdefault(int(s), np.zeros(slice_bits, dtype=bool))
                places = _places(hashes[own], slice_bits)
                repeated = (counts[own] > 1) | first[places].all(axis=0)
                first[places] = True
                if repeated.any():
                    again.setdefault(int(s), np.zeros(slice_bits, dtype=bool))[places[:, repeated]] = True
        for s, bits in again.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([s], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["slice", "bits"])

    return run


def repeated_filter(spark: SparkSession, hashes: DataFrame, slice_bits: int = SLICE_BITS) -> Column:
    """A test of the column ``h``: false only where the hash occurs once in ``hashes`` (one column ``h``).

    What reaches the driver and the executors is the second filter, ``SLICES * slice_bits / 8``
    bytes at most.  For corpora of more than some hundred million documents raise
    ``slice_bits``; a filter that is too small sends more rows to the comparison and changes
    no result.
    """
    once = hashes.select("h").mapInArrow(_at_most_twice, "h long")
    slices = once.repartition(F.shiftrightunsigned("h", 56)).mapInArrow(
        _repeated_slices(slice_bits), "slice int, bits binary").collect()
    table = spark.sparkContext.broadcast({row["slice"]: bytes(row["bits"]) for row in slices})

    @F.pandas_udf("boolean")
    def may_repeat(h):
        import pandas as pd

        values = h.to_numpy(dtype=np.int64)
        found = np.zeros(len(values), dtype=bool)
        slices = _slice_of(values)
        for s in np.unique(slices):
            if (packed := table.value.get(int(s))) is not None:
                own = slices == s
                places = _places(values[own], slice_bits)
                bits = np.frombuffer(packed, dtype=np.uint8)
                found[own] = ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0)
        return pd.Series(found)

    return may_repeat(F.col("h"))


def mark_copies(spark: SparkSession, docs: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; a null text counts as empty.  Of equal texts the
    row with the largest ``doc_id`` stays; of rows repeated with one ``doc_id`` one stays, and a
    null ``doc_id`` is smaller than any other.  An empty table gives an empty result, and other
    columns of ``docs`` play no part.
    """
    text = text_or_empty()
    rows = written(spark, docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"),
                                      F.xxhash64(text).alias("h")), "text-hashes")
    tested = rows.withColumn("again", repeated_filter(spark, rows, slice_bits))
    single = tested.where(~F.col("again")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    copies = tested.where("again").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("n"))
    groups = copies.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    compared = (
        join_facts(copies, groups, "text_sha256")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("nth"))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256"))
    return single.unionByName(compared)


def drop_copies(spark: SparkSession, docs: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``docs`` with one row per text, all columns as they were; the row with the largest ``doc_id`` stays.

    Rows without a possible copy are not shuffled.  Of the others each task first keeps the
    best row per text, so a text with very many copies sends one row per task.
    """
    text = text_or_empty()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("h"))
    tested = rows.withColumn("again", repeated_filter(spark, rows, slice_bits))
    compared = (
        tested.where("again").groupBy(F.sha2(text_or_empty(F.col("row.text")), 256).alias("key"))
        .agg(F.max_by("row", F.struct("row.doc_id")).alias("row")))
    return tested.where(~F.col("again")).select("row.*").unionByName(compared.select("row.*"))
