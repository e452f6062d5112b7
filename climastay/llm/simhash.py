"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each bit of a 64-bit hash that is set in more than half of the
document's word shingles.  To find fingerprints that differ in a few bits, the bits are cut into
segments, and each fingerprint is filed under every value that it takes when one bit of one
segment is changed (a Hamming ball of radius 1), and under its own value.  Two fingerprints
meet under a common value exactly if they differ in two bits or fewer; where they meet, their
complete distance is verified.  Never more than 65 different fingerprints meet under one value,
so neither copies by the thousand nor families of near copies make a group large, and each
member is linked to the smallest one instead of to all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.llm.common import join_facts, small_batches, text_or_empty, written
from climastay.llm.components import connected_components

BITS = 64
SEED = 42
# Bytes of a text that are hashed at a time, up to the next blank.
SLICE_BYTES = 1 << 18
BLANK = re.compile(rb"[\t-\r ]")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased (A-Z) words of a text, some at a time."""
    begin = 0
    while begin < len(text):
        blank = BLANK.search(text, begin + SLICE_BYTES)
        end = blank.start() if blank else len(text)
        yield text[begin:end].lower().split()
        begin = end


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: lower-cased (A-Z), split at ASCII white space; 0 if it has no words."""
    import xxhash

    hashed = partial(xxhash.xxh64_intdigest, seed=SEED)
    set_in, total, words = np.zeros(BITS, np.int64), 0, []
    for more in _words(text):
        words += more
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(hashed, shingles), dtype=">u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        # The last words begin shingles that run on into the next slice.
        words = words[max(0, len(words) - shingle_words + 1):]
    if not total:
        return int.from_bytes(hashed(b" ".join(words)).to_bytes(8, "big"), "big", signed=True) if words else 0
    return int.from_bytes(np.packbits(2 * set_in > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, segments: int = 4, distance: int = 2) -> DataFrame:
    """Links ``a, b`` between the ids of different fingerprints that connect all pairs within ``distance`` bits.

    ``prints`` has one row per fingerprint: ``id, fingerprint``.  Balls of radius 1 meet for up to
    two different bits, which is the largest ``distance`` this index serves.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the index finds fingerprints that differ in 0, 1 or 2 bits")
    width = BITS // segments

    def ball(segment: int) -> Column:
        """The fingerprint with each bit of one segment changed in turn."""
        bits = F.sequence(F.lit(segment * width), F.lit(segment * width + width - 1))
        one = F.lit(1).cast("long")
        return F.transform(bits, lambda bit: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", one, bit)))

    balls = F.flatten(F.array(*map(ball, range(segments))))
    filed = prints.select("id", "fingerprint", F.explode(F.concat(F.array("fingerprint"), balls)).alias("value"))
    # Members of a ball may be 2 bits apart, so for less than that they are linked to the fingerprint in its centre.
    linked_to = F.struct("id", "fingerprint") if distance == 2 else F.when(
        F.col("fingerprint") == F.col("value"), F.struct("id", "fingerprint"))
    first = F.min(linked_to).over(Window.partitionBy("value"))
    return (
        filed.withColumn("first", first)
        .where((F.col("id") != F.col("first.id"))
               & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= distance))
        .select(F.col("id").alias("a"), F.col("first.id").alias("b")))


def _grouped(spark: SparkSession, docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id, fingerprint, first`` per row: the smallest ``id`` of its group, with the fingerprint that it has there."""
    prints = written(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    # Fingerprints are the nodes, as one id may stand on several texts.
    nodes = distinct.where("id is not null").select(F.col("fingerprint").alias("id"), "fingerprint")
    components = connected_components(spark, near_links(nodes, distance=distance))
    classes = written(spark, distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("class")), "classes")
    firsts = classes.where("id is not null").groupBy("class").agg(F.min(F.struct("id", "fingerprint")).alias("first"))
    named = join_facts(classes.select("fingerprint", "class"), firsts, "class", "left").select("fingerprint", "first")
    return join_facts(prints, named, "fingerprint").select("doc_id", "fingerprint", "first")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document with the smallest ``doc_id`` linked to it.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer, directly or
    through others.  Texts without words share fingerprint 0 and are linked like any others.
    Each input row gives one output row; rows without ``doc_id`` get the component of their
    fingerprint, null if no row of it has an id.  An empty table gives no rows.
    """
    return _grouped(spark, docs, shingle_words, distance).select(
        "doc_id", "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay as they were.  Rows without ``doc_id`` belong to no group and stay.  If a
    ``doc_id`` stands on several texts, each of them is judged by itself.
    """
    gone = (F.col("doc_id") != F.col("first.id")) | (F.col("fingerprint") != F.col("first.fingerprint"))
    found = _grouped(spark, docs, shingle_words, distance).where("doc_id is not null").withColumn("gone", gone)
    dropped = written(spark, found.groupBy(F.col("doc_id").alias("id")).agg(
        F.every("gone").alias("all_gone"), F.collect_set(F.when(F.col("gone"), F.col("fingerprint"))).alias("prints"),
    ).where(F.size("prints") > 0), "near-copies")

    @F.pandas_udf("long")
    def print_of(texts):
        return texts.map(lambda text: 0 if text is None else fingerprint(text, shingle_words))

    rows = docs.select(F.struct("*").alias("row"))
    marked = rows.join(dropped, F.col("row.doc_id") == F.col("id"), "left").where("all_gone is null or not all_gone")
    # Only texts that share their id with a dropped one need their fingerprint again.
    again = print_of(F.when(F.col("id").isNotNull(), text_or_empty(F.col("row.text")).cast("binary")))
    return marked.where(F.col("id").isNull() | ~F.array_contains("prints", again)).select("row.*")
