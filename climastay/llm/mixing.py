"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words.  Whole epochs of the source come first: every document as
often as the source fits into its budget.  What is left of the budget is filled by a weighted
sample without replacement: each document draws an exponential key whose rate is its quality
weight, documents are taken in order of the key, and the running sum of their sizes ends the
sample at the budget.  The draw depends on the document id and a seed alone, so reruns agree.

No source is ever sorted as a whole.  Sizes are summed per source and range of keys, the range
in which the running sum reaches the budget is found on those sums, and only the documents of
that one range are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.llm.common import text_or_empty, written

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of keys per source; the key is spread evenly over them for documents of full quality.
KEY_RANGES = 4096


def words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: the share of characters that are no digits, symbols or markup."""
    noise = "0123456789#$%&*+/<=>@\\^_`{|}~[]"
    clean = F.length(F.translate(text, noise, ""))
    return 0.1 + 0.9 * F.coalesce(clean / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential draw with rate ``weight``, mapped to 0..1 in the same order."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return 1 - F.exp(F.log(uniform) / weight)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from the size of each source.

    Sources in order of their names (by code point, null last) get the weights in turn and
    share ``share`` times the total size.  No target exceeds ``most`` times its source's size;
    what is cut off goes to the other sources by weight.  So every target is the smaller of
    ``most * size`` and ``weight * level`` with one common level, which is found where the
    sources, in order of the level at which they are full, can take the rest.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    nth = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth))
        .withColumn("full", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) * float(share)
                    - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("turn", F.row_number().over(filling))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.col("open_weight"))
        .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("turn"))).over(everything))
        .select("source", "source_size",
                F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def _plan(spark: SparkSession, docs: DataFrame, weights: Sequence[float], share: float, most: float,
          seed: int) -> tuple[DataFrame, DataFrame]:
    """The measured documents, and per source its target, epochs and the last key of its sample."""
    text = text_or_empty()
    measured = written(spark, docs.select(
        "doc_id", "source", words_in(text).alias("size"),
        sampling_key(F.col("doc_id"), quality(text), seed).alias("key")), "mix-sizes")
    ranged = measured.withColumn("range", F.floor(F.col("key") * KEY_RANGES))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = written(spark, source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most), "mix-targets")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    upto = Window.partitionBy("source").orderBy("range")
    same = F.col("source").eqNullSafe(F.col("of"))
    last = (
        ranges.join(targets.select(F.col("source").alias("of"), "budget"), same).drop("of")
        .withColumn("before", F.sum("range_size").over(upto) - F.col("range_size"))
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("range_size")))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), "budget", "before"))
    # In the last range, documents are taken while half of the next one still fits.
    order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        ranged.join(last, same & (F.col("range") == F.col("at")))
        .withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
        .groupBy("source").agg(
            F.max(F.when(F.col("middle") <= F.col("budget"), F.struct("key", "doc_id"))).alias("inside"),
            F.first("at").alias("at")))
    limits = (
        targets.join(ends.withColumnRenamed("source", "of"), same, "left").drop("of")
        .withColumn("last_key", F.coalesce(F.col("inside.key"), F.col("at") / KEY_RANGES))
        .withColumn("last_id", F.col("inside.doc_id"))
        .select("source", "source_size", "target", "epochs", "last_key", "last_id"))
    return measured, written(spark, limits, "mix-limits")


def _copies(key: Column, doc_id: Column) -> Column:
    """How often the mix takes a document, given the limits of its source."""
    inside = (key < F.col("last_key")) | ((key == F.col("last_key")) & (doc_id <= F.col("last_id")))
    return F.col("epochs") + F.coalesce(inside, F.lit(False)).cast("long")


def mix_table(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
              most: float = 2.0, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: what a mix of ``docs`` takes of every document.

    Sizes count words between ASCII white space; a null text has none.  A null source is a source
    of its own, the last in order.  Equal keys are taken in order of ``doc_id``; rows repeated with
    one ``doc_id`` are taken together.  An empty table gives an empty result.
    """
    measured, limits = _plan(spark, docs, weights, share, most, seed)
    joined = measured.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * _copies(F.col("key"), F.col("doc_id"))).alias("taken"))


def mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, all columns as they were."""
    _, limits = _plan(spark, docs, weights, share, most, seed)
    rows = docs.select(F.struct("*").alias("row"))
    doc_id, text = F.col("row.doc_id"), text_or_empty(F.col("row.text"))
    return (
        rows.join(limits, F.col("row.source").eqNullSafe(F.col("source")))
        .withColumn("copies", _copies(sampling_key(doc_id, quality(text), seed), doc_id))
        .where(F.col("copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("row.*"))
