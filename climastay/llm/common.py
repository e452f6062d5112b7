"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.sources.tables import new_shared_path


def text_or_empty(text: str | Column = "text") -> Column:
    """The text as a string, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of
    what came before, and a table used several times is computed once.
    """
    path = new_shared_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row of ``facts`` per key, where a key may hold a large share of ``rows``.

    Facts usually come out of a ``groupBy(key)`` and would be joined in the partitioning of
    that aggregate, which adaptive execution cannot split.  A second, derived join key
    makes both sides exchange their rows for the join itself, so that a hot key is split
    over many tasks.
    """
    again = "_spread"
    return rows.withColumn(again, F.hash(key)).join(
        facts.withColumn(again, F.hash(key)), [key, again], how).drop(again)
