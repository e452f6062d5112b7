"""Writing results: single CSV files, tables and partition-wise replacement."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from climastay.sources.csv import TEXT_OPTIONS
from climastay.sources.tables import exists


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one CSV file with a header row into folder ``path``.

    The default mode fails rather than overwrite an existing target.  The upstream
    plan stays parallel: ``repartition(1)`` adds one exchange in front of the
    single writing task instead of collapsing the whole job into one task, as
    ``coalesce(1)`` would.
    """
    df.repartition(1).write.mode(mode).options(**TEXT_OPTIONS).csv(path)


def write_text_cells(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Write ``df`` as CSV that ``read_text_cells`` gives back unchanged, but for empty text, which reads as null.

    ``compression="gzip"`` suits large exports: quoted cells shrink to a fraction, and files whose
    cells may hold line breaks are read whole anyway.
    """
    df.write.options(**TEXT_OPTIONS, sep=sep, quoteAll=True, emptyValue="", nullValue="").csv(path, compression=compression)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, unless a stopped run left it unfinished there."""
    if exists(spark, f"{path}/_SUCCESS"):
        raise FileExistsError(f"{path} exists already; choose another output folder")


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write a step's result unless an earlier run completed it; return where it stands.

    A run that was stopped leaves a folder without its success marker.  Nothing is removed then: the
    step is written again beside it, under the next free number.
    """
    for attempt in count(1):
        place = path if attempt == 1 else f"{path}-{attempt}"
        if exists(spark, f"{place}/_SUCCESS"):
            return place
        if not exists(spark, place):
            write(place)
            return place


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, partition: dict[str, object]) -> None:
    """Replace one named partition of a table with ``df``, also if ``df`` is empty; other partitions stay."""
    folder = "/".join(f"{name}={value}" for name, value in partition.items())
    df.drop(*partition).write.mode("overwrite").parquet(f"{path}/{folder}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    Uses dynamic partition overwrite, so the other partitions of the table stay as
    they are; writing the same rows again leaves the table unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
