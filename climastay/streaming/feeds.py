"""Streaming sources, and target tables whose partitions are replaced all at once.

A target table is a folder of Parquet files and numbered versions.  A version lists the folder of each
partition, and the latest one is the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climastay.sources.tables import file_system, table_path


def file_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``).

    The schema is taken once from the files already present, so the stream does not
    infer it per batch.
    """
    static = spark.read.option("pathGlobFilter", file_glob).parquet(folder) if file_glob else spark.read.parquet(folder)
    reader = spark.readStream.schema(static.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the table ``name``, stored as one Parquet file or as a folder of part files."""
    path = table_path(tables_dir, name)
    files, hadoop_path = file_system(spark, path)
    if files.getFileStatus(hadoop_path).isDirectory():
        return file_feed(spark, path)
    return file_feed(spark, tables_dir, hadoop_path.getName())


def _partition(partition_by: Sequence[str]) -> Column:
    """Name of the partition that a row falls in."""
    return F.md5(F.to_json(F.struct(*partition_by)))


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the latest version of a table, and the folder of each of its partitions; 0 if it has none."""
    files, folder = file_system(spark, f"{path}/_versions")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    latest = max((int(name) for name in names if name.isdigit()), default=0)
    if not latest:
        return 0, {}
    stream = files.open(file_system(spark, f"{path}/_versions/{latest:012d}")[1])
    text = spark._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A").next()
    stream.close()
    return latest, json.loads(text)


def _publish(spark: SparkSession, path: str, version: int, folders: dict[str, str]) -> None:
    """Make a version current.  Its list appears whole or not at all, as it is written aside and renamed."""
    files, aside = file_system(spark, f"{path}/_versions/_{uuid.uuid4().hex}")
    stream = files.create(aside)
    stream.write(bytearray(json.dumps(folders), "utf-8"))
    stream.close()
    if not files.rename(aside, file_system(spark, f"{path}/_versions/{version:012d}")[1]):
        raise RuntimeError(f"another job has changed {path}")


def _read(spark: SparkSession, folders: Iterable[str], schema: StructType) -> DataFrame:
    folders = sorted(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_target(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a target table."""
    return _read(spark, _current(spark, path)[1].values(), schema)


def init_target(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                initial: DataFrame | None = None) -> None:
    """Create the target table once; a table that has a version is left as it is (resume)."""
    if not _current(spark, path)[0]:
        rows = initial if initial is not None else spark.createDataFrame([], schema)
        _replace(spark, path, schema, partition_by, rows, set(), compact=False)


def _names(changes: DataFrame, partition_by: Sequence[str]) -> set[str]:
    """The partitions that rows fall in: at most one name per partition of the table."""
    return {row[0] for row in changes.select(_partition(partition_by)).distinct().collect()}


def touched_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                       changes: DataFrame) -> DataFrame:
    """The rows of ``path`` in the partitions that ``changes`` fall in; other partitions are not read."""
    folders = _current(spark, path)[1]
    return _read(spark, {folders[name] for name in _names(changes, partition_by) & folders.keys()}, schema)


def merge_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                     changes: DataFrame, combine: Callable[[DataFrame], DataFrame], compact: bool = False) -> None:
    """Merge ``changes`` into the partitions of ``path`` they fall in.

    The current rows of the touched partitions are unioned with the changes and reduced by ``combine``
    (which keeps one row per key).  ``combine`` must be idempotent, so merging the same changes twice
    gives the same table.  ``compact`` writes one file per partition, for small aggregate tables.
    """
    folders, touched = _current(spark, path)[1], _names(changes, partition_by)
    current = _read(spark, {folders[name] for name in touched & folders.keys()}, schema)
    merged = combine(current.unionByName(changes.select(*schema.fieldNames())))
    _replace(spark, path, schema, partition_by, merged, touched, compact)


def replace_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                       rows: DataFrame, compact: bool = False) -> None:
    """Replace the partitions ``rows`` fall in with ``rows`` (recomputed content)."""
    _replace(spark, path, schema, partition_by, rows, set(), compact)


def _replace(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str], rows: DataFrame,
             touched: set[str], compact: bool) -> None:
    """Write ``rows`` beside the table and then publish a version that has them in place of the ``touched`` partitions.

    Files in use are never changed: a stop before the new version appears leaves the old one whole, and
    readers of the old version keep it.  A stopped run's folder belongs to no version.
    """
    version, folders = _current(spark, path)
    place = f"{path}/rows-{uuid.uuid4().hex}"
    typed = [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    rows = rows.select(*typed, _partition(partition_by).alias("_partition"))
    (rows.repartition("_partition") if compact else rows).write.partitionBy("_partition").parquet(place)
    files, folder = file_system(spark, place)
    new = {f.getPath().getName().removeprefix("_partition="): f"{place}/{f.getPath().getName()}"
           for f in files.listStatus(folder) if f.isDirectory()}
    _publish(spark, path, version + 1, {k: v for k, v in folders.items() if k not in touched} | new)
