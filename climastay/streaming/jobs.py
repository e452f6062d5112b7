"""Streaming jobs: department-month weather, station-day deduplication, series releases, daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from climastay.functions.dates import iso_date, month_key
from climastay.operators.dedup import latest_per_key
from climastay.operators.rollup import spec_aggregates
from climastay.plans.gazetteer import usable_centres
from climastay.plans.hotels import read_values, revision_releases, values_long
from climastay.plans.observations import VERSION_PRIORITY, reject_reason, rejects, validate, with_year_month
from climastay.plans.weather import STATION_MONTH_KEYS, department_months, french_days, is_french
from climastay.schema import OBSERVATION_COLUMNS, WEATHER_COLUMNS, WEATHER_MEASURES, WEATHER_SPEC
from climastay.sources.tables import new_shared_path
from climastay.streaming.feeds import (
    init_target, merge_partitions, read_target, replace_partitions, table_feed, touched_partitions,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STATION_MONTH_SCHEMA = _schema(
    [("STATION", StringType()), ("LATITUDE", DoubleType()), ("LONGITUDE", DoubleType()),
     ("YEAR", StringType()), ("MO", StringType())]
    + [(m, DoubleType()) for m in WEATHER_MEASURES]
    + [("days", LongType()), ("_batch", LongType())]
)
MONTHLY_WEATHER_SCHEMA = _schema(
    [(c, StringType()) for c in ("DEPARTEMENT", "DEPNUM", "YEAR", "MO")] + [(m, DoubleType()) for m in WEATHER_MEASURES]
)
OBSERVATION_SCHEMA = _schema(
    [("STATION", StringType()), ("DATE", DateType()), ("LATITUDE", DoubleType()), ("LONGITUDE", DoubleType()),
     ("ELEVATION", DoubleType()), ("NAME", StringType())]
    + [(m, DoubleType()) for m in ("TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN",
                                   "PRCP", "SNDP")]
    + [("FRSHTT", StringType()), ("ingested_at", TimestampType()), ("year", IntegerType()), ("month", IntegerType())]
)
OBSERVATION_PARTITIONS = ("year", "month")
SERIES_SCHEMA = _schema(
    [("idBank", StringType()), ("period", StringType()), ("value", DoubleType()), ("source", StringType()),
     ("revision", IntegerType()), ("published_at", TimestampType()), ("_rank", IntegerType()), ("_year", StringType())]
)
STATION_DAY_SCHEMA = _schema(
    [("DATE", DateType()), ("STATION", StringType()), ("rows", LongType()), ("french", IntegerType()),
     ("_batch", LongType()), ("_month", StringType())]
)
DAILY_ACTIVE_SCHEMA = _schema(
    [("DATE", DateType()), ("rows", LongType()), ("stations", LongType()), ("french_stations", LongType()),
     ("_month", StringType())]
)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _writer(stream: DataFrame, output_mode: str, checkpoint: str, handler, available_now: bool):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


# --- department-month weather -------------------------------------------------------


def start_monthly_weather_upsert(feed: DataFrame, centres: DataFrame, root: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/department_months`` equal to the monthly weather of everything read so far.

    Station-month aggregates are streaming state (one row per station, position and
    month, kept without a watermark so rows of any lateness still count).  Each
    micro-batch upserts the station-months it changed into ``<root>/station_months``
    and recomputes the department-months of the touched months only.
    """
    spark = feed.sparkSession
    sm_path, dm_path = f"{root}/station_months", f"{root}/department_months"
    init_target(spark, sm_path, STATION_MONTH_SCHEMA, ("YEAR", "MO"))
    init_target(spark, dm_path, MONTHLY_WEATHER_SCHEMA, ("YEAR", "MO"))
    state = (
        french_days(feed).select(*STATION_MONTH_KEYS, *WEATHER_MEASURES)
        .groupBy(*STATION_MONTH_KEYS)
        .agg(*spec_aggregates(WEATHER_SPEC), F.count(F.lit(1)).alias("days"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("long")).persist()
        try:
            merge_partitions(
                spark, sm_path, STATION_MONTH_SCHEMA, ("YEAR", "MO"), changes,
                lambda df: latest_per_key(df, STATION_MONTH_KEYS, ("_batch",)), compact=True,
            )
            months = touched_partitions(spark, sm_path, STATION_MONTH_SCHEMA, ("YEAR", "MO"), changes)
            replace_partitions(spark, dm_path, MONTHLY_WEATHER_SCHEMA, ("YEAR", "MO"),
                               department_months(months, centres), compact=True)
        finally:
            changes.unpersist()

    return _writer(state, "update", f"{root}/_checkpoint", handle, available_now).start()


def streaming_monthly_weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-month weather maintained from the observation feed; the table after the feed is read."""
    root = new_shared_path(spark, "monthly-weather")
    feed = table_feed(spark, tables_dir, "observations")
    _run(start_monthly_weather_upsert(feed, usable_centres(spark, tables_dir), root))
    return read_target(spark, f"{root}/department_months", MONTHLY_WEATHER_SCHEMA).select(*WEATHER_COLUMNS)


# --- station-day deduplication ---------------------------------------------------------


def start_observation_dedup(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/current`` holding the latest version of each station-day read so far.

    Valid rows of each batch are merged into the month partitions they fall in with
    the same rule as the batch job (latest ``ingested_at``, then TEMP, MAX, MIN);
    invalid rows go to ``<root>/quarantine/batch_id=<n>``, rewritten whole if a batch
    is replayed.  Each step reads the columns it needs from the batch's files: a cached
    batch is many times larger than they are, and a task would read a whole block of it.
    """
    spark = feed.sparkSession
    cur_path, q_path = f"{root}/current", f"{root}/quarantine"
    init_target(spark, cur_path, OBSERVATION_SCHEMA, OBSERVATION_PARTITIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects(batch).write.mode("overwrite").parquet(f"{q_path}/batch_id={batch_id}")
        valid = with_year_month(validate(batch))
        merge_partitions(
            spark, cur_path, OBSERVATION_SCHEMA, OBSERVATION_PARTITIONS, valid,
            lambda df: latest_per_key(df, ("STATION", "DATE"), VERSION_PRIORITY),
        )

    return _writer(feed, "append", f"{root}/_checkpoint", handle, available_now).start()


def streaming_observation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each station-day maintained from the feed; the table after the feed is read."""
    root = new_shared_path(spark, "observation-dedup")
    _run(start_observation_dedup(table_feed(spark, tables_dir, "observations"), root))
    return read_target(spark, f"{root}/current", OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)


# --- series releases -------------------------------------------------------------------


def _series_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("_year", F.substring("period", 1, 4))


def start_series_revision_upsert(base_long: DataFrame, releases_feed: DataFrame, root: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/series`` current as releases arrive; the base values seed the table once.

    A release replaces the stored figure only when it is later by ``published_at``,
    then ``revision``, then ``value``, so out-of-order arrivals never roll a value back.
    """
    spark = releases_feed.sparkSession
    path = f"{root}/series"
    base = base_long.groupBy("idBank", "period").agg(F.max("value").alias("value")).select(
        "idBank", "period", "value", F.lit("base").alias("source"), F.lit(0).alias("revision"),
        F.lit(None).cast("timestamp").alias("published_at"), F.lit(0).alias("_rank"),
    )
    init_target(spark, path, SERIES_SCHEMA, ("_year",), initial=_series_rows(base))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rel = revision_releases(batch).select(
            "idBank", "period", "value", F.lit("revision").alias("source"), F.col("revision").cast("int"),
            "published_at", F.lit(1).alias("_rank"),
        )
        merge_partitions(
            spark, path, SERIES_SCHEMA, ("_year",), _series_rows(rel),
            lambda df: latest_per_key(df, ("idBank", "period"), ("_rank", "published_at", "revision", "value")),
        )

    return _writer(releases_feed, "append", f"{root}/_checkpoint", handle, available_now).start()


def streaming_series_revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long series table kept current from the release feed; the table after all releases are read."""
    root = new_shared_path(spark, "series-releases")
    base = values_long(read_values(spark, tables_dir))
    _run(start_series_revision_upsert(base, table_feed(spark, tables_dir, "series_revisions"), root))
    return read_target(spark, f"{root}/series", SERIES_SCHEMA).select(
        "idBank", "period", "value", "source", "revision"
    )


# --- daily active stations ---------------------------------------------------------------


def start_daily_active_stations(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/daily`` with rows, stations and French stations per day of valid summaries.

    Station-days are streaming state (row count and a French flag), so distinct
    counts stay exact; each batch recomputes the days of the months it touched.
    """
    spark = feed.sparkSession
    sd_path, d_path = f"{root}/station_days", f"{root}/daily"
    init_target(spark, sd_path, STATION_DAY_SCHEMA, ("_month",))
    init_target(spark, d_path, DAILY_ACTIVE_SCHEMA, ("_month",))
    valid = feed.filter(reject_reason(feed).isNull()).withColumn("DATE", iso_date("DATE"))
    state = valid.groupBy("DATE", "STATION").agg(
        F.count(F.lit(1)).alias("rows"), F.max(is_french().cast("int")).alias("french")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumns({"_batch": F.lit(batch_id).cast("long"), "_month": month_key("DATE")}).persist()
        try:
            merge_partitions(
                spark, sd_path, STATION_DAY_SCHEMA, ("_month",), changes,
                lambda df: latest_per_key(df, ("DATE", "STATION"), ("_batch",)), compact=True,
            )
            days = touched_partitions(spark, sd_path, STATION_DAY_SCHEMA, ("_month",), changes)
            daily = days.groupBy("_month", "DATE").agg(
                F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("stations"),
                F.count(F.when(F.col("french") == 1, F.lit(1))).alias("french_stations"),
            )
            replace_partitions(spark, d_path, DAILY_ACTIVE_SCHEMA, ("_month",), daily, compact=True)
        finally:
            changes.unpersist()

    return _writer(state, "update", f"{root}/_checkpoint", handle, available_now).start()


def streaming_daily_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations per day counted continuously from the feed; the table after the feed is read."""
    root = new_shared_path(spark, "daily-active")
    _run(start_daily_active_stations(table_feed(spark, tables_dir, "observations"), root))
    return read_target(spark, f"{root}/daily", DAILY_ACTIVE_SCHEMA).select(
        "DATE", "rows", "stations", "french_stations"
    )
