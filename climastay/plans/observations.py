"""Daily station summaries: validation, quarantine, deduplication and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.functions.dates import iso_date, month_key
from climastay.functions.geo import great_circle_m
from climastay.operators.dedup import latest_per_key
from climastay.schema import MISSING_CODES, OBSERVATION_COLUMNS
from climastay.sources.tables import read_table, written

STATION_ID_PATTERN = r"^\d{11}\z"

# Validation checks in the order they are reported; the first failing one is the reason.
REJECT_REASONS = ("bad_date", "bad_station", "no_position", "bad_position")

# Priority of versions of one station-day after the arrival time.
VERSION_PRIORITY = ("ingested_at", "TEMP", "MAX", "MIN")

# Late-delivery threshold of the feed, in calendar days.
LATE_AFTER_DAYS = 2


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def reject_reason(obs: DataFrame) -> F.Column:
    """First failed validation check of a raw row, or null when the row is valid."""
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    return (
        F.when(iso_date("DATE").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("STATION").rlike(STATION_ID_PATTERN), F.lit(False)), F.lit("bad_station"))
        .when(lat.isNull() | lon.isNull(), F.lit("no_position"))
        .when(
            (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0))
            | F.isnan(lat) | F.isnan(lon),
            F.lit("bad_position"),
        )
    )


def mask_missing_codes(df: DataFrame, codes: dict[str, float] = MISSING_CODES) -> DataFrame:
    """Turn the feed's coded missing values (9999.9, 999.9, 99.99) into nulls."""
    present = {c: v for c, v in codes.items() if c in df.columns}
    return df.withColumns({c: F.when(F.col(c) != v, F.col(c)) for c, v in present.items()})


def validate(obs: DataFrame) -> DataFrame:
    """Rows that pass every check, typed, with coded missing values as nulls.

    ``DATE`` becomes a date; all other values are copied unchanged.  Repeated rows stay.
    """
    checked = obs.withColumn("_reason", reject_reason(obs)).filter(F.col("_reason").isNull())
    typed = checked.withColumn("DATE", iso_date("DATE"))
    return mask_missing_codes(typed).select(*OBSERVATION_COLUMNS)


def rejects(obs: DataFrame) -> DataFrame:
    """Rows that fail a check, with the first failed check as ``reason``; ``DATE`` stays text."""
    return (
        obs.withColumn("reason", reject_reason(obs))
        .filter(F.col("reason").isNotNull())
        .select("STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "ingested_at", "reason")
    )


def observations_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed daily summaries with coded missing measures as nulls."""
    return validate(read_observations(spark, tables_dir))


def observation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: raw rows failing validation, with the first failed check."""
    return rejects(read_observations(spark, tables_dir))


def dedup_latest(valid: DataFrame) -> DataFrame:
    """One current version per station-day: latest ``ingested_at``, then TEMP, MAX, MIN."""
    return latest_per_key(valid, ("STATION", "DATE"), VERSION_PRIORITY)


def observations_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each station-day, so late corrections replace earlier values."""
    return dedup_latest(observations_validate(spark, tables_dir))


def with_year_month(valid: DataFrame) -> DataFrame:
    """Integer ``year`` and ``month`` (1-12) of ``DATE``: the archive's partition columns."""
    return valid.withColumns({"year": F.year("DATE"), "month": F.month("DATE")})


def observations_partitioned_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows with their archive partition columns ``year`` and ``month``."""
    return with_year_month(observations_validate(spark, tables_dir))


def observation_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, distinct rows, repeats, station-days and corrected station-days.

    Rows are dealt out by station and day once.  All repeats of a row then stand together, so
    grouping on every column (nulls equal) and counting per day move no rows again, and no task
    gathers groups of rows that hardly ever repeat before they are sent.
    """
    obs = read_observations(spark, tables_dir).repartition("STATION", "DATE")
    versions = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    days = versions.groupBy("STATION", "DATE").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return days.groupBy("STATION").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("station_days"),
        F.count(F.when(F.col("_versions") >= 2, F.lit(1))).cast("bigint").alias("corrected_days"),
    )


def observation_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: rows, rows delivered more than two days late, largest delay."""
    valid = observations_validate(spark, tables_dir)
    delay = F.datediff(F.to_date("ingested_at"), F.col("DATE"))
    return (
        valid.select("STATION", month_key("DATE").alias("month"), delay.alias("_delay"))
        .groupBy("STATION", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > LATE_AFTER_DAYS, F.lit(1))).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def station_placeholder_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: share of rows sending TEMP, SLP, VISIB and PRCP as coded missing values."""
    obs = read_observations(spark, tables_dir)

    def share(col: str) -> F.Column:
        coded = F.count(F.when(F.col(col) == MISSING_CODES[col], F.lit(1)))
        return (coded / F.count(F.lit(1))).alias(f"{col.lower()}_coded_share")

    return obs.groupBy("STATION").agg(
        F.count(F.lit(1)).alias("rows"), share("TEMP"), share("SLP"), share("VISIB"), share("PRCP")
    )


def station_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that reported from several positions, with the period of use of each."""
    valid = observations_validate(spark, tables_dir)
    per_position = valid.groupBy("STATION", "LATITUDE", "LONGITUDE").agg(
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    moved = per_position.groupBy("STATION").agg(F.count(F.lit(1)).alias("_positions")).filter(
        F.col("_positions") >= 2
    )
    return per_position.join(moved, "STATION", "left_semi")


def station_month_completeness(spark: SparkSession, tables_dir: str,
                               years: range = range(2010, 2020)) -> DataFrame:
    """Per station and month: distinct reported days against the month's calendar days.

    The days of a month are marked as bits of one number, so a station-month takes one small
    group however many days and rows it has.
    """
    valid = observations_validate(spark, tables_dir).filter(F.year("DATE").between(years.start, years.stop - 1))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("DATE"))
    per_month = valid.groupBy("STATION", month_key("DATE").alias("month")).agg(
        F.bit_count(F.bit_or(day_bit)).cast("int").alias("reported_days"),
        F.count(F.lit(1)).alias("rows"),
        F.dayofmonth(F.last_day(F.min("DATE"))).alias("days_in_month"),
    )
    return per_month.select(
        "STATION", "month", "reported_days", F.col("days_in_month").cast("int").alias("days_in_month"),
        (F.col("reported_days") / F.col("days_in_month")).alias("completeness"), "rows",
    )


def station_outlier_days(spark: SparkSession, tables_dir: str, z: float = 3.0,
                         min_rows: int = 10) -> DataFrame:
    """Summaries whose TEMP departs more than ``z`` population deviations from the station-month mean.

    The station-month statistics are an aggregate (combined map-side) joined back to
    the rows, rather than a window that would sort every row of a busy station-month
    inside one task.
    """
    rows = observations_validate(spark, tables_dir).filter(F.col("TEMP").isNotNull()).withColumn(
        "_month", month_key("DATE")
    )
    stats = rows.groupBy("STATION", "_month").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("TEMP").alias("month_mean"), F.stddev_pop("TEMP").alias("month_std")
    ).filter((F.col("_n") >= min_rows) & (F.col("month_std") > 0))
    return rows.join(stats, ["STATION", "_month"]).filter(
        F.abs(F.col("TEMP") - F.col("month_mean")) > z * F.col("month_std")
    ).select("STATION", "DATE", "TEMP", "ingested_at", "month_mean", "month_std")


def heavy_hitter_stations(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Stations sending at least ``support`` of all rows of the feed, with their counts.

    Counting per station is algebraic, so every task sends one partial count per
    station and the busiest station costs no more than any other; the total comes
    from the same aggregate through a scalar subquery.
    """
    obs = read_observations(spark, tables_dir)
    counts = obs.groupBy("STATION").agg(F.count(F.lit(1)).cast("double").alias("rows_approx"))
    total = counts.agg(F.sum("rows_approx")).scalar()
    return counts.filter(F.col("rows_approx") >= F.lit(support) * total).select(
        "STATION", "rows_approx", (F.col("rows_approx") / total).alias("share")
    )


def registry_periods(registry: DataFrame) -> DataFrame:
    """``_station, _from, _until, _reg``: the registry row in force in each period of a station.

    Periods of a station do not overlap; ``_until`` is the first day after one.  Where several registry
    rows are valid, the one with the greatest begin, then greatest end, then smallest position is taken.
    """
    rows = registry.select(
        F.col("station").alias("_station"),
        F.try_to_date("begin", "yyyyMMdd").alias("_begin"),
        F.try_to_date("end", "yyyyMMdd").alias("_end"),
        F.col("lat").alias("_rlat"), F.col("lon").alias("_rlon"),
    ).filter(F.col("_begin") <= F.col("_end")).distinct()
    changes = rows.select("_station", F.explode(F.array("_begin", F.date_add("_end", 1))).alias("_from")).distinct()
    periods = changes.withColumn("_until", F.lead("_from").over(Window.partitionBy("_station").orderBy("_from")))
    rank = F.struct(F.col("_begin"), F.col("_end"), -F.col("_rlat"), -F.col("_rlon"))
    return (periods.join(rows, "_station").filter(F.col("_from").between(F.col("_begin"), F.col("_end")))
            .groupBy("_station", "_from", "_until").agg(F.max(F.struct(rank.alias("r"), "_rlat", "_rlon")).alias("_reg")))


def station_registry_position_check(spark: SparkSession, tables_dir: str,
                                    far_m: float = 1000.0) -> DataFrame:
    """Per station: rows, rows without a valid registry row, rows far from it, largest offset.

    The registry is first cut into periods with one row in force, so each summary meets at most one
    and is counted at once.  The periods are written; Spark then knows their size and broadcasts them
    while they are small, and only counts per station are shuffled.
    """
    periods = written(spark, registry_periods(read_table(spark, tables_dir, "stations")), "registry-periods")
    days = observations_validate(spark, tables_dir).select("STATION", "DATE", "LATITUDE", "LONGITUDE")
    in_force = (
        (F.col("STATION") == F.col("_station")) & (F.col("_from") <= F.col("DATE")) & (F.col("DATE") < F.col("_until"))
    )
    offset = great_circle_m("LATITUDE", "LONGITUDE", "_reg._rlat", "_reg._rlon")
    scored = days.join(periods, in_force, "left").withColumn("_offset", offset)
    return scored.groupBy("STATION").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_station").isNull(), F.lit(1))).alias("no_registry"),
        F.count(F.when(F.col("_offset") > far_m, F.lit(1))).alias("far"),
        F.max("_offset").alias("max_offset_m"),
    )
