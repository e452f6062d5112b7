"""Batch jobs that write their tables, and a command line to run them.

Each job reads the input tables from ``tables_dir`` and writes under ``out_dir``:

* ``weather-nights``: the centres, department-month weather and hotel-nights tables,
  then the weather-with-nights result as one CSV file with a header row.  The CSV
  target must not exist: the job fails rather than overwrite it.
* ``archive``: validated daily summaries as a Parquet table partitioned by
  ``year``/``month``, and the rejected rows as a quarantine table.  Passing months
  rewrites only those partitions, so a rerun gives the same table.
* ``refresh-month``: recomputes one month of the weather-with-nights table and
  replaces that month's partition of the final Parquet table only.
* ``dedup``: the latest version of each station-day, as a Parquet table.

Run ``python -m climastay.jobs <job> --tables DIR --out DIR [--month yyyy-MM]
[--input-bytes N --cores C]``; the last two size shuffles and file splits.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.plans.enrichment import enrich_from_wide, weather_nights_for_month
from climastay.plans.gazetteer import centroid_gazetteer_normalize
from climastay.plans.hotels import hotel_nights_by_residence
from climastay.plans.observations import dedup_latest, read_observations, rejects, validate, with_year_month
from climastay.plans.weather import monthly_weather
from climastay.settings import recommended_settings
from climastay.sources.sinks import (
    overwrite_partitions, refuse_existing, replace_partition, write_once, write_single_csv, write_table,
)


def write_weather_with_nights(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write centres, weather, hotels and the enriched result (one CSV file); return the result.

    Each step starts from what the step before it wrote.  An existing result is refused before any
    work; after a failure the same call goes on with the first step that was not completed.
    """
    out = out_dir.rstrip("/")
    target = f"{out}/weather_with_nights_csv"
    refuse_existing(spark, target)
    table = lambda name, df: spark.read.parquet(write_once(spark, f"{out}/{name}", lambda path: write_table(df(), path)))
    centres = table("centres", lambda: centroid_gazetteer_normalize(spark, tables_dir)).dropna(subset=["Lat", "Long"])
    weather = table("weather", lambda: monthly_weather(read_observations(spark, tables_dir), centres))
    hotels = table("hotels", lambda: hotel_nights_by_residence(spark, tables_dir))
    result = enrich_from_wide(weather, hotels)
    write_single_csv(result, target)
    return result


def archive_observations(spark: SparkSession, tables_dir: str, out_dir: str,
                         months: Sequence[str] | None = None) -> None:
    """Write validated rows partitioned by year and month, and the rejected rows.

    With ``months`` (``yyyy-MM`` keys) only those months are recomputed and their
    partitions replaced, also by nothing; other partitions stay untouched.
    """
    out = out_dir.rstrip("/")
    obs = read_observations(spark, tables_dir)
    month = F.substring("DATE", 1, 7)
    quarantined = lambda rows: rejects(rows).withColumn("_month", F.when(month.rlike(r"^\d{4}-(0[1-9]|1[0-2])\z"), month).otherwise("other"))
    if not months:
        overwrite_partitions(with_year_month(validate(obs)), f"{out}/archive", ("year", "month"))
        quarantined(obs).write.mode("overwrite").partitionBy("_month").parquet(f"{out}/quarantine")
    for name in months or ():
        rows, (year, number) = obs.filter(month == name), map(int, name.split("-"))
        replace_partition(with_year_month(validate(rows)), f"{out}/archive", {"year": year, "month": number})
        replace_partition(quarantined(rows), f"{out}/quarantine", {"_month": name})


def write_deduplicated(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the latest version of each station-day, partitioned by year and month."""
    current = with_year_month(dedup_latest(validate(read_observations(spark, tables_dir))))
    write_table(current, f"{out_dir.rstrip('/')}/current", partition_by=("year", "month"), mode="overwrite")


def refresh_weather_nights_month(spark: SparkSession, tables_dir: str, final_path: str, month: str) -> DataFrame:
    """Recompute one month of the weather-with-nights table and replace only that partition."""
    rows = weather_nights_for_month(spark, tables_dir, month)
    replace_partition(rows, final_path, dict(zip(("YEAR", "MO"), month.split("-"))))
    return rows


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["weather-nights", "archive", "refresh-month", "dedup"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (or final table for refresh-month)")
    parser.add_argument("--month", action="append", help="yyyy-MM; repeat for several months")
    parser.add_argument("--input-bytes", type=int, default=0, help="approximate input size, to size shuffles")
    parser.add_argument("--cores", type=int, default=0, help="executor cores of the cluster, to size shuffles")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"climastay-{args.job}").config("spark.ui.enabled", "false")
    if args.input_bytes and args.cores:
        for key, value in recommended_settings(args.input_bytes, args.cores).items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.job == "weather-nights":
        write_weather_with_nights(spark, args.tables, args.out)
    elif args.job == "archive":
        archive_observations(spark, args.tables, args.out, args.month)
    elif args.job == "dedup":
        write_deduplicated(spark, args.tables, args.out)
    else:
        for month in args.month or []:
            refresh_weather_nights_month(spark, args.tables, args.out, month)


if __name__ == "__main__":
    main()
