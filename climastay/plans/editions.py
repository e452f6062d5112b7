"""Editions of the weather-and-nights table, and what changed from one to the next."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.plans.enrichment import enrich_exact
from climastay.plans.gazetteer import usable_centres
from climastay.plans.hotels import department_series, read_catalog, revision_releases, series_values_long, upsert_revisions
from climastay.plans.observations import read_observations
from climastay.plans.weather import monthly_weather
from climastay.schema import NIGHT_COLUMNS, WEATHER_KEYS
from climastay.sources.sinks import write_table
from climastay.sources.tables import new_shared_path, read_table

MEASURES = ("TEMP", "PRCP", *NIGHT_COLUMNS)
LAST_EDITION = datetime.datetime(2019, 7, 1)


def edition(spark: SparkSession, tables_dir: str, until: datetime.datetime | None = None) -> DataFrame:
    """Temperature, rain and hotel nights per department and month, as known at a time (or now).

    Observations and releases that arrived later than ``until`` are left out.  Nights add up the latest
    figure of each series, once per department and residence however often the catalogue repeats it.
    """
    def known(df: DataFrame, arrival: str) -> DataFrame:
        return df if until is None else df.where(F.col(arrival) <= F.lit(until.isoformat()).cast(df.schema[arrival].dataType))

    observations = known(read_observations(spark, tables_dir), "ingested_at")
    releases = known(read_table(spark, tables_dir, "series_revisions"), "published_at")
    figures = upsert_revisions(series_values_long(spark, tables_dir), revision_releases(releases))
    nights = figures.join(department_series(read_catalog(spark, tables_dir)).distinct(), "idBank").groupBy(
        "departement", "residence", "period").agg(F.sum("value").alias("nights"))
    weather = monthly_weather(observations, usable_centres(spark, tables_dir), masked=True)
    return enrich_exact(weather, nights).select(*WEATHER_KEYS, *MEASURES)


def edition_changes(old: DataFrame, new: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows of the new edition that are missing from the old one, or differ in a value, with both values.

    Keys may be null and are then equal.  A value that is null on one side only counts as different.
    """
    before = old.select(*[F.col(c).alias(f"OLD_{c}") for c in old.columns], F.lit(True).alias("_known"))
    same = [F.col(c).eqNullSafe(F.col(f"OLD_{c}")) for c in WEATHER_KEYS]
    differs = F.lit(False)
    for c in MEASURES:
        a, b = F.col(c), F.col(f"OLD_{c}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance, F.lit(False))
    change = F.when(F.col("_known").isNull(), "added").when(differs, "changed")
    return new.join(before, same, "left").withColumn("change", change).where(F.col("change").isNotNull()).select(
        *WEATHER_KEYS, "change", *MEASURES, *[f"OLD_{c}" for c in MEASURES])


def publish_editions(spark: SparkSession, tables_dir: str, out_dir: str, last: datetime.datetime = LAST_EDITION) -> DataFrame:
    """Write the edition as of ``last``, the present one and the list of changes; return the changes.

    Each is a table of its own, so readers of the old edition are not disturbed.
    """
    tables = {"edition-old": lambda: edition(spark, tables_dir, last), "edition-new": lambda: edition(spark, tables_dir),
              "changes": lambda: edition_changes(*[spark.read.parquet(f"{out_dir}/edition-{name}") for name in ("old", "new")])}
    for name, table in tables.items():
        write_table(table(), f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/changes")


def weather_nights_edition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-months that changed since the edition of July 2019."""
    return publish_editions(spark, tables_dir, new_shared_path(spark, "editions"))
