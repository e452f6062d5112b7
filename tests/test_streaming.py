"""Streaming jobs: a feed arriving in several files, a stop and a resume, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from climastay.plans.gazetteer import usable_centres
from climastay.plans.hotels import read_values, series_revision_upsert, values_long
from climastay.plans.observations import observations_dedup_latest, observations_validate
from climastay.plans.weather import department_monthly_weather, is_french
from climastay.schema import OBSERVATION_COLUMNS, WEATHER_COLUMNS
from climastay.streaming import jobs
from climastay.streaming.feeds import file_feed, read_target
from tests.compare import assert_same_rows
from tests.conftest import data_root
from pyspark.sql import functions as F


def _split_table(src: str, dest: str, parts: int, order_by: str) -> list[str]:
    """Write the rows of ``src`` into ``parts`` Parquet files ordered by ``order_by``; return their paths."""
    table = pq.read_table(src).sort_by(order_by)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed_dirs():
    root = tempfile.mkdtemp(prefix="climastay-feed-")
    staged = os.path.join(root, "staged")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    return root, staged, feed


def _stage(sf0001: str, staged: str, table: str, order_by: str, parts: int = 4) -> list[str]:
    return _split_table(os.path.join(sf0001, f"{table}.parquet"), os.path.join(staged, table), parts, order_by)


def _arrive(paths: list[str], feed: str) -> None:
    for p in paths:
        os.link(p, os.path.join(feed, os.path.basename(p)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_weather_upsert_resumes_and_matches_batch(spark, folder, feed_dirs):
    sf0001 = os.path.join(data_root(), folder)
    root, staged, feed = feed_dirs
    # Arrival order is the reverse of ingestion order, so most rows of later files are "late".
    parts = _stage(sf0001, staged, "observations", "ingested_at")[::-1]
    centres = usable_centres(spark, sf0001)
    target = os.path.join(root, "target")
    _arrive(parts[:2], feed)
    jobs._run(jobs.start_monthly_weather_upsert(file_feed(spark, feed, max_files_per_trigger=1), centres, target))
    _arrive(parts[2:], feed)
    jobs._run(jobs.start_monthly_weather_upsert(file_feed(spark, feed, max_files_per_trigger=1), centres, target))
    got = read_target(spark, f"{target}/department_months", jobs.MONTHLY_WEATHER_SCHEMA).select(*WEATHER_COLUMNS)
    expected = department_monthly_weather(spark, sf0001).toPandas()
    assert_same_rows(got, expected, rel=1e-9, abs_=1e-6)
    # A run with nothing new leaves the table as it is.
    jobs._run(jobs.start_monthly_weather_upsert(file_feed(spark, feed), centres, target))
    again = read_target(spark, f"{target}/department_months", jobs.MONTHLY_WEATHER_SCHEMA).select(*WEATHER_COLUMNS)
    assert_same_rows(again, expected, rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_observation_dedup_stream_matches_batch(spark, folder, feed_dirs):
    sf0001 = os.path.join(data_root(), folder)
    root, staged, feed = feed_dirs
    parts = _stage(sf0001, staged, "observations", "ingested_at", parts=3)
    target = os.path.join(root, "target")
    _arrive(parts[:1], feed)
    jobs._run(jobs.start_observation_dedup(file_feed(spark, feed), target))
    _arrive(parts[1:], feed)
    jobs._run(jobs.start_observation_dedup(file_feed(spark, feed, max_files_per_trigger=1), target))
    got = read_target(spark, f"{target}/current", jobs.OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)
    assert_same_rows(got, observations_dedup_latest(spark, sf0001).toPandas())
    quarantined = spark.read.parquet(f"{target}/quarantine").count()
    raw = spark.read.parquet(os.path.join(sf0001, "observations.parquet")).count()
    assert quarantined + observations_validate(spark, sf0001).count() == raw


def test_series_release_stream_matches_batch(spark, sf0001, feed_dirs):
    root, staged, feed = feed_dirs
    # Releases arrive newest first: an older release must never replace a newer one.
    parts = _stage(sf0001, staged, "series_revisions", "published_at", parts=3)[::-1]
    target = os.path.join(root, "target")
    base = values_long(read_values(spark, sf0001))
    _arrive(parts[:1], feed)
    jobs._run(jobs.start_series_revision_upsert(base, file_feed(spark, feed), target))
    _arrive(parts[1:], feed)
    jobs._run(jobs.start_series_revision_upsert(base, file_feed(spark, feed, max_files_per_trigger=1), target))
    got = read_target(spark, f"{target}/series", jobs.SERIES_SCHEMA).select(
        "idBank", "period", "value", "source", "revision")
    assert_same_rows(got, series_revision_upsert(spark, sf0001).toPandas())


def test_daily_active_stations_stream_matches_batch(spark, sf0001, feed_dirs):
    root, staged, feed = feed_dirs
    parts = _stage(sf0001, staged, "observations", "ingested_at", parts=3)[::-1]
    target = os.path.join(root, "target")
    _arrive(parts[:2], feed)
    jobs._run(jobs.start_daily_active_stations(file_feed(spark, feed), target))
    _arrive(parts[2:], feed)
    jobs._run(jobs.start_daily_active_stations(file_feed(spark, feed), target))
    got = read_target(spark, f"{target}/daily", jobs.DAILY_ACTIVE_SCHEMA).select(
        "DATE", "rows", "stations", "french_stations")
    valid = observations_validate(spark, sf0001)
    expected = valid.groupBy("DATE").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("STATION").alias("stations"),
        F.count_distinct(F.when(is_french(), F.col("STATION"))).alias("french_stations"),
    )
    assert_same_rows(got, expected.toPandas())
