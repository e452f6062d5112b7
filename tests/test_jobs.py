"""Jobs that write tables: the CSV result, the partitioned archive and the one-month refresh."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from climastay import jobs
from climastay.plans.observations import observation_rejects, observations_validate
from tests.compare import assert_same_rows


def test_archive_rewrites_only_the_given_month(spark, sf0001):
    out = tempfile.mkdtemp(prefix="climastay-archive-")
    jobs.archive_observations(spark, sf0001, out)
    archive = spark.read.parquet(os.path.join(out, "archive"))
    columns = archive.columns
    first = archive.toPandas()
    assert len(first) == observations_validate(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == observation_rejects(spark, sf0001).count()
    before = {r["f"]: r["mtime"] for r in _partition_files(out)}
    jobs.archive_observations(spark, sf0001, out, months=["2015-07"])
    after = {r["f"]: r["mtime"] for r in _partition_files(out)}
    changed = {os.path.dirname(f) for f in set(after) ^ set(before)}
    assert changed and all(c.endswith(os.path.join("year=2015", "month=7")) for c in changed)
    again = spark.read.parquet(os.path.join(out, "archive"))
    assert_same_rows(again.select(*columns), first)


def test_a_month_without_rows_is_emptied(spark, sf0001, tmp_path):
    jobs.archive_observations(spark, sf0001, str(tmp_path))
    left = spark.read.parquet(os.path.join(sf0001, "observations.parquet")).where("DATE not like '2015-07%'")
    left.write.parquet(str(tmp_path / "tables" / "observations.parquet"))
    kept = spark.read.parquet(str(tmp_path / "archive")).where("not (year = 2015 and month = 7)").count()
    jobs.archive_observations(spark, str(tmp_path / "tables"), str(tmp_path), months=["2015-07"])
    assert spark.read.parquet(str(tmp_path / "archive")).count() == kept


def _partition_files(out):
    return [
        {"f": os.path.relpath(p, out), "mtime": os.path.getmtime(p)}
        for p in glob.glob(os.path.join(out, "archive", "year=*", "month=*", "*.parquet"))
    ]


def test_command_line_dedup_writes_one_row_per_station_day(spark, sf0001):
    out = tempfile.mkdtemp(prefix="climastay-cli-")
    jobs.main(["dedup", "--tables", sf0001, "--out", out, "--input-bytes", str(10 ** 9), "--cores", "8"])
    current = spark.read.parquet(os.path.join(out, "current"))
    assert current.count() == current.select("STATION", "DATE").distinct().count() > 0


def test_settings_scale_shuffles_with_input_and_cores():
    from climastay.settings import recommended_settings

    small = recommended_settings(10 * 1024 ** 2, 8)
    large = recommended_settings(100 * 1024 ** 4, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
