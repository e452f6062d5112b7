"""Physical plans: filters reach the scan, the feed is read once, no nested loops or Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from climastay.plans import  observations, weather


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def shuffle_keys(text: str) -> list[str]:
    """Columns by which rows are dealt out, in the order of the plan's steps."""
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", text)]


def test_monthly_weather_reads_the_feed_once_with_pushed_filters(spark, sf0001):
    text = plan_text(weather.station_monthly_weather(spark, sf0001))
    assert len(re.findall(r"Location: .*observations", text)) == 1
    assert "StringContains(NAME,, FR)" in text
    assert "GreaterThanOrEqual(DATE,2010-01-01)" in text
    # What follows starts from the written station-months.
    for job in (weather.department_monthly_weather, weather.department_temperature_anomaly):
        assert not re.findall(r"Location: .*observations", plan_text(job(spark, sf0001))), job.__name__


def test_latest_version_combines_before_the_shuffle(spark, sf0001):
    text = plan_text(observations.observations_dedup_latest(spark, sf0001))
    assert "partial_max" in text
    # Rows are dealt out by key first: no task sorts what it has read before it sends it.
    tree = text[: text.index("\n\n")]
    assert shuffle_keys(text) == ["STATION, DATE"]
    assert tree.rindex("Exchange") > max(tree.rindex("Aggregate"), tree.rindex("Sort"))


def test_daily_rows_are_joined_to_broadcast_positions_without_a_shuffle(spark, sf0001):
    for job in (weather.daily_department_weather, weather.department_record_temperatures):
        text = plan_text(job(spark, sf0001))
        feed_scans = re.findall(r"Location: .*observations", text)
        assert len(feed_scans) == 1, job.__name__
        assert "BroadcastHashJoin LeftOuter BuildRight" in text
        tree = text[: text.index("\n\n")]
        left_branch = tree[tree.index("BroadcastHashJoin"):].split("+- BroadcastExchange")[0]
        assert "Exchange" not in left_branch.replace("BroadcastExchange", ""), job.__name__


def test_position_check_shuffles_only_counts_per_station(spark, sf0001):
    assert shuffle_keys(plan_text(observations.station_registry_position_check(spark, sf0001))) == ["STATION"]


def test_daily_weather_counts_stations_without_another_grouping(spark, sf0001):
    text = plan_text(weather.daily_department_weather(spark, sf0001))
    assert shuffle_keys(text) == ["DEPARTEMENT, DEPNUM, STATION, DATE", "DEPARTEMENT, DEPNUM, DATE"]
    assert text[: text.index("\n\n")].count("HashAggregate") == 4


def test_month_completeness_groups_by_month_only(spark, sf0001):
    assert len(shuffle_keys(plan_text(observations.station_month_completeness(spark, sf0001)))) == 1


def test_duplicate_summary_deals_out_whole_rows_once(spark, sf0001):
    text = plan_text(observations.observation_duplicate_summary(spark, sf0001))
    assert shuffle_keys(text) == ["STATION, DATE", "STATION"]
