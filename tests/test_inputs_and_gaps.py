"""Gap filling of hotel series, the accounting of inputs and checks of the daily feed, on small made-up tables with results worked out by hand."""

from __future__ import annotations

import pytest

from climastay.plans import observations
from climastay.plans.accounting import hotel_cell_outcomes, observation_outcomes
from climastay.plans.hotels import nights_with_gaps_filled

CATALOG = "idBank string, zone string, residence string, indicator string, periodicity string"
NIGHTS = ("Nombre de nuitées", "Mensuelle")


def test_gaps_are_filled_from_the_years_around(spark):
    catalog = spark.createDataFrame([("a", "01 - Ain", "France", *NIGHTS)] * 2 + [("b", "01 - Ain", "France", *NIGHTS)], CATALOG)
    columns = [f"m{year}_{month:02d}" for year in (2010, 2011, 2012) for month in range(1, 13)]
    full = {c: "10" for c in columns}
    rows = [("a", *(full | {"m2011_03": "nd", "m2010_03": "4", "m2012_03": "8", "m2010_05": "s", "m2011_05": None}).values()),
            ("a", *[None] * 35, "30"), ("b", "1", None, "3", *[None] * 33)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["idBank", *columns]))
    got = {r["period"]: tuple(r)[3:] for r in nights_with_gaps_filled(catalog, table).collect()}
    assert len(got) == 36
    assert got["2010-01"] == (11, 0, 0, 11)
    assert got["2010-02"] == (10, 1, 1, 10)
    assert got["2011-03"] == (None, 1, 0, 6)
    assert got["2010-05"] == (None, 1, 1, None)
    assert got["2011-05"] == (None, 1, 0, 10)
    assert got["2012-12"] == (30, 0, 0, 30)
    assert nights_with_gaps_filled(catalog, table.limit(0)).count() == 0


def test_every_input_has_one_outcome(spark):
    obs = spark.createDataFrame(
        [("X, US", "2011-01-01", 1.0, 1.0), ("X, FR", "2011-02-30", 1.0, 1.0), ("X, FR", "2009-12-31", None, 1.0),
         ("X, FR", "2010-01-01", None, 1.0), ("X, FR", "2019-12-31", 1.0, 1.0), ("X, FR", "2019-12-31", 1.0, 1.0)],
        "NAME string, DATE string, LATITUDE double, LONGITUDE double")
    tally = lambda df: {r["outcome"]: r["rows"] for r in df.collect()}
    assert tally(observation_outcomes(obs)) == {"not_french": 1, "bad_date": 1, "other_years": 1, "no_department": 1, "used": 2}
    assert set(tally(observation_outcomes(obs.limit(0))).values()) == {0}

    catalog = spark.createDataFrame(
        [("a", "France entière", "France", *NIGHTS), ("a", "01 - Ain", "France", *NIGHTS), ("b", "01 - Ain", "Autre", *NIGHTS),
         ("c", "Littoral", "France", *NIGHTS), ("d", "01 - Ain", "France", "Arrivées", "Mensuelle")], CATALOG)
    values = spark.createDataFrame([(i, "1", "2") for i in "aabcde"] + [("a", "nd", None)], "idBank string, m2010_01 string, m2010_02 string")
    weather = spark.createDataFrame([("Ain", "01", "2010", "01"), (None, None, "2010", "02")],
                                    "DEPARTEMENT string, DEPNUM string, YEAR string, MO string")
    assert tally(hotel_cell_outcomes(values, catalog, weather)) == {
        "no_number": 2, "no_catalog": 2, "not_nights": 2, "not_department": 2, "other_residence": 2, "no_weather": 2, "used": 2}


def test_position_check_takes_the_registry_row_in_force_each_day(spark, monkeypatch):
    days = spark.sql("""SELECT s STATION, to_date(d) DATE, lat LATITUDE, 2.0D LONGITUDE FROM VALUES
        ('a', '2015-01-01', 45.0D), ('a', '2015-01-01', 45.0D), ('a', '2015-01-31', 45.0D), ('a', '2015-02-01', 45.0D),
        ('a', '2015-03-01', 45.0D), ('a', '2016-01-01', 45.0D), ('b', '2015-01-01', 45.0D) AS t(s, d, lat)""")
    registry = spark.sql("""SELECT 'a' station, b begin, e end, lat, 2.0D lon FROM VALUES
        ('20150101', '20151231', 45.0D), ('20150101', '20151231', 45.0D), ('20150131', '20150201', 46.0D),
        ('20150131', '20150131', 47.0D), ('20150301', '20150301', NULL), ('20170101', '20160101', 45.0D),
        (NULL, '20991231', 45.0D) AS t(b, e, lat)""")
    monkeypatch.setattr(observations, "observations_validate", lambda *_: days)
    monkeypatch.setattr(observations, "read_table", lambda *_: registry)
    a, b = observations.station_registry_position_check(spark, "").orderBy("STATION").collect()
    # 31 January and 1 February lie a degree off; 1 March has a row without a position; 2016 has none.
    assert tuple(a)[:4] == ("a", 6, 1, 2) and a["max_offset_m"] == pytest.approx(111_195, rel=1e-2)
    assert tuple(b) == ("b", 1, 1, 0, None)


def test_days_of_a_month_are_counted_once_up_to_the_31st(spark, monkeypatch):
    days = spark.sql("SELECT 'a' STATION, explode(sequence(DATE'2015-01-01', DATE'2015-02-01')) DATE")
    monkeypatch.setattr(observations, "observations_validate", lambda *_: days.unionAll(days))
    got = observations.station_month_completeness(spark, "").orderBy("month").collect()
    assert [tuple(r) for r in got] == [("a", "2015-01", 31, 31, 1.0, 62), ("a", "2015-02", 1, 28, 1 / 28, 2)]
