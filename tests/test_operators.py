"""Hand-worked cases for the expressions and operators, on small tables built here.

Names, codes and values in these tables are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from climastay.functions.dates import iso_date
from climastay.functions.geo import dms_to_decimal, great_circle_m
from climastay.functions.text import plain_number, zone_code, zone_name
from climastay.functions.units import fahrenheit_to_celsius
from climastay.operators.nearest import tag_nearest
from climastay.operators.wide import unpivot_months
from climastay.plans.gazetteer import normalize_centres
from climastay.plans.weather import department_months, french_days, station_months


def _one(df, col):
    return [r[col] for r in df.collect()]


@pytest.mark.parametrize(
    "text,lat,lon",
    [
        ("45° 30′ 18″ N, 6° 15′ 36″ E", 45.505, 6.26),
        ("48° 15′ 40″ N, 4° 03′ 32″ O", 48.26111, -4.05889),
        ("48° 15′ 40″ N, 4° 03′ 32″ W", 48.26111, -4.05889),
        ("45° 30′ 18″ N; 6° 15′ 36″ E", 45.505, 6.26),
        ("47° 30′ 36″ N, 2° 06′ 18″ O", 47.51, -2.105),
        ("  44°17′17″ N, 4°01′46″ O ", 44.28806, -4.02944),
        ("21° 08′ 17″ S, 55° 33′ 11″ E", -21.13806, 55.55306),
        ("10° 00′ 30.5″ N, 1° 00′ 00″ E", 10.00847, 1.0),
        ("junk", None, None),
        ("n/d", None, None),
        ("45° 30′ 18″ E, 6° 15′ 36″ N", None, None),
    ],
)
def test_dms_parsing(spark, text, lat, lon):
    df = spark.createDataFrame([(text,)], "centre string")
    la, lo = dms_to_decimal("centre")
    got = df.select(la.alias("lat"), lo.alias("lon")).first()
    assert got["lat"] == lat and got["lon"] == lon


def test_gazetteer_drops_subheader_and_keeps_repeats(spark):
    raw = spark.createDataFrame(
        [(None, None, "km²", "latitude, longitude"), ("01", "Ain", "5000", "45° 30′ 18″ N, 6° 15′ 36″ E"),
         ("01", "Ain", "5000", "45° 30′ 18″ N, 6° 15′ 36″ E"), ("2A", "Corse", "1", "n/d"),
         ("Total", "x", "1", "45° 30′ 18″ N, 6° 15′ 36″ E")],
        "code string, name string, area string, centre string",
    )
    out = normalize_centres(raw).orderBy("code").collect()
    assert [r["code"] for r in out] == ["01", "01", "2A"]
    assert out[2]["Lat"] is None and out[2]["Long"] is None


def test_great_circle_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (45.0, 3.0, 45.0, 3.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    d = _one(df.select(great_circle_m("a", "b", "c", "d").alias("m")), "m")
    assert d[0] == pytest.approx(110946.25, abs=0.01)
    assert d[1] == 0.0
    assert d[2] is None
    sym = df.select(great_circle_m("c", "d", "a", "b").alias("m"))
    assert _one(sym, "m")[0] == pytest.approx(d[0])


def test_fahrenheit_and_text_helpers(spark):
    df = spark.createDataFrame([(32.0,), (212.0,), (-40.0,), (None,)], "f double")
    assert _one(df.select(fahrenheit_to_celsius("f").alias("c")), "c") == [0.0, 100.0, -40.0, None]
    cells = spark.createDataFrame([("12",), ("-3.5",), ("1234,5",), ("nd",), ("",), (None,), (" 7",), ("+2",)], "c string")
    assert _one(cells.select(plain_number("c").alias("v")), "v") == [12.0, -3.5, None, None, None, None, None, 2.0]
    labels = spark.createDataFrame(
        [("01 - Ain",), ("971 - Guadeloupe",), ("01 - A - B",), ("Bretagne",), ("02 - ",), ("2A - Corse-du-Sud",)],
        "z string")
    out = labels.select(zone_code("z").alias("c"), zone_name("z").alias("n")).collect()
    assert [(r["c"], r["n"]) for r in out] == [
        ("01", "Ain"), ("971", "Guadeloupe"), ("01", "A - B"), (None, None), (None, None), ("2A", "Corse-du-Sud")]
    numeric_only = labels.select(zone_name("z", r"^(\d+) - (.+)$").alias("n"))
    assert _one(numeric_only, "n")[5] is None


def test_iso_dates(spark):
    df = spark.createDataFrame([("2015-03-05",), ("2015/03/05",), ("2014-02-30",), ("20130917",), ("",), ("2016-02-29",)],
                               "d string")
    got = _one(df.select(iso_date("d").cast("string").alias("x")), "x")
    assert got == ["2015-03-05", None, None, None, None, "2016-02-29"]


def test_nearest_tie_goes_to_smallest_code_and_null_position_is_kept(spark):
    centres = spark.createDataFrame([("02", "B", 0.0, 1.0), ("01", "A", 0.0, -1.0)],
                                    "code string, name string, Lat double, Long double")
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 5.0), (3, 0.0, 0.9)], "id int, lat double, lon double")
    out = {r["id"]: (r["departement"], r["depNum"]) for r in tag_nearest(points, centres, "lat", "lon").collect()}
    assert out == {1: ("A", "01"), 2: (None, None), 3: ("B", "02")}


def _days(spark, rows):
    names = ["STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "TEMP", "DEWP", "SLP", "VISIB", "WDSP", "SNDP",
             "PRCP", "MAX", "GUST", "MXSPD", "MIN"]
    schema = ", ".join(f"{n} {'string' if n in ('STATION', 'DATE', 'NAME') else 'double'}" for n in names)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_two_level_rollup_weighs_each_station_month_once(spark):
    base = {"LATITUDE": 45.0, "LONGITUDE": 3.0, "NAME": "X, FR", "PRCP": 0.25, "MAX": 9.5, "MIN": 1.0}
    rows = [dict(base, STATION="A", DATE=f"2012-01-0{i}", TEMP=50.0) for i in (1, 2, 3)]
    rows[0]["MAX"], rows[1]["MAX"], rows[2]["MAX"] = 9.5, 10.2, 100.4
    rows.append(dict(base, STATION="B", DATE="2012-01-01", TEMP=68.0, PRCP=0.5, LATITUDE=45.1))
    rows.append(dict(base, STATION="C", DATE="2012-01-01", TEMP=1.0, NAME="X, DE"))
    rows.append(dict(base, STATION="D", DATE="2009-01-01", TEMP=1.0))
    centres = spark.createDataFrame([("43", "Loire", 45.0, 3.0)], "code string, name string, Lat double, Long double")
    out = department_months(station_months(french_days(_days(spark, rows))), centres).first()
    assert out["TEMP"] == pytest.approx(15.0)
    assert out["PRCP"] == pytest.approx(0.25 * 3 + 0.5)
    assert out["MAX"] == pytest.approx((100.4 - 32) * 5 / 9)
    assert (out["DEPARTEMENT"], out["DEPNUM"], out["YEAR"], out["MO"]) == ("Loire", "43", "2012", "01")


def _hotel_inputs(spark, values):
    catalog = spark.createDataFrame(
        [(f"{i:09d}", "Mensuelle", "Nombre de nuitées", zone, res) for i, (zone, res, _) in enumerate(values)],
        "idBank string, periodicity string, indicator string, zone string, residence string",
    )
    vals = spark.createDataFrame(
        [(f"{i:09d}", "l", cell_2010_12) for i, (_, _, cell_2010_12) in enumerate(values)],
        "idBank string, label string, m2010_12 string",
    )
    return catalog, vals


def test_unpivot_keeps_every_cell(spark):
    df = spark.createDataFrame([("a", "1", None, "x")], "idBank string, m2010_01 string, m2010_02 string, m2019_12 string")
    cells = unpivot_months(df, ["idBank"]).orderBy("period").collect()
    assert [(r["period"], r["cell"]) for r in cells] == [("2010-01", "1"), ("2010-02", None), ("2019-12", "x")]


def test_text_extrema_reproduce_untyped_exports(spark):
    base = {"STATION": "A", "LATITUDE": 45.0, "LONGITUDE": 3.0, "NAME": "X, FR", "TEMP": 50.0}
    rows = [dict(base, DATE=f"2012-01-0{i}", MAX=v, MIN=v) for i, v in ((1, 9.5), (2, 10.2), (3, 100.4))]
    days = french_days(_days(spark, rows))
    numeric = station_months(days).first()
    text = station_months(days, extrema="text").first()
    assert (numeric["MAX"], numeric["MIN"]) == (100.4, 9.5)
    assert (text["MAX"], text["MIN"]) == (9.5, 10.2)


def test_heatwave_spells_break_on_gaps_and_cool_days(spark):
    import datetime as dt

    from climastay.plans.weather import heatwave_spells

    d = dt.date.fromisoformat
    rows = [
        # S1: 1-3 hot (3 days), the 2nd has two rows, one cool and one hot; 4th cool; 5-6 hot (too short)
        ("S1", d("2015-07-01"), 90.0), ("S1", d("2015-07-02"), 80.0), ("S1", d("2015-07-02"), 95.0),
        ("S1", d("2015-07-03"), 86.0), ("S1", d("2015-07-04"), 85.9), ("S1", d("2015-07-05"), 99.0),
        ("S1", d("2015-07-06"), 99.0),
        # S2: hot days around a day without a maximum, and around a missing day
        ("S2", d("2015-07-01"), 90.0), ("S2", d("2015-07-02"), 90.0), ("S2", d("2015-07-03"), None),
        ("S2", d("2015-07-04"), 90.0), ("S2", d("2015-07-05"), 90.0), ("S2", d("2015-07-07"), 90.0),
        # S3: a run across a month end, with repeated rows
        ("S3", d("2015-07-30"), 100.0), ("S3", d("2015-07-30"), 100.0), ("S3", d("2015-07-31"), 88.0),
        ("S3", d("2015-08-01"), 87.0), ("S3", d("2015-08-02"), 91.0),
    ]
    valid = spark.createDataFrame(rows, "STATION string, DATE date, MAX double").withColumn("TEMP", F.lit(None).cast("double"))
    got = sorted((r["STATION"], str(r["start_date"]), str(r["end_date"]), r["days"], round(r["peak_max_c"], 6))
                 for r in heatwave_spells(valid).collect())
    assert got == [
        ("S1", "2015-07-01", "2015-07-03", 3, round((95.0 - 32) * 5 / 9, 6)),
        ("S3", "2015-07-30", "2015-08-02", 4, round((100.0 - 32) * 5 / 9, 6)),
    ]
