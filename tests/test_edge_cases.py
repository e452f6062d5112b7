"""Hand-worked cases at the edges: constant inputs, groups without numbers, line breaks, folder tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from climastay.functions.dates import iso_date
from climastay.functions.text import is_plain_number, zone_name
from climastay.operators.wide import period_of_column, unpivot_months
from climastay.plans import hotels
from climastay.plans.observations import STATION_ID_PATTERN
from climastay.streaming import feeds
from climastay.streaming.feeds import init_target, read_target, table_feed, touched_partitions


def test_hotel_groups_without_numbers_keep_their_row(spark, monkeypatch):
    catalog = spark.createDataFrame(
        [(i, "x", "Mensuelle", "Nombre de nuitées", zone, "France", "Ensemble") for i, zone in
         (("1", "01 - Vorne"), ("2", "02 - Quelle"), ("3", "03 - Ohne"))],
        "idBank string, label string, periodicity string, indicator string, zone string, residence string, category string")
    values = spark.createDataFrame([("1", "12", None), ("2", "nd", None)], "idBank string, m2010_01 string, m2010_02 string")
    monkeypatch.setattr(hotels, "read_catalog", lambda *_: catalog)
    monkeypatch.setattr(hotels, "read_values", lambda *_: values)
    rows = {r["departement"]: r["2010-01"] for r in hotels.hotel_nights_by_residence(spark, "").collect()}
    assert rows == {"Vorne": 12.0, "Quelle": None}


def test_a_final_line_break_is_part_of_the_text(spark):
    row = spark.range(1).select(
        iso_date(F.lit("2015-03-05\n")).alias("date"), is_plain_number(F.lit("12\n")).alias("number"),
        zone_name(F.lit("01 - A\nB")).alias("zone"),
        F.lit("12345678901\n").rlike(STATION_ID_PATTERN).alias("station")).first()
    assert (row["date"], row["number"], row["zone"], row["station"]) == (None, False, "A\nB", False)


def test_month_columns_of_both_spellings_are_read(spark):
    wide = spark.createDataFrame([("1", "5", "6", "x")], ["idBank", "m2010_01", "2010-02", "m2010-03"])
    cells = {r["period"]: r["cell"] for r in unpivot_months(wide, ["idBank"]).collect()}
    assert cells == {"2010-01": "5", "2010-02": "6"}
    assert period_of_column("2010-02") == "2010-02"


def test_cell_coverage_counts_rows_in_one_scan(spark, monkeypatch):
    values = spark.createDataFrame(
        [("1", "5", "nd"), ("1", None, "7,5"), ("2", "", "3"), (None, "1", "2")],
        "idBank string, m2010_01 string, m2010_02 string")
    monkeypatch.setattr(hotels, "read_values", lambda *_: values)
    found = {r["idBank"]: tuple(r)[1:] for r in hotels.series_cell_coverage(spark, "").collect()}
    assert found == {"1": (2, 4, 1, 1, 1, 1), "2": (1, 2, 1, 1, 0, 0)}


@pytest.mark.parametrize("parts", [1, 3])
def test_feeds_read_tables_stored_as_folders(spark, tmp_path, parts):
    spark.range(9).repartition(parts).write.parquet(str(tmp_path / "numbers.parquet"))
    feed = table_feed(spark, str(tmp_path), "numbers")
    out = str(tmp_path / "out")
    feed.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "state")).format(
        "parquet").start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 9


NUMBERED = "n int, part string"


def test_an_interrupted_first_write_is_completed(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], NUMBERED)
    path = tmp_path / "target"
    (path / "rows-0" / "_temporary").mkdir(parents=True)
    init_target(spark, str(path), rows.schema, ("part",), initial=rows)
    assert read_target(spark, str(path), rows.schema).count() == 2
    init_target(spark, str(path), rows.schema, ("part",), initial=rows.withColumn("n", F.lit(7)))
    assert {r["n"] for r in read_target(spark, str(path), rows.schema).collect()} == {1, 2}


def test_only_touched_partitions_are_read(spark, tmp_path):
    rows = spark.createDataFrame([(i, None if i == 5 else f"{i:02d}") for i in range(12)], NUMBERED)
    init_target(spark, str(tmp_path / "target"), rows.schema, ("part",), initial=rows)
    found = touched_partitions(spark, str(tmp_path / "target"), rows.schema, ("part",), rows.where("n in (3, 5)"))
    assert sorted(r["n"] for r in found.collect()) == [3, 5]
    assert len({f.rsplit("/", 2)[-2] for f in found.inputFiles()}) == 2


@pytest.mark.parametrize("stop", ["before", "during", "after"])
def test_a_stop_while_partitions_are_replaced_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop):
    path = str(tmp_path / "target")
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], NUMBERED)
    changes = spark.createDataFrame([(4, "a"), (5, "d")], NUMBERED)
    init_target(spark, path, old.schema, ("part",), initial=old)
    merge = lambda: feeds.merge_partitions(spark, path, old.schema, ("part",), changes, lambda df: df.distinct())
    held = lambda: sorted(r["n"] for r in read_target(spark, path, old.schema).collect())

    def stopped(*args, publish=feeds._publish):
        if stop == "after":
            publish(*args)
        elif stop == "during":
            (tmp_path / "target" / "_versions" / "_half").write_text("{")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(feeds, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge()
    assert held() == ([1, 2, 3, 4, 5] if stop == "after" else [1, 2, 3])
    merge()  # the batch is repeated when the job starts again
    assert held() == [1, 2, 3, 4, 5]
