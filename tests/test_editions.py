"""Editions of the final table and the test of the forecast on an unseen year, on made-up rows."""

from __future__ import annotations

import datetime
import math

from climastay.plans import editions

EDITION = "DEPARTEMENT string, DEPNUM string, YEAR string, MO string, TEMP double, PRCP double, " \
          "NIGHTS_FR double, NIGHTS_FOREIGN double, NIGHTS_ALL double"


def test_changes_list_new_months_and_values_that_moved(spark):
    old = [("A", "01", "2015", "01", 5.0, 1.0, 1.0, 2.0, 3.0), (None, None, "2015", "01", 5.0, None, 0.0, 0.0, 0.0),
           ("B", "02", "2015", "01", None, 1.0, 0.0, 0.0, 0.0), ("C", "03", "2015", "01", 1.0, 1.0, 0.0, 0.0, 0.0)]
    new = [("A", "01", "2015", "01", 5.004, 1.0, 1.0, 2.0, 3.0), (None, None, "2015", "01", 5.0, 0.5, 0.0, 0.0, 0.0),
           ("B", "02", "2015", "01", None, 1.0, 0.0, 0.0, 0.0), ("C", "03", "2015", "01", 1.0, 1.0, 0.0, 9.0, 0.0),
           ("A", "01", "2015", "02", 7.0, 1.0, 1.0, 2.0, 3.0)]
    got = editions.edition_changes(spark.createDataFrame(old, EDITION), spark.createDataFrame(new, EDITION)).collect()
    assert {(r.DEPARTEMENT, r.MO): (r.change, r.OLD_TEMP, r.OLD_NIGHTS_FOREIGN) for r in got} == {
        (None, "01"): ("changed", 5.0, 0.0), ("C", "01"): ("changed", 1.0, 0.0), ("A", "02"): ("added", None, None)}


def test_nothing_changes_after_the_last_arrival_and_both_editions_stay(spark, odd, tmp_path):
    changes = editions.publish_editions(spark, odd, str(tmp_path), datetime.datetime(2100, 1, 1))
    assert changes.count() == 0
    old, new = (spark.read.parquet(str(tmp_path / f"edition-{name}")) for name in ("old", "new"))
    assert old.count() == new.count() > 0
