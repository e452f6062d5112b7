"""Jobs whose result is only bounded or has no fixed form, checked against brute force or properties."""

from __future__ import annotations

import math

import pytest

from climastay.plans import observations
from tests.compare import duckdb_over

# Brute-force daily temperatures per department-month, in Celsius, from the same rows.
_DAILY_VALUES = """
WITH {ctes}
SELECT t.DEPARTEMENT, t.DEPNUM, strftime(t.DATE, '%Y') AS YEAR, strftime(t.DATE, '%m') AS MO,
       list((t.TEMP - 32) * 5 / 9 ORDER BY (t.TEMP - 32) * 5 / 9) AS vals
FROM tagged t WHERE year(t.DATE) BETWEEN 2010 AND 2019 {extra}
GROUP BY ALL
"""


def test_heavy_hitters_follow_the_support_rule(spark, sf001):
    counts = {r[0]: r[1] for r in duckdb_over(sf001).sql(
        "SELECT STATION, count(*) FROM observations GROUP BY STATION").fetchall()}
    n = sum(counts.values())
    got = {r["STATION"]: r for r in observations.heavy_hitter_stations(spark, sf001).collect()}
    for station, c in counts.items():
        if c >= 0.01 * n:
            assert station in got
        if c < 0.009 * n:
            assert station not in got
    for station, r in got.items():
        assert abs(r["rows_approx"] - counts[station]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["rows_approx"] / n)
