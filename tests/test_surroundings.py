"""Searches on the globe and the jobs built on them, against plain comparisons of all pairs.

All positions and temperatures are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from climastay.functions.geo import EARTH_RADIUS_M
from climastay.operators.groups import connected_groups
from climastay.operators.sphere import nearest_centres, within_radius


def metres(lat1, lon1, lat2, lon2):
    up, east = math.radians(lat2 - lat1) / 2, math.radians(lon2 - lon1) / 2
    a = math.sin(up) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(east) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(a), math.sqrt(max(0.0, 1 - a)))


def positions(seed, n):
    rng = random.Random(seed)
    spots = [(rng.uniform(42, 51), rng.uniform(-5, 8)) for _ in range(n)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 3)]
    return spots + [(89.9, 10.0), (89.95, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (46.0, -179.99), (46.0, 179.99)]


@pytest.mark.parametrize("k", [1, 3, 200])
def test_nearest_centres_equal_a_full_search(spark, k):
    points, centres = positions(1, 60), positions(2, 40)
    table = spark.createDataFrame([(f"{i:03d}", f"n{i}", *c) for i, c in enumerate(centres)], "code string, name string, Lat double, Long double")
    asked = spark.createDataFrame([*points, points[0], (None, 1.0)], "plat double, plon double")
    got = {(r.plat, r.plon): [(e.code, e.distance_m) for e in r.nearest] for r in nearest_centres(spark, asked, table, k).collect()}
    assert got.keys() == set(points)
    for point in points:
        best = sorted((metres(*point, *c), f"{i:03d}") for i, c in enumerate(centres))[:k]
        assert [d for _, d in got[point]] == pytest.approx([d for d, _ in best], abs=1e-3)


@pytest.mark.parametrize("radius", [5_000.0, 900_000.0, 30_000_000.0])
def test_pairs_within_a_radius_equal_a_full_search(spark, radius):
    a, b = positions(3, 40), positions(4, 40)
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(a)], "i int, lat double, lon double")
    right = spark.createDataFrame([(j, *p) for j, p in enumerate(b)], "j int, lat_b double, lon_b double")
    got = [(r.i, r.j) for r in within_radius(left, right, ("lat", "lon"), ("lat_b", "lon_b"), radius).collect()]
    assert sorted(got) == [(i, j) for i, p in enumerate(a) for j, q in enumerate(b) if metres(*p, *q) <= radius]


def test_groups_follow_long_chains(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(90)]
    random.Random(5).shuffle(chain)
    links = spark.createDataFrame(chain + [("x", "y"), ("y", "x"), ("z", "z")], "a string, b string")
    groups = {r.node: r.group for r in connected_groups(spark, links).collect()}
    assert groups == {f"c{i:03d}": "c000" for i in range(91)} | {"x": "x", "y": "x", "z": "z"}
