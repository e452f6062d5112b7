"""Searches on the globe: all pairs within a radius, and the nearest centres of a point.

Positions are placed in a grid of cubes around the unit sphere.  Two positions within a given
distance lie in the same cube or in neighbouring ones, also at the poles and across the date line,
so an equi-join on cubes finds every pair without comparing all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.functions.geo import EARTH_RADIUS_M, great_circle_m
from climastay.sources.tables import written

CUBE = ("_x", "_y", "_z")
# Distance in which nearest centres are sought first, and by how much it grows until they are found.
FIRST_REACH_M, GROWTH = 150_000.0, 6.0


def _straight(reach_m: float) -> float:
    """The straight line between positions ``reach_m`` apart, on the unit sphere and slightly too long."""
    line = 2.0 if reach_m >= math.pi * EARTH_RADIUS_M else 2 * math.sin(reach_m / EARTH_RADIUS_M / 2)
    return line * (1 + 1e-9) + 1e-12


def _axes(lat: str, lon: str) -> tuple[Column, Column, Column]:
    up, east = F.radians(lat), F.radians(lon)
    return F.cos(up) * F.cos(east), F.cos(up) * F.sin(east), F.sin(up)


def _cube(lat: str, lon: str, reach_m: float) -> list[Column]:
    """The cube of a position; its edge is the straight line between positions ``reach_m`` apart."""
    edge = _straight(reach_m)
    return [F.floor(axis / edge).cast("int").alias(name) for axis, name in zip(_axes(lat, lon), CUBE)]


def in_regions(df: DataFrame, lat: str, lon: str, reach_m: float, edge: float = 0.5, home: str = "home") -> DataFrame:
    """Each row once for every region (``CUBE``) that has positions within ``reach_m`` of its own.

    Regions are cubes of ``edge`` Earth radii.  ``home`` marks the row of the region in which the position
    lies: there it meets all rows within reach.  Most positions are in one region only.
    """
    line, at_home = _straight(reach_m), F.lit(True)
    for axis, name in zip(_axes(lat, lon), CUBE):
        at_home = at_home & (F.col(name) == F.floor(axis / edge))
        df = df.withColumn(name, F.explode(F.sequence(F.floor((axis - line) / edge), F.floor((axis + line) / edge))))
    return df.withColumn(home, at_home)


def _cubes_around(df: DataFrame, lat: str, lon: str, reach_m: float) -> DataFrame:
    """Each row once for its own cube and each of the 26 around it."""
    near = df.select("*", *_cube(lat, lon, reach_m))
    for axis in CUBE:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return near


def within_radius(a: DataFrame, b: DataFrame, a_position: tuple[str, str], b_position: tuple[str, str],
                  radius_m: float, distance: str = "distance_m") -> DataFrame:
    """All pairs of rows of ``a`` and ``b`` whose positions are at most ``radius_m`` apart, with their distance.

    Column names of ``a`` and ``b`` must differ.  Rows without a position have no partner.  ``b`` should be
    the larger side: rows of ``a`` are the ones that look into 27 cubes.
    """
    for_a = _cubes_around(a.dropna(subset=list(a_position)), *a_position, radius_m)
    for_b = b.dropna(subset=list(b_position)).select("*", *_cube(*b_position, radius_m))
    return (for_a.join(for_b, list(CUBE)).drop(*CUBE)
            .withColumn(distance, great_circle_m(*a_position, *b_position)).where(F.col(distance) <= radius_m))


def nearest_centres(spark: SparkSession, positions: DataFrame, centres: DataFrame, k: int = 1,
                    first_reach_m: float = FIRST_REACH_M) -> DataFrame:
    """``plat, plon, nearest`` for each distinct position: its ``k`` nearest centres, nearest first.

    ``positions`` has the columns ``plat, plon``, ``centres`` has ``code, name, Lat, Long``.  Each entry is a
    struct ``distance_m, code, name, lat, lon``; equal distances are ordered by code, then name.

    A position is settled once ``k`` centres lie within the reach, since any other centre is farther
    than that.  The rest look again with a larger reach, up to the whole globe; a position then gets
    all centres that there are, if they are fewer than ``k``.
    """
    fields = centres.select(F.struct(
        "code", "name", F.col("Lat").cast("double").alias("lat"), F.col("Long").cast("double").alias("lon")).alias("centre"))
    places = fields.select("centre", F.col("centre.lat").alias("_clat"), F.col("centre.lon").alias("_clon"))
    todo = written(spark, positions.select("plat", "plon").dropna().distinct(), "positions")
    found, reach = None, first_reach_m
    while True:
        everywhere = reach >= math.pi * EARTH_RADIUS_M
        near = within_radius(todo, places, ("plat", "plon"), ("_clat", "_clon"), min(reach, 4 * EARTH_RADIUS_M))
        entry = F.struct("distance_m", "centre.code", "centre.name", "centre.lat", "centre.lon")
        order = Window.partitionBy("plat", "plon").orderBy("entry")
        near = near.select("plat", "plon", entry.alias("entry")).withColumn("_rank", F.row_number().over(order))
        best = near.where(F.col("_rank") <= k).groupBy("plat", "plon").agg(
            F.array_sort(F.collect_list("entry")).alias("nearest"))
        seen = written(spark, todo.join(best, ["plat", "plon"], "left"), "nearest")
        settled = F.lit(True) if everywhere else F.coalesce(F.size("nearest") >= k, F.lit(False))
        part = seen.where(settled & F.col("nearest").isNotNull())
        found = part if found is None else found.unionByName(part)
        todo = seen.where(~settled).select("plat", "plon")
        if everywhere or todo.isEmpty():
            return found
        reach *= GROWTH
