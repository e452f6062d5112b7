"""Department centres: normalising the gazetteer and distances between centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.functions.geo import dms_to_decimal, great_circle_m
from climastay.operators.sphere import within_radius
from climastay.sources.tables import read_table

# A department code: two or three digits, or the Corsican codes 2A and 2B.
DEPARTMENT_CODE_PATTERN = r"^(\d{2,3}|2A|2B)\z"

# Distance within which two department centres count as neighbours, in metres.
NEIGHBOUR_RADIUS_M = 100_000.0
# Buckets over which the distance matrix is spread.
PAIR_BUCKETS = 64


def normalize_centres(raw: DataFrame) -> DataFrame:
    """Gazetteer rows with a department code, with the DMS centre as decimal ``Lat``, ``Long``.

    The units sub-header and other rows without a valid code are dropped; repeated
    rows stay.  A centre that does not parse gives null coordinates and the row stays.
    """
    lat, lon = dms_to_decimal("centre")
    return raw.filter(F.col("code").rlike(DEPARTMENT_CODE_PATTERN)).select(
        "code", "name", "area", lat.alias("Lat"), lon.alias("Long")
    )


def centroid_gazetteer_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal latitude and longitude per department of the centre gazetteer."""
    return normalize_centres(read_table(spark, tables_dir, "dept_centres"))


def usable_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised centres that have both coordinates: the targets of nearest-centre search."""
    return centroid_gazetteer_normalize(spark, tables_dir).filter(
        F.col("Lat").isNotNull() & F.col("Long").isNotNull()
    )


def distinct_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_centres(spark, tables_dir).select("code", "name", "Lat", "Long").distinct()


def _sides(centres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The centres twice, with column names that end in ``_a`` and ``_b``."""
    names = {"code": "code", "name": "name", "Lat": "lat", "Long": "lon"}
    return tuple(centres.select(*[F.col(c).alias(f"{n}_{side}") for c, n in names.items()]) for side in "ab")


def centre_pairs(centres: DataFrame) -> DataFrame:
    """Distance of every ordered pair of two different centre rows.

    There are as many pairs as the square of the centres, by definition.  One side is dealt into
    buckets and the other visits each bucket, so the pairs are made in many tasks.
    """
    a, b = _sides(centres)
    every = F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))).alias("_bucket")
    paired = a.select("*", every).join(b.withColumn("_bucket", F.pmod(F.hash(*b.columns), F.lit(PAIR_BUCKETS))), "_bucket")
    same = F.struct(*a.columns) == F.struct(*[F.col(c).alias(d) for c, d in zip(b.columns, a.columns)])
    return paired.where(~same).select(
        "code_a", "name_a", "code_b", "name_b", great_circle_m("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_m"))


def department_centre_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance matrix between all department centres (ordered pairs)."""
    return centre_pairs(distinct_centres(spark, tables_dir))


def department_neighbours_within_radius(spark: SparkSession, tables_dir: str,
                                        radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Unordered pairs of departments whose centres lie within ``radius_m`` of each other."""
    a, b = _sides(distinct_centres(spark, tables_dir))
    pairs = within_radius(a, b, ("lat_a", "lon_a"), ("lat_b", "lon_b"), radius_m)
    first = F.struct("code_a", "name_a") < F.struct(F.col("code_b").alias("code_a"), F.col("name_b").alias("name_a"))
    return pairs.where(first).select("code_a", "name_a", "code_b", "name_b", "distance_m")
