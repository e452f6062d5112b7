"""Station registry: department tagging, distances, cleaning and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.operators.nearest import tag_nearest
from climastay.operators.sphere import nearest_centres
from climastay.plans.gazetteer import distinct_centres, usable_centres
from climastay.plans.observations import read_observations
from climastay.plans.weather import is_french
from climastay.schema import FRENCH_COUNTRY
from climastay.sources.tables import read_table

STATION_COLUMNS = ("station", "name", "country", "lat", "lon", "elev", "begin", "end")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def french_stations(stations: DataFrame) -> DataFrame:
    """Registry rows whose country is exactly FR (case-sensitive, no trimming)."""
    return stations.filter(F.col("country") == FRENCH_COUNTRY)


def tag_stations(stations: DataFrame, centres: DataFrame, with_distance: bool = False) -> DataFrame:
    """French registry rows with the name and code of the nearest centre (null without a position)."""
    return tag_nearest(french_stations(stations), centres, "lat", "lon", name_out="departement",
                       code_out="depNum", distance_out="distance_m" if with_distance else None)


def station_department_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French stations of the registry tagged with the department whose centre is nearest."""
    tagged = tag_stations(read_stations(spark, tables_dir), usable_centres(spark, tables_dir))
    return tagged.select(*STATION_COLUMNS, "departement", "depNum")


def station_centroid_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged French stations with their distance to the assigned centre, in metres."""
    tagged = tag_stations(read_stations(spark, tables_dir), usable_centres(spark, tables_dir), with_distance=True)
    return tagged.select("station", "lat", "lon", "departement", "depNum", "distance_m")


def station_nearest_departments_k3(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest department centres of each French station position, ranked."""
    positions = french_stations(read_stations(spark, tables_dir)).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("station", "lat", "lon").distinct()
    found = nearest_centres(spark, positions.select(F.col("lat").alias("plat"), F.col("lon").alias("plon")),
                            distinct_centres(spark, tables_dir), k)
    ranked = positions.join(found, (F.col("lat") == F.col("plat")) & (F.col("lon") == F.col("plon"))).select(
        "station", "lat", "lon", F.posexplode("nearest"))
    return ranked.select(
        "station", "lat", "lon", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.code").alias("depNum"), F.col("col.name").alias("departement"),
        F.col("col.distance_m").alias("distance_m"),
    )


def department_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: registry stations it receives, and their mean and greatest distance."""
    depts = usable_centres(spark, tables_dir).select(
        F.col("code").alias("depNum"), F.col("name").alias("departement")
    ).distinct()
    dist = station_centroid_distance(spark, tables_dir)
    per = dist.groupBy("depNum", "departement").agg(
        F.count_distinct("station").alias("stations"), F.avg("distance_m").alias("mean_distance_m"),
        F.max("distance_m").alias("max_distance_m"),
    )
    return depts.join(per, ["depNum", "departement"], "left").select(
        "depNum", "departement", F.coalesce(F.col("stations"), F.lit(0)).cast("bigint").alias("stations"),
        "mean_distance_m", "max_distance_m",
    )


def station_registry_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, cleaned registry row per station id.

    The current row has the greatest begin, then end, then the smallest name, lat,
    lon (nulls last).  Country is trimmed and upper-cased; a position that is
    missing, out of range or (0, 0) becomes null; validity bounds become dates.
    ``positions`` counts the distinct positions over all rows of the station.  A
    station has few registry rows, so the ranking window stays small per key.
    """
    reg = read_stations(spark, tables_dir)
    w = Window.partitionBy("station").orderBy(
        F.col("begin").desc_nulls_last(), F.col("end").desc_nulls_last(), F.col("name").asc_nulls_last(),
        F.col("lat").asc_nulls_last(), F.col("lon").asc_nulls_last(),
    )
    current = reg.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") == 1)
    positions = reg.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("station").agg(
        F.count_distinct("lat", "lon").cast("int").alias("positions")
    )
    lat, lon = F.col("lat"), F.col("lon")
    bad = (
        lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
        | ((lat == 0) & (lon == 0))
    )
    return current.join(positions, "station", "left").select(
        "station", "name", F.upper(F.trim("country")).alias("country"),
        F.when(~bad, lat).alias("lat"), F.when(~bad, lon).alias("lon"), "elev",
        F.try_to_date("begin", "yyyyMMdd").alias("begin_date"),
        F.try_to_date("end", "yyyyMMdd").alias("end_date"),
        F.coalesce(F.col("positions"), F.lit(0)).cast("int").alias("positions"),
    )


def french_station_set_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids French by only one of the two rules: name suffix or registry country."""
    by_name = read_observations(spark, tables_dir).filter(is_french()).select(
        F.col("STATION").alias("station")).distinct().withColumn("in_name_set", F.lit(True))
    by_country = french_stations(read_stations(spark, tables_dir)).select("station").distinct().withColumn(
        "in_country_set", F.lit(True))
    both = by_name.join(by_country, "station", "full")
    return both.select(
        "station", F.coalesce("in_name_set", F.lit(False)).alias("in_name_set"),
        F.coalesce("in_country_set", F.lit(False)).alias("in_country_set"),
    ).filter(~(F.col("in_name_set") & F.col("in_country_set")))
