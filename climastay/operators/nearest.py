"""Tagging rows with the nearest centre of their position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climastay.operators.sphere import nearest_centres


def tag_nearest(df: DataFrame, centres: DataFrame, lat: str, lon: str, name_out: str = "departement",
                code_out: str = "depNum", distance_out: str | None = None) -> DataFrame:
    """Add the name and code (and optionally the distance) of each row's nearest centre.

    Smallest distance wins; equal distances go to the smallest code, then name.  A row without a
    position stays, with nulls.  The search runs once per distinct position, and its written result
    is joined back; Spark knows its size and broadcasts it while it is small.
    """
    found = nearest_centres(df.sparkSession, df.select(F.col(lat).alias("plat"), F.col(lon).alias("plon")), centres)
    best = F.col("nearest")[0]
    tags = {name_out: best["name"], code_out: best["code"]} | ({distance_out: best["distance_m"]} if distance_out else {})
    tagged = found.select(F.col("plat").alias("_plat"), F.col("plon").alias("_plon"), *[c.alias(n) for n, c in tags.items()])
    joined = df.join(tagged, (F.col(lat) == F.col("_plat")) & (F.col(lon) == F.col("_plon")), "left")
    return joined.drop("_plat", "_plon")
