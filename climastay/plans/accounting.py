"""What becomes of every input of the weather-with-nights table: used, or lost and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.functions.dates import iso_date
from climastay.functions.text import is_plain_number, zone_name
from climastay.operators.wide import unpivot_months
from climastay.plans.hotels import monthly_night_series, read_catalog, read_values
from climastay.plans.observations import read_observations
from climastay.plans.weather import department_monthly_weather, is_french
from climastay.schema import DEFAULT_YEARS, RESIDENCE_COLUMNS

OBSERVATION_OUTCOMES = ("not_french", "bad_date", "other_years", "no_department", "used")
CELL_OUTCOMES = ("no_number", "no_catalog", "not_nights", "not_department", "other_residence", "no_weather", "used")


def _tally(rows: DataFrame, source: str, outcomes: Sequence[str], lost: Sequence[Column], weight: Column) -> DataFrame:
    """``source, outcome, rows``: the first of the ``lost`` tests that holds decides; outcomes without rows count 0."""
    outcome = F.coalesce(*[F.when(test, F.lit(name)) for test, name in zip(lost, outcomes, strict=False)], F.lit(outcomes[-1]))
    counted = rows.select(outcome.alias("_outcome"), weight.alias("_rows")).agg(
        *[F.coalesce(F.sum(F.when(F.col("_outcome") == name, F.col("_rows"))), F.lit(0)).alias(name) for name in outcomes])
    return counted.unpivot([], list(outcomes), "outcome", "rows").select(F.lit(source).alias("source"), "outcome", "rows")


def observation_outcomes(obs: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Number of daily summaries per outcome, repeated rows included."""
    day = iso_date("DATE")
    lost = [~F.coalesce(is_french(), F.lit(False)), day.isNull(), ~F.year(day).between(years.start, years.stop - 1),
            F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull()]
    return _tally(obs, "observations", OBSERVATION_OUTCOMES, lost, F.lit(1).cast("long"))


def hotel_cell_outcomes(values: DataFrame, catalog: DataFrame, weather: DataFrame) -> DataFrame:
    """Number of month cells of the wide series values per outcome, cells of repeated rows included.

    Where a series stands in the catalogue more than once, the row that gets furthest counts.
    Cells are counted per series and month before they meet the catalogue and the weather, so
    repeated rows never multiply.
    """
    cells = unpivot_months(values, ["idBank"]).groupBy(
        "idBank", "period", is_plain_number("cell").alias("number")).agg(F.count(F.lit(1)).alias("cells"))
    series = monthly_night_series(catalog).select(
        "idBank", zone_name("departement").alias("departement"), "residence")
    named = F.col("departement").isNotNull()
    wanted = named & F.coalesce(F.col("residence").isin(*RESIDENCE_COLUMNS), F.lit(False))
    reached = catalog.select("idBank").distinct().join(
        series.groupBy("idBank").agg(F.lit(True).alias("nights"), F.max(named).alias("named"), F.max(wanted).alias("wanted")),
        "idBank", "left").withColumn("listed", F.lit(True))
    months = weather.select(F.col("DEPARTEMENT").alias("departement"), F.concat_ws("-", "YEAR", "MO").alias("period")).distinct()
    covered = series.where(wanted).select("idBank", "departement").distinct().join(months, "departement").select(
        "idBank", "period").distinct().withColumn("weather", F.lit(True))
    rows = cells.join(reached, "idBank", "left").join(covered, ["idBank", "period"], "left")
    lost = [~F.col("number"), *[~F.coalesce(F.col(step), F.lit(False)) for step in ("listed", "nights", "named", "wanted", "weather")]]
    return _tally(rows, "hotel_cells", CELL_OUTCOMES, lost, F.col("cells"))


def weather_nights_input_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily summary and hotel figure on its way to the weather-with-nights table, counted by outcome."""
    cells = hotel_cell_outcomes(read_values(spark, tables_dir), read_catalog(spark, tables_dir),
                                department_monthly_weather(spark, tables_dir))
    return observation_outcomes(read_observations(spark, tables_dir)).unionByName(cells)
