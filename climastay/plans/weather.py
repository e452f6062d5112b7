"""Weather rollups: station-month, department-month and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.functions.dates import iso_date, month_text, year_text
from climastay.functions.units import fahrenheit_to_celsius
from climastay.operators.nearest import tag_nearest
from climastay.operators.rollup import rollup, spec_aggregates
from climastay.plans.gazetteer import usable_centres
from climastay.plans.observations import mask_missing_codes, observations_validate, read_observations
from climastay.schema import (
    DEFAULT_YEARS, FAHRENHEIT_MEASURES, FRENCH_NAME_MARK, WEATHER_COLUMNS, WEATHER_KEYS,
    WEATHER_MEASURES, WEATHER_SPEC,
)
from climastay.sources.tables import written

STATION_MONTH_KEYS = ("STATION", "LATITUDE", "LONGITUDE", "YEAR", "MO")

# Daily maximum from which a day counts as hot, in °F (30 °C).
HOT_DAY_F = 86.0
MIN_SPELL_DAYS = 3


def is_french(name: str = "NAME") -> F.Column:
    """A station summary from France: its NAME contains ', FR' (case-sensitive, anywhere)."""
    return F.col(name).contains(FRENCH_NAME_MARK)


def french_days(obs: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """French daily summaries with a real ``yyyy-MM-dd`` DATE in ``years``, plus ``YEAR`` and ``MO``.

    The text range on DATE is redundant with the exact date test but lets the
    Parquet reader skip row groups outside the years (``PushedFilters``).
    """
    first, last = f"{years.start:04d}-01-01", f"{years.stop - 1:04d}-12-31"
    day = iso_date("DATE")
    return (
        obs.filter(is_french() & (F.col("DATE") >= first) & (F.col("DATE") <= last))
        .withColumn("_day", day)
        .filter(F.col("_day").isNotNull() & F.year("_day").between(years.start, years.stop - 1))
        .withColumns({"YEAR": year_text("_day"), "MO": month_text("_day")})
    )


def station_months(days: DataFrame, extrema: str = "numeric") -> DataFrame:
    """Level 1: per station, position, year and month, the measure spec and the day count."""
    return days.select(*STATION_MONTH_KEYS, *WEATHER_MEASURES).groupBy(*STATION_MONTH_KEYS).agg(
        *spec_aggregates(WEATHER_SPEC, extrema), F.count(F.lit(1)).alias("days")
    )


def department_months(stations_by_month: DataFrame, centres: DataFrame, extrema: str = "numeric") -> DataFrame:
    """Level 2: station-months tagged with their nearest centre, rolled up per department-month.

    Each station-month weighs once.  Temperatures are converted to Celsius after
    both levels.  A station-month without a position forms the null department.
    The station-months are written once, so the daily feed is read a single time for
    the positions that are searched and for the measures.
    """
    stations_by_month = written(stations_by_month.sparkSession, stations_by_month, "station-months")
    tagged = tag_nearest(stations_by_month, centres, "LATITUDE", "LONGITUDE",
                         name_out="DEPARTEMENT", code_out="DEPNUM")
    dept = rollup(tagged, WEATHER_KEYS, WEATHER_SPEC, extrema)
    return dept.withColumns({c: fahrenheit_to_celsius(c) for c in FAHRENHEIT_MEASURES}).select(*WEATHER_COLUMNS)


def monthly_weather(obs: DataFrame, centres: DataFrame, masked: bool = False,
                    years: range = DEFAULT_YEARS, extrema: str = "numeric") -> DataFrame:
    """Department-month weather from raw daily summaries and usable centres.

    With ``masked=True`` coded missing values become null before level 1 instead of
    being averaged as data.  ``extrema="text"`` reproduces exports that compared
    MAX, GUST, MXSPD and MIN as text at both levels.
    """
    days = french_days(obs, years)
    if masked:
        days = mask_missing_codes(days)
    return department_months(station_months(days, extrema), centres, extrema)


def monthly_weather_from_text(obs_text: DataFrame, centres_text: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Department-month weather from all-text inputs, such as CSV exports.

    Positions and measures are cast to doubles (text that is not a number becomes
    null); the centre gazetteer is normalised from its DMS text.
    """
    from climastay.plans.gazetteer import normalize_centres
    from climastay.sources.csv import coerce_numeric

    obs = coerce_numeric(obs_text, ("LATITUDE", "LONGITUDE") + WEATHER_MEASURES)
    centres = normalize_centres(centres_text).filter(F.col("Lat").isNotNull() & F.col("Long").isNotNull())
    return monthly_weather(obs, centres, years=years)


def station_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First level of the monthly weather: French station summaries per station and month (°F)."""
    return station_months(french_days(read_observations(spark, tables_dir)))


def department_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French daily summaries rolled up to department and month in two levels, in Celsius."""
    return monthly_weather(read_observations(spark, tables_dir), usable_centres(spark, tables_dir))


def department_monthly_weather_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-month weather with coded missing measures excluded."""
    return monthly_weather(read_observations(spark, tables_dir), usable_centres(spark, tables_dir), masked=True)


def department_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting stations and station positions per department and month."""
    sm = written(spark, station_monthly_weather(spark, tables_dir).select(*STATION_MONTH_KEYS), "station-months")
    tagged = tag_nearest(sm, usable_centres(spark, tables_dir), "LATITUDE", "LONGITUDE",
                         name_out="DEPARTEMENT", code_out="DEPNUM")
    return tagged.groupBy(*WEATHER_KEYS).agg(
        F.count_distinct("STATION").alias("stations"),
        F.count(F.lit(1)).alias("positions"),
    )


def department_annual_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-month weather rolled up to department and year."""
    monthly = department_monthly_weather(spark, tables_dir)
    return monthly.groupBy("DEPARTEMENT", "DEPNUM", "YEAR").agg(
        F.avg("TEMP").alias("TEMP"), F.sum("PRCP").alias("PRCP"),
        F.max("MAX").alias("MAX"), F.min("MIN").alias("MIN"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def climate_normals(masked_monthly: DataFrame) -> DataFrame:
    """Per department and calendar month: mean TEMP and PRCP over the years, and the year count."""
    return masked_monthly.groupBy("DEPARTEMENT", "DEPNUM", "MO").agg(
        F.avg("TEMP").alias("TEMP_NORMAL"), F.avg("PRCP").alias("PRCP_NORMAL"),
        F.count("TEMP").cast("int").alias("years"),
    )


def department_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate normal of each department per calendar month over 2010-2019."""
    return climate_normals(department_monthly_weather_masked(spark, tables_dir))


def department_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-month temperature as a departure from the department's calendar-month normal.

    The normal is the mean over the years of the same department and calendar month.
    """
    monthly = department_monthly_weather_masked(spark, tables_dir).filter(F.col("TEMP").isNotNull())
    normal = F.avg("TEMP").over(Window.partitionBy("DEPARTEMENT", "DEPNUM", "MO"))
    return monthly.withColumn("TEMP_NORMAL", normal).select(
        *WEATHER_KEYS, "TEMP", "TEMP_NORMAL", (F.col("TEMP") - F.col("TEMP_NORMAL")).alias("TEMP_ANOMALY")
    )


def hottest_departments_by_month(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` warmest departments of each month (masked monthly weather)."""
    monthly = department_monthly_weather_masked(spark, tables_dir).filter(
        F.col("DEPARTEMENT").isNotNull() & F.col("TEMP").isNotNull()
    )
    w = Window.partitionBy("YEAR", "MO").orderBy(F.col("TEMP").desc(), F.col("DEPNUM"), F.col("DEPARTEMENT"))
    return monthly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        "YEAR", "MO", F.col("rank").cast("int"), "DEPARTEMENT", "DEPNUM", "TEMP"
    )


def department_months_without_weather(spark: SparkSession, tables_dir: str,
                                      years: range = DEFAULT_YEARS) -> DataFrame:
    """Department-months of the covered years for which the monthly weather has no row."""
    depts = usable_centres(spark, tables_dir).select(F.col("code").alias("DEPNUM"), F.col("name").alias("DEPARTEMENT")).distinct()
    months = F.explode(F.sequence(F.lit(0), F.lit(12 * len(years) - 1))).alias("_i")
    grid = depts.select("DEPNUM", "DEPARTEMENT", months).select(
        "DEPNUM", "DEPARTEMENT",
        F.lpad((F.lit(years.start) + F.floor(F.col("_i") / 12)).cast("string"), 4, "0").alias("YEAR"),
        F.lpad((F.col("_i") % 12 + 1).cast("string"), 2, "0").alias("MO"),
    )
    weather = department_monthly_weather(spark, tables_dir).select(*WEATHER_KEYS)
    return grid.join(weather, ["DEPNUM", "DEPARTEMENT", "YEAR", "MO"], "left_anti")


def french_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated summaries (coded values as null) of French stations."""
    return observations_validate(spark, tables_dir).filter(is_french())


def tagged_french_valid(spark: SparkSession, tables_dir: str, years: range | None = None) -> DataFrame:
    """French validated summaries with the nearest department of their position.

    The search runs once per distinct position; the tagged positions are written
    to the shared folder and joined back to the rows, which Spark does by broadcast while they are few.  Finding the positions costs a second, narrow
    scan of the feed (position and filter columns only), far cheaper than searching
    per daily row.
    """
    rows = french_valid(spark, tables_dir)
    if years is not None:
        rows = rows.filter(F.year("DATE").between(years.start, years.stop - 1))
    return tag_nearest(rows, usable_centres(spark, tables_dir), "LATITUDE", "LONGITUDE",
                       name_out="DEPARTEMENT", code_out="DEPNUM")


def daily_department_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French summaries per department and day: mean of station-day means, extremes, stations.

    A station has one station-day per department and day, so counting these counts stations.
    """
    rows = tagged_french_valid(spark, tables_dir)
    station_days = rows.groupBy("DEPARTEMENT", "DEPNUM", "STATION", "DATE").agg(
        F.avg("TEMP").alias("TEMP"), F.max("MAX").alias("MAX"), F.min("MIN").alias("MIN")
    )
    daily = station_days.groupBy("DEPARTEMENT", "DEPNUM", "DATE").agg(
        F.avg("TEMP").alias("TEMP"), F.max("MAX").alias("MAX"), F.min("MIN").alias("MIN"),
        F.count(F.lit(1)).alias("stations"),
    )
    return daily.withColumns({c: fahrenheit_to_celsius(c) for c in ("TEMP", "MAX", "MIN")}).select(
        "DEPARTEMENT", "DEPNUM", "DATE", "TEMP", "MAX", "MIN", "stations"
    )


def department_record_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest daily maximum per department and year, with the station and day holding it."""
    rows = tagged_french_valid(spark, tables_dir, DEFAULT_YEARS).filter(F.col("MAX").isNotNull())
    best = rows.groupBy("DEPARTEMENT", "DEPNUM", year_text("DATE").alias("YEAR")).agg(
        F.min(F.struct((-F.col("MAX")).alias("neg_max"), F.col("DATE"), F.col("STATION"))).alias("_r")
    )
    return best.select(
        "DEPARTEMENT", "DEPNUM", "YEAR",
        fahrenheit_to_celsius(-F.col("_r.neg_max")).alias("record_max_c"),
        F.col("_r.STATION").alias("STATION"), F.col("_r.DATE").alias("DATE"),
    )


def department_month_temperature_quantiles(spark: SparkSession, tables_dir: str,
                                           accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily temperature per department-month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a department-month
    never has to gather its values in one place; ``accuracy`` bounds the rank error
    at ``n / accuracy``.
    """
    rows = tagged_french_valid(spark, tables_dir, DEFAULT_YEARS).filter(F.col("TEMP").isNotNull())
    rows = rows.withColumns({"YEAR": year_text("DATE"), "MO": month_text("DATE"),
                             "_c": fahrenheit_to_celsius("TEMP")})
    q = rows.groupBy(*WEATHER_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_c", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(*WEATHER_KEYS, "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_distinct_stations_per_department(spark: SparkSession, tables_dir: str,
                                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per department and year."""
    rows = tagged_french_valid(spark, tables_dir, DEFAULT_YEARS)
    return rows.groupBy("DEPARTEMENT", "DEPNUM", year_text("DATE").alias("YEAR")).agg(
        F.approx_count_distinct("STATION", rsd).cast("double").alias("stations_approx")
    )


def station_daily(valid: DataFrame) -> DataFrame:
    """Per station and day: greatest MAX and mean TEMP over the day's rows (non-null only)."""
    return valid.groupBy("STATION", "DATE").agg(F.max("MAX").alias("day_max"), F.avg("TEMP").alias("day_temp"))


def heatwave_spells(valid: DataFrame, hot_f: float = HOT_DAY_F, min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per station, from validated rows.

    A station's daily maximum is the greatest non-null MAX of its rows that day; a
    day is hot at ``hot_f`` °F or more.  Gaps-and-islands: hot days minus their rank
    within the station give a constant per run of consecutive dates, so a missing or
    cooler day ends a run.  The window holds one row per station-day.
    """
    days = station_daily(valid).filter(F.col("day_max") >= hot_f)
    w = Window.partitionBy("STATION").orderBy("DATE")
    islands = days.withColumn("_run", F.date_sub(F.col("DATE"), F.row_number().over(w)))
    spells = islands.groupBy("STATION", "_run").agg(
        F.min("DATE").alias("start_date"), F.max("DATE").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("day_max").alias("_peak"),
    ).filter(F.col("days") >= min_days)
    return spells.select("STATION", "start_date", "end_date", "days",
                         fahrenheit_to_celsius("_peak").alias("peak_max_c"))


def station_heatwave_spells(spark: SparkSession, tables_dir: str, hot_f: float = HOT_DAY_F,
                            min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per station of the validated feed."""
    return heatwave_spells(observations_validate(spark, tables_dir), hot_f, min_days)


def station_rolling_week_temperature(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of each station's daily mean temperature (°F).

    The window ranges over calendar days, so missing days are skipped and each day
    weighs once.
    """
    daily = station_daily(observations_validate(spark, tables_dir)).filter(F.col("day_temp").isNotNull())
    daily = daily.withColumn("_d", F.unix_date("DATE"))
    w = Window.partitionBy("STATION").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "STATION", "DATE", F.avg("day_temp").over(w).alias("temp_7d_f"),
        F.count("day_temp").over(w).cast("int").alias("days_in_window"),
    )
