"""Hotel-nights series: catalogue selection, wide-to-long values and the night tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.functions.text import PLAIN_NUMBER_PATTERN, ZONE_LABEL_PATTERN, plain_number, zone_code, zone_name
from climastay.operators.dedup import latest_per_key
from climastay.operators.wide import month_columns, month_periods, pivot_periods, unpivot_months
from climastay.schema import DEFAULT_YEARS, MONTHLY_PERIODICITY, NIGHTS_INDICATOR
from climastay.sources.tables import read_table

# Coded cells of the statistical exports: not available, secret.
CODED_CELLS = ("nd", "s")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def read_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_values")


def monthly_night_series(catalog: DataFrame) -> DataFrame:
    """Monthly hotel-nights series of the catalogue, with the columns renamed for the jobs."""
    return catalog.filter(
        (F.col("periodicity") == MONTHLY_PERIODICITY) & F.col("indicator").contains(NIGHTS_INDICATOR)
    ).select(
        "idBank",
        F.col("zone").alias("departement"),
        "residence",
        F.col("indicator").alias("indicateur"),
    )


def series_catalog_monthly_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hotel-nights series of the catalogue with renamed columns."""
    return monthly_night_series(read_catalog(spark, tables_dir))


def values_long(values: DataFrame) -> DataFrame:
    """One row per series row and month whose cell is a plain number: idBank, period, value."""
    cells = unpivot_months(values, ["idBank"], cell="_cell")
    return cells.filter(F.col("_cell").rlike(PLAIN_NUMBER_PATTERN)).select(
        "idBank", "period", plain_number("_cell").alias("value")
    )


def series_values_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide monthly series values as one numeric row per series and month."""
    return values_long(read_values(spark, tables_dir))


def department_series(catalog: DataFrame, label_pattern: str = ZONE_LABEL_PATTERN) -> DataFrame:
    """Monthly night series of departments: ``idBank``, department name and residence."""
    return monthly_night_series(catalog).select(
        "idBank", zone_name("departement", label_pattern).alias("departement"), "residence"
    ).filter(F.col("departement").isNotNull())


def hotel_groups(catalog: DataFrame, values: DataFrame) -> DataFrame:
    """Departments and residences with a monthly night series, whether or not it holds a number."""
    return department_series(catalog).join(values.select("idBank"), "idBank", "left_semi").select(
        "departement", "residence").distinct()


def nights_long(catalog: DataFrame, values: DataFrame, label_pattern: str = ZONE_LABEL_PATTERN) -> DataFrame:
    """Hotel nights by department, residence and period (long form of the hotel table).

    Values of the monthly night series are joined to the catalogue on ``idBank``
    (an inner join: repeated ids on either side multiply), zone labels are reduced
    to the department name, other zones drop, and the values are summed per
    department, residence and month.  A combination without any numeric cell has
    no row.
    """
    series = department_series(catalog, label_pattern)
    cells = values_long(values)
    return (
        cells.join(series, "idBank")
        .groupBy("departement", "residence", "period")
        .agg(F.sum("value").alias("nights"))
    )


def hotel_nights_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel nights by department, residence and month in long form."""
    return nights_long(read_catalog(spark, tables_dir), read_values(spark, tables_dir))


def nights_by_residence(catalog: DataFrame, values: DataFrame, years: range = DEFAULT_YEARS,
                        months: range = range(1, 13)) -> DataFrame:
    """Wide hotel table: one row per department and residence, one column per ``yyyy-MM``.

    A month without any numeric value is null.  ``months=range(1, 12)`` leaves out
    December, as an earlier version of this table did.
    """
    periods = month_periods(years, months)
    wide = pivot_periods(nights_long(catalog, values), ["departement", "residence"], "period", "nights", periods)
    # Groups without any numeric cell keep their row, with nulls throughout.
    groups = hotel_groups(catalog, values)
    return groups.withColumnsRenamed({"departement": "_d", "residence": "_r"}).join(
        wide, F.col("_d").eqNullSafe(F.col("departement")) & F.col("_r").eqNullSafe(F.col("residence")), "left",
    ).select(F.col("_d").alias("departement"), F.col("_r").alias("residence"), *periods)


def hotel_nights_by_residence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel nights per department and residence, with one column per month of 2010 to 2019."""
    return nights_by_residence(read_catalog(spark, tables_dir), read_values(spark, tables_dir))


def fill_series_gaps(values: DataFrame) -> DataFrame:
    """``idBank, period, value, estimate``: every month between the first and last value of a series.

    A repeated series counts with its greatest value of a month.  A month without a value has an
    estimate: the mean of the values one year before and after, or the only one of them.
    Estimates don't feed other estimates.
    """
    month = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 6, 2).cast("int") - 1
    known = values_long(values).groupBy("idBank", month.alias("_at")).agg(F.max("value").alias("_known"))
    # Each value brings the months up to the next one, so all steps share one partitioning by series.
    by_series = Window.partitionBy("idBank").orderBy("_at")
    last = F.coalesce(F.lead("_at").over(by_series) - 1, F.col("_at"))
    months = known.withColumn("_last", last).select(
        "idBank", F.explode(F.sequence("_at", "_last")).alias("_month"), "_at", "_known",
    ).select("idBank", "_month", F.when(F.col("_month") == F.col("_at"), F.col("_known")).alias("value"))
    by_month = Window.partitionBy("idBank").orderBy("_month")
    before, after = F.lag("value", 12).over(by_month), F.lead("value", 12).over(by_month)
    around = months.withColumns({"_before": before, "_after": after})
    mean = (F.coalesce("_before", "_after") + F.coalesce("_after", "_before")) / 2
    period = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1)
    return around.select("idBank", period.alias("period"), "value", F.when(F.col("value").isNull(), mean).alias("estimate"))


def nights_with_gaps_filled(catalog: DataFrame, values: DataFrame) -> DataFrame:
    """Hotel nights by department, residence and period, reported and with the gaps of single series filled.

    Each series counts once per department and residence.  ``gaps`` counts the series without a
    value in the month, ``open_gaps`` those of them without an estimate.
    """
    gap = F.col("value").isNull()
    return fill_series_gaps(values).join(department_series(catalog).distinct(), "idBank").groupBy(
        "departement", "residence", "period").agg(
        F.sum("value").alias("reported"), F.count_if(gap).alias("gaps"),
        F.count_if(gap & F.col("estimate").isNull()).alias("open_gaps"),
        F.sum(F.coalesce("value", "estimate")).alias("nights"))


def hotel_nights_gaps_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel nights per department, residence and month that a missing or secret figure doesn't lower."""
    return nights_with_gaps_filled(read_catalog(spark, tables_dir), read_values(spark, tables_dir))


def series_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series ids present in only one of the catalogue and values tables."""
    cat = read_catalog(spark, tables_dir).select(F.col("idBank")).distinct().withColumn("_c", F.lit(True))
    val = read_values(spark, tables_dir).select(F.col("idBank")).distinct().withColumn("_v", F.lit(True))
    both = cat.join(val, "idBank", "full")
    return both.filter(F.col("_c").isNull() | F.col("_v").isNull()).select(
        "idBank", F.when(F.col("_c").isNull(), F.lit("no_catalog")).otherwise(F.lit("no_values")).alias("side")
    )


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct zone labels of the catalogue with parsed department code and name."""
    cat = read_catalog(spark, tables_dir)
    zones = cat.groupBy("zone").agg(F.count_distinct("idBank").alias("series"))
    code, name = zone_code("zone"), zone_name("zone")
    return zones.select(
        "zone",
        F.when(code.isNotNull(), F.lit("department")).otherwise(F.lit("other")).alias("kind"),
        code.alias("code"), name.alias("name"), "series",
    )


def series_cell_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: rows and month cells that are numbers, missing, coded or malformed."""
    values = read_values(spark, tables_dir).where(F.col("idBank").isNotNull())
    cells = unpivot_months(values, ["idBank"], cell="_cell")
    c = F.col("_cell")
    numeric = c.rlike(PLAIN_NUMBER_PATTERN)
    missing = c.isNull() | (F.trim(c) == "")
    coded = c.isin(*CODED_CELLS)
    kind = F.when(missing, F.lit("missing")).when(numeric, F.lit("numeric")).when(coded, F.lit("coded")).otherwise(
        F.lit("other")
    )
    counted = cells.withColumn("_kind", kind).groupBy("idBank").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count(F.when(F.col("_kind") == k, F.lit(1))).alias(k) for k in ("numeric", "missing", "coded", "other")],
    )
    # Each row gives one cell per month column, so the rows need no second scan.
    rows = (F.col("cells") / len(month_columns(values))).cast("long").alias("rows")
    return counted.select("idBank", rows, "cells", "numeric", "missing", "coded", "other")


def hotel_nights_annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total hotel nights per department, residence and year, with the month count."""
    long = hotel_nights_long(spark, tables_dir)
    return long.groupBy("departement", "residence", F.substring("period", 1, 4).alias("year")).agg(
        F.sum("nights").alias("nights"), F.count(F.lit(1)).cast("int").alias("months")
    )


def residence_pivot(long: DataFrame) -> DataFrame:
    """Per department and period: France, Étranger and Ensemble nights side by side."""
    wanted = long.filter(F.col("residence").isin("France", "Étranger", "Ensemble"))
    return wanted.groupBy("departement", "period").agg(
        F.max(F.when(F.col("residence") == "France", F.col("nights"))).alias("france"),
        F.max(F.when(F.col("residence") == "Étranger", F.col("nights"))).alias("foreign"),
        F.max(F.when(F.col("residence") == "Ensemble", F.col("nights"))).alias("total"),
    )


def foreign_share_of_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of nights spent by foreign residents per department and month."""
    p = residence_pivot(hotel_nights_long(spark, tables_dir))
    return p.filter(F.col("foreign").isNotNull() & (F.col("total") > 0)).select(
        "departement", "period", "foreign", "total", (F.col("foreign") / F.col("total")).alias("foreign_share")
    )


def residence_total_consistency(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Department-months where all-resident nights differ from French plus foreign nights."""
    p = residence_pivot(hotel_nights_long(spark, tables_dir))
    gap = F.col("total") - (F.col("france") + F.col("foreign"))
    return (
        p.filter(F.col("france").isNotNull() & F.col("foreign").isNotNull() & F.col("total").isNotNull())
        .withColumn("gap", gap)
        .filter(F.abs(F.col("gap")) > tolerance * F.abs(F.col("total")))
        .select("departement", "period", "france", "foreign", "total", "gap")
    )


def nights_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of nights against the same month one year earlier, per department and residence."""
    long = hotel_nights_long(spark, tables_dir)
    prev = long.select(
        F.col("departement").alias("_d"), F.col("residence").alias("_r"),
        F.concat((F.substring("period", 1, 4).cast("int") + 1).cast("string"), F.lit("-"),
                 F.substring("period", 6, 2)).alias("_p"),
        F.col("nights").alias("nights_prev"),
    )
    cur = long.filter(F.substring("period", 1, 4).between("2011", "2019"))
    joined = cur.join(
        prev,
        (F.col("departement") == F.col("_d")) & (F.col("residence") == F.col("_r")) & (F.col("period") == F.col("_p")),
        "left",
    )
    ratio = F.when(F.col("nights_prev").isNotNull() & (F.col("nights_prev") != 0),
                   F.col("nights") / F.col("nights_prev") - 1)
    return joined.select("departement", "residence", "period", "nights", "nights_prev", ratio.alias("change_ratio"))


def top_departments_by_nights(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` departments with most all-resident nights in each month."""
    long = hotel_nights_long(spark, tables_dir).filter(F.col("residence") == "Ensemble")
    w = Window.partitionBy("period").orderBy(F.col("nights").desc(), F.col("departement"))
    return long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        "period", F.col("rank").cast("int"), "departement", "nights"
    )


def nights_seasonal_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest month of each year per department and residence, with the year's total."""
    long = hotel_nights_long(spark, tables_dir)
    best = F.max(F.struct(F.col("nights"), F.negative(F.unix_date(F.to_date(F.concat("period", F.lit("-01")))))
                          .alias("_early"), F.col("period")))
    return long.groupBy("departement", "residence", F.substring("period", 1, 4).alias("year")).agg(
        best.alias("_b"), F.sum("nights").alias("year_nights")
    ).select("departement", "residence", "year", F.col("_b.period").alias("peak_period"),
             F.col("_b.nights").alias("peak_nights"), "year_nights")


def revision_releases(revisions: DataFrame) -> DataFrame:
    """Releases whose value is a plain number, typed."""
    return revisions.filter(F.col("value").rlike(PLAIN_NUMBER_PATTERN)).select(
        "idBank", "period", plain_number("value").alias("value"), "published_at", "revision"
    )


def upsert_revisions(base_long: DataFrame, releases: DataFrame) -> DataFrame:
    """Long series table with the latest release of each series-month replacing the base.

    The base keeps its greatest value per series-month.  A release wins by
    ``published_at``, then ``revision``, then ``value``; applying the same releases
    again yields the same table.
    """
    base = base_long.groupBy("idBank", "period").agg(F.max("value").alias("value")).select(
        "idBank", "period", "value", F.lit("base").alias("source"), F.lit(0).alias("revision"),
        F.lit(None).cast("timestamp").alias("published_at"), F.lit(0).alias("_rank"),
    )
    rel = releases.select(
        "idBank", "period", "value", F.lit("revision").alias("source"), F.col("revision").cast("int"),
        "published_at", F.lit(1).alias("_rank"),
    )
    both = base.unionByName(rel)
    best = latest_per_key(both, ("idBank", "period"), ("_rank", "published_at", "revision", "value"))
    return best.select("idBank", "period", "value", "source", F.col("revision").cast("int"))


def series_revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long series table after merging all later releases of monthly values."""
    base = series_values_long(spark, tables_dir)
    releases = revision_releases(read_table(spark, tables_dir, "series_revisions"))
    return upsert_revisions(base, releases)
