"""The whole project from its raw text exports to monthly weather with hotel nights.

Exports stand in one folder: ``dept_centres``, ``series_catalog`` and ``series_values`` separated by ``;``,
``stations`` and ``observations/<year>`` by commas, all with the headers that their publishers give them.
Each stage reads only exports and text files that earlier stages wrote, as if they ran on
different machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climastay.plans.enrichment import enrich_from_wide
from climastay.plans.gazetteer import normalize_centres
from climastay.plans.hotels import nights_by_residence
from climastay.plans.stations import STATION_COLUMNS, tag_stations
from climastay.plans.weather import monthly_weather
from climastay.schema import DEFAULT_YEARS, WEATHER_MEASURES
from climastay.sources.csv import coerce_numeric, read_text_cells
from climastay.sources.sinks import refuse_existing, write_once, write_single_csv, write_text_cells

# Headers of the exports, and the names that the jobs use for them.
CENTRE_HEADERS = {"Nº": "code", "Département": "name"}
CATALOG_HEADERS = {"Périodicité": "periodicity", "Indicateur": "indicator", "Zone géographique": "zone",
                   "Pays de résidence des touristes": "residence"}
VALUE_HEADERS = {"Libellé": "label", "Période": "coverage"}


def weather_nights_from_exports(spark: SparkSession, exports: str, out_dir: str, years: range = DEFAULT_YEARS,
                                year_folder: str = "{year}") -> DataFrame:
    """Run all stages and return the result as it stands in its CSV file ``<out_dir>/result``.

    An existing result is refused before any work.  A run that failed can be started again with the same
    folders: stages whose files are complete are not repeated.  Every year needs its folder, also
    one without rows, so a missing delivery is noticed.
    """
    exports, out = exports.rstrip("/"), out_dir.rstrip("/")
    refuse_existing(spark, f"{out}/result")

    def stage(name: str, result) -> DataFrame:
        return read_text_cells(spark, write_once(spark, f"{out}/{name}", lambda path: write_text_cells(result(), path)))

    def centres() -> DataFrame:
        return normalize_centres(read_text_cells(spark, f"{exports}/dept_centres", ";").withColumnsRenamed(CENTRE_HEADERS))

    usable = coerce_numeric(stage("centres", centres), ("Lat", "Long")).dropna(subset=["Lat", "Long"])

    def stations() -> DataFrame:
        registry = coerce_numeric(read_text_cells(spark, f"{exports}/stations"), ("lat", "lon", "elev"))
        return tag_stations(registry, usable).select(*STATION_COLUMNS, "departement", "depNum")

    def weather() -> DataFrame:
        days = read_text_cells(spark, [f"{exports}/observations/{year_folder.format(year=year)}" for year in years])
        return monthly_weather(coerce_numeric(days, ("LATITUDE", "LONGITUDE", *WEATHER_MEASURES)), usable, years=years)

    def hotels() -> DataFrame:
        catalog = read_text_cells(spark, f"{exports}/series_catalog", ";").withColumnsRenamed(CATALOG_HEADERS)
        values = read_text_cells(spark, f"{exports}/series_values", ";").withColumnsRenamed(VALUE_HEADERS)
        return nights_by_residence(catalog, values, years)

    stage("stations", stations)
    by_month = coerce_numeric(stage("weather", weather), WEATHER_MEASURES)
    nights = stage("hotels", hotels)
    result = enrich_from_wide(by_month, nights)
    write_single_csv(result, f"{out}/result")
    columns = [(name, kind) for name, kind in result.dtypes if kind != "string"]
    return coerce_numeric(read_text_cells(spark, f"{out}/result"), [name for name, _ in columns])
