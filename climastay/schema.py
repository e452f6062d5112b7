"""Column names and measure specifications shared by the jobs."""

from __future__ import annotations

# Daily measures of a station summary, in the order the monthly weather table lists them.
MEAN_MEASURES = ("TEMP", "DEWP", "SLP", "VISIB", "WDSP", "SNDP")
SUM_MEASURES = ("PRCP",)
MAX_MEASURES = ("MAX", "GUST", "MXSPD")
MIN_MEASURES = ("MIN",)

# Aggregate function per measure for both levels of the monthly weather rollup.
WEATHER_SPEC: dict[str, tuple[str, ...]] = {
    "mean": MEAN_MEASURES,
    "sum": SUM_MEASURES,
    "max": MAX_MEASURES,
    "min": MIN_MEASURES,
}

WEATHER_MEASURES = MEAN_MEASURES + SUM_MEASURES + MAX_MEASURES + MIN_MEASURES

# Measures reported in degrees Fahrenheit, converted to Celsius in the final tables.
FAHRENHEIT_MEASURES = ("TEMP", "DEWP", "MAX", "MIN")

# Codes the station feed sends instead of a missing value, per measure.
MISSING_CODES: dict[str, float] = {
    "TEMP": 9999.9,
    "DEWP": 9999.9,
    "SLP": 9999.9,
    "STP": 9999.9,
    "MAX": 9999.9,
    "MIN": 9999.9,
    "VISIB": 999.9,
    "WDSP": 999.9,
    "MXSPD": 999.9,
    "GUST": 999.9,
    "SNDP": 999.9,
    "PRCP": 99.99,
}

# Columns of a validated daily summary, in output order.
OBSERVATION_COLUMNS = (
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
    "TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST",
    "MAX", "MIN", "PRCP", "SNDP", "FRSHTT", "ingested_at",
)

WEATHER_KEYS = ("DEPARTEMENT", "DEPNUM", "YEAR", "MO")
WEATHER_COLUMNS = WEATHER_KEYS + WEATHER_MEASURES
NIGHT_COLUMNS = ("NIGHTS_FR", "NIGHTS_FOREIGN", "NIGHTS_ALL")

# Residence labels of the hotel series and the night column each one feeds.
RESIDENCE_COLUMNS: dict[str, str] = {
    "France": "NIGHTS_FR",
    "Étranger": "NIGHTS_FOREIGN",
    "Ensemble": "NIGHTS_ALL",
}

# Substring that marks a French station in the NAME of a daily summary.
FRENCH_NAME_MARK = ", FR"
FRENCH_COUNTRY = "FR"

# Catalogue filter of the monthly hotel-nights series.
MONTHLY_PERIODICITY = "Mensuelle"
NIGHTS_INDICATOR = "Nombre de nuitées"

# Years covered by the monthly weather and hotel tables.
DEFAULT_YEARS = range(2010, 2020)
