"""Column expressions built only from Spark's built-in functions."""

from climastay.functions.geo import dms_to_decimal, great_circle_m, EARTH_RADIUS_M
from climastay.functions.text import is_plain_number, plain_number, zone_code, zone_name
from climastay.functions.dates import is_iso_date, iso_date, month_key, year_text, month_text
from climastay.functions.units import fahrenheit_to_celsius

__all__ = [
    "EARTH_RADIUS_M",
    "dms_to_decimal",
    "great_circle_m",
    "is_plain_number",
    "plain_number",
    "zone_code",
    "zone_name",
    "is_iso_date",
    "iso_date",
    "month_key",
    "year_text",
    "month_text",
    "fahrenheit_to_celsius",
]
