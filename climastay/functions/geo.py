"""Geographic expressions: great-circle distance and degrees-minutes-seconds parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of the distance formula, in metres (the Earth's polar radius).
EARTH_RADIUS_M = 6356752.0

# One axis written as degrees, minutes, seconds and a hemisphere letter, e.g. 47° 30′ 36″ N.
_AXIS = r"(\d+)\s*°\s*(\d+)\s*′\s*(\d+(?:\.\d+)?)\s*″\s*([A-Z])"
# A full centre: latitude, then ',' or ';', then longitude.
DMS_PAIR_PATTERN = r"^" + _AXIS + r"\s*[,;]\s*" + _AXIS + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in decimal degrees.

    ``d = 2R * atan2(sqrt(a), sqrt(1 - a))`` with
    ``a = sin²(Δlat/2) + cos(lat1) * cos(lat2) * sin²(Δlon/2)``.
    Any null coordinate gives a null distance.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    sin_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = sin_dlat * sin_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_dlon * sin_dlon
    # Rounding can push a a hair above 1 for antipodal points; clamp without hiding nulls.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def _axis_value(text: Column, first_group: int, negative_letters: tuple[str, ...],
                positive_letters: tuple[str, ...]) -> Column:
    deg = F.regexp_extract(text, DMS_PAIR_PATTERN, first_group).try_cast("double")
    minutes = F.regexp_extract(text, DMS_PAIR_PATTERN, first_group + 1).try_cast("double")
    seconds = F.regexp_extract(text, DMS_PAIR_PATTERN, first_group + 2).try_cast("double")
    letter = F.regexp_extract(text, DMS_PAIR_PATTERN, first_group + 3)
    magnitude = F.round(deg + minutes / 60.0 + seconds / 3600.0, 5)
    return (
        F.when(letter.isin(*negative_letters), -magnitude)
        .when(letter.isin(*positive_letters), magnitude)
    )


def dms_to_decimal(centre: Column | str) -> tuple[Column, Column]:
    """Parse ``47° 30′ 36″ N, 2° 06′ 18″ O`` into decimal (latitude, longitude).

    Blanks around the text and between the parts are optional; the axes may be
    separated by ``,`` or ``;``.  Each value is ``d + m/60 + s/3600`` rounded half away
    from zero to 5 decimals.  Latitude is negative with ``S``; longitude negative with
    ``O`` or ``W`` (west) and positive with ``E``.  Text that does not have this shape,
    or the wrong hemisphere letter for an axis, gives null for both values.
    """
    text = F.trim(_col(centre))
    ok = text.rlike(DMS_PAIR_PATTERN)
    lat = _axis_value(text, 1, ("S",), ("N",))
    lon = _axis_value(text, 5, ("O", "W"), ("E",))
    both = ok & lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)
