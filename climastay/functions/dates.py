"""Date expressions for the ``yyyy-MM-dd`` text dates of the station feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """The text as a date when it is a real calendar date written ``yyyy-MM-dd``, else null.

    The pattern fixes the layout; the cast then rejects impossible days such as
    2014-02-30.  A cast is much cheaper per row than a formatter-based parse.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_iso_date(text: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    return iso_date(text).isNotNull()


def year_text(date: Column | str) -> Column:
    """Four-digit year of a date, as text."""
    return F.date_format(_col(date), "yyyy")


def month_text(date: Column | str) -> Column:
    """Two-digit month (01-12) of a date, as text."""
    return F.date_format(_col(date), "MM")


def month_key(date: Column | str) -> Column:
    """``yyyy-MM`` key of a date."""
    return F.date_format(_col(date), "yyyy-MM")
