"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(value: Column | str) -> Column:
    """``(F - 32) * 5 / 9``; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return (c - 32.0) * 5.0 / 9.0
