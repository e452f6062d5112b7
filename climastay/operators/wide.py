"""Reshaping between wide month columns and long (key, period, value) rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Month columns of wide tables: m2010_01 in the series table, 2010-01 in exports and in the hotel table.
MONTH_COLUMN = re.compile(r"(?:m(?=\d{4}_)|(?=\d{4}-))(\d{4})[_-](\d{2})\Z")


def month_columns(df: DataFrame) -> list[str]:
    """Names of the month columns of a wide table, in schema order."""
    return [c for c in df.columns if MONTH_COLUMN.match(c)]


def period_of_column(name: str) -> str:
    """``m2010_01`` or ``2010-01`` -> ``2010-01``."""
    m = MONTH_COLUMN.match(name)
    if not m:
        raise ValueError(f"not a month column: {name}")
    return f"{m.group(1)}-{m.group(2)}"


def month_periods(years: Sequence[int], months: Sequence[int] = range(1, 13)) -> list[str]:
    """``yyyy-MM`` keys of every month of the given years."""
    return [f"{y:04d}-{m:02d}" for y in years for m in months]


def unpivot_months(df: DataFrame, ids: Sequence[str], cell: str = "cell",
                   period: str = "period") -> DataFrame:
    """One row per input row and month column: ``ids``, ``period`` (``yyyy-MM``), ``cell``.

    Cells keep their text; null cells stay as rows, so callers decide what counts.
    """
    cols = month_columns(df)
    longer = df.unpivot(list(ids), cols, "_column", cell)
    key = F.concat(F.substring("_column", -7, 4), F.lit("-"), F.substring("_column", -2, 2))
    return longer.withColumn(period, key).select(*ids, period, cell)


def pivot_periods(long: DataFrame, keys: Sequence[str], period: str, value: str,
                  periods: Sequence[str]) -> DataFrame:
    """Wide table: one row per key, one column per period (sum of values, null if none).

    The explicit period list avoids a pass over the data to discover the pivot values.
    """
    return long.groupBy(*keys).pivot(period, list(periods)).agg(F.sum(value))
