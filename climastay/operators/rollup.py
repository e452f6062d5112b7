"""Aggregation of measures by a specification of function per measure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FUNCTIONS = {
    "mean": F.avg,
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}


def spec_aggregates(spec: Mapping[str, Sequence[str]], extrema: str = "numeric") -> list[Column]:
    """Aggregate expressions of a spec such as ``{"mean": ["TEMP"], "max": ["MAX"]}``.

    Each result keeps its measure's name.  All four functions are algebraic, so
    Spark combines them map-side before the shuffle: a key that holds a large share
    of the rows (one busy station) still sends one partial row per task.

    ``extrema="text"`` compares max and min as text and casts the winner back to a
    number, as exports read without types did (``"9.5"`` beats ``"100.4"``).
    """
    out: list[Column] = []
    for fn, cols in spec.items():
        agg = _FUNCTIONS[fn]
        for c in cols:
            if fn in ("max", "min") and extrema == "text":
                out.append(agg(F.col(c).cast("string")).try_cast("double").alias(c))
            else:
                out.append(agg(F.col(c)).alias(c))
    return out


def rollup(df: DataFrame, keys: Sequence[str], spec: Mapping[str, Sequence[str]],
           extrema: str = "numeric") -> DataFrame:
    """Group ``df`` by ``keys`` and aggregate each measure with the function of ``spec``.

    Nulls are skipped; a group whose values are all null gives null.
    """
    return df.groupBy(*keys).agg(*spec_aggregates(spec, extrema))
