"""Comparison of a Spark result with rows computed by DuckDB from the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` of the folder."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        # Date columns arrive as dates from Spark and as midnight timestamps from DuckDB.
        return v.date()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
                     float_keys: bool = False) -> None:
    """Assert both results hold the same multiset of rows, by column position.

    Doubles compare within a relative tolerance.  Rows are ordered on every column
    first; results whose floats are keys are rounded before ordering.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = got, expected.copy()
    if float_keys:
        a = a.apply(lambda s: s.round(6) if s.dtype.kind == "f" else s)
        b = b.apply(lambda s: s.round(6) if s.dtype.kind == "f" else s)
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb), f"row counts differ: spark {len(ra)} vs reference {len(rb)}"
    for i, (x, y) in enumerate(zip(ra, rb)):
        if len(x) != len(y) or not all(_close(u, v, rel, abs_) for u, v in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark     {x}\n reference {y}")
