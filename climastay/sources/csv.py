"""CSV inputs as the original exports deliver them: a header row and text cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Quotes inside cells are doubled, and blanks at the ends of a cell belong to it.
TEXT_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}


def read_text_cells(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """CSV whose cells may hold separators, quotes and line breaks; empty cells are null.

    Cells with line breaks keep a file from being split, so large exports should come in many files.
    """
    return spark.read.options(**TEXT_OPTIONS, sep=sep, multiLine=True, enforceSchema=False).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """CSV with a header row; every column is read as text, names come from the header.

    No schema is passed, since a schema binds by position; jobs select and cast the
    columns they need by name.  ``sep=";"`` reads the statistical exports whose
    headers hold accents and spaces.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .csv(path)
    )


def read_csv_years(spark: SparkSession, root: str, years: Iterable[int], sep: str = ",",
                   folder: str = "{year}") -> DataFrame:
    """All files of the yearly folders ``<root>/<year>/`` as one table.

    ``folder`` names a year's folder (``"year={year}"`` for a partitioned layout).
    Every file must carry the same header; a missing year folder is an error, so a
    gap in the archive is noticed rather than silently skipped.
    """
    paths = [f"{root.rstrip('/')}/{folder.format(year=year)}/*.csv" for year in years]
    return read_csv(spark, paths, sep=sep)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Text columns as doubles; text that is not a number becomes null instead of failing."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("double") for c in present})


def read_csv_skip_subheader(spark: SparkSession, path: str, is_data_row: Column, sep: str = ";") -> DataFrame:
    """A delimited file whose second line is a sub-header (units), not data.

    Spark has no stable row position, so instead of skipping line 2 the rows are
    kept when ``is_data_row`` holds (for example, a valid department code).
    """
    return read_csv(spark, path, sep=sep).filter(is_data_row)
