"""Text parsing expressions for series cells and zone labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' and digits, nothing else.
PLAIN_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"

# A department zone label: a code of digits, 2A or 2B, then ' - ', then a non-empty name.
ZONE_LABEL_PATTERN = r"(?s)^(\d+|2A|2B) - (.+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(cell: Column | str) -> Column:
    """True when the text is a plain decimal number; null text gives false."""
    c = _col(cell)
    return F.coalesce(c.rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def plain_number(cell: Column | str) -> Column:
    """The cell as a double when it is a plain number, else null."""
    c = _col(cell)
    return F.when(is_plain_number(c), c.try_cast("double"))


def zone_code(label: Column | str, pattern: str = ZONE_LABEL_PATTERN) -> Column:
    """Department code of a ``code - name`` label; null for any other label."""
    c = _col(label)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def zone_name(label: Column | str, pattern: str = ZONE_LABEL_PATTERN) -> Column:
    """Department name of a ``code - name`` label, unchanged; null for any other label.

    Later separators stay in the name (``01 - A - B`` gives ``A - B``).  Pass
    ``pattern=r"^(\\d+) - (.+)$"`` to accept numeric codes only.
    """
    c = _col(label)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 2))
