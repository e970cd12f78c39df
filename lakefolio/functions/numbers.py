"""Guarded string-to-number parsing for raw feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optional sign: "12.5", "-3", ".5", "1e3".
# The end is \z, as $ also matches before a last line terminator such as U+0085.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Strip every character up to U+0020 (space and control characters) from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def safe_double(c: str | Column, strict: bool = False) -> Column:
    """Parse a feed number: blank or space-only text is NULL.

    Other text is stripped of characters up to U+0020 and read as a decimal or
    exponent double. Text that is not such a number (``-``, ``1,234``, a lone
    tab) is NULL, or raises when ``strict``.
    """
    raw = _col(c)
    text = trim_control(raw)
    blank = raw.isNull() | (F.regexp_replace(raw, " ", "") == "")
    good = text.rlike(DECIMAL_PATTERN)
    number = F.when(good, text.try_cast("double"))
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a number: '"), raw, F.lit("'")))
        return F.when(blank, F.lit(None).cast("double")).when(good, number).otherwise(bad.cast("double"))
    return F.when(blank, F.lit(None).cast("double")).otherwise(number)
