"""Numeric helpers: zero-padded codes, number parsing, rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal with an optional exponent, outer spaces allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pad_code(x: Column | str, width: int = 5) -> Column:
    """Truncate a number to an integer and left-pad it with zeros to ``width``.

    Longer codes are never shortened; null stays null.
    """
    c = _col(x)
    as_long = c.cast("double").cast("long")
    return F.when(c.isNotNull(), F.format_string(f"%0{int(width)}d", as_long))


def to_number(x: Column | str, strip_commas: bool = True) -> Column:
    """Parse text as a double when it is a plain decimal number, else null.

    Thousands commas are removed first; ``12d``, ``NaN`` and ``1,234[a]`` give null.
    """
    c = _col(x).cast("string")
    if strip_commas:
        c = F.regexp_replace(c, ",", "")
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def per_million(x: Column | str, pop: Column | str) -> Column:
    """``x / pop * 1e6``, divided first; null when either is null or pop is 0."""
    return F.try_divide(_col(x), _col(pop)) * F.lit(1e6)


def round_cents(x: Column | str) -> Column:
    """Round to 2 places, ties to even on the scaled value; -0.0 becomes 0.0."""
    return F.rint(_col(x) * 100.0) / 100.0 + F.lit(0.0)
