"""Date parsing and clamping for feed date columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest date a feed row may carry; earlier dates are moved up to it.
DATE_FLOOR = "2020-01-01"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def try_parse_date(x: Column | str, fmt: str) -> Column:
    """Parse date text in one declared format; text that does not parse gives null."""
    return F.try_to_date(_col(x), fmt)


def parse_date(x: Column | str, fmt: str, what: str = "date") -> Column:
    """Parse date text in one declared format and fail the job on text that does not parse.

    Null text stays null.  The error names the column and the offending text.
    """
    c = _col(x)
    parsed = try_parse_date(c, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what} for format {fmt}: "), c)).cast("date"),
    ).otherwise(parsed)


def as_of_column(as_of: str | _dt.date | None) -> Column:
    """The upper clamp bound: the given day, or the run date when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def clamp_date(d: Column | str, as_of: str | _dt.date | None = None, floor: str = DATE_FLOOR) -> Column:
    """Move dates before ``floor`` up to it and dates after ``as_of`` down to it.

    Null stays null (``least``/``greatest`` would turn it into a bound).
    """
    c = _col(d)
    lo = F.lit(floor).cast("date")
    hi = as_of_column(as_of)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def compact_date(x: Column | str) -> Column:
    """Read ``yyyyMMdd`` digits (a number or text) as a date, without clamping."""
    return F.to_date(_col(x).cast("string"), "yyyyMMdd")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-distance window frames."""
    return F.unix_date(_col(d))
