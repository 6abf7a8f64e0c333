"""Time-series steps over entity-by-day panels.

A series is every row of one entity key, ordered by date and then by a
tiebreak, so duplicate dates still give one deterministic order.  Windows
count rows, not days, as the panel semantics require; calendar-distance
frames use ``day_number`` with ``rangeBetween`` where a report asks for days.

Every window is partitioned by the entity key, so a series is sorted inside
one task: at day grain a series is bounded by the calendar span, and growth
comes from more entities, which spreads over partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epipanel.functions.numbers import per_million


def series_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """Window over one series: partitioned by ``keys``, ordered ascending, nulls first."""
    if not keys:
        raise ValueError("a series window needs at least one partition key")
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return Window.partitionBy(*keys).orderBy(*cols)


def _check_n(n: int) -> int:
    if int(n) != n or n < 1:
        raise ValueError(f"window length n must be a whole number >= 1, got {n!r}")
    return int(n)


def average_change(x: str, n: int, w: WindowSpec) -> Column:
    """(x minus x of the row n places earlier) / n; null if either is null or no such row."""
    n = _check_n(n)
    return (F.col(x) - F.lag(x, n).over(w)) / F.lit(float(n))


def rolling_mean(x: str, n: int, w: WindowSpec) -> Column:
    """Mean of x over this row and the n-1 rows before; null unless all n are non-null."""
    n = _check_n(n)
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def forward_fill(x: str, w: WindowSpec) -> Column:
    """Last non-null x among this row and all earlier rows; leading nulls stay null."""
    return F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def add_series_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    counters: Sequence[str],
    gauges: Sequence[str] = (),
    n: int = 7,
) -> DataFrame:
    """Add ``<counter>_ac`` (n-row average change) and ``<gauge>_a`` (full n-row mean).

    All expressions share one window, so Spark plans a single exchange, sort
    and window operator for them.
    """
    w = series_window(keys, order)
    cols = {f"{c}_ac": average_change(c, n, w) for c in counters}
    cols.update({f"{g}_a": rolling_mean(g, n, w) for g in gauges})
    return df.withColumns(cols)


def add_rates(df: DataFrame, columns: Sequence[str], pop: str = "pop", suffix: str = "_pm") -> DataFrame:
    """Add ``<c>_pm = c / pop * 1e6`` for each column (null when pop is null or 0)."""
    return df.withColumns({f"{c}{suffix}": per_million(c, pop) for c in columns})


def fill_calendar(
    df: DataFrame, keys: Sequence[str], date_col: str = "date", dates: DataFrame | None = None
) -> DataFrame:
    """Give every entity a row for every day of the whole table's date span.

    The span is the first to last date of the whole input (not per entity).
    Existing rows, duplicates included, are kept; a missing (entity, day) gets
    one row whose other columns are null.  Rows without a first key or without
    a date are not kept, but an entity that has only undated rows gets its days.

    The missing days are generated from each row and the next one of its entity,
    so ``df`` is computed once for them and once for the span.  ``dates``, a table
    with the same first and last ``date_col``, spares the latter if it is cheaper.
    The span stays inside the plan as a scalar subquery.
    """
    keys = list(keys)
    span = (df if dates is None else dates).select(F.struct(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))).scalar()
    rows = df.where(F.col(keys[0]).isNotNull()).withColumn("_span", span)
    lo, hi = F.col("_span.lo"), F.col("_span.hi")
    # An undated row stands on the day before the span.
    rows = rows.withColumn("_at", F.coalesce(F.col(date_col), F.date_sub(lo, 1)))
    w = Window.partitionBy(*keys).orderBy("_at")
    rows = rows.withColumns({"_before": F.lag("_at").over(w), "_next": F.lead("_at").over(w)})
    first = F.when(F.col("_before").isNull(), lo).otherwise(F.greatest("_at", lo))
    last = F.greatest(F.date_sub(F.coalesce("_next", F.date_add(hi, 1)), 1), "_at")
    days = F.when(first <= last, F.sequence(first, last))
    filled = rows.withColumn("_day", F.explode(days))
    own = F.col("_day") == F.col(date_col)
    return filled.select(*keys, F.col("_day").alias(date_col), *[
        F.when(own, F.col(c)).alias(c) for c in df.columns if c not in (*keys, date_col)
    ])
