"""How reporters' habits shape the counts: weekdays, and changes in what is counted.

Every step works on one reporter's or jurisdiction's series at a time, which the calendar
bounds, so Spark groups the series and numpy handles each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number
from epipanel.plans import reports, revisions
from epipanel.plans.feeds import AsOf
from epipanel.session import ship_by_value

ship_by_value(__name__)

#: Rounds of subtracting medians; later ones hardly change anything.
POLISH_ROUNDS = 10
# Costs closer than this are equal but for rounding.
_EQUAL = 1e-9


def new_cases_by_day(counts: DataFrame) -> DataFrame:
    """(reporter, date, new_cases): tot_cases minus those of the calendar day before, null if either is missing."""
    yesterday = Window.partitionBy("reporter").orderBy(day_number("date")).rangeBetween(-1, -1)
    return counts.select("reporter", "date", (F.col("tot_cases") - F.first("tot_cases").over(yesterday)).alias("new_cases"))


def weekday_effects(week: np.ndarray, weekday: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The effect of each weekday (0 to 6) on ``value``, by median polish; NaN for weekdays without values.

    Medians keep single bad days, such as a catch-up after a holiday, from shaping the effects.
    """
    table = np.full((week.max() - week.min() + 1, 7), np.nan)
    table[week - week.min(), weekday] = value
    table = table[~np.isnan(table).all(1)]
    used = ~np.isnan(table).all(0)
    table, effect = table[:, used], np.zeros(used.sum())
    for _ in range(POLISH_ROUNDS):
        table = table - np.nanmedian(table, axis=1, keepdims=True)
        habit = np.nanmedian(table, axis=0)
        table, effect = table - habit, effect + habit
    found = np.full(7, np.nan)
    found[used] = effect - effect.mean()
    return found


def _adjust(series: pd.DataFrame) -> pd.DataFrame:
    day = series["day"].to_numpy()
    weekday, new = (day + 3) % 7, series["new_cases"].to_numpy()  # day 0 was a Thursday
    counts = new >= 0
    effect = np.full(7, np.nan)
    if counts.any():
        effect = weekday_effects((day[counts] + 3) // 7, weekday[counts], np.log1p(new[counts]))
    factor = np.exp(effect)[weekday]
    made = series[["reporter", "date", "new_cases"]].assign(weekday=weekday + 1, factor=factor, adjusted=new / factor)
    return made[["reporter", "date", "weekday", "new_cases", "factor", "adjusted"]].astype({"factor": object, "adjusted": object}).where(
        lambda rows: rows.notna(), None)


def adjust_weekdays(new: DataFrame) -> DataFrame:
    """Add each weekday's ``factor`` and the ``adjusted`` new cases to a reporter's days.

    Days with fewer than 0 new cases, which are corrections, do not shape the factors but are
    adjusted too.  A weekday without other values has no factor.
    """
    rows = new.where("new_cases IS NOT NULL").withColumn("day", day_number("date"))
    schema = "reporter string, date date, weekday int, new_cases double, factor double, adjusted double"
    return rows.groupBy("reporter").applyInPandas(_adjust, schema)


def weekday_adjusted_cases(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily new cases freed from each reporter's weekday habits."""
    return adjust_weekdays(new_cases_by_day(revisions.state_daily_latest_revision(spark, tables_dir, as_of)))


def best_segments(values: np.ndarray, penalty: float) -> list[int]:
    """First places of the segments that cut ``values`` at least cost, by dynamic programming.

    The cost is the squared distance of all values from their segment's mean, plus
    ``penalty`` for each segment.  Of equal costs, fewer segments win, then earlier starts.
    """
    size = len(values)
    centred = values - values.mean()  # keeps sums of squares small
    total, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    cost, count, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size, int)
    for start in range(size - 1, -1, -1):
        ends = np.arange(start + 1, size + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        costs = np.maximum(spread, 0) + penalty + cost[ends]
        ties = np.flatnonzero(costs <= costs.min() + _EQUAL)
        best = ties[np.argmin(count[ends[ties]])]
        cost[start], count[start], following[start] = costs[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def find_breaks(ratios: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Segments of each name's series of log ratios ``x`` by ``date`` between which the level changes."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date").reset_index(drop=True)
        starts = best_segments(series["x"].to_numpy(), penalty)
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        return pd.DataFrame({
            "name": series["name"].iloc[0], "segment": range(1, len(parts) + 1),
            "first_date": [part["date"].iloc[0] for part in parts], "last_date": [part["date"].iloc[-1] for part in parts],
            "weeks": [len(part) for part in parts], "ratio": [float(np.exp(part["x"].mean())) for part in parts],
        })

    return ratios.select("name", "date", "x").groupBy("name").applyInPandas(
        cut, "name string, segment int, first_date date, last_date date, weeks long, ratio double")


def reporting_breaks(spark: SparkSession, tables_dir: str, penalty: float = 1.0, as_of: AsOf = None) -> DataFrame:
    """Weeks in which a jurisdiction's counts began to differ from those of its counties by another ratio.

    Weekly new cases of both are compared on Thursdays, the day of the weekly feed.
    """
    both = reports.state_county_reconciliation(spark, tables_dir, as_of).where("name IS NOT NULL")
    week_before = Window.partitionBy("name").orderBy(day_number("date")).rangeBetween(-7, -7)
    state, county = (F.col(c) - F.first(c).over(week_before) for c in ("state_cases", "county_cases"))
    weekly = both.select("name", "date", state.alias("s"), county.alias("c"))
    thursdays = weekly.where((F.dayofweek("date") == 5) & (F.col("s") > 0) & (F.col("c") > 0))
    return find_breaks(thursdays.select("name", "date", F.log(F.col("s") / F.col("c")).alias("x")), penalty)
