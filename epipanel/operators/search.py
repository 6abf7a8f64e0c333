"""Per-series searches that no window aggregate expresses.

The data is grouped by entity (one series, bounded by the calendar span) and
each group is processed with numpy inside ``applyInPandas``; Spark does the
grouping shuffle and runs the groups in parallel.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import ship_by_value

ship_by_value(__name__)


def _doubling(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("_day", kind="mergesort").reset_index(drop=True)
    days = pdf["_day"].to_numpy()
    vals = pdf["_v"].to_numpy(dtype="float64")
    out = np.full(len(pdf), np.nan)
    # Stack of earlier days whose values strictly increase toward the top: an
    # earlier day with a value >= a later one can never be the nearest match.
    st_vals: list[float] = []
    st_days: list[int] = []
    for i in range(len(pdf)):
        v = vals[i]
        if not np.isnan(v) and v > 0 and st_vals:
            # nearest earlier day whose value is <= v / 2
            pos = bisect.bisect_right(st_vals, v / 2.0) - 1
            if pos >= 0:
                out[i] = days[i] - st_days[pos]
        if not np.isnan(v):
            while st_vals and st_vals[-1] >= v:
                st_vals.pop()
                st_days.pop()
            st_vals.append(v)
            st_days.append(int(days[i]))
    res = pdf[["_key", "_date", "_v"]].copy()
    res["doubling_days"] = pd.array([None if np.isnan(x) else int(x) for x in out], dtype="Int32")
    return res


def doubling_days(df: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    """For each (key, date): the smallest whole k >= 1 such that the same key has a
    day ``date - k`` with a non-null value at most half of this day's value.

    ``df`` must hold one row per (key, date).  Null when the value is null or
    not above 0, or when no earlier day qualifies.
    """
    rows = df.select(
        F.col(key).alias("_key"), F.col(date_col).alias("_date"),
        F.unix_date(F.col(date_col)).alias("_day"), F.col(value).cast("double").alias("_v"),
    )
    out = rows.groupBy("_key").applyInPandas(
        _doubling, "_key string, _date date, _v double, doubling_days int")
    return out.select(F.col("_key").alias(key), F.col("_date").alias(date_col),
                      F.col("_v").alias(value), "doubling_days")
