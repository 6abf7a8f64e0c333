"""Isotonic (never-decreasing) least-squares fit per series.

Pool-adjacent-violators over each group inside ``applyInPandas``; a group is
one entity's series, bounded by the calendar span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from epipanel.session import ship_by_value

ship_by_value(__name__)


def pava(y: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``y`` in squared error (equal weights)."""
    means: list[float] = []
    sizes: list[int] = []
    for v in y.astype("float64"):
        means.append(float(v))
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, s2 = means.pop(), sizes.pop()
            m1, s1 = means.pop(), sizes.pop()
            s = s1 + s2
            means.append((m1 * s1 + m2 * s2) / s)
            sizes.append(s)
    return np.repeat(np.array(means), np.array(sizes))


def monotone_fit(df: DataFrame, key: str, order: str, value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the never-decreasing least-squares fit of ``value`` within each
    ``key``, in ``order``.  Rows with a null ``value`` must be removed first."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.DoubleType(), True)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        pdf[out_col] = pava(pdf[value].to_numpy(dtype="float64"))
        return pdf

    return df.groupBy(key).applyInPandas(fit, schema)
