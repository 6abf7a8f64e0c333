"""Per-key reductions that keep map-side (partial) aggregation.

All of these are ``groupBy().agg()`` plans, so a hot key is pre-aggregated in
every task before the shuffle and never lands in one task as raw rows.  "First
row" and "latest row" use ``min``/``max`` of a struct whose leading fields are
the ordering, which is an ordinary partial aggregate (unlike a window with
``row_number``, which ships every row of a key to one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], keys_present: bool = False
) -> DataFrame:
    """One row per key with each measure summed.

    Nulls are skipped and an all-null group gives null (not 0).  Rows with a
    null key are dropped first: a missing entity or day is not a group.
    ``keys_present=True`` says the caller has already removed such rows (for
    example by a cheap test on the raw columns), so the derived keys are not
    evaluated a second time in a pushed-down null filter.
    """
    rows = df if keys_present else df.dropna(subset=list(keys))
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def first_by_order(
    df: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str]
) -> DataFrame:
    """Keep the values of the first row per key by ``order`` (ascending).

    The first row wins even when its values are null.
    """
    picked = F.min(F.struct(order.alias("_o"), *[F.col(v) for v in values])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def last_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """Keep the values of the last row per key by the ``order`` columns (ascending,
    nulls first), so the maximum struct wins."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    picked = F.max(F.struct(*fields, *[F.col(v) for v in values])).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def largest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with the largest non-null value of each column (null if none)."""
    return df.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
