"""Array helpers evaluated in the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(s: Column) -> Column:
    """Median of an ascending-sorted numeric array: the middle value, or the
    mean of the two middle values; null for an empty array.

    ``s`` is used three times; pass a column, or a cheap expression, so the
    array is not rebuilt for each use.
    """
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.ceil((n + 1) / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2.0)


def deviations(s: Column, center: Column) -> Column:
    """Absolute deviations of the elements of ``s`` from ``center``, sorted."""
    return F.sort_array(F.transform(s, lambda x: F.abs(x - center)))
