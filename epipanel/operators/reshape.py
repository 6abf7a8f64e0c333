"""Reshaping: wide day-per-column files to long rows, renaming, stacking."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_from(df: DataFrame, offset: int) -> list[str]:
    """Names of the columns from 0-based position ``offset`` on."""
    return df.columns[offset:]


def value_array(columns: Sequence[str]) -> Column:
    """The values of many columns as one array of doubles.

    Built as one SQL expression: a thousand-column file would otherwise cost
    thousands of driver round trips just to assemble the Column objects.
    """
    quoted = ", ".join(f"CAST(`{c.replace('`', '``')}` AS DOUBLE)" for c in columns)
    return F.expr(f"array({quoted})")


def wide_to_long(
    df: DataFrame,
    ids: Sequence[Column],
    value_columns: Sequence[str],
    value_name: str,
    key_name: str = "column",
    key_transform: Callable[[Column], Column] | None = None,
    key_literals: Sequence[str] | None = None,
) -> DataFrame:
    """Turn one column per key into one row per key; null cells stay as rows.

    Uses a single ``posexplode`` over an array of the value columns and looks
    the key up by position in a literal array, which is far cheaper than
    ``unpivot`` on files with a thousand or more columns.  The key is the
    column name, or the SQL literal at the same position of ``key_literals``
    (e.g. ``DATE'2020-01-22'`` for a day column), so keys decoded once per
    column are not decoded again for every row.  ``key_transform`` maps the
    looked-up key (e.g. clamps a date).

    The id expressions are computed once per wide row, before the explode.
    """
    if not value_columns:
        raise ValueError("wide_to_long needs at least one value column")
    if key_literals is not None and len(key_literals) != len(value_columns):
        raise ValueError("key_literals must give one key per value column")
    if key_literals is None:
        key_literals = ["'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'" for c in value_columns]
    narrowed = df.select(*ids, value_array(value_columns).alias("_values"))
    id_names = [c for c in narrowed.columns if c != "_values"]
    exploded = narrowed.select(*id_names, F.posexplode("_values").alias("_pos", value_name))
    key = F.element_at(F.expr(f"array({', '.join(key_literals)})"), F.col("_pos") + 1)
    if key_transform is not None:
        key = key_transform(key)
    return exploded.select(*id_names, key.alias(key_name), value_name)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column a frame lacks becomes null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
