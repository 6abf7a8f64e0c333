"""File round trips: feeds written as headed CSV and read back with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import fresh_path
from epipanel.sources.csv import read_csv_declared, write_csv
from epipanel.sources.tables import FEED_SCHEMAS, read_feed


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV to ``path`` and read it back with ``df``'s schema,
    missing-value tokens becoming null."""
    write_csv(df, path)
    return read_csv_declared(spark, path, df.schema)


def state_tests_csv_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The tests feed through a headed CSV file in a fresh folder and back."""
    target = path or fresh_path(spark, "state_tests_csv")
    return csv_roundtrip(spark, read_feed(spark, tables_dir, "state_tests").select(
        *FEED_SCHEMAS["state_tests"].fieldNames()), target)
