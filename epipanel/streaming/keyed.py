"""Keyed tables maintained by streaming micro-batches.

A table is a folder with one part ``batch=<id>`` for each micro-batch, holding
only that batch's rows, already aggregated per key.  A batch that is replayed
after a restart writes its own part again, so together with the stream
checkpoint no row is lost or counted twice.  Readers aggregate the parts once
more, which is a plain ``groupBy`` over far fewer rows than the feed has.  What
a batch costs therefore depends on the batch alone and not on the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.session import path_exists


def run_to_end(
    stream: DataFrame, table: str, checkpoint: str, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Run ``stream`` until all available input is processed, adding a part per micro-batch."""

    def add_part(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add_part).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all parts; none if no batch has run yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
