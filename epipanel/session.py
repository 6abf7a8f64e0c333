"""Session-level helpers: where jobs keep written tables and checkpoints.

Jobs that store a result (the unified panel, CSV extracts, stream targets)
write under one shared root.  The root is the folder the cluster names in
``spark.checkpoint.dir``; a session that has none (a laptop, a test) gets one
under the SQL warehouse folder, which is the session's own shared storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, setting a default if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jsc = spark.sparkContext._jsc.sc()
        current = jsc.getCheckpointDir()
        if current.isDefined():
            root = current.get()
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/_epipanel"
        spark.conf.set(CHECKPOINT_CONF, root)
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable folder for the stored result ``name`` built from ``source``.

    Results of the same job over different input folders get different
    folders, so two runs over two scales never overwrite each other.
    """
    tag = ""
    if source is not None:
        tag = "-" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{storage_root(spark)}/{name}{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the storage root (one per call)."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new table under the storage root and read from there.

    Unlike a checkpoint, which keeps the estimated size of its plan, a table has its true
    size.  Loops need that: the estimate of a join is the product of its sides', so it
    grows without end from round to round, until planning takes longer than the work.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside this block, Spark drops the shuffle files of each query once it has ended.

    Otherwise they stay until the driver collects its garbage, so the files of
    several large writes in a row pile up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Workers then need no installed copy of this package; the functions that run
    there (HTML parsing, grouped pandas steps, stream state) travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    if module_name not in getattr(cloudpickle.cloudpickle, "_PICKLE_BY_VALUE_MODULES", set()):
        cloudpickle.register_pickle_by_value(module)
