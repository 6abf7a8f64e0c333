"""What several text operators share: shipping code, cutting lineage, Arrow rows."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.session import storage_root

#: Rows handed back to Spark at once hold about this many bytes of text.
OUTPUT_BYTES = 8 << 20

#: Rows of a batch that are Python objects at once.
ROWS_AT_ONCE = 256

_shipped: set[str] = set()

#: What this Python worker keeps from task to task, and which of it the current task uses.
_kept_objects: dict[str, object] = {}
_used_keys: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each application.

    Workers then import it by name, so what a module caches (a tokenizer, a
    piece table) lives as long as the worker and not only for one task.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(root):  # otherwise the package already runs from a shipped archive
        archive = os.path.join(tempfile.mkdtemp(prefix="epipanel-code-"), "epipanel_code.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, names in os.walk(root):
                for name in sorted(names):
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(root)))
        context.addPyFile(archive)
    _shipped.add(context.applicationId)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, with the lineage cut."""
    storage_root(df.sparkSession)
    return df.checkpoint()


def keep_in_worker(key: str, build: Callable[[], object]) -> object:
    """The object of this key, built once in a Python worker; for use in ``per_task``.

    It lives until the worker runs a task that does not ask for it, so the caches of
    one operator do not take memory from the next one.
    """
    _used_keys.add(key)
    if key not in _kept_objects:
        _kept_objects[key] = build()
    return _kept_objects[key]


def _start_task(per_task: Callable[[], Callable[..., tuple]]) -> Callable[..., tuple]:
    _used_keys.clear()
    handle = per_task()
    for key in _kept_objects.keys() - _used_keys:
        del _kept_objects[key]
    return handle


def map_texts(
    df: DataFrame,
    columns: list[str],
    per_task: Callable[[], Callable[..., tuple]],
    schema: str,
) -> DataFrame:
    """Apply a Python function to each row of ``columns``, in Arrow batches.

    ``per_task`` is called once in a task and returns the function of one row;
    what that returns is one output row of ``schema``.  Output leaves in pieces
    of bounded size, so long texts do not pile up.
    """
    ship_package(df.sparkSession)
    narrow = df.select(*columns)
    to_arrow = _arrow_schema(narrow.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = _start_task(per_task)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for row in _rows(batch):
                made = handle(*row)
                rows.append(made)
                size += 64 + sum(len(v) for v in made if isinstance(v, (str, bytes)))
                if size >= OUTPUT_BYTES:
                    yield _batch(rows, to_arrow)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, to_arrow)

    return narrow.mapInArrow(run, schema)


def keep_rows(df: DataFrame, text_column: str, per_task: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``df`` whose text a Python function accepts, with all their columns.

    Each row is judged where it stands, so rows need no key of their own.  ``per_task``
    is called once in a task and returns the function of one text.
    """
    ship_package(df.sparkSession)
    place = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = _start_task(per_task)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield part.filter(pa.array([accept(text) for text in part.column(place).to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield from zip(*(column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def remainder(id_column: str, divisor: int) -> F.Column:
    """``crc32`` of the id written as text, modulo ``divisor``: a fixed fold for each row."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor
