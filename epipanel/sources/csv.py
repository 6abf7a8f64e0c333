"""Headed CSV sink and scan with declared schemas.

Writing keeps every character of text cells (no whitespace trimming) and
doubles quotes inside quoted fields.  Reading takes every column as text
first, turns the feed's missing-value tokens into null, and only then casts
to the declared types, so schemas are never inferred and a token such as
``NA`` never breaks a numeric cast.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.functions.text import MISSING_TOKENS
from epipanel.session import path_exists

_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV into ``path``, replacing what the folder held.

    The result is a folder of part files (one per task); ``single_file`` puts
    everything in one part, which only suits small extracts.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_TEXT_OPTIONS).option("nullValue", "").csv(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headed CSV file at ``path``, which must not exist yet.

    One task writes it to a new folder beside ``path``; the finished file is then moved, so
    readers see all of it or nothing.  This suits extracts that fit one file.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; a published file is never replaced")
    folder = f"{path}.writing-{uuid.uuid4().hex[:12]}"
    write_csv(df, folder, single_file=True)
    hadoop = spark._jvm.org.apache.hadoop.fs
    store = hadoop.Path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    (part,) = store.globStatus(hadoop.Path(f"{folder}/part-*"))
    if not store.rename(part.getPath(), hadoop.Path(path)):
        raise OSError(f"could not move {part.getPath()} to {path}")
    store.delete(hadoop.Path(folder), True)


def read_csv_text(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read headed CSV with every listed column as text (header names must match)."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema).options(**_TEXT_OPTIONS)
        .option("multiLine", "true").option("enforceSchema", "false")
        .csv(path)
    )


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV file or folder."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path).columns


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    tokens: Iterable[str] = MISSING_TOKENS,
    header: Iterable[str] | None = None,
) -> DataFrame:
    """Read headed CSV as text, null the missing-value tokens, cast to ``schema``.

    ``header`` lists the file's columns if there are others or their order differs.
    """
    text = read_csv_text(spark, path, header or schema.fieldNames())
    # As SQL text: a county file has over a thousand columns, and Column objects take a driver round trip for each token.
    missing = ", ".join("'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens)
    quoted = {f.name: "`" + f.name.replace("`", "``") + "`" for f in schema.fields}
    return text.selectExpr(*(
        f"CAST(CASE WHEN {quoted[f.name]} NOT IN ({missing}) THEN {quoted[f.name]} END AS {f.dataType.simpleString()}) AS {quoted[f.name]}"
        for f in schema.fields
    ))
