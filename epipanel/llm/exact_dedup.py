"""Exact duplicates by a content sort.

Texts are normalised, dealt out by range with sampled splitters, and sorted
inside each partition (externally, when a partition outgrows memory).  Equal
texts then stand next to each other, and whole neighbouring texts are compared:
a run of equal neighbours keeps its smallest identifier.

The splitter sample would carry whole texts to the driver if it were taken on
the text itself.  It is taken on the first ``HEAD`` characters and a
fingerprint instead; the full text follows as the last sort key, so the
comparison that decides is always between whole texts.

A text with very many copies would make one task sort all of them.  Such texts
(at most ``HOT_TEXTS`` can exist, by their share of the rows) are split into
runs of about ``RUN_ROWS`` copies, and the runs' smallest identifiers are then
merged by the digest of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.common import checkpointed

HEAD = 64
RUN_ROWS = 1_000
HOT_TEXTS = 10_000


def one_space(text: Column) -> Column:
    """The text with each run of blanks, tabs and line ends as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    - Null texts count as empty texts, and all empty texts form one group.
    - Of equal texts the smallest id stays.  Null ids come last; a row without an
      id stays only if its whole group has none.
    - If the row that stays is repeated with the same id, one of the repeats is
      ``kept`` and the others are not.
    - Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), one_space(F.col(text_column)).alias("body"))
    texts = texts.withColumn("print", F.xxhash64("body"))

    least = max(RUN_ROWS, docs.count() // HOT_TEXTS)
    hot = texts.groupBy("print").agg(F.count("*").alias("copies")).where(F.col("copies") > least)
    runs = F.coalesce(F.ceil(F.col("copies") / RUN_ROWS), F.lit(1))
    keyed = texts.join(F.broadcast(hot), "print", "left").select(
        "id",
        "body",
        F.substring("body", 1, HEAD).alias("head"),
        "print",
        (runs > 1).alias("split"),
        F.pmod(F.xxhash64("id"), runs).alias("run"),
    )

    equal = Window.partitionBy("head", "print", "run", "body")
    compared = keyed.repartitionByRange("head", "print", "run").select(
        "id",
        "split",
        F.sha2("body", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(F.col("id").asc_nulls_last())).alias("place"),
        F.min("id").over(equal).alias("run_keep"),
        F.count("*").over(equal).alias("run_size"),
    )
    compared = checkpointed(compared)

    merged = (
        compared.where("split AND place = 1")
        .groupBy("text_sha256")
        .agg(F.min("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"))
    )
    keep = F.when(F.col("split"), F.col("all_keep")).otherwise(F.col("run_keep"))
    return compared.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is the first of its kind, with all their columns.

    Rows that repeat both id and text, up to white space, are one document and leave one row.
    """
    kept = find_exact_copies(docs, id_column, text_column).where("kept")
    kept = kept.select(F.col(id_column).alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    if not docs.groupBy(id_column).count().where("count > 1").isEmpty():
        print_ = F.sha2(one_space(F.col(text_column)), 256)
        docs = docs.withColumn("_print", print_).dropDuplicates([id_column, "_print"]).drop("_print")
    same = docs[id_column].eqNullSafe(kept["_kept_id"]) & (
        F.sha2(one_space(docs[text_column]), 256) == kept["_kept_text"]
    )
    return docs.join(kept, same, "left_semi")
