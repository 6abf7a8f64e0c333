"""A text corpus made ready for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with
all their columns; the last one returns token ids.  ``run`` writes the result of each
stage as a Parquet table and reads it again for the next, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.bpe import encode_documents
from epipanel.llm.decontaminate import drop_leaked
from epipanel.llm.exact_dedup import drop_exact_copies
from epipanel.llm.language_id import keep_identified, learn_samples
from epipanel.llm.near_dedup import drop_near_copies
from epipanel.llm.queries import read_table
from epipanel.session import fresh_path


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no known language, learned from those with one."""
    return keep_identified(docs, learn_samples(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("language identification", identify),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; return the last one's table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
