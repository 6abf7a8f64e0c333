"""The text operators over the tables of a folder.

Each query takes ``(spark, tables_dir)``, where the folder holds ``documents`` and,
where needed, ``labels`` and ``benchmark`` as ``<name>.parquet``.  It applies its
operator to every row and whole text, and returns the operator's result with digests
in place of long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.bpe import encode_documents
from epipanel.llm.common import remainder
from epipanel.llm.decontaminate import find_leaks
from epipanel.llm.exact_dedup import find_exact_copies
from epipanel.llm.language_id import identify_languages, learn_samples
from epipanel.llm.licenses import scan_licences
from epipanel.llm.near_dedup import find_near_copies
from epipanel.llm.ngram_join import join_similar
from epipanel.llm.periodic_runs import collapse_runs
from epipanel.llm.repeats import remove_repeats
from epipanel.llm.toxicity import learn_weights, score_toxicity
from epipanel.llm.training_order import order_sequences, write_shards
from epipanel.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and the one that stays of each."""
    copies = find_exact_copies(read_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = identify_languages(docs, learn_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to, as digests."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and which items."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    weights = learn_weights(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def training_sequences(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents as shards of token sequences in keyed random order, and list the sequences.

    The shards go to ``path``, or to a new folder under the storage root.  The list says
    which part of which document each slot holds, with the checksum of its tokens.
    """
    ordered = order_sequences(read_table(spark, tables_dir, "documents"))
    write_shards(ordered, path or fresh_path(spark, "training-shards"))
    return ordered.drop("tokens")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once passages that also stand earlier are removed."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", _digest("kept").alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingles in common, and the one that stays of each."""
    found = find_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return join_similar(read_table(spark, tables_dir, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: how many, the longest, and digests of all and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        _digest(F.array_join(listed, "")).alias("runs_sha256"),
        _digest("collapsed").alias("collapsed_sha256"),
    )
