"""Training order on disk: token sequences in a keyed random order, in fixed-stride shards.

Token ids of each text, with an end mark, are cut into sequences of equal length.
Every sequence has a running number below N, and a keyed Feistel network turns it
into its global slot.  The network permutes a power of four; numbers that land
beyond N are put through it again until they fall below (cycle walking), which keeps
it a permutation of 0 to N - 1.  So the order is random, needs no shuffle buffer or
stored table, and can be recomputed for any number from the key.

Shard k holds the slots from k times ``shard_slots`` on, in order, each in the same
number of bytes.  A reader finds slot s at a place it can compute, reads on from
there in sequence, and can resume anywhere.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.bpe import SPLIT_PATTERN, parse_ranks, read_ranks
from epipanel.llm.common import map_texts
from epipanel.session import fresh_path, shuffles_dropped

SEQUENCE_TOKENS = 512
SHARD_SLOTS = 16_384
#: Shards are written in so many turns, so that only this part of all tokens is in shuffle files at once.
WRITE_TURNS = 4
#: The id after the last token of the vocabulary ends each text and fills its last sequence.
END_ID = 50_256
ROUNDS = 4


@lru_cache(1)
def worker_tokenizer(content: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once in each Python worker."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(content), special_tokens={})


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed hash of 64-bit values."""
    values = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slots_of(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``: a permutation of 0 to ``total`` - 1."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, (key * ROUNDS + turn) % (1 << 63)) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= np.uint64(total)
    return slots.astype(np.int64)


def order_sequences(
    docs: DataFrame,
    key: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """One row per sequence: ``slot``, ``shard``, the id, ``part`` (its place in the text), ``n_tokens``, ``tokens``, ``crc``.

    ``tokens`` holds ``sequence_tokens`` little-endian 16-bit ids; ``n_tokens`` counts
    those before the filling, the end mark included.  ``crc`` is the CRC-32 of ``tokens``,
    by which a reader can check a record.  Null and empty texts are one
    sequence with nothing but end marks.  Repeated rows get sequences
    of their own; other columns are ignored.  An empty table has no sequences.

    Each task has one shard of every turn in which ``write_shards`` writes them, in slot
    order.  The metadata of ``shard`` holds the number of ``shards``.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, tokenizer_dir))

    def per_task():
        encode = worker_tokenizer(ranks.value).encode_ordinary
        done = 0

        def handle(doc_id, text):
            nonlocal done
            ids = np.array([*encode(text or ""), END_ID], dtype="<u2")
            first, count = done, -(-len(ids) // sequence_tokens)
            done += count
            return doc_id, first, count, len(ids), ids.tobytes()

        return handle

    id_type = docs.schema[id_column].dataType.simpleString()
    encoded = map_texts(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        ["id", "text"],
        per_task,
        f"id {id_type}, first long, sequences long, n_ids long, ids binary",
    ).withColumn("made_in", F.spark_partition_id())
    # Stored with their numbers, which no lost executor can change any more.
    path = fresh_path(spark, "token-ids")
    encoded.write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema(encoded.schema).parquet(path)

    # Numbers: the tasks follow each other, and so do the texts in each.
    sizes = encoded.groupBy("made_in").agg(F.sum("sequences")).orderBy("made_in").collect()
    starts, total = {}, 0
    for task, size in sizes:
        starts[task], total = total, total + size

    @F.pandas_udf("array<long>")
    def slots(task: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
        """The slots of all sequences of each text."""
        ends = count.cumsum().to_numpy()
        offsets = (task.map(starts) + first - ends + count).to_numpy()
        numbers = np.repeat(offsets, count) + np.arange(count.sum())
        return pd.Series(np.split(slots_of(numbers, total, key), ends[:-1]))

    # One row goes to Python for each text, not for each sequence, so long texts are not copied.
    cut = encoded.withColumn("slots", slots("made_in", "first", "sequences"))
    # No text is without slots. The outer form spares a filter on that, which would compute them twice.
    cut = cut.select("id", "n_ids", "ids", F.posexplode_outer("slots").alias("part", "slot"))

    width = 2 * sequence_tokens
    piece = F.substring("ids", F.col("part") * width + 1, F.lit(width))
    filling = F.unhex(F.lit(int(END_ID).to_bytes(2, "little").hex() * sequence_tokens))
    # The checksum is taken here, so a list of sequences without their tokens moves few bytes.
    placed = cut.select(
        "slot",
        F.col("id").alias(id_column),
        "part",
        F.least(F.col("n_ids") - F.col("part") * sequence_tokens, F.lit(sequence_tokens)).alias("n_tokens"),
        F.substring(F.concat(piece, filling), F.lit(1), F.lit(width)).alias("tokens"),
    ).withColumn("crc", F.crc32("tokens"))
    shards = max(1, -(-total // shard_slots))
    shard = F.floor(F.col("slot") / shard_slots).cast("int")
    return (
        placed.withColumn("shard", shard)
        .withMetadata("shard", {"shards": shards})
        .repartitionById(_shards_in_turn(shards), F.col("shard") % _shards_in_turn(shards))
        .sortWithinPartitions("slot")
        .select("slot", "shard", id_column, "part", "n_tokens", "tokens", "crc")
    )


def _shards_in_turn(shards: int) -> int:
    return -(-shards // WRITE_TURNS)


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write one file for each shard: its sequences in slot order, each ended by one byte.

    A record is two bytes a token and a line end, so slot s starts at byte
    (s mod ``shard_slots``) times (2 x ``sequence_tokens`` + 1) of its shard's file.
    The writer commits whole files, so a lost executor leaves no half shard.

    Neighbouring shards are written in one turn, and its shuffle files are dropped before
    the next.  The two numbers in a file's name add up to its shard, and sorted names follow
    the shards.  ``_SUCCESS`` appears after the last turn.
    """
    shards = ordered.schema["shard"].metadata["shards"]
    step = _shards_in_turn(shards)
    with shuffles_dropped(ordered.sparkSession):
        for first in range(0, shards, step):
            turn = ordered.where(F.col("shard").between(first, first + step - 1))
            (
                turn.select(F.col("tokens").cast("string").alias("value"))
                .write.mode("append" if first else "errorifexists")
                .option("mapreduce.output.basename", f"part-{first:05d}")
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", first + step >= shards)
                .text(path)
            )
