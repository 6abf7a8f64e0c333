"""Benchmark decontamination: find passages of test items in training texts.

Words are lower-cased runs of digits, letters a-z and non-ASCII characters.  The
windows of an item are its runs of ``WINDOW`` words, or the whole item if it is
shorter.  They form a hash set that every task scans its texts with.  A window
can only stand where each word occurs in some item, so a first pass marks known
words and only long enough runs of them are looked up; a lookup compares words,
not hashes, so each hit is verified.

Every Python worker builds the set once and keeps it for all its tasks.  It takes some
60 times the memory of the items' texts, so items are taken in blocks of about
``BLOCK_BYTES`` of text, which bounds it at some 250 MB; the corpus is scanned once for
each block, and the hits are united.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import keep_in_worker, keep_rows, map_texts

WINDOW = 10
BLOCK_BYTES = 4 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; null has none."""
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


class WindowSet:
    """The windows of some items, by their words."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.items: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                self.items[tuple(words[at : at + size])].add(item_id)
        self.sizes = sorted({len(words) for words in self.items})
        self.known = {word for words in self.items for word in words}

    def scan(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of words inside a window, and ids of the items hit."""
        words = words_of(text)
        hit: set[int] = set()
        found: set[str] = set()
        start = 0
        for known, run in groupby(map(self.known.__contains__, words)):
            end = start + sum(1 for _ in run)
            if known:
                for size in self.sizes:
                    for at in range(start, end - size + 1):
                        if items := self.items.get(tuple(words[at : at + size])):
                            hit.update(range(at, at + size))
                            found |= items
            start = end
        return len(words), sorted(hit), sorted(found)


def _shared_windows(spark: SparkSession, items: list[tuple[str, str]], window: int) -> Callable[[], WindowSet]:
    """Send items to the workers; what this returns gives a worker their windows."""
    sent, key = spark.sparkContext.broadcast(items), f"windows {uuid.uuid4().hex}"
    return lambda: keep_in_worker(key, lambda: WindowSet(sent.value, window))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each row of ``docs``: id, ``n_words``, ``hits`` (word positions), ``items`` (ids as text).

    Null texts and null items have no words and hit nothing; an item without an id
    is named by the empty text.  Repeated items count once, repeated documents
    each.  Other columns are ignored.
    """
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(None).cast("array<int>").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    blocks = _item_blocks(benchmark, item_column, item_text_column, block_bytes)
    items = next(blocks)
    while items is not None:
        following = next(blocks, None)
        found = _scan(found, items, window, last=following is None)
        items = following
    return found.select(F.col("id").alias(id_column), "n_words", "hits", "items")


def _item_blocks(
    benchmark: DataFrame, item_column: str, item_text_column: str, block_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Ids and texts of all items, in one or more blocks of about ``block_bytes`` at most."""
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(item_text_column), F.lit("")).alias("words"),
    ).distinct()
    total = items.agg(F.sum(F.octet_length("words"))).head()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.collect()]


def _scan(found: DataFrame, items: list[tuple[str, str]], window: int, last: bool) -> DataFrame:
    """Add the hits of one block of items; texts are passed on only if another block follows."""
    windows = _shared_windows(found.sparkSession, items, window)

    def per_task():
        scan = windows().scan

        def handle(doc_id, text, hits, names):
            n_words, new_hits, new_names = scan(text)
            if hits:
                new_hits = sorted({*hits, *new_hits})
            if names:
                new_names = sorted({*names, *new_names})
            return doc_id, None if last else text, new_hits, new_names, n_words

        return handle

    id_type = found.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text string, hits array<int>, items array<string>, n_words long"
    return map_texts(found, ["id", "text", "hits", "items"], per_task, schema)


def drop_leaked(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    for items in _item_blocks(benchmark, item_column, item_text_column, block_bytes):
        docs = _drop_hit(docs, items, text_column, window)
    return docs


def _drop_hit(docs: DataFrame, items: list[tuple[str, str]], text_column: str, window: int) -> DataFrame:
    windows = _shared_windows(docs.sparkSession, items, window)

    def per_task():
        scan = windows().scan
        return lambda text: not scan(text)[1]

    return keep_rows(docs, text_column, per_task)
