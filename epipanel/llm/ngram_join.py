"""Similarity join of texts on word n-grams, with adaptive multi-match prefixes.

All n-grams have one fixed order, rare ones first.  If two sets share at least s of their
n-grams, the first ``size - s + 1`` of each have one in common, so it is enough to look at
these prefixes.  More generally, prefixes longer by k - 1 have k in common.  Every text
chooses its own k: a longer prefix costs more to keep, but texts that only share one
passage seldom agree in several places of it.  The choice weighs the estimated number of
candidates, from how often the n-grams of the prefix occur.  Two texts must then share as
many prefix n-grams as the smaller k of both asks for, before their full sets are compared.

How often n-grams occur is counted over all texts, in a table of fixed size that n-grams
share by hash.  The order only has to be the same everywhere, so a shared place costs
speed at most.

What is wanted are the groups that links form, not every link.  Equal sets are one node
from the start.  The texts that share a prefix n-gram are first compared with one of them
only, their lead: the one with the fewest rarer n-grams, which lies nearest to the others.
Those left over, if links have not joined them by then, get a new lead.  After a few rounds
all pairs of the same n-gram are compared that are still apart.  A parity map of each set,
a sure lower bound for how far two sets differ, rules out most of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from epipanel.llm.common import checkpointed, map_texts, ship_package
from epipanel.llm.near_dedup import PARITY_BITS, follow_links, parity_map, shingles_of

NGRAM_WORDS = 3
#: Least similarity of linked texts, in hundredths of the union.
LEAST_PERCENT = 90

#: Bits of an n-gram's place in the table of counts.
COUNT_BITS = 20
#: Prefix n-grams that two texts may be asked to share, at most.
MOST_MATCHES = 8
#: What one more prefix n-gram costs, against one n-gram of a full set that is compared.
KEEP_COST = 8.0

#: Leads that the texts of an n-gram are compared with before pairs are.
LEADS = 3

#: Ids of texts to compare that are sent to all executors, so that other texts stay where they are.
SENT_IDS = 2_000_000

#: Texts whose n-gram sets a task remembers while it compares pairs.
SETS_KEPT = 64


def _place(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def count_ngrams(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold the n-grams of each place in the table, beyond what a place usually has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _place(shingles_of(text.as_py(), words)), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 1 << 16):
            part = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts[part])], ["place", "n"])

    table = texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    table = table.toArrow()  # of fixed size, whatever the corpus
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[table["place"].to_numpy()] = table["n"].to_numpy()
    return counts - int(np.median(counts))


def least_shared(size: int, percent: int) -> int:
    """N-grams that a set of this size shares with any set it is linked to, at least."""
    return -(-percent * size // 100)


def choose_prefix(ngrams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in the common order, and how many n-grams of it a partner must share."""
    often = counts[_place(ngrams)]
    order = np.lexsort((ngrams, often))
    size, shared = len(ngrams), least_shared(len(ngrams), percent)
    most = min(MOST_MATCHES, shared)
    first = size - shared + 1
    # At most this many texts share k or more n-grams of the prefix: its occurrences over k.
    candidates = np.cumsum(np.maximum(often[order[: first + most - 1]], 1))[first - 1 :] / np.arange(1, most + 1)
    matches = int(np.argmin(size * candidates + KEEP_COST * size * np.arange(most))) + 1
    return ngrams[order[: first + matches - 1]], matches


def join_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_words: int = NGRAM_WORDS,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Texts are linked if their sets of word n-grams share at least ``least_percent``
    hundredths of their union; a component is everything that links reach, named by its
    smallest id.

    - A text of fewer words is one n-gram.  Null texts and texts without words have none and
      are linked with nothing.
    - Rows that repeat an id are in one component if they have the same text; different
      texts should have different ids.
    - Rows without an id take part in no link and have no component.
    - Other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    counts = docs.sparkSession.sparkContext.broadcast(count_ngrams(texts, ngram_words))

    def reader():
        table = counts.value

        def handle(doc_id, text):
            ngrams = shingles_of(text, ngram_words)
            if not len(ngrams) or doc_id is None:
                return doc_id, len(ngrams), None, None, None, None
            prefix, matches = choose_prefix(ngrams, table, least_percent)
            return doc_id, len(ngrams), _digest(ngrams), matches, prefix.view(np.int64), parity_map(ngrams)

        return handle

    schema = f"id {id_type}, n int, print binary, k int, prefix array<long>, parity array<long>"
    read = checkpointed(map_texts(texts, ["id", "text"], reader, schema))

    # Rows with equal sets are one node, named by the smallest id.
    nodes = read.where("print IS NOT NULL").groupBy("print").agg(F.min(F.struct("id", "n", "k", "prefix", "parity")).alias("least"))
    nodes = checkpointed(nodes.select("print", "least.*"))

    first = F.expr(f"n - ({least_percent} * n + 99) div 100 + 1").cast("int")
    placed = nodes.select("id", "n", F.col("id").alias("component"), F.posexplode(F.slice("prefix", F.lit(1), first)).alias("at", "ngram"))

    def with_lead(placed: DataFrame) -> DataFrame:
        """The texts of n-grams that are not all in one component, each with the lead, which is left out itself."""
        lead = F.min(F.struct("at", "id", "n", "component")).alias("lead")
        groups = placed.groupBy("ngram").agg(lead, (F.min("component") != F.max("component")).alias("apart"))
        led = placed.join(groups.where("apart").select("ngram", "lead"), "ngram").where(F.col("id") != F.col("lead.id"))
        return checkpointed(led)

    members = with_lead(placed)

    def possible(n: str, at: str, other_n: str, other_at: str) -> Column:
        rest = F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at))
        return (100 + least_percent) * rest >= least_percent * (F.col(n) + F.col(other_n))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that share enough of their prefixes, and then of their sets."""
        left = nodes.select(F.col("id").alias("a"), F.col("k").alias("k_a"), F.col("prefix").alias("prefix_a"))
        right = nodes.select(F.col("id").alias("b"), F.col("k").alias("k_b"), F.col("prefix").alias("prefix_b"))
        matched = pairs.join(left, "a").join(right, "b")
        matched = matched.where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("k_a", "k_b"))
        matched = checkpointed(matched.select("a", "b"))
        wanted = matched.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if isinstance(wanted.schema["id"].dataType, NumericType) and wanted.count() <= SENT_IDS:
            wanted = F.broadcast(wanted)
        compared = texts.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
        both = matched.join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

        def comparer():
            sets = lru_cache(SETS_KEPT)(lambda text: shingles_of(text, ngram_words))

            def handle(a, b, text_a, text_b):
                one, two = sets(text_a), sets(text_b)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                return a, b, 100 * shared >= least_percent * (len(one) + len(two) - shared)

            return handle

        made = map_texts(both, ["a", "b", "text_a", "text_b"], comparer, f"a {id_type}, b {id_type}, linked boolean")
        return made.where("linked").select("a", "b")

    def placed_again(members: DataFrame, reached: DataFrame) -> DataFrame:
        known = members.select("ngram", "id", "n", "at").join(reached.withColumnRenamed("node", "id"), "id", "left")
        return known.withColumn("component", F.coalesce("component", "id"))

    # The first n-gram that two sets share tells how many they can still share.
    reached = None
    for _ in range(LEADS):
        if reached is not None:
            members = with_lead(placed_again(members, reached))
        stars = members.where((F.col("component") != F.col("lead.component")) & possible("n", "at", "lead.n", "lead.at"))
        links = linked(stars.select(F.col("id").alias("a"), F.col("lead.id").alias("b")).distinct())
        if reached is not None:
            links = links.unionAll(reached.select(F.col("node").alias("a"), F.col("component").alias("b")))
        reached = follow_links(links)

    # All pairs of an n-gram that are still in different components.
    current = placed_again(members, reached)
    split = current.groupBy("ngram").agg((F.min("component") != F.max("component")).alias("split")).where("split")
    current = current.join(split.select("ngram"), "ngram").join(nodes.select("id", "parity"), "id")
    current = checkpointed(current)
    x, y = current.alias("x"), current.alias("y")
    differ = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64))
    both = F.col("x.n") + F.col("y.n")
    across = (
        (F.col("x.ngram") == F.col("y.ngram"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & possible("x.n", "x.at", "y.n", "y.at")
        & (100 * (both - differ) >= least_percent * (both + differ))
    )
    more = linked(x.join(y, across).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    final = follow_links(more.unionAll(reached.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    named = nodes.select("print", F.col("id").alias("node")).join(final, "node", "left")
    named = named.select("print", F.coalesce("component", "node").alias("component"))
    return read.select("id", "n", "print").join(named, "print", "left").select(
        F.col("id").alias(id_column),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def _digest(ngrams: np.ndarray) -> bytes:
    """Sixteen bytes that tell a set from all others."""
    return xxhash.xxh3_128_digest(ngrams.tobytes())
