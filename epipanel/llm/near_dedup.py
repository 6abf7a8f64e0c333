"""Near duplicates by b-bit MinHash.

Every text becomes its set of word shingles, and the set a signature: the smallest
value of each of ``HASHES`` hash functions.  Texts that agree in all minima of some
band are candidates.  Of each minimum two bits are kept, packed into words, so the
share of equal minima is a matter of counting bits; corrected for the quarter of
unequal minima whose bits agree by chance, it estimates the similarity.  Candidates
whose estimate lies far below the threshold are dropped, and all others are confirmed
on their full shingle sets.

The estimate cannot tell pairs just below the threshold from pairs above it, and a
large group of loosely similar texts is full of them.  So each set also has a parity
map: its shingles are dealt to ``PARITY_BITS`` places, and a bit says whether a place got
an odd number.  Where two maps differ, some shingle is in one set only, so the number of
differing bits is a sure lower bound for the difference.  It rules out no linked pair.

Large groups do not make all pairs.  Equal sets are one node from the start.  The
members of a band's group are first compared with its smallest member only, and the
links found so far are followed to their ends.  What is then left to compare are
members that stand apart from the rest of their group, against that rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.common import checkpointed, map_texts

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in hundredths of the union.
LEAST_PERCENT = 80

BANDS = 32
ROWS = 5
HASHES = BANDS * ROWS
#: Chance that the two bits kept of unequal minima agree.
CHANCE = 0.25
#: Standard errors that an estimate may lie below the threshold before it is believed.
SURE = 6

#: Sets below this size are compared without the estimate, which is rough for them.
SMALL_SET = 16

#: Places of a parity map; well above the difference of linked texts of usual length.
PARITY_BITS = 1024

#: Texts whose shingle sets a task remembers while it compares pairs.
SETS_KEPT = 64

_ODD = np.random.RandomState(7).randint(0, 2**31, (4, HASHES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_TIMES, _PLUS = _ODD[0].astype(np.uint32)[:, None], _ODD[1].astype(np.uint32)[:, None]
_BAND = (_ODD[2] << np.uint64(32)) ^ _ODD[3]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_word_hash = xxhash.xxh3_64_intdigest


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(29))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles_of(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the different runs of ``words`` words, sorted; a shorter text is one run.

    Words are separated by white space, and A to Z count as a to z.  Texts without
    words, and null, have no shingles.
    """
    found = (text or "").encode("utf-8").translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hash, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for at in range(size):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(runs)])
    return np.unique(runs)


def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each band, and two bits of each minimum in two planes of packed words."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (_TIMES * short[at : at + 2048] + _PLUS).min(1), out=least)
    wide = _mixed(least.astype(np.uint64) * _BAND + _BAND)
    bands = _mixed(wide.reshape(BANDS, ROWS).sum(1, dtype=np.uint64))
    bits = np.zeros((2, -(-HASHES // 64) * 64), np.uint8)
    # Of the mixed values: the minima's own low bits would agree or differ alike under all hash functions.
    bits[0, :HASHES], bits[1, :HASHES] = wide & np.uint64(1), wide >> np.uint64(1) & np.uint64(1)
    return bands.view(np.int64), np.packbits(bits, axis=1).reshape(-1).view(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` places, whether an odd number of shingles falls on it, packed into words."""
    places = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(places, minlength=PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _unequal(left: str, right: str) -> Column:
    """How many minima of two signatures differ in their two bits."""
    words = -(-HASHES // 64)

    def plane(at: int) -> Column:
        return F.col(left)[at].bitwiseXOR(F.col(right)[at])

    return sum((F.bit_count(plane(i).bitwiseOR(plane(words + i))) for i in range(words)), F.lit(0))


def _least_difference(left: str, right: str) -> Column:
    """How many shingles two sets do not share, at least, by their parity maps."""
    words = range(PARITY_BITS // 64)
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in words), F.lit(0))


def _most_unequal(percent: int) -> int:
    share = (1 - percent / 100) * (1 - CHANCE)
    return int(HASHES * share + SURE * (HASHES * share * (1 - share)) ** 0.5) + 1


def follow_links(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): for each linked node, ``component``, its smallest node.

    In each round every node is tied to the smallest node it sees, first by its
    larger and then by its smaller neighbours, until nothing changes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = checkpointed(links)
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpointed(tied.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )


def find_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their shingle sets share at least ``least_percent`` hundredths
    of their union; a component is everything that links reach, named by its smallest
    id, and the row with that id is kept.

    - Null texts and texts without words have no shingles, are linked with nothing,
      and are kept.
    - Rows that repeat an id are kept or not together.
    - Rows without an id take part in no link; they are kept and are a component
      of their own, without a name.
    - Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()

    def signer():
        def handle(doc_id, text):
            shingles = shingles_of(text, shingle_words)
            if not len(shingles) or doc_id is None:
                return doc_id, len(shingles), None, None, None, None, None
            one, two = (int(values.sum(dtype=np.uint64).view(np.int64)) for values in (shingles, _mixed(shingles)))
            return doc_id, len(shingles), one, two, *sign(shingles), parity_map(shingles)

        return handle

    schema = f"id {id_type}, n long, one long, two long, bands array<long>, bits array<long>, parity array<long>"
    signed = checkpointed(map_texts(texts, ["id", "text"], signer, schema))

    # Rows with equal sets are one node, named by the smallest id.
    least = F.min(F.struct("id", "n", "bands", "bits", "parity")).alias("least")
    nodes = signed.where("one IS NOT NULL").groupBy("one", "two").agg(least).select("one", "two", "least.*")
    nodes = checkpointed(nodes)

    banded = nodes.select("id", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    members = banded.join(groups.select("band", "lead"), "band")
    members = checkpointed(members.join(nodes.select("id", "n", "bits", "parity"), "id"))
    wanted = members.select("id").distinct()
    compared = checkpointed(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]))

    most = _most_unequal(least_percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full shingle sets are similar enough."""
        left = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

        def comparer():
            sets = lru_cache(SETS_KEPT)(lambda text: shingles_of(text, shingle_words))

            def handle(a, b, text_a, text_b):
                one, two = sets(text_a), sets(text_b)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                return a, b, 100 * shared >= least_percent * (len(one) + len(two) - shared)

            return handle

        both = pairs.join(left, "a").join(right, "b")
        made = map_texts(both, ["a", "b", "text_a", "text_b"], comparer, f"a {id_type}, b {id_type}, linked boolean")
        return made.where("linked").select("a", "b")

    def near(left: str, right: str) -> Column:
        sizes = 100 * F.least(f"{left}.n", f"{right}.n") >= least_percent * F.greatest(f"{left}.n", f"{right}.n")
        small = F.least(f"{left}.n", f"{right}.n") < SMALL_SET
        alike = small | (_unequal(f"{left}.bits", f"{right}.bits") <= most)
        # Twice the shared shingles, and twice the union, are both sizes less and plus the difference.
        both, apart = F.col(f"{left}.n") + F.col(f"{right}.n"), _least_difference(f"{left}.parity", f"{right}.parity")
        return sizes & alike & (100 * (both - apart) >= least_percent * (both + apart))

    leads = nodes.select(F.col("id").alias("lead"), "n", "bits", "parity").alias("y")
    stars = members.where("id <> lead").select("id", "lead", "n", "bits", "parity").dropDuplicates(["id", "lead"]).alias("x")
    stars = stars.join(leads, (F.col("x.lead") == F.col("y.lead")) & near("x", "y"))
    linked = confirmed(stars.select(F.col("x.id").alias("a"), F.col("y.lead").alias("b")))
    reached = follow_links(linked)

    # Members apart from the component of their group's lead, against all others of the group.
    own, of_lead = reached.select(F.col("node").alias("id"), "component"), reached.select(
        F.col("node").alias("lead"), F.col("component").alias("lead_component")
    )
    placed = members.join(own, "id", "left").join(of_lead, "lead", "left").select(
        "band", "id", "n", "bits", "parity", "lead",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("lead_component", "lead").alias("lead_component"),
    )
    placed = checkpointed(placed)
    apart = placed.where("component <> lead_component").alias("x")
    rest = placed.where("id <> lead").alias("y")
    others = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & near("x", "y")
    pairs = apart.join(rest, others).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    )
    more = confirmed(pairs.distinct())
    final = follow_links(more.unionAll(reached.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    named = nodes.select("one", "two", F.col("id").alias("node")).join(final, "node", "left")
    named = named.select("one", "two", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n", "one", "two").join(named, ["one", "two"], "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Where ids are missing or repeated, a document is told by its id and text together;
    those without an id come last.  Rows that repeat both stay or go together.
    """
    key = F.col(id_column)
    ids = docs.select(key.alias("id")).groupBy("id").count()
    if not ids.where("count > 1 OR id IS NULL").isEmpty():
        text = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
        key = F.struct(key.isNull().alias("unnamed"), key.alias("id"), text.alias("text"))
    found = find_near_copies(docs.select(key.alias("key"), F.col(text_column).alias("text")), "key", "text", **options)
    copies = found.where("NOT kept").select(F.col("key").alias("_copy_key"))
    return docs.join(copies, key == F.col("_copy_key"), "left_anti")
