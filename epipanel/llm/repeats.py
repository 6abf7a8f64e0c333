"""Removal of long repeated passages, by prefix-free parsing.

Of every string of ``LENGTH`` bytes that stands more than once in the corpus, the
first place stays and the bytes of all others go.  The corpus is far too long to sort
its suffixes, but repetitive: most of its places can be judged by what they are part of.

1. *Parse.*  In each text the smallest rolling hash within a window triggers a phrase:
   the places whose window has the same trigger.  A phrase is read with the bytes that
   its last string needs, so equal strings lie in phrases with equal trigger contexts,
   wherever they stand, and texts are cut alike where they are alike.
2. *Dictionary.*  Phrases with the same bytes are one entry, whose first place counts.
   In all its later places every string is a repeat.
3. *Suffix order of the dictionary.*  Entries that share their trigger's context but
   differ elsewhere may share some strings.  Only their suffixes are sorted, by as many
   bytes as a string has, and neighbours compared.  Entry and place in the parse give
   the corpus order of equal strings.  A context that very many entries share, such as a
   line that a third of all texts hold, would make one task sort them all; the strings of
   such entries are grouped by their digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.common import checkpointed, map_texts, ship_package

LENGTH = 100
#: Bytes from a trigger on that every string with this trigger holds.
CONTEXT = 31
#: Places among which the smallest hash is the trigger.
WINDOW = LENGTH - CONTEXT + 1
#: Bytes under a rolling hash.
GRAM = 8

#: Entries with the same trigger context that one task sorts, at most.
SORTED_ENTRIES = 2_000

#: What is known of a phrase: all its strings are repeats, or some may be.
COPY, MIXED, CROWDED = 0, 1, 2

_PHRASES = "key long, body long, doc long, place long"


def parse(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, number of places and trigger of each phrase of a text."""
    places = len(data) - LENGTH + 1
    if places < 1:
        return (np.empty(0, np.int64),) * 3
    grams = np.ndarray(places + WINDOW - 1, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(31)
    # Hash above, place below: the smallest value of a window also tells where it stands.
    least = (grams * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)
    reach = 1
    while 2 * reach <= WINDOW:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < WINDOW:
        least = np.minimum(least[: -(WINDOW - reach)], least[WINDOW - reach :])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    return first, np.diff(first, append=places), trigger[first]


def pack(first: np.ndarray, count: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Place of a phrase, its number of places, and those before its trigger, in one number."""
    return (first << 14) | (count << 7) | before


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 14, (place >> 7) & 127, place & 127


def phrases_of(doc: int, text: str) -> tuple[list[int], list[int], np.ndarray, np.ndarray]:
    """Hashes of the trigger contexts and of whole phrases, the text's number and the places."""
    data = text.encode("utf-8")
    first, count, trigger = parse(data)
    digest = xxhash.xxh3_64_intdigest
    keys = [digest(data[at : at + CONTEXT]) for at in trigger.tolist()]
    ends = (first + count + LENGTH - 1).tolist()
    bodies = [digest(data[a:b]) for a, b in zip(first.tolist(), ends)]
    return keys, bodies, np.full(len(first), doc, np.int64), pack(first, count, trigger - first)


def settle(key: np.ndarray, body: np.ndarray, doc: np.ndarray, place: np.ndarray):
    """Sort phrases; tell which repeat an earlier one, and with how many bodies the first ones share their key."""
    order = np.lexsort((place, doc, body, key))
    key, body, doc, place = key[order], body[order], doc[order], place[order]
    new_key = np.diff(key, prepend=key[:1] - 1) != 0
    new_body = new_key | (np.diff(body, prepend=body[:1]) != 0)
    entry = np.flatnonzero(new_body)[np.cumsum(new_body) - 1]
    # The same place twice is a repeated row of the table, not a repeated passage.
    copy = (doc != doc[entry]) | (place != place[entry])
    group = np.cumsum(new_key) - 1
    bodies = np.bincount(group, new_body)
    return key, body, doc, place, copy, np.where(copy, 0, bodies[group])


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _record(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of each text.  Copies within a batch are settled here and marked by a negative place."""
    for batch in batches:
        found = [phrases_of(doc, text) for doc, text in zip(*(c.to_pylist() for c in batch.columns))]
        if not found:
            continue
        keys, bodies, docs, places = zip(*found)
        hashes = [np.array([x for part in parts for x in part], np.uint64).view(np.int64) for parts in (keys, bodies)]
        key, body, doc, place, copy, _ = settle(*hashes, np.concatenate(docs), np.concatenate(places))
        spread = (doc * 0x9E3779B1) ^ place  # settled rows may go anywhere
        yield _record("key body doc place", np.where(copy, spread, key), np.where(copy, 0, body), doc, np.where(copy, ~place, place))


def _settle_partition(batches: Iterator[pa.RecordBatch], sorted_entries: int) -> Iterator[pa.RecordBatch]:
    """From all phrases with some keys: places of copies, and of entries whose suffixes must be sorted."""
    parts = [_columns(batch) for batch in batches]
    if not parts:
        return
    key, body, doc, place = map(np.concatenate, zip(*parts))
    done = place < 0
    yield _record("doc place kind", doc[done], ~place[done], np.full(done.sum(), COPY, np.int32))
    left = ~done
    _, _, doc, place, copy, bodies = settle(key[left], body[left], doc[left], place[left])
    kind = np.where(copy, COPY, np.where(bodies > sorted_entries, CROWDED, MIXED)).astype(np.int32)
    told = copy | (bodies > 1)
    yield _record("doc place kind", doc[told], place[told], kind[told])


def repeated_suffixes(doc: np.ndarray, place: np.ndarray, bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts and places of strings in dictionary entries that also stand earlier.

    Strings can only be equal if they start equally far before their trigger, so the
    suffixes are sorted for each such distance on its own.
    """
    first, count, before = unpack(place)
    data = np.frombuffer(b"".join(bodies), np.uint8)
    start = np.cumsum([0, *map(len, bodies[:-1])])
    rows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    found_doc, found_place = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for distance in range(WINDOW):
        shift = before - distance
        has = np.flatnonzero((shift >= 0) & (shift < count))
        if len(has) < 2:
            continue
        strings = np.ascontiguousarray(rows[start[has] + shift[has]]).view(f"V{LENGTH}").ravel()
        at, text = first[has] + shift[has], doc[has]
        earliest = np.lexsort((at, text))
        strings, at, text = strings[earliest], at[earliest], text[earliest]
        order = np.argsort(strings, kind="stable")
        strings, at, text = strings[order], at[order], text[order]
        new = np.concatenate(([True], strings[1:] != strings[:-1]))
        entry = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (at != at[entry]) | (text != text[entry])
        found_doc.append(text[later])
        found_place.append(at[later])
    return np.concatenate(found_doc), np.concatenate(found_place)


def _sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(*_columns(batch.select(["doc", "place"])), batch.column("body").to_pylist()) for batch in batches]
    if parts:
        docs, places, bodies = zip(*parts)
        doc, place = repeated_suffixes(np.concatenate(docs), np.concatenate(places), [b for part in bodies for b in part])
        one = np.ones(len(place), np.int64)
        yield _record("doc place", doc, pack(place, one, 0 * one))


def cut(data: bytes, places: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and the bytes left, when strings at packed places go."""
    if not len(places):
        return 0, 0, data
    first, count, _ = unpack(places)
    edges = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + count + LENGTH - 1, minlength=len(data) + 1)
    gone = np.cumsum(edges[: len(data)]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def _number(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts with a number for each pair of id and text, in the order of ids, and the id of each number."""
    print_ = F.sha2("text", 256)
    pairs = texts.select("doc", print_.alias("print")).distinct().orderBy(F.col("doc").asc_nulls_last(), "print")
    numbers = checkpointed(pairs.select(F.col("doc").alias("id"), "print", F.monotonically_increasing_id().alias("number")))
    same = F.col("doc").eqNullSafe(F.col("id")) & (print_ == F.col("print"))
    return texts.join(numbers, same).select(F.col("number").alias("doc"), "text"), numbers.select("number", "id")


def _repeated_strings(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Strings of the phrases at ``places`` that stand earlier in another of them, as text and packed place.

    Only the earliest place of each digest is sought, which each task prepares for its own
    texts, so a string in very many texts does not gather in one task.
    """

    def reader():
        def handle(doc, text, places):
            data = text.encode("utf-8")
            first, count, _ = unpack(np.array(places, np.int64))
            starts = np.unique(np.concatenate([np.arange(a, a + n) for a, n in zip(first.tolist(), count.tolist())]))
            packed = pack(starts, np.ones_like(starts), 0 * starts)
            return doc, [{"digest": xxhash.xxh3_128_digest(data[a : a + LENGTH]), "place": p} for a, p in zip(starts.tolist(), packed.tolist())]

        return handle

    listed = places.groupBy("doc").agg(F.collect_set("place").alias("places"))
    schema = "doc long, strings array<struct<digest: binary, place: long>>"
    read = map_texts(texts.join(listed, "doc"), ["doc", "text", "places"], reader, schema)
    strings = read.select("doc", F.explode("strings").alias("s")).select("doc", "s.digest", "s.place")
    earliest = strings.groupBy("digest").agg(F.min(F.struct("doc", "place")).alias("first")).select("first.*")
    return strings.select("doc", "place").join(earliest, ["doc", "place"], "left_anti")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sorted_entries: int = SORTED_ENTRIES
) -> DataFrame:
    """For each row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Texts are read as UTF-8, and places are ordered by id (a whole number), then by
    place in the text.  Every byte goes that some string of ``LENGTH`` bytes covers
    which also starts earlier.  All strings are judged on the input.

    - Null texts count as empty; texts shorter than a string stay as they are.
    - Rows without an id come last.  Different texts with the same id, or without one,
      are different documents, in the order of a digest of their text.
    - Rows that repeat id and text are the same document and get the same result.
    - Other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    ids = None
    if not texts.groupBy("doc").count().where("count > 1 OR doc IS NULL").isEmpty():
        texts, ids = _number(texts)
    phrases = texts.mapInArrow(_scan, _PHRASES).repartition("key")
    settled = partial(_settle_partition, sorted_entries=sorted_entries)
    told = checkpointed(phrases.mapInArrow(settled, "doc long, place long, kind int"))

    # By now every text has a number.  Saying so makes both joins below read the same shuffled texts.
    dealt = texts.where("doc IS NOT NULL").repartition("doc")
    mixed = told.where(F.col("kind") == MIXED).groupBy("doc").agg(F.collect_set("place").alias("places"))

    def reader():
        def handle(doc, text, places):
            data = text.encode("utf-8")
            first, count, before = unpack(np.array(places, np.int64))
            read = [
                (data[t : t + CONTEXT], place, data[a : a + n + LENGTH - 1])
                for place, a, n, t in zip(places, first.tolist(), count.tolist(), (first + before).tolist())
            ]
            return doc, [{"key": key, "place": place, "body": body} for key, place, body in read]

        return handle

    entry = "struct<key: binary, place: long, body: binary>"
    read = map_texts(dealt.join(mixed, "doc"), ["doc", "text", "places"], reader, f"doc long, entries array<{entry}>")
    entries = read.select("doc", F.explode("entries").alias("e")).select("e.key", "doc", "e.place", "e.body")
    suffixes = entries.repartition("key").select("doc", "place", "body").mapInArrow(_sort_partition, "doc long, place long")

    gone = told.where(F.col("kind") == COPY).select("doc", "place").unionAll(suffixes)
    crowded = told.where(F.col("kind") == CROWDED)
    if not crowded.isEmpty():
        gone = gone.unionAll(_repeated_strings(dealt, crowded))
    gone = gone.groupBy("doc").agg(F.collect_list("place").alias("places"))

    def cutter():
        def handle(doc, text, places):
            data = text.encode("utf-8")
            removed, runs, kept = cut(data, np.array(places or [], np.int64))
            return doc, len(data), removed, runs, kept

        return handle

    schema = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
    made = map_texts(dealt.join(gone, "doc", "left"), ["doc", "text", "places"], cutter, schema)
    if ids is not None:
        made = made.join(ids, made["doc"] == ids["number"]).drop("doc").withColumnRenamed("id", "doc")
    return made.select(F.col("doc").cast(id_type).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
