"""Periodic runs of words, found by internal pattern matching.

A run is a stretch of consecutive words that repeats with some period, such as a line
printed forty times, and that no neighbouring word extends.  Trying all periods at all
places would take quadratic time.  Instead:

1. Prefix doubling names every block of 1, 2, 4, 8, ... words and ends in the suffix
   array.  Blocks with the same words have the same name.
2. Any run with a period near twice the length of some dyadic block contains such a
   block, and that block occurs again one period later.  So for every block that is
   not unique, its occurrences in the neighbouring window are asked for: a range
   successor query on a wavelet tree over the suffix array.
3. Occurrences that overlap by half or more form a progression, told by its first
   term, its step and its length.  Every term is a candidate period; terms that only
   continue a shorter period are left out.
4. A candidate is followed to both sides by the names of the blocks, longest first,
   which gives the run.  This comparison is exact.

Many texts are searched at once: their words get different numbers, so nothing matches
across texts, and numpy works on long arrays even where texts are short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.common import OUTPUT_BYTES, ROWS_AT_ONCE, ship_package

#: Words that a run has at least, besides two periods.
LEAST_WORDS = 12
#: Words of the shortest blocks that are looked up.  Every run of LEAST_WORDS words and a
#: period below twice this length holds one that starts at an even place.
SHORTEST_BLOCK = 4
#: Texts are searched together until they have this many words.
WORDS_AT_ONCE = 1 << 16

RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixOrder:
    """Names of all blocks of 1, 2, 4, ... words, and the suffix array of repeated places.

    ``words`` are whole numbers from 0 on, different in different texts, and ``stop``
    tells for each place where its text ends.  ``names[k][i]`` names the block of
    ``2**k`` words from place i; a block that would pass the end of its text is like no other.
    """

    def __init__(self, words: np.ndarray, stop: np.ndarray):
        size = len(words)
        count = np.bincount(words)
        rank = np.append((np.cumsum(count) - count)[words], -1)
        tied = np.flatnonzero(count[words] > 1)
        self.names = [rank.astype(np.int32)]
        self.repeated = np.empty(0, np.int64)
        reach = 1
        while len(tied):
            after = tied + reach
            follow = np.where(after < stop[tied], rank[np.minimum(after, size)], -1)
            order = np.argsort(rank[tied] * (size + 1) + follow + 1)
            tied, follow = tied[order], follow[order]
            old = rank[tied]
            at = np.arange(len(tied))
            new_group = np.diff(old, prepend=-2) != 0
            new_name = new_group | (np.diff(follow, prepend=-2) != 0)
            first = np.maximum.accumulate(np.where(new_group, at, 0))
            rank[tied] = old + np.maximum.accumulate(np.where(new_name, at, 0)) - first
            alone = new_name & np.append(new_name[1:], True)
            tied = tied[~alone]
            reach *= 2
            self.names.append(rank.astype(np.int32))
            if reach == SHORTEST_BLOCK:
                self.repeated = tied
        self.repeated = self.repeated[np.argsort(rank[self.repeated])]

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on (left < right)."""
        length = np.zeros_like(left)
        for k in range(len(self.names) - 1, -1, -1):
            name = self.names[k]
            length += (name[left + length] == name[right + length]) * (1 << k)
        return length

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words before ``left`` equal those before ``right`` (left < right)."""
        length = np.zeros_like(left)
        for k in range(len(self.names) - 1, -1, -1):
            name, start = self.names[k], left - length - (1 << k)
            same = name[np.maximum(start, 0)] == name[np.maximum(right - length - (1 << k), 0)]
            length += (same & (start >= 0)) * (1 << k)
        return length


class WaveletTree:
    """Counts and finds values within ranges of an array of different whole numbers."""

    def __init__(self, values: np.ndarray):
        self.sorted = np.sort(values)
        rest = np.searchsorted(self.sorted, values)
        self.levels = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            one = (rest >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~one)))
            self.levels.append((bit, zeros))
            rest = np.concatenate((rest[~one], rest[one]))

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in places low to high lie below ``bound``."""
        limit = np.searchsorted(self.sorted, bound)
        everything = limit >= len(self.sorted)
        limit = np.minimum(limit, len(self.sorted) - 1)
        found, all_of_it = np.zeros_like(low), high - low
        for bit, zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            low_zeros, high_zeros = zeros[low], zeros[high]
            found += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return np.where(everything, all_of_it, found)

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with n smaller ones in places low to high; with ``count_below``, the successor of a bound."""
        place = np.zeros_like(low)
        for bit, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = n >= high_zeros - low_zeros
            n = np.where(one, n - high_zeros + low_zeros, n)
            place |= one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return self.sorted[place]


def _candidates(order: SuffixOrder, tree: WaveletTree, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, from the blocks of ``2**k`` words."""
    block = 1 << k
    step, least = (block // 2, 1) if block == SHORTEST_BLOCK else (block, 2 * block - 1)
    names = order.names[k][order.repeated]
    at = order.repeated[order.repeated % step == 0]
    name = order.names[k][at]
    low, high = np.searchsorted(names, name), np.searchsorted(names, name, "right")
    shared = high - low > 1
    at, low, high = at[shared], low[shared], high[shared]
    for nearest in range(least, 4 * block - 1, block):
        if not len(at):
            return
        farthest = min(nearest + block, 4 * block - 1)
        before = tree.count_below(low, high, at + nearest)
        count = tree.count_below(low, high, at + farthest) - before
        some = count > 0
        place, a, b, n, count = at[some], low[some], high[some], before[some], count[some]
        first = tree.nth(a, b, n)
        more = count > 1
        gap = np.zeros_like(first)
        gap[more] = tree.nth(a[more], b[more], n[more] + 1) - first[more]
        # Three occurrences or more: the block itself has period ``gap``.  If this period
        # lasts from the block to the first occurrence, no run there has a longer smallest period.
        row = np.flatnonzero(count > 2)
        lasts = place[row] + gap[row] + order.common_after(place[row], place[row] + gap[row])
        count[row[lasts >= first[row] + block]] = 0
        term = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(place, count)
        yield place, np.repeat(first, count) + term * np.repeat(gap, count) - place


def find_runs(words: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    ``words`` and ``stop`` are those of ``SuffixOrder``.
    """
    order = SuffixOrder(words, stop)
    found = [np.empty((3, 0), np.int64)]
    if len(order.repeated):
        tree = WaveletTree(order.repeated)
        for k in range(SHORTEST_BLOCK.bit_length() - 1, len(order.names)):
            for place, period in _candidates(order, tree, k):
                start = place - order.common_before(place, place + period)
                length = place + period + order.common_after(place, place + period) - start
                run = length >= np.maximum(LEAST_WORDS, 2 * period)
                found.append(np.stack([start[run], length[run], period[run]]))
    start, length, period = np.concatenate(found, axis=1)
    # A stretch found with several periods has the smallest one.
    sort = np.lexsort((period, length, start))
    start, length, period = start[sort], length[sort], period[sort]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[smallest], length[smallest], period[smallest]
    sort = np.lexsort((period, start))
    return start[sort], length[sort], period[sort]


def _search(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of several texts: start within the text, length, period, and the text's number."""
    numbers: list[int] = []
    known = 0
    for words in texts:
        table = dict.fromkeys(words)
        table = dict(zip(table, range(known, known + len(table))))
        known += len(table)
        numbers.extend(map(table.__getitem__, words))
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    start, length, period = find_runs(np.array(numbers, np.int64), np.repeat(ends, sizes))
    text = np.searchsorted(ends, start, "right")
    return start - (ends - sizes)[text], length, period, text


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when each run keeps its first period only."""
    if not runs:
        return words
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [word for word, drop in zip(words, np.cumsum(gone[:-1]).tolist()) if not drop]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row of ``docs``: id, ``runs`` (start, length and period in words) and ``collapsed``.

    Words are separated by white space and compared as they are.  A run has at least
    ``LEAST_WORDS`` words and two periods.  ``collapsed`` is the text, with single spaces,
    of which every run keeps its first period only.

    - Null texts and texts without words have no runs and are empty when collapsed.
    - Rows are judged each on its own, so ids may be null or repeated.
    - Other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from _handle(batch.slice(at, ROWS_AT_ONCE))

    made = texts.mapInArrow(run, f"id {id_type}, runs {RUNS}, collapsed string")
    return made.withColumnRenamed("id", id_column)


def _handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    first, words, size, held = 0, [], 0, 0
    for row, text in enumerate(batch.column(1)):
        words.append((text.as_py() or b"").split())
        size += len(words[-1])
        held += len(text.as_py() or b"")
        if size >= WORDS_AT_ONCE or held >= OUTPUT_BYTES or row == batch.num_rows - 1:
            yield _result(batch.column(0).slice(first, len(words)), words)
            first, words, size, held = row + 1, [], 0, 0


def _result(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    start, length, period, text = _search(texts)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = list(zip(start.tolist(), length.tolist(), period.tolist()))
    collapsed = [b" ".join(_collapse(words, runs[a:b])) for words, a, b in zip(texts, edges, edges[1:])]
    fields = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), fields)
    return pa.RecordBatch.from_arrays([ids, listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
