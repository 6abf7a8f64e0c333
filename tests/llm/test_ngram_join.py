"""The n-gram join against all pairs, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from epipanel.llm import ngram_join


def all_groups(texts, words=3, percent=90):
    """Size of each text's n-gram set and the smallest text that links reach, from all pairs."""
    split = [(text or "").lower().split() for text in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two) and group[i] != group[j]:
                least, other = sorted((group[i], group[j]))
                group = [least if g == other else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def edited_copies(seed, groups=25):
    """Texts and copies with some words changed, many of them just above or below the threshold."""
    draw = random.Random(seed)
    texts = [None, "", " \t", "One", "one", "one two", "ONE  two"]
    for _ in range(groups):
        base = [draw.choice("abcdefg") + str(draw.randrange(50)) for _ in range(draw.choice([3, 12, 31, 60, 300]))]
        for _ in range(draw.choice([1, 3, 20])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 4, 9])):
                copy[draw.randrange(len(copy))] = draw.choice("xyz") + str(draw.randrange(99))
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [90, 70])
def test_groups_equal_those_of_all_pairs(spark, percent):
    texts = edited_copies(percent)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, prefix string")
    found = ngram_join.join_similar(docs, least_percent=percent).collect()
    assert len(found) == len(texts) and set(map(tuple, found)) == all_groups(texts, percent=percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None), (2, "A b\nc d")], "doc_id int, text string")
    found = sorted(map(tuple, ngram_join.join_similar(docs).collect()), key=str)
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 0, None), (None, 2, None)]
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_frequent_ngrams_come_last_and_lengthen_the_prefix():
    ngrams = np.sort(np.random.RandomState(1).randint(0, 2**63, 200).astype(np.uint64) * np.uint64(2))
    counts = np.zeros(1 << ngram_join.COUNT_BITS, np.int64)
    short, few = ngram_join.choose_prefix(ngrams, counts, 90)
    counts[ngram_join._place(ngrams[:195])] = 5_000
    longer, more = ngram_join.choose_prefix(ngrams, counts, 90)
    assert len(short) == 20 + few and len(longer) == 20 + more and more > few
    assert set(ngrams[195:]) <= set(longer[:5])
