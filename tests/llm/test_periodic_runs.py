"""Periodic runs against trying every period at every place, on made-up words."""

from __future__ import annotations

import random

import pytest

from epipanel.llm import periodic_runs


def all_runs(words):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_words(draw, size):
    """Few different words, or pieces repeated a few times over, which gives runs within runs."""
    letters = draw.choice([1, 2, 2, 3, 5])
    if draw.random() < 0.4:
        return [b"%d" % draw.randrange(letters) for _ in range(size)]
    words = []
    while len(words) < size:
        piece = [b"%d" % draw.randrange(letters) for _ in range(draw.randrange(1, draw.choice([4, 30, 90])))]
        words += (piece * 6)[: int(len(piece) * draw.uniform(1, 5))]
        words += [b"|"] * (draw.random() < 0.3)
    return words[:size]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_every_period(seed):
    draw = random.Random(seed)
    for _ in range(60):
        texts = [made_words(draw, draw.randrange(draw.choice([20, 80, 400]))) for _ in range(draw.randrange(1, 5))]
        got = [[] for _ in texts]
        for *run, text in zip(*(column.tolist() for column in periodic_runs._search(texts))):
            got[text].append(tuple(run))
        assert got == [all_runs(text) for text in texts]


def test_collapsed_texts_and_odd_rows(spark):
    texts = ["x " + "a b c \n" * 5 + "a y", None, "", " \t ", "no run here", "é " * 20_000, "w " * 11]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "a b " * 6, ""), (0, texts[0], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs).collect()
    assert [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found] == [
        (0, [(1, 16, 3)], "x a b c y"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no run here"),
        (5, [(0, 20_000, 1)], "é"), (6, [], " ".join("w" * 11)), (None, [(0, 12, 2)], "a b"), (0, [(1, 16, 3)], "x a b c y"),
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
