"""Name suggestions, weekday habits, breaks and backtests on made-up names and series."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.operators.matching import names_within
from epipanel.plans import models, names, reporting

MONDAY = dt.date(2021, 3, 1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_near_names_equal_those_of_all_pairs(spark, most):
    draw = random.Random(most)
    known = {"".join(draw.choice("abé \U0001f600") for _ in range(draw.randrange(0, 9))) for _ in range(60)}
    asked = {"".join(draw.choice("abé \U0001f600") for _ in range(draw.randrange(0, 11))) for _ in range(60)}
    found = names_within(spark.createDataFrame([(n,) for n in asked], "name string"), spark.createDataFrame([(n,) for n in known], "known string"), most)
    assert sorted(map(tuple, found.collect())) == sorted((a, b, edits(a, b)) for a in asked for b in known if edits(a, b) <= most)


def test_misspelled_names_get_a_suggestion(spark):
    lost = spark.createDataFrame([("north yarow",), ("north yarow",), ("elsewhere",), (None,), ("eats",)], "name string")
    known = spark.createDataFrame([("north yarrow",), ("south yarrow",), ("east",), ("oats",), ("eat",)], "known string")
    assert sorted(map(tuple, names.suggest_names(lost, known).collect())) == [
        ("eats", "eat", 1, 3), ("elsewhere", None, None, 0), ("north yarow", "north yarrow", 1, 1)]


def days(name, values):
    return [(name, MONDAY + dt.timedelta(i), value) for i, value in enumerate(values)]


def test_planted_weekday_habits_are_removed(spark):
    habit = np.array([1.6, 1.2, 1.0, 1.0, 1.0, 0.8, 0.4])
    level = [1000 * 1.1 ** (i // 7) for i in range(140)]
    counts = [float(l * habit[i % 7]) for i, l in enumerate(level)]
    counts[30], counts[31] = -50.0, None
    rows = spark.createDataFrame(days("ab", counts) + days("cd", [5.0, 7.0]) + days("ef", [-1.0]), "reporter string, date date, new_cases double")
    found = reporting.adjust_weekdays(rows)
    by_day = {(r["reporter"], r["date"]): r for r in found.collect()}
    assert len(by_day) == 139 + 2 + 1
    factors = [by_day["ab", MONDAY + dt.timedelta(i)]["factor"] for i in range(7)]
    assert np.prod(factors) == pytest.approx(1)
    assert np.array(factors) / factors[2] == pytest.approx(habit, rel=0.01)
    assert [by_day["ab", MONDAY + dt.timedelta(i)]["weekday"] for i in range(7)] == list(range(1, 8))
    assert by_day["ab", MONDAY + dt.timedelta(30)]["adjusted"] == pytest.approx(-50 / factors[2])
    assert (by_day["ef", MONDAY]["factor"], by_day["ef", MONDAY]["adjusted"]) == (None, None)
    alone = {tuple(r) for r in reporting.adjust_weekdays(rows.where("reporter = 'ab'")).collect()}
    assert alone == {tuple(r) for r in by_day.values() if r["reporter"] == "ab"}


def test_segments_cost_least_of_all_cuts():
    draw = random.Random(8)
    for _ in range(150):
        values = np.array([draw.choice([0.0, 0.0, 1.0, 2.0, 3.5]) for _ in range(draw.randrange(1, 9))])
        penalty = draw.choice([0.0, 0.5, 1.0, 3.0])

        def cost(starts):
            parts = np.split(values, starts[1:])
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 9), len(parts), starts

        cuts = ([0, *more] for n in range(len(values)) for more in itertools.combinations(range(1, len(values)), n))
        assert reporting.best_segments(values, penalty) == min(map(cost, cuts))[2]


def test_planted_break_is_found(spark):
    level = [0.1, 0.0, -0.1, 0.1] * 5 + [2.0, 2.1, 1.9] * 4
    rows = [("ab", MONDAY + dt.timedelta(7 * i), x) for i, x in enumerate(level)]
    random.Random(1).shuffle(rows)
    found = reporting.find_breaks(spark.createDataFrame(rows, "name string, date date, x double")).orderBy("segment").collect()
    assert [(r["segment"], r["first_date"], r["weeks"]) for r in found] == [(1, MONDAY, 20), (2, MONDAY + dt.timedelta(140), 12)]
    assert found[1]["ratio"] == pytest.approx(np.exp(2.0))


def test_later_rows_never_change_a_forecast(spark):
    draw = random.Random(3)
    counts = [float(100 * 1.02**i + draw.randrange(20)) for i in range(80)]
    schema = "reporter string, date date, new_cases double"
    rows = days("ab", [None, *counts]) + days("late", [None] * 30 + counts[:20]) + days("down", [None] + [-5.0] * 40)
    found = models.backtest_from(spark.createDataFrame(rows, schema)).collect()
    assert {r["horizon"] for r in found} == set(range(1, 15))
    first = [r for r in found if r["reporter"] == "ab" and r["origin"] == MONDAY + dt.timedelta(14)]
    assert len(first) == 14 and first[0]["baseline"] == pytest.approx(np.mean(counts[7:14]))
    assert all(r["forecast"] == 0 for r in found if r["reporter"] == "down")
    cut = MONDAY + dt.timedelta(42)
    changed = spark.createDataFrame([(n, d, v if d <= cut or v is None else v * 9) for n, d, v in rows], schema)
    known = lambda rows: {(r["reporter"], r["date"], r["forecast"]) for r in rows if r["origin"] <= cut}
    assert known(found) == known(models.backtest_from(changed).where(F.col("origin") <= cut).collect())
    close = [r for r in found if r["reporter"] == "ab"]
    assert sum(abs(r["forecast"] - r["actual"]) for r in close) < sum(abs(r["baseline"] - r["actual"]) for r in close)
