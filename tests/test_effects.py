"""Regression with fixed levels against one with a column for every level, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epipanel.plans.effects import coverage_effect, vaccination_death_effect
from tests.conftest import data_dir


def made_rows(shift=0.0):
    draw = np.random.RandomState(2)
    names, weeks = np.nonzero(draw.rand(9, 30) < 0.8)
    coverage = np.minimum(1, weeks / 40 * (1 + names / 9)) + draw.rand(len(names)) / 20
    rate = 50 + 5.0 * names + 20 * np.sin(weeks) - 12 * coverage + draw.randn(len(names)) + shift * (weeks == 7)
    return names, weeks, rate, coverage


def fitted(spark, names, weeks, rate, coverage):
    rows = [(0, f"n{n}", dt.date(2021, 1, 7) + dt.timedelta(7 * int(w)), float(r), float(c)) for n, w, r, c in zip(names, weeks, rate, coverage)]
    rows += [(1, f"n{n}", dt.date(2021, 1, 7), 1.0, 0.5) for n in range(3)]  # nothing but levels
    lags = spark.createDataFrame([(0,), (1,), (2,)], "lag int")
    made = spark.createDataFrame(rows, "lag int, name string, date date, rate double, coverage double")
    return {r["lag"]: tuple(r)[1:] for r in coverage_effect(made, lags).collect()}


def test_effect_equals_a_fit_with_all_levels(spark):
    names, weeks, rate, coverage = made_rows()
    columns = np.hstack([np.eye(9)[names], np.eye(30)[weeks]])
    clear = lambda y: y - columns @ np.linalg.lstsq(columns, y, rcond=None)[0]
    u, y = clear(coverage), clear(rate)
    effect = u @ y / (u @ u)
    error = np.sqrt(sum((u * (y - effect * u))[names == n].sum() ** 2 for n in range(9))) / (u @ u)
    found = fitted(spark, names, weeks, rate, coverage)
    assert found[0] == (len(names), 9, pytest.approx(effect), pytest.approx(error))
    assert abs(effect + 12) < 4 * error
    assert found[1] == (3, 3, None, None) and found[2] == (0, 0, None, None)
    assert fitted(spark, *made_rows(shift=1_000.0))[0] == (len(names), 9, pytest.approx(effect), pytest.approx(error))


def test_one_row_for_each_lag(spark):
    found = vaccination_death_effect(spark, data_dir("sf0.01"), max_lag=3).orderBy("lag").collect()
    assert [r["lag"] for r in found] == [0, 1, 2, 3]
    assert all(r["n"] > 0 and r["names"] > 1 and r["std_error"] >= 0 for r in found)
