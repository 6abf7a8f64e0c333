"""Planned shapes and order independence.

The statistics of the panel cost one shuffle; an extract that drops counties
never scans the wide county files; Python runs only where pages are parsed;
results do not depend on the order or partitioning of the input rows.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.operators.series import add_series_stats, fill_calendar
from epipanel.plans import audits, panel, reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scanned_tables(df) -> set[str]:
    paths = re.findall(r"InMemoryFileIndex \[([^\]]+)\]", formatted_plan(df))
    return {p.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet") for p in paths}


PANEL_SCHEMA = (
    "type string, code string, name string, date date, pop double, cases double, deaths double, "
    "tests double, hosp double, vaccinations double"
)


def small_panel(spark):
    d = dt.date(2021, 1, 1)
    rows = [("state", None, "ny", d + dt.timedelta(days=i), 1e6, float(i * i), None, 1.0, float(i), None)
            for i in range(10)]
    rows += [("country", "fra", "france", d + dt.timedelta(days=i), None, float(i), 2.0, None, None, None)
             for i in range(5)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_panel_statistics_plan_one_shuffle_and_one_window(spark):
    out = panel.panel_stats_from(small_panel(spark), 7)
    plan = formatted_plan(out)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Window\b", plan, re.M)) == 1
    assert "hashpartitioning(type" in plan


@pytest.mark.parametrize("job", [
    panel.panel_stats, panel.county_panel_stats_weekly, audits.panel_quality_checks, reports.county_top_per_state,
    reports.county_share_of_state, reports.case_fatality_ratio,
])
def test_tasks_are_given_few_series_each(spark, monkeypatch, job):
    tables = data_dir("sf0.001")
    monkeypatch.setattr(panel, "SERIES_PER_TASK", 3)
    counties = spark.read.parquet(tables + "/county_cases_wide.parquet").count()
    states = spark.read.parquet(tables + "/state_postal.parquet").count()
    assert f", {math.ceil((counties + states) / 3)}), REPARTITION_BY_NUM" in formatted_plan(job(spark, tables))


def test_county_files_are_joined_without_a_broadcast(spark):
    plan = formatted_plan(panel.county_panel(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.M)) == 1


@pytest.mark.parametrize("job", [panel.state_panel])
def test_jurisdiction_feeds_are_joined_by_few_series_each(spark, monkeypatch, job):
    tables = data_dir("sf0.1")
    monkeypatch.setattr(panel, "SERIES_PER_TASK", 2)
    states = spark.read.parquet(tables + "/state_postal.parquet").count()
    spread = rf"hashpartitioning\(name#\d+, date#\d+, {math.ceil(states / 2)}\), REPARTITION_BY_NUM"
    assert len(re.findall(spread, formatted_plan(job(spark, tables)))) == 6


def test_refreshed_panel_is_written_in_files_of_few_series(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(panel, "SERIES_PER_TASK", 1)
    stored = str(tmp_path / "stored")
    panel.panel_incremental_refresh(spark, data_dir("sf0.001"), path=stored, buckets=2)
    counties = spark.read.parquet(stored).where("type = 'county'").groupBy(F.input_file_name()).agg(F.count_distinct("name").alias("n"))
    assert counties.agg(F.max("n")).first()[0] <= 10


def test_published_extract_never_scans_county_files(spark):
    tables = data_dir("sf0.001")
    rows = panel.published_rows(panel.panel_stats(spark, tables, 7, levels=("state", "country")))
    scanned = scanned_tables(rows)
    assert "county_cases_wide" not in scanned and "county_deaths_wide" not in scanned
    assert {"state_daily", "country_daily"} <= scanned


def test_unified_panel_runs_python_only_for_pages(spark):
    plan = formatted_plan(panel.build_unified_panel(spark, data_dir("sf0.001")))
    python_nodes = set(re.findall(r"^\(\d+\) (\w*(?:Python|Arrow|Pandas)\w*)", plan, re.M))
    assert python_nodes == {"MapInArrow"}


def test_level_subset_gives_the_same_rows_for_its_levels(spark):
    tables = data_dir("sf0.001")
    whole = panel.build_unified_panel(spark, tables).where(F.col("type") != "county")
    part = panel.panel_stats(spark, tables, 7, levels=("state", "country"))
    assert_same_rows(part.collect(), whole.collect(), "levels")


def brute_force_stats(rows, n):
    """Average change and full-window mean over each name's date-ordered rows."""
    out = []
    by_name = {}
    for r in rows:
        by_name.setdefault(r[0], []).append(r)
    for name, series in by_name.items():
        series.sort(key=lambda r: r[1])
        for i, (_, day, x) in enumerate(series):
            ac = None
            if i >= n and x is not None and series[i - n][2] is not None:
                ac = (x - series[i - n][2]) / n
            mean = None
            if i >= n - 1:
                window = [s[2] for s in series[i - n + 1:i + 1]]
                if all(v is not None for v in window):
                    mean = sum(window) / n
            out.append((name, day, x, ac, mean))
    return out


series_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float)),
    ),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=series_rows, n=st.integers(min_value=1, max_value=5), parts=st.integers(min_value=1, max_value=5))
def test_series_stats_match_brute_force_in_any_order(spark, rows, n, parts):
    base = dt.date(2021, 1, 1)
    dated = [(k, base + dt.timedelta(days=d), x) for k, d, x in rows]
    shuffled = dated[:]
    random.Random(n * 31 + parts).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "name string, date date, x double").repartition(parts)
    got = add_series_stats(df, ["name"], ["date"], ["x"], ["x"], n).select("name", "date", "x", "x_ac", "x_a")
    want = brute_force_stats(dated, n)
    assert_same_rows(got.collect(), [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                                     for r in want], "series stats")


@settings(max_examples=10, deadline=None)
@given(rows=series_rows, parts=st.integers(min_value=1, max_value=4))
def test_fill_calendar_gives_entities_times_days_and_is_idempotent(spark, rows, parts):
    base = dt.date(2021, 1, 1)
    dated = [(k, base + dt.timedelta(days=d), x) for k, d, x in rows]
    df = spark.createDataFrame(dated, "name string, date date, x double").repartition(parts)
    filled = fill_calendar(df, ["name"])
    days = max(d for _, d, _ in rows) - min(d for _, d, _ in rows) + 1
    names = len({k for k, _, _ in rows})
    assert filled.count() == names * days
    again = fill_calendar(filled, ["name"])
    assert_same_rows(again.collect(), filled.collect(), "fill twice")
