"""Versions of the daily counts, death lags, excess deaths and weekly values on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epipanel.plans import panel, revisions
from epipanel.plans.mortality import death_lags_from, excess_deaths_from
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = dt.date(2021, 3, 1)


def at(hour):
    return dt.datetime(2021, 3, 2, hour)


def test_versions_have_spans_without_gaps(spark):
    filed = [(1, 5.0, None), (1, 4.0, 9.0), (2, 5.0, None), (3, 5.0, 1.0), (4, None, None), (5, 5.0, 1.0)]
    rows = spark.createDataFrame([("ab", DAY, at(h), c, d) for h, c, d in filed] + [("cd", DAY, at(2), None, None)],
                                 "reporter string, date date, created_at timestamp_ntz, tot_cases double, tot_death double")
    assert sorted(map(tuple, revisions.filed_versions(rows).collect())) == [
        ("ab", DAY, at(1), at(3), 5.0, None), ("ab", DAY, at(3), at(4), 5.0, 1.0),
        ("ab", DAY, at(4), at(5), None, None), ("ab", DAY, at(5), None, 5.0, 1.0),
        ("cd", DAY, at(2), None, None, None),
    ]


def test_history_gives_every_past_state(spark):
    tables = data_dir("odd")
    history = revisions.state_daily_history(spark, tables).cache()
    counts = ["reporter", "date", "tot_cases", "tot_death"]
    times = [r[0] for r in history.select("valid_from").distinct().orderBy(F.rand(1)).limit(3).collect()]
    for time in [*times, dt.datetime(2019, 1, 1), dt.datetime(2030, 1, 1)]:
        moment = F.lit(time).cast("timestamp_ntz")
        then = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        assert_same_rows(then.select(counts).collect(), revisions.state_daily_as_of(spark, tables, str(time)).select(counts).collect())


def test_planted_death_lag_is_found(spark):
    cases, rows = [0.0], []
    for day in range(120):
        cases.append(cases[-1] + 50 + 40 * ((day // 9) % 3) + day % 5)
        deaths = cases[day - 10] / 50 if day >= 10 else 0.0
        rows += [("ab", DAY + dt.timedelta(day), cases[day], deaths), ("flat", DAY + dt.timedelta(day), 7.0, 1.0)]
    found = death_lags_from(spark.createDataFrame(rows, "reporter string, date date, tot_cases double, tot_death double"), 20)
    by_lag = {(r["reporter"], r["lag"]): r for r in found.collect()}
    assert len(by_lag) == 2 * 21
    assert [lag for (name, lag), r in by_lag.items() if r["best"]] == [10]
    assert by_lag["ab", 0]["n"] == 113 and by_lag["ab", 20]["n"] == 93
    assert all(by_lag["flat", lag]["correlation"] is None for lag in range(21))


def test_equal_correlations_choose_the_smaller_lag(spark):
    steps = [float(sum(10 + 5 * (i // 7 % 2) for i in range(day))) for day in range(80)]  # repeats every 14 days
    rows = [("ab", DAY + dt.timedelta(day), value, value) for day, value in enumerate(steps)]
    found = death_lags_from(spark.createDataFrame(rows, "reporter string, date date, tot_cases double, tot_death double"), 30)
    assert [r["lag"] for r in found.where("best").collect()] == [0]


def test_excess_deaths(spark):
    weeks = [("AB ", "01/06/2018", 10.0), ("ab", "01/05/2019", 20.0), ("NYC", "01/04/2020", 1.0), ("ny", "01/04/2020", 2.0),
             ("ab", "01/04/2020", 18.0), ("ab", "01/02/2021", 50.0)]
    columns = "state string, week_ending_date string, all_cause double"
    found = {(r["name"], str(r["week_end"])): tuple(r)[2:] for r in excess_deaths_from(spark.createDataFrame(weeks, columns)).collect()}
    assert found == {
        ("ab", "2020-01-04"): (18.0, 15.0, 3.0, 0.2), ("ny", "2020-01-04"): (3.0, None, None, None),
        ("ab", "2021-01-02"): (50.0, None, None, None),  # its Wednesday lies in week 53 of 2020
    }
    later = excess_deaths_from(spark.createDataFrame([*weeks, ("ab", "01/11/2020", 999.0)], columns))
    assert later.where("name = 'ab' AND week_end = '2020-01-04'").head()["expected"] == 15.0


def test_weekly_values_are_the_latest_known(spark):
    rows = [("2021-01-02", 1.0, 1.0), ("2021-01-03", 2.0, 5.0), ("2021-01-08", 3.0, None), ("2021-01-09", None, None), ("2021-01-10", None, None)]
    stats = spark.createDataFrame([("1", "ab, x", dt.date.fromisoformat(d), a, b, a, b) for d, a, b in rows],
                                  "code string, name string, date date, cases_ac double, deaths_ac double, cases_ac_pm double, deaths_ac_pm double")
    found = panel.weekly_county_stats(stats).orderBy("week_end").collect()
    assert [(str(r["week_end"]), r["cases_ac"], r["deaths_ac"]) for r in found] == [
        ("2021-01-02", 1.0, 1.0), ("2021-01-09", 3.0, 5.0), ("2021-01-16", None, None)]


def test_gaps_between_filings(spark):
    times = {"ab": [0, 0, 10, 82, 155], "cd": [3, 80], "ef": [83], "gh": [82]}
    start = dt.datetime(2021, 3, 1)
    rows = [(name, start + dt.timedelta(hours=h)) for name, hours in times.items() for h in hours] + [(None, start + dt.timedelta(days=99))]
    found = revisions.filing_gaps(spark.createDataFrame(rows[::-1], "reporter string, created_at timestamp_ntz")).collect()
    after = lambda time: time and (time - start).total_seconds() / 3600
    assert sorted((r["reporter"], after(r["silent_from"]), after(r["silent_to"]), r["hours"]) for r in found) == [
        ("ab", 82, 155, 73), ("cd", 3, 80, 77), ("cd", 80, None, 75), ("gh", 82, None, 73)]
