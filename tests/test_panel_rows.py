"""Panel levels, stored panels, landed CSV feeds and row validation on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.plans import audits, feeds, panel, reports
from epipanel.sources.csv import write_csv
from epipanel.sources.tables import COUNTY_ID_SCHEMA, FEED_SCHEMAS, read_feed, read_wide_county
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_plans import formatted_plan, scanned_tables


def wide_county(spark, rows, days, population=False):
    """A wide county file from rows (fips, county, state, [population,] value of each day)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COUNTY_ID_SCHEMA)
    schema += ", Population double" * population + "".join(f", d_{day} double" for day in days)
    return spark.createDataFrame(
        [(1, "US", "USA", 840, fips, county, state, "US", 0.0, 0.0, None, *values) for fips, county, state, *values in rows],
        schema)


def lookup(spark):
    return spark.createDataFrame([("aa", "alpha")], "state_code string, state_name string")


DAY = dt.date(2021, 1, 1)
LATE = dt.date(2030, 1, 1)


def test_county_rows_carry_deaths_and_population_of_their_day(spark):
    cases = wide_county(spark, [(1.0, "Xy", "Alpha", 5.0, None), (2.0, "Zed", "Alpha", 7.0, 8.0)], ["2021_01_01", "2021_01_02"])
    deaths = wide_county(spark, [(1.0, "Xy", "Alpha", 100.0, 2.0, 1.0)], ["2021_01_02", "2021_01_01"], True)
    got = panel.county_panel_from_wide(cases, deaths, lookup(spark), LATE)
    next_day = DAY + dt.timedelta(1)
    assert_same_rows(got.collect(), [
        ("county", "00001", "aa, xy", DAY, 100.0, 5.0, 1.0), ("county", "00001", "aa, xy", next_day, 100.0, None, 2.0),
        ("county", "00002", "aa, zed", DAY, None, 7.0, None), ("county", "00002", "aa, zed", next_day, None, 8.0, None),
    ])


@pytest.mark.parametrize("as_of", [dt.date(2021, 1, 2), LATE, dt.date(2020, 12, 1)])
def test_county_rows_on_clamped_and_missing_days(spark, as_of):
    days = ["2021_01_01", "2021_01_02", "2021_01_03", "2021_01_05"]
    cases = wide_county(spark, [(1.0, "Xy", "Alpha", 1.0, 2.0, 3.0, 4.0), (2.0, "Zed", "Alpha", 5.0, 6.0, 7.0, 8.0)], days)
    rows = [(1.0, "Xy", "Alpha", 100.0, 1.0, 2.0, 3.0), (1.0, "Xy", "Alpha", 200.0, 4.0, 5.0, 6.0)]
    deaths = wide_county(spark, rows, days[:3], True)
    want = panel.county_panel_from(
        feeds.county_long_from(cases, "cases", as_of), feeds.county_long_from(deaths, "deaths", as_of), lookup(spark))
    got = panel.county_panel_from_wide(cases, deaths, lookup(spark), as_of)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())


def test_a_county_outside_the_lookup_fails_and_is_named(spark):
    cases = wide_county(spark, [(1.0, "Xy", "Omega", 5.0)], ["2021_01_01"])
    deaths = wide_county(spark, [(1.0, "Xy", "Omega", 10.0, 2.0)], ["2021_01_01"], True)
    with pytest.raises(Exception, match="omega"):
        panel.county_panel_from_wide(cases, deaths, lookup(spark), LATE).collect()


def test_county_files_are_joined_before_they_are_made_long(spark):
    plan = formatted_plan(panel.county_panel(spark, data_dir("sf0.001")))
    tree = plan[: plan.index("\n(1) ")]
    assert tree.count("Generate") == 1
    assert tree.index("Generate") < tree.index("Join")  # an operator stands above its inputs


def test_jurisdiction_rows_align_all_feeds(spark):
    def feed(rows, schema):
        return spark.createDataFrame(rows, schema)

    got = panel.state_panel_from(
        feed([("aa", DAY, 1.0, 2.0)], "name string, date date, cases double, deaths double"),
        feed([("bb", DAY, 3.0)], "name string, date date, tests double"),
        feed([("aa", DAY, 4.0)], "name string, date date, hosp double"),
        feed([("alpha", DAY, 5.0), ("nowhere", DAY, 6.0)], "state string, date date, vaccinations double"),
        feed([("alpha", 10.0), ("nowhere", 11.0)], "name string, pop double"),
        lookup(spark),
    )
    assert_same_rows(got.collect(), [
        ("state", None, "aa", DAY, 10.0, 1.0, 2.0, None, 4.0, 5.0),
        ("state", None, "bb", DAY, None, None, None, 3.0, None, None),
    ])


def test_published_rows_are_rounded_and_bounded(spark):
    rows = [("state", "aa", dt.date(2023, 2, 28), 10.0, 1.006), ("state", "aa", dt.date(2023, 3, 1), 10.0, 1.0),
            ("state", "bb", DAY, None, 1.0), ("county", "aa, xy", DAY, 10.0, 1.0)]
    df = spark.createDataFrame(rows, "type string, name string, date date, pop double, cases double")
    assert [tuple(r) for r in panel.published_rows(df).collect()] == [("state", "aa", dt.date(2023, 2, 28), 10.0, 1.01)]


STORED_REPORTS = [
    reports.latest_per_entity, reports.top_states_by_case_rate, reports.hosp_peak_per_entity, reports.first_reports,
    reports.case_fatality_ratio, reports.jurisdiction_rank_daily, reports.doubling_time, reports.days_since_threshold,
    reports.wave_peaks, reports.report_anomalies, reports.approx_rate_quantiles, reports.entity_series_extract,
    reports.county_hotspots, reports.county_top_per_state, audits.panel_quality_checks,
]


def test_reports_read_a_stored_panel_alone(spark, tmp_path):
    tables, stored = data_dir("sf0.001"), str(tmp_path / "panel")
    panel.unified_panel(spark, tables, path=stored)
    for report in STORED_REPORTS:
        assert scanned_tables(report(spark, tables, stored=stored)) == {"panel"}, report.__name__
    for report in (reports.top_states_by_case_rate, reports.first_reports, reports.county_hotspots):
        assert_same_rows(report(spark, tables, stored=stored).collect(), report(spark, tables).collect(), report.__name__)


def test_feeds_that_landed_as_csv(spark, tmp_path):
    tables = data_dir("sf0.001")
    tests = read_feed(spark, tables, "state_tests").where("state IS NOT NULL")
    write_csv(tests.select(F.lit("x").alias("extra"), *reversed(tests.columns)), str(tmp_path / "state_tests.csv"))
    landed = read_feed(spark, str(tmp_path), "state_tests")
    assert landed.schema == FEED_SCHEMAS["state_tests"]
    assert_same_rows(feeds.state_tests_daily(spark, str(tmp_path)).collect(), feeds.state_tests_daily(spark, tables).collect())
    write_csv(tests.drop("state"), str(tmp_path / "state_hosp.csv"))
    with pytest.raises(ValueError, match="inpatient_beds"):
        read_feed(spark, str(tmp_path), "state_hosp")
    wide = read_wide_county(spark, tables, "deaths").limit(20)
    write_csv(wide, str(tmp_path / "county_deaths_wide.csv"))
    assert read_wide_county(spark, str(tmp_path), "deaths").schema == wide.schema


def test_validation_keeps_every_row_in_one_of_two_places(spark, tmp_path):
    tables, accepted, quarantine = data_dir("odd"), str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    counts = audits.raw_feed_validation(spark, tables, quarantine=quarantine, accepted=accepted)
    assert counts.count() == 28
    held = {r["feed"]: r["count"] for r in spark.read.parquet(quarantine).groupBy("feed").count().collect()}
    assert sum(held.values()) > 0
    for feed in audits.FEED_SPECS:
        raw, good = read_feed(spark, tables, feed), read_feed(spark, accepted, feed)
        assert good.exceptAll(raw).isEmpty()
        assert good.count() + held.get(feed, 0) == raw.count()
