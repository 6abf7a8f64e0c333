"""Feed loaders on small made-up inputs, with the rows that they must give."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import feeds, models, panel
from tests.conftest import data_dir

MARK = "https://example.org/{}_by_population"
JUNE = dt.date(2021, 6, 1)


def table(rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows) + "</table>"


def pages(spark, *rows):
    return spark.createDataFrame([(i, MARK.format(kind), html) for i, (kind, html) in enumerate(rows)], "page_id long, url string, html string")


def header(*cells):
    return "<table><tr>" + "".join(f"<th>{cell}</th>" for cell in cells) + "</tr>"


def test_jurisdiction_populations_are_the_first_52_rows_of_the_widest_table(spark):
    decoy = table([("x", "y", "decoy", "1")] * 90)
    names = [(str(i), "", f"State {i} [a]", f"{i},000", "") for i in range(60)]
    names[1], names[2] = ("1", "", "Old †Name (more)", "1,234[b]", ""), ("2", "", " Twice ", "—", "")
    wide = header("rank", "flag", "name", "people", "share") + table(names).removeprefix("<table>")
    later = table([("9", "", "later table of the same width", "9", "")])
    found = sorted(map(tuple, feeds.state_population_from(pages(spark, ("Jurisdictions", decoy + wide + later), ("Countries", wide))).collect()))
    want = {(0, f"state {i}", float(1000 * i)) for i in range(52) if i not in (1, 2)} | {(0, "old name", None), (0, "twice", None)}
    assert len(found) == 52 and set(found) == want


def test_country_populations_come_from_the_largest_table(spark):
    notes = table([("a", "b", "c", "d", "e", "f")] * 2)
    main = table([("1", "Czechia", "10,500,000"), ("2", "Taiwan*", "23.5e6"), ("3", "US", "x"), ("World", "", "1")] * 2)
    found = feeds.country_population_from(pages(spark, ("Countries", notes + main), ("Jurisdictions", main)))
    rows = {(r["name"], r["pop"]) for r in found.collect()}
    assert rows >= {("czech republic", 10_500_000.0), ("taiwan", 23_500_000.0), ("united states", None)}
    assert {r["page_id"] for r in found.collect()} == {0}


def test_country_panel_joins_populations_by_canonical_name(spark):
    country = feeds.country_daily_clean_from(spark.createDataFrame(
        [("CZE", "Czechia", "2021-06-01", 5.0), ("AGG_W", "World", "2019-12-31", 9.0), ("X", None, "2099-01-01", 1.0)],
        "iso_code string, location string, date string, total_cases double",
    ).selectExpr("*", *(f"CAST(NULL AS DOUBLE) AS {c}" for c in ("total_deaths", "total_tests", "hosp_patients", "total_vaccinations"))), "2022-01-01")
    population = spark.createDataFrame([(1, "czech republic", 10.0), (1, None, 3.0)], "page_id long, name string, pop double")
    found = {tuple(r)[:6] for r in panel.country_panel_from(country, population).collect()}
    assert found == {
        ("country", "CZE", "czech republic", JUNE, 10.0, 5.0), ("country", "AGG_W", "world", dt.date(2020, 1, 1), None, 9.0),
        ("country", "X", None, dt.date(2022, 1, 1), None, 1.0)}


def test_test_results_are_summed_over_outcomes_and_laboratories(spark):
    rows = spark.createDataFrame([
        ("NY", "2021/06/01", 5.0), ("nyc ", "2021/06/01", 2.0), ("NY", "2021/06/01", None), ("NA", "2021/06/01", 9.0),
        ("", "2021/06/01", 9.0), ("AB", "2021/06/01", None),
    ], "state string, date string, total_results_reported double")
    assert {tuple(r) for r in feeds.state_tests_daily_from(rows).collect()} == {("ny", JUNE, 7.0), ("ab", JUNE, None)}


def test_first_vaccination_row_of_a_day_wins_even_without_a_count(spark, tmp_path):
    rows = [("Alpha", "2021-06-01", None), ("ALPHA ", "2021-06-01", 8.0), ("Beta [b]", "2021-06-01", 3.0), (None, "2021-06-01", 1.0)]
    made = spark.createDataFrame([(n, d, 1, "All", 0.0, 0.0, v, 0.0, 0.0) for n, d, v in rows],
                                 "Province_State string, Date string, UID long, Vaccine_Type string, Doses_alloc double, Doses_shipped double, "
                                 "Doses_admin double, Stage_One_Doses double, Stage_Two_Doses double")
    made.coalesce(1).write.parquet(str(tmp_path / "state_vaccinations.parquet"))
    found = feeds.state_vaccinations_first(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {("alpha", JUNE, None), ("beta", JUNE, 3.0)}


def test_lookup_and_retired_feed(spark):
    postal = spark.createDataFrame([(" AB[1]", "alpha beta")], "state_code string, state_name string")
    assert [tuple(r) for r in feeds.state_lookup_from(postal).collect()] == [("ab", "alpha beta")]
    legacy = spark.createDataFrame(
        [(20210601, "AB", 1.0, None, 3.0, 4.0, 7.0), (20190101, "CD ", None, 2.0, None, None, None)],
        "date long, state string, positive double, death double, totalTestResults double, hospitalizedCurrently double, fips double")
    assert [tuple(r) for r in feeds.legacy_state_daily_from(legacy).collect()] == [
        ("07", "ab", JUNE, 1.0, None, 3.0, 4.0), (None, "cd", dt.date(2019, 1, 1), None, 2.0, None, None)]


@pytest.mark.parametrize("reconcile", [False, True])
def test_weekly_rows_replace_daily_ones_from_the_cutover(spark, reconcile):
    daily = spark.createDataFrame([("NY", "10/18/2022", 1.0, 0.0), ("NYC", "10/18/2022", 2.0, None), ("NY", "10/20/2022", 4.0, 0.0)],
                                  "state string, submission_date string, tot_cases double, tot_death double")
    weekly = spark.createDataFrame([("NY", "10/20/2022", 7.0, 1.0), ("NYC", "10/20/2022", 8.0, 1.0), ("NY", "10/13/2022", 5.0, 1.0)],
                                   "state string, date_updated string, tot_cases double, tot_deaths double")
    found = feeds.state_cases_deaths_from(daily, weekly, reconcile=reconcile).collect()
    assert sorted((r["date"].day, r["cases"]) for r in found if r["cases"] is not None) == (
        [(18, 3.0), (20, 15.0)] if reconcile else [(18, 3.0), (20, 4.0), (20, 7.0), (20, 8.0)])
    assert [r["date"].day for r in found if r["cases"] is None] == [19]


def test_counties_without_population_have_a_curve_too(spark):
    found = models.county_curve_clusters(spark, data_dir("sf0.01"), k=3)
    unknown = found.where("pop IS NULL")
    assert not unknown.isEmpty() and unknown.where("peak_month IS NULL").isEmpty()
