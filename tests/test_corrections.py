"""Results that small hand-made inputs decide: revisions, weekly counts, refreshes, web tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epipanel.plans import audits, models, panel, reports, revisions
from epipanel.sources.tables import read_feed, read_wide_county
from epipanel.sources.webtables import parse_tables
from tests.conftest import data_dir


def test_colspan_cell_over_a_rowspan_cell():
    html = (
        "<table><tr><td>a</td><td rowspan=3>b</td></tr>"
        "<tr><td colspan=2>c</td></tr><tr><td>d</td></tr><tr><td>e</td><td>f</td></tr></table>"
    )
    assert parse_tables(html) == [[["a", "b"], ["c", "c"], ["d", "b"], ["e", "f"]]]


def test_text_of_a_table_inside_a_cell_belongs_to_both():
    html = "<table><tr><td>x<table><tr><td>in</td></tr></table>y</td></tr></table>"
    assert parse_tables(html) == [[["xiny"]], [["in"]]]


def _counts(spark, rows):
    return spark.createDataFrame([(n, dt.date.fromisoformat(d), c) for n, d, c in rows], "name string, date date, cases double")


def test_weekly_counts_are_spread_over_their_days(spark):
    rows = _counts(spark, [("a", "2022-01-01", 10.0), ("a", "2022-01-03", None), ("a", "2022-01-08", 80.0), ("b", "2022-01-01", 5.0)])
    got = {(r["name"], r["date"].day): r["new_cases"] for r in models.daily_new_cases(rows).collect()}
    assert got == {("a", 1): None, **{("a", day): 10.0 for day in range(2, 9)}, ("b", 1): None}


def test_forecast_follows_a_growing_weekly_series(spark):
    start = dt.date(2022, 1, 1)
    rows = [("a", (start + dt.timedelta(7 * week)).isoformat(), 100.0 * 2**week) for week in range(8)]
    found = models.forecast_from(models.daily_new_cases(_counts(spark, rows))).orderBy("horizon").collect()
    assert len(found) == 14
    assert found[0]["date"] == start + dt.timedelta(50)
    values = [r["forecast_new_cases"] for r in found]
    assert values == sorted(values) and values[0] > 800


def test_past_state_of_the_daily_feed(spark):
    tables = data_dir("sf0.001")
    latest = revisions.state_daily_latest_revision(spark, tables).drop("n_versions")
    late = revisions.state_daily_as_of(spark, tables, "2100-01-01 00:00:00")
    assert late.exceptAll(latest).isEmpty() and latest.exceptAll(late).isEmpty()
    early = revisions.state_daily_as_of(spark, tables, "2022-01-01 00:00:00")
    assert 0 < early.count() < latest.count()
    assert early.agg(F.max("created_at")).head()[0] <= dt.datetime(2022, 1, 1)


def test_a_renamed_column_is_an_error(spark, tmp_path):
    source = spark.read.parquet(data_dir("sf0.001") + "/state_tests.parquet").limit(5)
    source.withColumnRenamed("total_results_reported", "total").write.parquet(str(tmp_path / "state_tests.parquet"))
    with pytest.raises(ValueError, match="total_results_reported"):
        read_feed(spark, str(tmp_path), "state_tests")
    wide = spark.read.parquet(data_dir("sf0.001") + "/county_deaths_wide.parquet").limit(5)
    wide.drop("Population").write.parquet(str(tmp_path / "county_deaths_wide.parquet"))
    with pytest.raises(ValueError, match="Population"):
        read_wide_county(spark, str(tmp_path), "deaths")


def test_refresh_equals_a_rebuild_after_a_country_is_gone(spark, tmp_path):
    tables, changed, stored = data_dir("sf0.001"), tmp_path / "changed", str(tmp_path / "stored")
    panel.panel_incremental_refresh(spark, tables, path=stored, buckets=1024)
    changed.mkdir()
    for name in os.listdir(tables):
        if name != "country_daily.parquet":
            (changed / name).symlink_to(os.path.join(tables, name))
    countries = spark.read.parquet(tables + "/country_daily.parquet")
    gone = countries.where("continent IS NOT NULL").agg(F.min("location")).head()[0]
    countries.where(F.col("location") != gone).write.parquet(str(changed / "country_daily.parquet"))
    got = panel.panel_incremental_refresh(spark, str(changed), path=stored, buckets=1024)
    want = panel.build_unified_panel(spark, str(changed))
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_refresh_rewrites_only_what_holds_changed_entities(spark, tmp_path):
    tables, changed, stored = data_dir("sf0.001"), tmp_path / "changed", tmp_path / "stored"

    def folders():
        return {str(path): {f.name for f in path.glob("*.parquet")} for path in stored.glob("type=*/bucket=*")}

    panel.panel_incremental_refresh(spark, tables, path=str(stored), buckets=1024)
    before = folders()
    changed.mkdir()
    for name in os.listdir(tables):
        if name != "country_daily.parquet":
            (changed / name).symlink_to(os.path.join(tables, name))
    countries = spark.read.parquet(tables + "/country_daily.parquet")
    raised = countries.where("continent IS NOT NULL AND total_cases > 0").agg(F.min("location")).head()[0]
    more = F.when(F.col("location") == raised, F.col("total_cases") + 1000).otherwise(F.col("total_cases"))
    added = countries.where(F.col("location") == raised).withColumns({"location": F.lit("Newly Named"), "iso_code": F.lit("QQQ")})
    countries.withColumn("total_cases", more).unionByName(added).write.parquet(str(changed / "country_daily.parquet"))
    got = panel.panel_incremental_refresh(spark, str(changed), path=str(stored), buckets=1024)
    want = panel.build_unified_panel(spark, str(changed))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert not got.where("name = 'newly named'").isEmpty()
    after = folders()
    assert 1 <= len([path for path in after if after[path] != before.get(path)]) <= 2


def test_repeated_keys_count_rows_that_differ_only_in_what_is_null(spark, tmp_path):
    tables = data_dir("sf0.001")
    for name in os.listdir(tables):
        if name != "state_hosp.parquet":
            (tmp_path / name).symlink_to(os.path.join(tables, name))
    feed = read_feed(spark, tables, "state_hosp")
    first, second = [c for c, kind in feed.dtypes if kind in ("double", "bigint")][:2]
    row = feed.limit(1).withColumns({first: F.lit(3).cast(feed.schema[first].dataType), second: F.lit(3).cast(feed.schema[second].dataType)})
    row = spark.createDataFrame(row.collect(), feed.schema)
    rows = row.unionAll(row).unionAll(row.withColumn(first, F.lit(None))).unionAll(row.withColumn(second, F.lit(None)))
    rows.write.parquet(str(tmp_path / "state_hosp.parquet"))
    found = audits.duplicate_key_report(spark, str(tmp_path)).where("feed = 'state_hosp'").collect()
    assert [(r["n_rows"], r["n_distinct_rows"]) for r in found] == [(4, 3)]


def test_county_doubling_days(spark):
    found = reports.county_doubling_time(spark, data_dir("sf0.001")).where("cases IS NOT NULL")
    one = found.where("doubling_days IS NOT NULL").orderBy("code", "county", "state").head()
    same = [F.col(c).eqNullSafe(F.lit(one[c])) for c in ("code", "county", "state")]
    series = {r["date"]: r for r in found.where(same[0] & same[1] & same[2]).collect()}
    for day, row in series.items():
        back = [k for k in range(1, 1200) if (r := series.get(day - dt.timedelta(k))) and r["cases"] <= row["cases"] / 2]
        assert row["doubling_days"] == (min(back, default=None) if row["cases"] > 0 else None)


def test_vaccination_coverage(spark, tmp_path):
    rows = [("North Yarrow", "2021-01-01", 1, 5.0), (" NORTH yarrow[b]", "2021-01-01", 1, 8.0), ("Nowhere", "2021-01-01", 2, 3.0), (None, "2021-01-01", 2, 3.0)]
    schema = "Province_State string, Date string, UID long, People_At_Least_One_Dose double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "state_people_vaccinated.parquet"))
    (tmp_path / "population_pages.parquet").symlink_to(data_dir("sf0.001") + "/population_pages.parquet")
    got = {r["state"]: r for r in reports.vaccination_coverage(spark, str(tmp_path)).collect()}
    assert got.keys() == {"north yarrow", "nowhere"}
    assert got["nowhere"]["people"] == 3.0 and got["nowhere"]["coverage"] is None
    north = got["north yarrow"]
    assert north["people"] == 8.0 and north["coverage"] == (8.0 / north["pop"] if north["pop"] else None)
