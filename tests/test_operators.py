"""Panel operators on small hand-made series (days and values are made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epipanel.operators.reduce import first_by_order, sum_by_key
from epipanel.operators.series import (
    add_series_stats,
    average_change,
    fill_calendar,
    forward_fill,
    rolling_mean,
    series_window,
)
from epipanel.plans import feeds
from epipanel.sources.webtables import parse_tables


def d(day: int, month: int = 1, year: int = 2021) -> dt.date:
    return dt.date(year, month, day)


def test_windows_count_rows_not_days(spark):
    # days 7 and 8 are missing on purpose
    rows = [(1, None), (2, 10.0), (3, 14.0), (4, 20.0), (5, None), (6, 18.0), (9, 30.0), (10, 40.0)]
    df = spark.createDataFrame([("a", d(x), v) for x, v in rows], "name string, date date, x double")
    w = series_window(["name"], ["date"])
    out = df.select("date", average_change("x", 2, w).alias("ac"), rolling_mean("x", 2, w).alias("m"),
                    forward_fill("x", w).alias("f")).orderBy("date").collect()
    assert [r.ac for r in out] == [None, None, None, 5.0, None, -1.0, None, 11.0]
    assert [r.m for r in out] == [None, None, 12.0, 17.0, None, None, 24.0, 35.0]
    assert [r.f for r in out] == [None, 10.0, 14.0, 20.0, 20.0, 18.0, 30.0, 40.0]


def test_window_length_must_be_positive(spark):
    df = spark.createDataFrame([("a", d(1), 1.0)], "name string, date date, x double")
    with pytest.raises(ValueError):
        add_series_stats(df, ["name"], ["date"], ["x"], (), 0)


def test_sum_by_key_keeps_all_null_groups_null_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("a", 2.0), ("b", None), (None, 5.0)], "k string, v double")
    got = {r.k: r.v for r in sum_by_key(df, ["k"], ["v"]).collect()}
    assert got == {"a": 3.0, "b": None}


def test_first_by_order_keeps_a_null_first_value(spark):
    df = spark.createDataFrame([("a", 2, 5.0), ("a", 1, None), ("b", 1, 7.0)], "k string, o int, v double")
    got = {r.k: r.v for r in first_by_order(df, ["k"], F.col("o"), ["v"]).collect()}
    assert got == {"a": None, "b": 7.0}


def test_fill_calendar_uses_the_whole_table_span_and_keeps_duplicates(spark):
    df = spark.createDataFrame(
        [("x", d(1), 1.0), ("x", d(1), 2.0), ("y", d(3), 3.0)], "name string, date date, v double")
    got = sorted((r.name, r.date.day, r.v) for r in fill_calendar(df, ["name"]).collect())
    assert got == [("x", 1, 1.0), ("x", 1, 2.0), ("x", 2, None), ("x", 3, None),
                   ("y", 1, None), ("y", 2, None), ("y", 3, 3.0)]


def _splice_inputs(spark):
    daily = spark.createDataFrame(
        [("10/19/2022", "NY", 100.0, 1.0), ("10/19/2022", "NYC", 50.0, 1.0), ("10/20/2022", "CA", 70.0, 1.0)],
        "submission_date string, state string, tot_cases double, tot_death double")
    weekly = spark.createDataFrame(
        [("NY", "10/13/2022", 90.0, 1.0), ("NY", "10/20/2022", 110.0, 1.0),
         ("NYC", "10/20/2022", 55.0, 1.0), ("CA", "10/20/2022", 71.0, 1.0)],
        "state string, date_updated string, tot_cases double, tot_deaths double")
    return daily, weekly


def test_splice_appends_weekly_rows_unsummed(spark):
    daily, weekly = _splice_inputs(spark)
    out = feeds.state_cases_deaths_from(daily, weekly, as_of="2023-01-01")
    got = sorted((r.name, r.date.day, r.cases) for r in out.collect())
    assert got == [("ca", 19, None), ("ca", 20, 70.0), ("ca", 20, 71.0),
                   ("ny", 19, 150.0), ("ny", 20, 55.0), ("ny", 20, 110.0)]


def test_reconciled_splice_has_unique_keys(spark):
    daily, weekly = _splice_inputs(spark)
    out = feeds.state_cases_deaths_from(daily, weekly, as_of="2023-01-01", reconcile=True)
    got = sorted((r.name, r.date.day, r.cases) for r in out.collect())
    assert got == [("ca", 19, None), ("ca", 20, 71.0), ("ny", 19, 150.0), ("ny", 20, 165.0)]


def test_hosp_parts_add_before_summing(spark):
    df = spark.createDataFrame(
        [("AA", "2021/01/01", 1.0, 10.0, None), ("AA", "2021/01/01", 1.0, 3.0, 1.0)],
        f"state string, date string, inpatient_beds double, {feeds.HOSP_ADULT} double, {feeds.HOSP_CHILD} double")
    assert feeds.state_hosp_daily_from(df).first().hosp == 4.0


def test_html_spans_headers_and_hidden_tables():
    html = ("<style>table{}</style><div style='display: none'><table><tr><td>h</td></tr></table></div>"
            "<table><tr><th>x</th><th>y</th><th>z</th></tr>"
            "<tr><td rowspan=2>A</td><td>1</td><td>2</td></tr><tr><td colspan=2>3</td></tr>"
            "<tfoot><tr><td>f<br>oot</td></tr></tfoot></table>"
            "<table><thead><tr><td>head</td></tr></thead><tr><td>&amp; b</td><td> c </td></tr></table>")
    tables = parse_tables(html)
    assert tables[0] == [["A", "1", "2"], ["A", "3", "3"], ["f oot", None, None]]
    assert tables[1] == [["& b", "c"]]
    assert parse_tables("<p>no tables</p>") == []


def test_widest_table_tie_goes_to_lowest_index(spark):
    rows = spark.createDataFrame(
        [(1, 0, 0, ["a", "b"]), (1, 1, 0, ["a", "b", "c", "d"]), (1, 2, 0, ["a", "b", "c", "d"]),
         (1, 2, 1, ["a", "b", "c", "d"])],
        "page_id bigint, table_idx int, row_idx int, cells array<string>")
    got = feeds.page_table_choice_from(rows).first()
    assert (got.widest_idx, got.widest_width, got.largest_idx, got.largest_cells) == (1, 4, 2, 8)


def test_day_column_names_decode_strictly():
    assert feeds.day_column_date("d_2020_01_22") == d(22, 1, 2020)
    for bad in ["d_2020_1_22", "d_2020_02_30", "x_2020_01_22", "d_2020_01_22_"]:
        with pytest.raises(ValueError, match="unparseable day column"):
            feeds.day_column_date(bad)


def test_county_wide_to_long_keeps_null_cells_and_clamps_days(spark):
    wide = spark.createDataFrame(
        [(1001.0, "Autauga", "Alabama", 1.0, None, 3.0), (None, "Nowhere", "Alabama", 5.0, 6.0, 7.0)],
        "FIPS double, Admin2 string, Province_State string, "
        "d_2019_12_31 double, d_2020_01_01 double, d_2020_01_02 double",
    )
    for c in ["UID", "iso2", "iso3", "code3", "Country_Region", "Lat", "Long_", "Combined_Key"]:
        wide = wide.withColumn(c, F.lit(None).cast("string"))
    cols = ["UID", "iso2", "iso3", "code3", "FIPS", "Admin2", "Province_State", "Country_Region",
            "Lat", "Long_", "Combined_Key", "d_2019_12_31", "d_2020_01_01", "d_2020_01_02"]
    got = feeds.county_long_from(wide.select(*cols), "cases", as_of="2020-01-01").collect()
    # The row without FIPS is dropped; the null cell stays; both edge days clamp to 2020-01-01.
    assert Counter((r.code, r.county, r.date, r.cases) for r in got) == Counter(
        [("01001", "autauga", d(1, 1, 2020), v) for v in (1.0, None, 3.0)])
