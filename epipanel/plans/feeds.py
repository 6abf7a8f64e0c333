"""Feed loaders: each raw feed cleaned into long entity-by-day rows.

Each loader has a DataFrame-level function (``*_from``) that takes the raw
feed and parameters, and a job of the same name that reads the feed from a
tables folder.  Cleaning happens in this order everywhere: names are cleaned
(missing-value tokens, case, notes, whitespace, aliases), dates are parsed in
the feed's declared format and clamped to ``[2020-01-01, as_of]``, and only
then are rows grouped, so clamped rows can share a key.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import clamp_date, compact_date, parse_date
from epipanel.functions.numbers import pad_code, to_number
from epipanel.functions.text import canonical_country, canonical_state, clean_name, null_tokens
from epipanel.operators.reduce import first_by_order, sum_by_key
from epipanel.operators.reshape import columns_from, wide_to_long
from epipanel.operators.series import fill_calendar
from epipanel.plans import sqltext as _s
from epipanel.sources.tables import (
    COUNTY_DAY_OFFSET,
    read_feed,
    read_wide_county,
    stored_order,
)
from epipanel.sources.webtables import html_table_rows

# Day from which the weekly cases/deaths feed replaces the daily one.
CUTOVER = "2022-10-20"

# Declared date formats of the feeds.
FMT_DAILY = "MM/dd/yyyy"       # state_daily.submission_date, state_weekly.date_updated
FMT_SLASHED = "yyyy/MM/dd"     # state_tests.date, state_hosp.date
FMT_ISO = "yyyy-MM-dd"         # state_vaccinations.Date, country_daily.date
FMT_DAY_COLUMN = "'d_'yyyy_MM_dd"  # day column names of the wide county files

AsOf = str | dt.date | None


def feed_date(col: str, fmt: str, as_of: AsOf) -> F.Column:
    """Parse a feed's date text in its format (failing on bad text) and clamp it."""
    return clamp_date(parse_date(F.col(col), fmt, what=col), as_of)


# ---------------------------------------------------------------- lookup

def state_lookup_from(postal: DataFrame) -> DataFrame:
    """Code/name lookup with the code cleaned to lower case; names unchanged."""
    return postal.select(clean_name("state_code").alias("state_code"), "state_name")


def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction code/name lookup, codes normalised to lower case."""
    return state_lookup_from(read_feed(spark, tables_dir, "state_postal"))


# ---------------------------------------------------------------- counties

# Day column names of the wide county files: d_<4-digit year>_<2-digit month>_<2-digit day>.
_DAY_COLUMN_NAME = re.compile(r"d_(\d{4})_(\d{2})_(\d{2})")


def day_column_date(name: str) -> dt.date:
    """The day a wide county column stands for; an unparseable name is an error.

    Column names are schema metadata, so they are decoded once per column on
    the driver rather than once per row.
    """
    m = _DAY_COLUMN_NAME.fullmatch(name)
    try:
        if m is None:
            raise ValueError(name)
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        raise ValueError(f"unparseable day column for format {FMT_DAY_COLUMN}: {name}") from None


def county_ids(measure: str) -> list[F.Column]:
    """Cleaned id columns of a wide county file; deaths also carry the population."""
    ids = [
        pad_code("FIPS", 5).alias("code"),
        clean_name("Admin2").alias("county"),
        clean_name("Province_State").alias("state"),
    ]
    return ids + ([F.col("Population").cast("double").alias("pop")] if measure == "deaths" else [])


def identified_counties(wide: DataFrame) -> DataFrame:
    """Wide county rows that have a FIPS code and a county name."""
    return wide.where(F.col("FIPS").isNotNull() & F.col("Admin2").isNotNull())


def county_long_from(wide: DataFrame, measure: str, as_of: AsOf = None) -> DataFrame:
    """Wide county file -> one row per county and day column.

    Day columns start at position 11 (cases) or 12 (deaths, which also carries
    ``Population`` as ``pop``).  Rows without FIPS or county name are dropped;
    null cells stay as rows.  Any other measure is an error.
    """
    if measure not in COUNTY_DAY_OFFSET:
        raise ValueError(f"unknown county measure {measure!r}; expected 'cases' or 'deaths'")
    days = columns_from(wide, COUNTY_DAY_OFFSET[measure])
    long = wide_to_long(
        identified_counties(wide), county_ids(measure), days, measure, key_name="date",
        key_literals=[f"DATE'{day_column_date(c).isoformat()}'" for c in days],
        key_transform=lambda day: clamp_date(day, as_of),
    )
    front = ["code", "county", "state"] + (["pop"] if measure == "deaths" else [])
    return long.select(*front, "date", measure)


def county_cases_long(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Wide county cases file as one cleaned row per county and day."""
    return county_long_from(read_wide_county(spark, tables_dir, "cases"), "cases", as_of)


def county_deaths_long(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Wide county deaths file as one cleaned row per county and day, with population."""
    return county_long_from(read_wide_county(spark, tables_dir, "deaths"), "deaths", as_of)


# ---------------------------------------------------------------- jurisdictions

def daily_cases_deaths(daily: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Daily feed summed per (name, date); 'nyc' is folded into 'ny'."""
    rows = daily.select(
        canonical_state("state").alias("name"),
        feed_date("submission_date", FMT_DAILY, as_of).alias("date"),
        F.col("tot_cases").alias("cases"),
        F.col("tot_death").alias("deaths"),
    )
    return sum_by_key(rows, ["name", "date"], ["cases", "deaths"])


def weekly_cases_deaths(weekly: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Weekly feed rows as (name, date, cases, deaths), unsummed."""
    return weekly.select(
        canonical_state("state").alias("name"),
        feed_date("date_updated", FMT_DAILY, as_of).alias("date"),
        F.col("tot_cases").alias("cases"),
        F.col("tot_deaths").alias("deaths"),
    )


def state_cases_deaths_from(
    daily: DataFrame,
    weekly: DataFrame,
    as_of: AsOf = None,
    cutover: str = CUTOVER,
    reconcile: bool = False,
) -> DataFrame:
    """Jurisdiction-day cumulative cases and deaths, daily feed spliced with weekly.

    Default: the whole summed daily feed plus the weekly rows from ``cutover``
    on, unsummed, so a key can repeat.  ``reconcile=True`` ends the daily feed
    before the cutover and sums the weekly rows per key, giving unique keys.
    Either way the result is gap-filled over the whole result's date span.
    """
    cut = F.lit(cutover).cast("date")
    old = daily_cases_deaths(daily, as_of)
    new = weekly_cases_deaths(weekly, as_of).where(F.col("date") >= cut)
    if reconcile:
        old = old.where(F.col("date") < cut)
        new = sum_by_key(new, ["name", "date"], ["cases", "deaths"])
    else:
        new = new.where(F.col("name").isNotNull())
    # The span needs only the days of named rows, not their sums.
    named = daily.where(keys_present("state", "submission_date", tokens=False))
    days = named.select(feed_date("submission_date", FMT_DAILY, as_of).alias("date"))
    if reconcile:
        days = days.where(F.col("date") < cut)
    dates = days.unionAll(new.select("date"))
    return fill_calendar(old.unionByName(new), ["name"], dates=dates).select("name", "date", "cases", "deaths")


def state_cases_deaths_spliced(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, cutover: str = CUTOVER
) -> DataFrame:
    """Daily cases/deaths plus the weekly feed from the cutover on, gap-filled."""
    return state_cases_deaths_from(
        read_feed(spark, tables_dir, "state_daily"), read_feed(spark, tables_dir, "state_weekly"),
        as_of, cutover,
    )


def state_cases_deaths_reconciled(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, cutover: str = CUTOVER
) -> DataFrame:
    """As the spliced feed, but daily ends at the cutover and weekly is summed per key."""
    return state_cases_deaths_from(
        read_feed(spark, tables_dir, "state_daily"), read_feed(spark, tables_dir, "state_weekly"),
        as_of, cutover, reconcile=True,
    )


def tests_rows(tests: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Tests feed rows with cleaned name (tokens null, 'nyc' -> 'ny') and clamped date."""
    return tests.withColumns({
        "name": canonical_state(null_tokens("state")),
        "date": feed_date("date", FMT_SLASHED, as_of),
    })


def keys_present(name_col: str, date_col: str, tokens: bool) -> F.Column:
    """True where the cleaned name and the parsed date will both be non-null.

    A cleaned name is null exactly when its raw text is null (or, for loaders
    that null missing-value tokens, is such a token), and a parsed date exactly
    when its text is null (other text parses or fails the job), so the test
    needs no cleaning or parsing.
    """
    raw = null_tokens(name_col) if tokens else F.col(name_col)
    return raw.isNotNull() & F.col(date_col).isNotNull()


def state_tests_daily_from(tests: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Cumulative test results per (name, date), summed over outcomes and labs."""
    kept = tests.where(keys_present("state", "date", tokens=True))
    rows = tests_rows(kept, as_of).select("name", "date", F.col("total_results_reported").alias("tests"))
    return sum_by_key(rows, ["name", "date"], ["tests"], keys_present=True)


def state_tests_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cumulative test results per jurisdiction and day."""
    return state_tests_daily_from(read_feed(spark, tables_dir, "state_tests"), as_of)


HOSP_ADULT = "total_adult_patients_hospitalized_confirmed_and_suspected"
HOSP_CHILD = "total_pediatric_patients_hospitalized_confirmed_and_suspected"


def hosp_rows(hosp: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Hospital rows: cleaned name, clamped date, patients = adult + pediatric (null if either is)."""
    return hosp.select(
        canonical_state("state").alias("name"),
        feed_date("date", FMT_SLASHED, as_of).alias("date"),
        (F.col(HOSP_ADULT) + F.col(HOSP_CHILD)).alias("hosp"),
        F.col("inpatient_beds").alias("beds"),
    )


def state_hosp_daily_from(hosp: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Hospital occupancy per (name, date): sum of the rows' adult+pediatric parts."""
    kept = hosp.where(keys_present("state", "date", tokens=False))
    return sum_by_key(hosp_rows(kept, as_of).select("name", "date", "hosp"), ["name", "date"], ["hosp"],
                      keys_present=True)


def state_hosp_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hospital occupancy per jurisdiction and day."""
    return state_hosp_daily_from(read_feed(spark, tables_dir, "state_hosp"), as_of)


def vaccination_rows(vacc: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Vaccination rows with cleaned full name, clamped date and stored order."""
    return vacc.select(
        clean_name("Province_State").alias("state"),
        feed_date("Date", FMT_ISO, as_of).alias("date"),
        stored_order(vacc).alias("seq"),
        "Vaccine_Type",
        F.col("Doses_admin").alias("vaccinations"),
    )


def state_vaccinations_first_from(vacc: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Doses administered per (state, date) from the first stored row of the day.

    ``vacc`` must still carry the scan's ``_metadata`` (read it straight from
    the table); the first row wins even when its dose count is null.
    """
    rows = vaccination_rows(vacc, as_of).where(F.col("state").isNotNull())
    return first_by_order(rows, ["state", "date"], F.col("seq"), ["vaccinations"])


def state_vaccinations_first(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cumulative doses per jurisdiction and day, first stored row of each day."""
    return state_vaccinations_first_from(read_feed(spark, tables_dir, "state_vaccinations"), as_of)


# ---------------------------------------------------------------- countries

COUNTRY_MEASURES = {
    "cases": "total_cases",
    "deaths": "total_deaths",
    "tests": "total_tests",
    "hosp": "hosp_patients",
    "vaccinations": "total_vaccinations",
}


def country_daily_clean_from(country: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Country feed: code, canonical name, clamped date and five cumulative measures."""
    return country.select(
        F.col("iso_code").alias("code"),
        canonical_country("location").alias("name"),
        feed_date("date", FMT_ISO, as_of).alias("date"),
        *[F.col(src).alias(dst) for dst, src in COUNTRY_MEASURES.items()],
    )


def country_daily_clean(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The country feed selected, renamed and cleaned; rows neither summed nor deduplicated."""
    return country_daily_clean_from(read_feed(spark, tables_dir, "country_daily"), as_of)


# ---------------------------------------------------------------- retired feed

def legacy_state_daily_from(legacy: DataFrame) -> DataFrame:
    """Retired daily feed: 2-digit padded code, cleaned name, yyyyMMdd date, four measures."""
    return legacy.select(
        pad_code("fips", 2).alias("code"),
        clean_name("state").alias("name"),
        compact_date("date").alias("date"),
        F.col("positive").alias("cases"),
        F.col("death").alias("deaths"),
        F.col("totalTestResults").alias("tests"),
        F.col("hospitalizedCurrently").alias("hosp"),
    )


def legacy_state_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retired daily jurisdiction feed, cleaned."""
    return legacy_state_daily_from(read_feed(spark, tables_dir, "state_legacy"))


# ---------------------------------------------------------------- population pages

STATE_PAGE_MARK = "Jurisdictions_by_population"
COUNTRY_PAGE_MARK = "Countries_by_population"
STATE_PAGE_ROWS = 52


def html_tables_from(pages: DataFrame) -> DataFrame:
    """Every data row of every shown table of every page."""
    return html_table_rows(pages)


def html_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data table of every population page as rows of cell texts."""
    return html_tables_from(read_feed(spark, tables_dir, "population_pages"))


def table_shapes(rows: DataFrame) -> DataFrame:
    """Per (page, table): width (longest row), cell count (rows x width), text size."""
    return rows.groupBy("page_id", "table_idx").agg(
        F.max(F.size("cells")).alias("width"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(
            F.aggregate("cells", F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(F.length(c), F.lit(0)))
        ).alias("chars"),
    ).withColumn("n_cells", F.col("n_rows") * F.col("width"))


def page_table_choice_from(rows: DataFrame) -> DataFrame:
    """Per page: the widest table (lowest index on a tie) and the largest by content
    (most cells, then most characters, then lowest index)."""
    shapes = table_shapes(rows)
    return shapes.groupBy("page_id").agg(
        F.max(F.struct(F.col("width"), (-F.col("table_idx")).alias("neg_idx"))).alias("w"),
        F.max(F.struct(F.col("n_cells"), F.col("chars"), (-F.col("table_idx")).alias("neg_idx"))).alias("l"),
    ).select(
        "page_id",
        (-F.col("w.neg_idx")).cast("int").alias("widest_idx"),
        F.col("w.width").cast("int").alias("widest_width"),
        (-F.col("l.neg_idx")).cast("int").alias("largest_idx"),
        F.col("l.n_cells").cast("long").alias("largest_cells"),
    )


def page_table_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the widest table and the largest table by content."""
    return page_table_choice_from(html_tables(spark, tables_dir))


def with_table_choice(rows: DataFrame) -> DataFrame:
    """Annotate table rows with their page's widest and largest table index.

    Rows are shuffled once by page; both windows reuse that partitioning, so
    pages are parsed once and no join back to the parsed rows is needed.
    """
    by_table = Window.partitionBy("page_id", "table_idx")
    by_page = Window.partitionBy("page_id")
    row_chars = F.aggregate("cells", F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(F.length(c), F.lit(0)))
    shaped = rows.repartition("page_id").withColumns({
        "_width": F.max(F.size("cells")).over(by_table),
        "_cells": F.count(F.lit(1)).over(by_table) * F.max(F.size("cells")).over(by_table),
        "_chars": F.sum(row_chars).over(by_table),
    })
    return shaped.withColumns({
        "widest_idx": -F.max(F.struct("_width", (-F.col("table_idx")).alias("i"))).over(by_page)["i"],
        "largest_idx": -F.max(F.struct("_cells", "_chars", (-F.col("table_idx")).alias("i"))).over(by_page)["i"],
    }).drop("_width", "_cells", "_chars")


def state_population_from(pages: DataFrame) -> DataFrame:
    """(page_id, name, pop) from the widest table of each jurisdiction page, first 52 rows."""
    state_pages = pages.where(F.col("url").contains(STATE_PAGE_MARK))
    rows = with_table_choice(html_tables_from(state_pages))
    chosen = rows.where((F.col("table_idx") == F.col("widest_idx")) & (F.col("row_idx") < STATE_PAGE_ROWS))
    return chosen.select(
        "page_id",
        clean_name(F.get("cells", 2)).alias("name"),
        to_number(F.get("cells", 3)).alias("pop"),
    )


def state_population_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction populations from the jurisdiction population pages."""
    return state_population_from(read_feed(spark, tables_dir, "population_pages"))


def country_population_from(pages: DataFrame) -> DataFrame:
    """(page_id, name, pop) from the largest table of each country page."""
    country_pages = pages.where(F.col("url").contains(COUNTRY_PAGE_MARK))
    rows = with_table_choice(html_tables_from(country_pages))
    chosen = rows.where((F.col("table_idx") == F.col("largest_idx")) & F.get("cells", 1).isNotNull())
    return chosen.select(
        "page_id",
        canonical_country(F.get("cells", 1)).alias("name"),
        to_number(F.get("cells", 2)).alias("pop"),
    )


def country_population_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country populations from the country population pages."""
    return country_population_from(read_feed(spark, tables_dir, "population_pages"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATE_LOOKUP_SQL = f"SELECT {_s.clean('state_code')} AS state_code, state_name FROM state_postal"

COUNTY_CASES_LONG_SQL = f"""
WITH kept AS (SELECT * EXCLUDE (UID, iso2, iso3, code3, Country_Region, Lat, Long_, Combined_Key)
              FROM county_cases_wide WHERE FIPS IS NOT NULL AND Admin2 IS NOT NULL),
long AS (SELECT * FROM kept UNPIVOT INCLUDE NULLS (cases FOR day IN (COLUMNS('^d_'))))
SELECT {_s.pad('FIPS', 5)} AS code, {_s.clean('Admin2')} AS county, {_s.clean('Province_State')} AS state,
       {_s.day('day', 'd_%Y_%m_%d')} AS date, CAST(cases AS DOUBLE) AS cases
FROM long
"""

COUNTY_DEATHS_LONG_SQL = f"""
WITH kept AS (SELECT * EXCLUDE (UID, iso2, iso3, code3, Country_Region, Lat, Long_, Combined_Key)
              FROM county_deaths_wide WHERE FIPS IS NOT NULL AND Admin2 IS NOT NULL),
long AS (SELECT * FROM kept UNPIVOT INCLUDE NULLS (deaths FOR day IN (COLUMNS('^d_'))))
SELECT {_s.pad('FIPS', 5)} AS code, {_s.clean('Admin2')} AS county, {_s.clean('Province_State')} AS state,
       Population AS pop,
       {_s.day('day', 'd_%Y_%m_%d')} AS date, CAST(deaths AS DOUBLE) AS deaths
FROM long
"""

_DAILY_SUMMED = f"""
SELECT name, date, sum(cases) AS cases, sum(deaths) AS deaths FROM (
  SELECT {_s.state('state')} AS name, {_s.day('submission_date', _s.DAILY)} AS date,
         tot_cases AS cases, tot_death AS deaths FROM state_daily)
WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date
"""
_WEEKLY_ROWS = f"""
SELECT {_s.state('state')} AS name, {_s.day('date_updated', _s.DAILY)} AS date,
       tot_cases AS cases, tot_deaths AS deaths FROM state_weekly
"""


def _gap_filled(union_sql: str) -> str:
    return f"""
WITH u AS ({union_sql}),
grid AS (
  SELECT n.name, CAST(g.date AS DATE) AS date
  FROM (SELECT DISTINCT name FROM u WHERE name IS NOT NULL) n,
       (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM u) g)
SELECT grid.name, grid.date, u.cases, u.deaths
FROM grid LEFT JOIN u ON grid.name = u.name AND grid.date = u.date
"""


STATE_CASES_DEATHS_SPLICED_SQL = _gap_filled(
    f"SELECT * FROM ({_DAILY_SUMMED}) UNION ALL "
    f"SELECT * FROM ({_WEEKLY_ROWS}) WHERE date >= DATE '{CUTOVER}' AND name IS NOT NULL")

STATE_CASES_DEATHS_RECONCILED_SQL = _gap_filled(
    f"SELECT * FROM ({_DAILY_SUMMED}) WHERE date < DATE '{CUTOVER}' UNION ALL "
    f"SELECT name, date, sum(cases), sum(deaths) FROM ({_WEEKLY_ROWS}) "
    f"WHERE date >= DATE '{CUTOVER}' AND name IS NOT NULL GROUP BY name, date")

STATE_TESTS_DAILY_SQL = f"""
SELECT name, date, sum(tests) AS tests FROM (
  SELECT {_s.state(_s.tokens_null('state'))} AS name, {_s.day('date', _s.SLASHED)} AS date,
         total_results_reported AS tests FROM state_tests)
WHERE name IS NOT NULL GROUP BY name, date
"""

STATE_HOSP_DAILY_SQL = f"""
SELECT name, date, sum(part) AS hosp FROM (
  SELECT {_s.state('state')} AS name, {_s.day('date', _s.SLASHED)} AS date,
         {HOSP_ADULT} + {HOSP_CHILD} AS part FROM state_hosp)
WHERE name IS NOT NULL GROUP BY name, date
"""

COUNTRY_DAILY_CLEAN_SQL = f"""
SELECT iso_code AS code, {_s.country('location')} AS name, {_s.day('date', _s.ISO)} AS date,
       total_cases AS cases, total_deaths AS deaths, total_tests AS tests,
       hosp_patients AS hosp, total_vaccinations AS vaccinations
FROM country_daily
"""

LEGACY_STATE_DAILY_SQL = f"""
SELECT {_s.pad('fips', 2)} AS code, {_s.clean('state')} AS name,
       CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
       positive AS cases, death AS deaths, totalTestResults AS tests, hospitalizedCurrently AS hosp
FROM state_legacy
"""
