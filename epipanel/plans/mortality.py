"""Deaths: how far they trail cases, and how many more there are than in other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number, parse_date
from epipanel.functions.text import canonical_state
from epipanel.plans import feeds, revisions
from epipanel.plans import sqltext as _s
from epipanel.plans.feeds import AsOf
from epipanel.sources.tables import read_feed

#: Weeks before this year are the baseline that later deaths are set against.
EPIDEMIC_YEAR = 2020
# Correlations closer than this are the same but for rounding.
_DIGITS = 12


def death_lags_from(counts: DataFrame, max_lag: int = 42) -> DataFrame:
    """Correlation of weekly new deaths with the weekly new cases some days before.

    ``counts`` has one row per (reporter, date) with cumulative tot_cases and tot_death.
    Each day's deaths meet the cases of the last ``max_lag`` days inside one window, so
    all lags are tried in one pass over a series.
    """
    series = Window.partitionBy("reporter").orderBy(day_number("date"))
    week_before = series.rangeBetween(-7, -7)
    new = counts.select(
        "reporter", "date",
        (F.col("tot_cases") - F.first("tot_cases").over(week_before)).alias("cases"),
        (F.col("tot_death") - F.first("tot_death").over(week_before)).alias("deaths"),
    )
    known = F.when(F.col("cases").isNotNull(), F.struct("date", "cases"))
    met = new.withColumn("_met", F.collect_list(known).over(series.rangeBetween(-max_lag, 0))).where("deaths IS NOT NULL")
    pairs = met.select("reporter", "date", "deaths", F.explode("_met").alias("m"))
    pairs = pairs.select("reporter", F.datediff("date", "m.date").alias("lag"), "deaths", "m.cases")
    varies = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    # Not corr(), which fails on a constant side in ANSI mode.
    correlation = F.try_divide(F.covar_pop("deaths", "cases"), F.stddev_pop("deaths") * F.stddev_pop("cases"))
    found = pairs.groupBy("reporter", "lag").agg(F.count("*").alias("n"), F.when(varies, correlation).alias("correlation"))
    lags = counts.select("reporter").distinct().select("reporter", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    rows = lags.join(found, ["reporter", "lag"], "left")
    height = F.round("correlation", _DIGITS)
    best = F.first("lag").over(Window.partitionBy("reporter").orderBy(height.desc_nulls_last(), "lag"))
    return rows.select(
        "reporter", "lag", F.coalesce("n", F.lit(0)).alias("n"), "correlation",
        (F.col("correlation").isNotNull() & (F.col("lag") == best)).alias("best"),
    )


def case_death_lag(spark: SparkSession, tables_dir: str, max_lag: int = 42, as_of: AsOf = None) -> DataFrame:
    """By how many days deaths trail cases in each reporter's latest counts.

    ``best`` marks the lag to use for fatality ratios: the highest correlation, and the
    smallest lag of several with the same.
    """
    return death_lags_from(revisions.state_daily_latest_revision(spark, tables_dir, as_of), max_lag)


def excess_deaths_from(weekly: DataFrame) -> DataFrame:
    """Deaths per (name, week) next to the mean of the same week in the years before the epidemic.

    A week has the year and number of its Wednesday, so weeks over New Year fall into one year.
    """
    weeks = weekly.select(
        canonical_state("state").alias("name"),
        parse_date(F.col("week_ending_date"), feeds.FMT_DAILY, what="week_ending_date").alias("week_end"), "all_cause",
    ).groupBy("name", "week_end").agg(F.sum("all_cause").alias("deaths"))
    wednesday = F.date_sub("week_end", 3)
    weeks = weeks.withColumns({"year": F.year(wednesday), "number": F.ceil(F.dayofyear(wednesday) / 7)})
    usual = weeks.where(F.col("year") < EPIDEMIC_YEAR).groupBy("name", "number").agg(F.avg("deaths").alias("expected"))
    excess = F.col("deaths") - F.col("expected")
    return weeks.where(F.col("year") >= EPIDEMIC_YEAR).join(usual, ["name", "number"], "left").select(
        "name", "week_end", "deaths", "expected", excess.alias("excess"),
        F.when(F.col("expected") != 0, excess / F.col("expected")).alias("excess_share"),
    )


def state_excess_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly deaths from all causes per jurisdiction against those usual for the season."""
    return excess_deaths_from(read_feed(spark, tables_dir, "state_deaths_weekly"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CASE_DEATH_LAG_SQL = f"""
WITH c AS ({revisions.STATE_DAILY_LATEST_REVISION_SQL}),
n AS (SELECT a.reporter, a.date, a.tot_cases - b.tot_cases AS x, a.tot_death - b.tot_death AS y
      FROM c a JOIN c b ON a.reporter = b.reporter AND b.date = a.date - 7),
p AS (SELECT d.reporter, d.date - k.date AS lag, k.x, d.y FROM n d JOIN n k ON d.reporter = k.reporter
      AND k.date BETWEEN d.date - 42 AND d.date WHERE k.x IS NOT NULL AND d.y IS NOT NULL),
r AS (SELECT reporter, lag, count(*) AS n,
             CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation FROM p GROUP BY ALL),
a AS (SELECT s.reporter, CAST(l.lag AS INTEGER) AS lag, coalesce(r.n, 0) AS n, r.correlation
      FROM (SELECT DISTINCT reporter FROM c) s CROSS JOIN range(0, 43) l(lag)
      LEFT JOIN r ON r.reporter = s.reporter AND r.lag = l.lag)
SELECT *, correlation IS NOT NULL AND
       lag = first(lag) OVER (PARTITION BY reporter ORDER BY round(correlation, {_DIGITS}) DESC NULLS LAST, lag) AS best
FROM a
"""

STATE_EXCESS_DEATHS_SQL = f"""
WITH w AS (SELECT {_s.state('state')} AS name, CAST(strptime(week_ending_date, '{_s.DAILY}') AS DATE) AS week_end,
                  sum(all_cause) AS deaths FROM state_deaths_weekly GROUP BY ALL),
y AS (SELECT *, year(week_end - 3) AS year, 1 + (dayofyear(week_end - 3) - 1) // 7 AS number FROM w),
e AS (SELECT name, number, avg(deaths) AS expected FROM y WHERE year < {EPIDEMIC_YEAR} GROUP BY ALL)
SELECT name, week_end, deaths, expected, deaths - expected AS excess,
       CASE WHEN expected <> 0 THEN (deaths - expected) / expected END AS excess_share
FROM y LEFT JOIN e USING (name, number) WHERE year >= {EPIDEMIC_YEAR}
"""
