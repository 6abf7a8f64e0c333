"""Revision history of the daily jurisdiction feed.

Every reporter files rows for a day and may file revised counts later (a
later ``created_at``).  These jobs keep, per reporter and day, the latest
revision (optionally as of a past filing time) and summarise filing delays.
The reporter is the cleaned code *without* the city alias rule: a revision
replaces only its own reporter's row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import try_parse_date
from epipanel.functions.text import clean_name
from epipanel.plans import feeds
from epipanel.plans import sqltext as _s
from epipanel.plans.feeds import AsOf
from epipanel.sources.tables import read_feed

REVISION_COLUMNS = ["reporter", "date", "created_at", "tot_cases", "tot_death"]


def revision_rows(daily: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Daily feed rows as (reporter, date, created_at, tot_cases, tot_death); null reporters dropped."""
    return daily.select(
        clean_name("state").alias("reporter"),
        feeds.feed_date("submission_date", feeds.FMT_DAILY, as_of).alias("date"),
        "created_at", "tot_cases", "tot_death",
    ).where(F.col("reporter").isNotNull())


def revision_pick() -> Column:
    """The winning revision: latest created_at, then larger tot_cases, then larger
    tot_death; nulls rank lowest (a max over a struct)."""
    return F.max(F.struct("created_at", "tot_cases", "tot_death"))


def latest_revisions(rows: DataFrame) -> DataFrame:
    """One row per (reporter, date): the winning revision and the number of distinct filings."""
    agg = rows.groupBy("reporter", "date").agg(
        revision_pick().alias("r"), F.count_distinct("created_at").alias("n_versions"))
    return agg.select("reporter", "date", "r.created_at", "r.tot_cases", "r.tot_death", "n_versions")


def state_daily_latest_revision(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest filed revision of each reporter's daily cumulative counts."""
    return latest_revisions(revision_rows(read_feed(spark, tables_dir, "state_daily"), as_of))


def state_daily_as_of(spark: SparkSession, tables_dir: str, at: str, as_of: AsOf = None) -> DataFrame:
    """The daily feed as it stood at filing time ``at``: each reporter-day's latest
    revision filed by then."""
    rows = revision_rows(read_feed(spark, tables_dir, "state_daily"), as_of)
    rows = rows.where(F.col("created_at") <= F.lit(at).cast("timestamp_ntz"))
    return latest_revisions(rows).drop("n_versions")


def state_daily_as_of_now(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The daily feed as it stands when the job runs."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return state_daily_as_of(spark, tables_dir, now, as_of)


def filed_versions(rows: DataFrame) -> DataFrame:
    """Every filed version of each (reporter, date) that changed a count, with the span in which it was current.

    Spans run from ``valid_from`` up to, but not including, ``valid_to``; the last one is open.
    Rows filed at the same time are one version, picked as in ``revision_pick``.
    """
    picked = F.max(F.struct("tot_cases", "tot_death")).alias("counts")
    filed = rows.where("created_at IS NOT NULL").groupBy("reporter", "date", "created_at").agg(picked)
    key = Window.partitionBy("reporter", "date").orderBy("created_at")
    changed = filed.withColumn("_before", F.lag("counts").over(key)).where(~F.col("counts").eqNullSafe(F.col("_before")))
    return changed.select(
        "reporter", "date", F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(key).alias("valid_to"), "counts.tot_cases", "counts.tot_death",
    )


def state_daily_history(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """All versions of the daily counts; a filter on ``valid_from`` and ``valid_to`` gives any past state."""
    return filed_versions(revision_rows(read_feed(spark, tables_dir, "state_daily"), as_of))


def filing_gaps(filings: DataFrame, max_hours: float = 72.0) -> DataFrame:
    """Times in which a reporter filed nothing for more than ``max_hours``.

    ``filings`` has reporter and created_at, repeats allowed.  A reporter that is silent up to
    the latest filing of all reporters has an open gap, without ``silent_to``.
    """
    filed = filings.where("reporter IS NOT NULL AND created_at IS NOT NULL").select("reporter", "created_at").distinct()
    latest = filed.select(F.max("created_at")).scalar()
    following = F.lead("created_at").over(Window.partitionBy("reporter").orderBy("created_at"))
    spans = filed.select("reporter", F.col("created_at").alias("silent_from"), following.alias("silent_to"))
    spans = spans.withColumn("_until", F.coalesce("silent_to", latest))
    hours = F.expr("timestampdiff(MICROSECOND, silent_from, _until)") / 3.6e9
    return spans.withColumn("hours", hours).where(F.col("hours") > max_hours).drop("_until")


def reporting_delay_summary(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per reporter: rows, longest and late filing delays, and revised days."""
    d = read_feed(spark, tables_dir, "state_daily")
    rows = d.select(
        clean_name("state").alias("reporter"),
        try_parse_date("submission_date", feeds.FMT_DAILY).alias("day"),
        "created_at",
    ).where(F.col("reporter").isNotNull())
    rows = rows.withColumn("delay", F.datediff(F.to_date("created_at"), F.col("day")))
    per_day = rows.groupBy("reporter", "day").agg(
        F.count(F.lit(1)).alias("n"), F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("n_late"),
        F.count_distinct("created_at").alias("n_filed"),
    )
    return per_day.groupBy("reporter").agg(
        F.sum("n").alias("n_rows"), F.max("max_delay").cast("int").alias("max_delay"),
        F.sum("n_late").alias("n_late"),
        F.count(F.when(F.col("n_filed") > 1, 1)).alias("n_revised"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATE_DAILY_LATEST_REVISION_SQL = f"""
SELECT reporter, date, r.created_at AS created_at, r.tot_cases AS tot_cases, r.tot_death AS tot_death,
       n_versions
FROM (
  SELECT reporter, date,
         max({{'created_at': created_at, 'tot_cases': tot_cases, 'tot_death': tot_death}}) AS r,
         count(DISTINCT created_at) AS n_versions
  FROM (SELECT {_s.clean('state')} AS reporter, {_s.day('submission_date', _s.DAILY)} AS date,
               created_at, tot_cases, tot_death FROM state_daily)
  WHERE reporter IS NOT NULL GROUP BY reporter, date)
"""

REPORTING_DELAY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT {_s.clean('state')} AS reporter, CAST(try_strptime(submission_date, '%m/%d/%Y') AS DATE) AS day,
         created_at FROM state_daily),
d AS (SELECT *, date_diff('day', day, CAST(created_at AS DATE)) AS delay FROM r WHERE reporter IS NOT NULL),
k AS (SELECT reporter, day, count(DISTINCT created_at) AS nf FROM d GROUP BY ALL)
SELECT reporter, count(*) AS n_rows, CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE delay > 7) AS n_late,
       (SELECT count(*) FROM k WHERE k.reporter = d.reporter AND k.nf > 1) AS n_revised
FROM d GROUP BY reporter
"""

STATE_DAILY_HISTORY_SQL = f"""
WITH filed AS (
  SELECT reporter, date, created_at, max({{'c': tot_cases, 'd': tot_death}}) AS r
  FROM (SELECT {_s.clean('state')} AS reporter, {_s.day('submission_date', _s.DAILY)} AS date,
               created_at, tot_cases, tot_death FROM state_daily)
  WHERE reporter IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
changed AS (SELECT * FROM (SELECT *, lag(r) OVER k AS before, row_number() OVER k AS n FROM filed
                           WINDOW k AS (PARTITION BY reporter, date ORDER BY created_at))
            WHERE n = 1 OR r.c IS DISTINCT FROM before.c OR r.d IS DISTINCT FROM before.d)
SELECT reporter, date, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY reporter, date ORDER BY created_at) AS valid_to,
       r.c AS tot_cases, r.d AS tot_death
FROM changed
"""
