"""Reports that read counties together: those around each other, and those of one jurisdiction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.operators.graph import linked_groups
from epipanel.operators.reduce import largest_per_key
from epipanel.operators.reshape import columns_from
from epipanel.operators.spatial import chained_within, sums_within
from epipanel.plans.feeds import AsOf, county_cases_long, day_column_date
from epipanel.session import stored
from epipanel.sources.tables import COUNTY_DAY_OFFSET, read_wide_county

RADIUS_KM = 150.0


def located_counties(cases: DataFrame) -> DataFrame:
    """Wide county rows with a FIPS code, a county name and a place on the map."""
    return cases.dropna(subset=["FIPS", "Admin2", "Lat", "Long_"])


def weekly_changes(cases: DataFrame) -> tuple[F.Column, list[dt.date]]:
    """An array of each day's cases minus those 7 days earlier, and the days.

    A day is null if either count is, or if the file has no column for the earlier day.
    """
    columns = {day_column_date(c): c for c in columns_from(cases, COUNTY_DAY_OFFSET["cases"])}
    changes = []
    for day, column in columns.items():
        before = columns.get(day - dt.timedelta(days=7))
        changes.append(f"`{column}` - `{before}`" if before else "CAST(NULL AS DOUBLE)")
    return F.expr(f"array({', '.join(changes)})"), list(columns)


def neighbourhood_rates_from(cases: DataFrame, deaths: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For every county and day: new cases and people of all counties within ``radius_km``."""
    changes, days = weekly_changes(cases)
    counties = located_counties(cases).select(
        F.col("UID").alias("uid"), F.col("Lat").alias("lat"), F.col("Long_").alias("lon"), changes.alias("changes"))
    people = deaths.select(F.col("UID").alias("uid"), F.when(F.col("Population") > 0, F.col("Population")).alias("weight"))
    sums = sums_within(counties.join(people, "uid", "left").withColumnRenamed("changes", "values"), radius_km).select(
        "uid", "at", F.col("places").alias("counties"), F.col("weight").alias("pop"), (F.col("value") / 7).alias("cases_ac"))
    dates = F.expr("array(" + ", ".join(f"DATE'{day}'" for day in days) + ")")
    return sums.select(
        "uid", F.get(dates, F.col("at")).alias("date"), "counties", "pop", "cases_ac",
        (F.col("cases_ac") / F.col("pop") * 1e6).alias("cases_ac_pm"),
    )


def county_neighbourhood_rates(spark: SparkSession, tables_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """New cases per million in the area around each county on every day.

    A small county's own rate jumps with every case; the rate of its surroundings can be
    read on a map.  Counties without a population, and days without a change, are left out
    of a neighbourhood's sums.
    """
    return neighbourhood_rates_from(
        read_wide_county(spark, tables_dir, "cases"), read_wide_county(spark, tables_dir, "deaths"), radius_km)


def outbreaks_from(cases: DataFrame, deaths: DataFrame, radius_km: float = RADIUS_KM, min_rate: float = 1000.0) -> DataFrame:
    """Outbreaks: county-weeks of at least ``min_rate`` daily new cases per million, joined in time and space.

    A hot week is linked with the county's next one and with hot neighbours in the same week.
    """
    changes, days = weekly_changes(cases)
    counties = located_counties(cases).select(
        F.col("UID").alias("uid"), F.col("Lat").alias("lat"), F.col("Long_").alias("lon"), changes.alias("changes"))
    dates = F.expr("array(" + ", ".join(f"DATE'{day}'" for day in days) + ")")
    people = deaths.where("Population > 0").select(F.col("UID").alias("uid"), F.col("Population").alias("people"))
    daily = counties.join(people, "uid").select("uid", "lat", "lon", "people", F.posexplode("changes").alias("at", "new"))
    weekly = daily.select("uid", "lat", "lon", "people", "new", F.get(dates, F.col("at")).alias("week")).where(F.dayofweek("week") == 7)
    node = F.col("uid") * 1_000_000 + F.unix_date("week")
    hot = weekly.where(F.col("new") / 7 / F.col("people") * 1e6 >= min_rate).select(
        "uid", "lat", "lon", "week", "new", node.alias("node"))
    # Used several times below.  Stored, the file with its column for each day is read and planned once.
    hot = stored(hot, "hot-weeks")

    following = hot.select("uid", F.date_sub("week", 7).alias("week"), F.col("node").alias("b"))
    in_time = hot.join(following, ["uid", "week"]).select(F.col("node").alias("a"), "b")
    in_space = chained_within(hot.select("week", "node", "lat", "lon"), radius_km, ["week"])

    found = hot.join(linked_groups(hot, in_time.unionAll(in_space)), "node")
    peaks = found.groupBy("group", "week").agg(F.sum("new").alias("new")).groupBy("group").agg(
        F.max(F.struct("new", (-F.unix_date("week")).alias("early"), "week"))["week"].alias("peak_week"))
    whole = found.groupBy("group").agg(
        F.min(F.struct("week", "uid")).alias("first"), F.max("week").alias("last_week"),
        F.count_distinct("uid").alias("counties"), F.count("*").alias("county_weeks"), F.sum("new").alias("new_cases"))
    return whole.join(peaks, "group").select(
        F.col("first.week").alias("first_week"), F.col("first.uid").alias("first_uid"),
        "last_week", "counties", "county_weeks", "new_cases", "peak_week")


def county_outbreaks(
    spark: SparkSession, tables_dir: str, radius_km: float = RADIUS_KM, min_rate: float = 1000.0
) -> DataFrame:
    """Where each outbreak on the county map began, how far and long it spread, and how many cases it brought."""
    return outbreaks_from(
        read_wide_county(spark, tables_dir, "cases"), read_wide_county(spark, tables_dir, "deaths"), radius_km, min_rate)


def allocate_unassigned(cases: DataFrame) -> DataFrame:
    """Share out each (state, date)'s cases without a county among its counties, in proportion to their cases.

    Shares are whole: every county gets the whole part of its share, and the units left over
    go to the largest fractions, by code and county where they are equal.  All shares of a day
    have one denominator, so remainders are compared as whole numbers, without rounding.
    Non-residents ("out of ...") neither give nor receive.
    """
    keys = ["code", "county", "state", "date"]
    rows = largest_per_key(cases, keys, ["cases"])
    unassigned, outside = F.col("county") == "unassigned", F.col("county").startswith("out of ")
    whole = F.col("cases").cast("decimal(19,0)")
    receives = ~unassigned & ~outside & (F.col("cases") > 0)
    day = Window.partitionBy("state", "date")
    rows = rows.withColumns({
        "pool": F.floor(F.sum(F.when(unassigned, F.col("cases"))).over(day)).cast("decimal(19,0)"),
        "v": F.when(receives, whole), "total": F.sum(F.when(receives, whole)).over(day).cast("decimal(19,0)"),
    })
    rows = rows.where(~unassigned & ~outside).withColumn("shares", (F.col("pool") > 0) & F.col("v").isNotNull())
    rows = rows.withColumns({
        "part": F.when(F.col("shares"), F.expr("cast(pool * v as decimal(38,0)) div total")),
        "rest": F.when(F.col("shares"), F.expr("cast(pool * v as decimal(38,0)) % total")),
    })
    place = F.row_number().over(day.orderBy(F.col("rest").desc_nulls_last(), "code", "county"))
    rows = rows.withColumns({"place": place, "left": F.col("pool") - F.sum("part").over(day)})
    added = F.when(F.col("shares"), F.col("part") + (F.col("place") <= F.col("left")).cast("int")).otherwise(0).cast("double")
    return rows.select(*keys, "cases", F.coalesce(added, F.lit(0.0)).alias("added")).withColumn(
        "cases_adjusted", F.col("cases") + F.col("added"))


def county_unassigned_allocated(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """County cases with those that a jurisdiction reports without a county, so that the map adds up."""
    return allocate_unassigned(county_cases_long(spark, tables_dir, as_of))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNTY_NEIGHBOURHOOD_RATES_SQL = f"""
WITH kept AS (SELECT * EXCLUDE (iso2, iso3, code3, FIPS, Admin2, Province_State, Country_Region, Combined_Key)
              FROM county_cases_wide WHERE FIPS IS NOT NULL AND Admin2 IS NOT NULL AND Lat IS NOT NULL AND Long_ IS NOT NULL),
long AS (SELECT UID AS uid, CAST(strptime(day, 'd_%Y_%m_%d') AS DATE) AS date, cases
         FROM (SELECT * FROM kept UNPIVOT INCLUDE NULLS (cases FOR day IN (COLUMNS('^d_'))))),
change AS (SELECT a.uid, a.date, a.cases - b.cases AS change, d.Population AS pop
           FROM long a LEFT JOIN long b ON a.uid = b.uid AND b.date = a.date - 7
           LEFT JOIN county_deaths_wide d ON d.UID = a.uid),
near AS (SELECT a.UID AS uid, b.UID AS other FROM kept a, kept b
         WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.Lat - a.Lat) / 2), 2)
               + cos(radians(a.Lat)) * cos(radians(b.Lat)) * pow(sin(radians(b.Long_ - a.Long_) / 2), 2)))) <= {RADIUS_KM})
SELECT near.uid, date, count(*) FILTER (WHERE change IS NOT NULL AND pop > 0) AS counties,
       sum(pop) FILTER (WHERE change IS NOT NULL AND pop > 0) AS pop,
       sum(change) FILTER (WHERE pop > 0) / 7 AS cases_ac,
       sum(change) FILTER (WHERE pop > 0) / 7 / sum(pop) FILTER (WHERE change IS NOT NULL AND pop > 0) * 1e6 AS cases_ac_pm
FROM near JOIN change ON change.uid = near.other GROUP BY near.uid, date
"""
