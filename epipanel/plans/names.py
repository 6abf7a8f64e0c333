"""Names that the panel's joins lose, and what they probably should have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.matching import names_within
from epipanel.plans import feeds
from epipanel.plans.audits import lookup_miss_report
from epipanel.sources.tables import read_feed

#: Sources of names that should stand in the code lookup.
NAME_SOURCES = ("vaccinations", "state_pages", "counties")


def suggest_names(lost: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each distinct name of ``lost``: the nearest name of ``known``, its distance, and how many are near.

    Of several at the same distance the first in code point order is suggested.
    """
    names = lost.select("name").where("name IS NOT NULL").distinct()
    near = names_within(names, known.select("known").where("known IS NOT NULL").distinct(), max_distance)
    best = near.groupBy("name").agg(F.min(F.struct("distance", "known")).alias("best"), F.count("*").alias("close_names"))
    return names.join(best, "name", "left").select(
        "name", F.col("best.known").alias("suggestion"), F.col("best.distance").alias("distance"),
        F.coalesce("close_names", F.lit(0)).alias("close_names"),
    )


def lost_name_suggestions(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Suggested corrections for jurisdiction names missing from the lookup and countries without a population."""
    lost = lookup_miss_report(spark, tables_dir).where(F.col("source").isin(*NAME_SOURCES))
    lookup = read_feed(spark, tables_dir, "state_postal").select(F.col("state_name").alias("known"))
    pages = feeds.country_population_from_pages(spark, tables_dir).select(F.col("name").alias("known"))
    countries = feeds.country_daily_clean(spark, tables_dir).select("name").distinct()
    lost_countries = countries.join(pages, F.col("name") == F.col("known"), "left_anti")
    levels = {"state": suggest_names(lost, lookup, max_distance), "country": suggest_names(lost_countries, pages, max_distance)}
    parts = [found.select(F.lit(level).alias("level"), *found.columns) for level, found in levels.items()]
    return parts[0].unionAll(parts[1])
