"""Effects estimated from the panel by regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number
from epipanel.plans import feeds, reports
from epipanel.plans.feeds import AsOf
from epipanel.session import ship_by_value

ship_by_value(__name__)

# Coverage that levels explain but for rounding.
_NOTHING = 1e-9


def without_levels(values: np.ndarray, name: np.ndarray, week: np.ndarray) -> np.ndarray:
    """What is left of each column of ``values`` when every name and every week has a level of its own.

    ``name`` and ``week`` number them from 0.  The names' levels are means once the weeks'
    levels are known, so only as many equations are solved as there are weeks.
    """
    there = np.zeros((name.max() + 1, week.max() + 1))
    np.add.at(there, (name, week), 1.0)
    size = there.sum(1, keepdims=True)

    def by(group: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(group, column) for column in rows.T], axis=1)

    equations = np.diag(there.sum(0)) - there.T @ (there / size)
    sums = by(week, values - (by(name, values) / size)[name])
    rest = values - np.linalg.lstsq(equations, sums, rcond=None)[0][week]
    return rest - (by(name, rest) / size)[name]


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    name, week = (pd.factorize(rows[key])[0] for key in ("name", "date"))
    rate, coverage = without_levels(rows[["rate", "coverage"]].to_numpy(float), name, week).T
    effect = error = None
    if np.abs(coverage).max() > _NOTHING:
        effect = float(coverage @ rate / (coverage @ coverage))
        by_name = np.bincount(name, coverage * (rate - effect * coverage))
        error = float(np.sqrt(by_name @ by_name) / (coverage @ coverage))
    return pd.DataFrame({"lag": [rows["lag"].iloc[0]], "n": [len(rows)], "names": [name.max() + 1], "effect": [effect], "std_error": [error]})


def coverage_effect(observed: DataFrame, lags: DataFrame) -> DataFrame:
    """For each lag: the change of ``rate`` with ``coverage``, with fixed levels of names and dates.

    The error allows for weeks of one name that are alike.  A fit reads one row per name
    and week, which the number of jurisdictions and the calendar bound.
    """
    fitted = observed.select("lag", "name", "date", "rate", "coverage").groupBy("lag").applyInPandas(
        _fit, "lag int, n long, names long, effect double, std_error double")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "names")]
    return lags.join(fitted, "lag", "left").select("lag", *counts, "effect", "std_error")


def vaccination_death_effect(spark: SparkSession, tables_dir: str, max_lag: int = 8, as_of: AsOf = None) -> DataFrame:
    """How weekly deaths per million change with the share of people vaccinated some weeks before.

    Every jurisdiction keeps its usual level and every week its own, so neither differences
    between jurisdictions nor waves that reach all of them count as an effect.
    """
    lookup = feeds.state_lookup(spark, tables_dir)
    shares = reports.vaccination_coverage(spark, tables_dir, as_of).join(lookup, F.col("state") == F.col("state_name"))
    shares = shares.groupBy(F.col("state_code").alias("name"), "date").agg(F.max("coverage").alias("coverage"), F.max("pop").alias("pop"))
    people = shares.groupBy("name").agg(F.max("pop").alias("pop"))
    week_before = Window.partitionBy("name").orderBy(day_number("date")).rangeBetween(-7, -7)
    deaths = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of)
    new = deaths.select("name", "date", (F.col("deaths") - F.first("deaths").over(week_before)).alias("new"))
    rates = new.where(F.dayofweek("date") == 5).join(people.where("pop <> 0"), "name")
    rates = rates.select("name", "date", (F.col("new") / F.col("pop") * 1e6).alias("rate")).where("rate IS NOT NULL")
    lags = spark.range(max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    later = shares.where("coverage IS NOT NULL").select(
        "name", "date", "coverage", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    later = later.select("name", F.date_add("date", F.col("lag") * 7).alias("date"), "coverage", "lag")
    return coverage_effect(rates.join(later, ["name", "date"]), lags)
