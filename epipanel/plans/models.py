"""Model-style estimates built from the panel with Spark operators.

* ``reproduction_number`` -- the ratio of new cases in the last 7 days to the
  7 days one generation interval (4 days) earlier, a widely used simple R(t).
* ``case_forecast`` -- a log-linear trend fitted per jurisdiction to the last
  28 days of smoothed new cases (``regr_slope``/``regr_intercept``), projected
  14 days ahead.
* ``county_curve_clusters`` -- k-means (Spark ML) over each county's monthly
  new cases per capita, scaled to its own peak, so counties group by curve
  shape rather than size.
* ``monotone_cumulative_repair`` -- the closest never-decreasing series to each
  jurisdiction's cumulative cases (isotonic least squares).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number
from epipanel.operators.isotonic import monotone_fit
from epipanel.operators.reduce import largest_per_key
from epipanel.plans import feeds, panel, revisions
from epipanel.plans.feeds import AsOf
from epipanel.plans.reporting import new_cases_by_day


def daily_new_cases(reported: DataFrame) -> DataFrame:
    """(name, date, new_cases): the cases new on each day, from cumulative counts.

    Counts may come daily or weekly.  An increase is spread evenly over the days since
    the series' previous count, so each day up to the last count has a value, the first
    count's own day excepted (null).
    """
    counts = largest_per_key(reported.where(F.col("cases").isNotNull()), ["name", "date"], ["cases"])
    series = Window.partitionBy("name").orderBy("date")
    before, start = F.lag("cases").over(series), F.lag("date").over(series)
    steps = counts.select("name", "date", "cases", before.alias("_before"), start.alias("_start"))
    days = F.sequence(F.coalesce(F.date_add("_start", 1), F.col("date")), F.col("date"))
    rate = (F.col("cases") - F.col("_before")) / F.datediff("date", "_start")
    return steps.select("name", F.explode(days).alias("date"), rate.alias("new_cases"))


def _jurisdiction_new_cases(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    return daily_new_cases(panel.stacked_panel(spark, tables_dir, as_of, levels=("state",)))


def reproduction_number(
    spark: SparkSession, tables_dir: str, window: int = 7, generation: int = 4, as_of: AsOf = None
) -> DataFrame:
    """Effective reproduction number per jurisdiction and day.

    r_t = (new cases over the last ``window`` days) / (new cases over the
    ``window`` days ending ``generation`` days earlier); negative corrections
    count as 0; null unless both windows are complete and the base is above 0.
    """
    new = _jurisdiction_new_cases(spark, tables_dir, as_of)
    w = Window.partitionBy("name").orderBy(day_number("date"))
    pos = F.greatest(F.col("new_cases"), F.lit(0.0))
    recent = w.rangeBetween(-(window - 1), 0)
    base = w.rangeBetween(-(window - 1 + generation), -generation)
    out = new.withColumns({
        "_num": F.sum(pos).over(recent), "_num_n": F.count("new_cases").over(recent),
        "_den": F.sum(pos).over(base), "_den_n": F.count("new_cases").over(base),
    })
    complete = (F.col("_num_n") == window) & (F.col("_den_n") == window) & (F.col("_den") > 0)
    return out.select("name", "date", "new_cases",
                      F.when(complete, F.col("_num") / F.col("_den")).alias("r_t"))


def case_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = 14, history: int = 28, as_of: AsOf = None
) -> DataFrame:
    """Daily new-case forecast for each jurisdiction for the next ``horizon`` days."""
    return forecast_from(_jurisdiction_new_cases(spark, tables_dir, as_of), horizon, history)


def forecast_from(new: DataFrame, horizon: int = 14, history: int = 28) -> DataFrame:
    """Project each series of ``new_cases`` by its trend, from its last known day on."""
    new = new.where(F.col("new_cases").isNotNull())
    w = Window.partitionBy("name").orderBy(day_number("date"))
    smooth = new.withColumn("_avg", F.avg(F.greatest("new_cases", F.lit(0.0))).over(w.rangeBetween(-6, 0)))
    last = F.max("date").over(Window.partitionBy("name"))
    recent = smooth.withColumn("_last", last).where(
        (F.col("date") > F.date_sub("_last", history)) & F.col("_avg").isNotNull())
    x = day_number("date").cast("double")
    y = F.log1p(F.col("_avg"))
    fit = recent.groupBy("name").agg(
        F.max("date").alias("last_date"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg(y).alias("mean_y"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    future = steps.withColumn("date", F.date_add("last_date", F.col("horizon")))
    fx = day_number("date").cast("double")
    level = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * fx).otherwise(F.col("mean_y"))
    return future.select(
        "name", "date", F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.expm1(level), F.lit(0.0)).alias("forecast_new_cases"),
        F.col("slope").alias("daily_log_growth"), "n_days",
    )


def backtest_from(new: DataFrame, horizon: int = 14, damping: float = 0.7) -> DataFrame:
    """Forecasts of ``new_cases`` per (reporter, date) next to what was reported.

    The calendar is cut into blocks of ``horizon`` days (at least 14).  Each block is forecast
    from the days of the one before it, which ends on the forecast's origin, so a later row
    cannot reach an earlier forecast.  The forecast goes on from the mean of the last 7 days
    with the weekly growth before the origin, damped and fading out.
    """
    if horizon < 14:
        raise ValueError(f"a block must hold two weeks, got {horizon} days")
    first = new.select(F.min("date")).scalar()
    day = F.datediff("date", first)
    known = new.where("new_cases IS NOT NULL")
    block = F.greatest(F.ceil(day / horizon), F.lit(1))  # the first day belongs to the first origin
    last_week = F.datediff("origin", "date") < 7
    past = known.withColumn("origin", F.date_add(first, (block * horizon).cast("int"))).groupBy("reporter", "origin").agg(
        F.avg(F.when(last_week, F.col("new_cases"))).alias("baseline"),
        F.avg(F.when(~last_week & (F.datediff("origin", "date") < 14), F.col("new_cases"))).alias("before"),
    )
    origin = F.date_add(first, (F.floor((day - 1) / horizon) * horizon).cast("int"))
    later = known.where(day > horizon).withColumn("origin", origin)
    both = later.join(past.where("baseline IS NOT NULL"), ["reporter", "origin"])
    level = F.greatest("baseline", F.lit(0.0))
    growth = F.when((F.col("before") > 0) & (level > 0), F.greatest(F.least(F.log(level / F.col("before")), F.lit(0.7)), F.lit(-0.7)))
    ahead = F.datediff("date", "origin")
    # Weeks of growth that a damped trend still adds by this day.
    weeks = (1 - F.pow(F.lit(damping), ahead / 7)) / (1 - damping) * damping
    return both.select(
        "reporter", "date", "origin", ahead.alias("horizon"), F.col("new_cases").alias("actual"), "baseline",
        (level * F.exp(F.coalesce(growth, F.lit(0.0)) * weeks)).alias("forecast"),
    )


def case_forecast_backtest(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Test 14-day forecasts of each reporter's new cases, next to the plain mean of the last week."""
    return backtest_from(new_cases_by_day(revisions.state_daily_latest_revision(spark, tables_dir, as_of)))


def county_curve_clusters(
    spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7, as_of: AsOf = None
) -> DataFrame:
    """Cluster counties by the shape of their monthly new cases per capita."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    c = panel.county_panel(spark, tables_dir, as_of).where(F.col("name").isNotNull())
    per_day = largest_per_key(c, ["name", "date"], ["cases", "pop"])
    month = F.date_trunc("month", "date").cast("date")
    monthly = per_day.groupBy("name", month.alias("month")).agg(
        F.max("cases").alias("cases"), F.max("pop").alias("pop"))
    w = Window.partitionBy("name").orderBy("month")
    monthly = monthly.withColumn("_new", F.greatest(F.col("cases") - F.lag("cases").over(w), F.lit(0.0)))
    # Each curve is scaled to its own peak below, which makes it per capita whether or not the population is known.
    monthly = monthly.withColumn("_rate", F.coalesce("_new", F.lit(0.0)))
    # Every county file row covers the same day columns, so every county has the
    # same months; the curve is the month-ordered list of rates.
    curves = monthly.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("month", "_rate"))).alias("_pts"),
        F.max("pop").alias("pop"))
    curves = curves.withColumn("_rates", F.transform("_pts", lambda p: p["_rate"]))
    peak = F.array_max("_rates")
    shaped = curves.withColumn(
        "_shape", F.when(peak > 0, F.transform("_rates", lambda r: r / peak)).otherwise(F.transform("_rates", lambda r: r * 0.0)))
    feats = shaped.withColumn("features", array_to_vector("_shape"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    scored = model.transform(feats)
    peak_month = F.element_at(F.col("_pts"), F.array_position(F.col("_rates"), peak).cast("int"))["month"]
    return scored.select(
        "name", F.substring_index("name", ", ", 1).alias("state"), "pop",
        F.col("cluster").cast("int").alias("cluster"),
        F.when(peak > 0, peak_month).alias("peak_month"),
    )


def monotone_cumulative_repair(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each jurisdiction's cumulative cases replaced by the closest never-decreasing series."""
    r = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of)
    rows = r.where(F.col("cases").isNotNull()).select("name", "date", "cases")
    return monotone_fit(rows, "name", "date", "cases", "repaired_cases").select(
        "name", "date", "cases", "repaired_cases")
