"""Reports over the unified panel and the jurisdiction feeds.

Each report is a job ``(spark, tables_dir, ...)`` plus, where useful, a
DataFrame-level function.  Reports that reduce duplicate (entity, day) rows
take the largest non-null value per key first; that is a partial aggregate,
so a hot entity is combined map-side before any shuffle.  Calendar-distance
lookups ("the same day last week", "the 28 days before") are range frames on
``day_number`` over the per-entity window, never self-joins or pair lists.

Reports over the panel compute it from the feeds, or read it from the table that
``stored`` names, which ``panel.unified_panel`` wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import deviations, median_of_sorted
from epipanel.functions.dates import day_number
from epipanel.functions.text import clean_name
from epipanel.operators.reduce import last_by_order, largest_per_key
from epipanel.operators.series import add_series_stats, forward_fill, series_window
from epipanel.plans import feeds, panel
from epipanel.plans import sqltext as _s
from epipanel.plans.feeds import AsOf
from epipanel.sources.tables import read_feed

DEFAULT_DAY = "2022-01-15"
RATE_MEASURES = [
    "cases", "deaths", "tests", "hosp", "vaccinations",
    "cases_ac", "deaths_ac", "tests_ac", "vaccinations_ac", "hosp_a",
    *[f"{c}_pm" for c in panel.RATE_COLUMNS],
]


def _by_day(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(day_number("date"))


def _state_daily_values(p: DataFrame, value: str) -> DataFrame:
    """Jurisdiction rows reduced to one largest non-null ``value`` per (name, date)."""
    rows = p.where(F.col("type") == "state")
    return largest_per_key(rows, ["name", "date"], [value])


# ---------------------------------------------------------------- series

def forward_fill_from(spliced: DataFrame) -> DataFrame:
    """Carry the last known cases and deaths forward within each name."""
    w = series_window(["name"], ["date", "cases", "deaths"])
    return spliced.select(
        "name", "date", "cases", "deaths",
        forward_fill("cases", w).alias("cases_filled"),
        forward_fill("deaths", w).alias("deaths_filled"),
    )


def forward_fill_cases_deaths(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Last known cumulative cases and deaths over the gap-filled jurisdiction series."""
    return forward_fill_from(feeds.state_cases_deaths_spliced(spark, tables_dir, as_of))


def state_feeds_gap_filled(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Tests, hospital and vaccination feeds with a row for every name and day of
    each feed's own span."""
    from epipanel.operators.series import fill_calendar

    lookup = feeds.state_lookup(spark, tables_dir)
    tests = feeds.state_tests_daily(spark, tables_dir, as_of).select("name", "date", F.col("tests").alias("value"))
    hosp = feeds.state_hosp_daily(spark, tables_dir, as_of).select("name", "date", F.col("hosp").alias("value"))
    vacc = panel.to_codes(feeds.state_vaccinations_first(spark, tables_dir, as_of), "state", lookup)
    vacc = vacc.where(F.col("state").isNotNull()).select(
        F.col("state").alias("name"), "date", F.col("vaccinations").alias("value"))
    parts = [
        fill_calendar(df, ["name"]).select(F.lit(label).alias("feed"), "name", "date", "value")
        for label, df in (("tests", tests), ("hosp", hosp), ("vaccinations", vacc))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def legacy_state_panel_stats(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """n-row average changes and the full-window hosp mean for the retired feed."""
    rows = feeds.legacy_state_daily(spark, tables_dir).where(F.col("name").isNotNull())
    out = add_series_stats(rows, ["name"], ["date", "code", "cases", "deaths", "tests", "hosp"],
                           ["cases", "deaths", "tests"], ["hosp"], n)
    return out.select("code", "name", "date", "cases", "deaths", "tests", "hosp",
                      "cases_ac", "deaths_ac", "tests_ac", "hosp_a")


# ---------------------------------------------------------------- panel views

def latest_per_entity(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """The last row (series order) of every jurisdiction and country series."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state", "country"), stored)
    order = [F.col(c) for c in panel.SERIES_ORDER]
    values = ["date", "pop", "cases", "deaths", "cases_ac_pm", "deaths_ac_pm", "hosp_a_pm", "vaccinations_pm"]
    return last_by_order(p, ["type", "name"], order, values).select("type", "name", *values)


def top_states_by_case_rate(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 10, as_of: AsOf = None, stored: str | None = None,
) -> DataFrame:
    """The k jurisdictions with the highest 7-row average new cases per million on ``day``."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    rows = p.where((F.col("type") == "state") & (F.col("date") == F.lit(day).cast("date"))
                   & F.col("cases_ac_pm").isNotNull())
    best = rows.groupBy("name").agg(F.max("cases_ac_pm").alias("cases_ac_pm"))
    top = best.orderBy(F.desc("cases_ac_pm"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("cases_ac_pm"), F.asc("name")))
    return top.select(rank.cast("int").alias("rank"), "name", "cases_ac_pm")


def hosp_peak_per_entity(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Peak 7-row mean hospital occupancy per entity with its first date."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state", "country"), stored).where(F.col("hosp_a").isNotNull())
    peak = F.max(F.struct("hosp_a", (-day_number("date")).alias("neg_day"), "hosp_a_pm"))
    return p.groupBy("type", "name").agg(
        peak.alias("p"), F.count_distinct("date").alias("n_days")
    ).select(
        "type", "name",
        F.col("p.hosp_a").alias("peak_hosp_a"),
        F.date_from_unix_date(-F.col("p.neg_day")).alias("peak_date"),
        F.col("p.hosp_a_pm").alias("peak_hosp_a_pm"),
        "n_days",
    )


def first_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """First date each entity reports a positive value of each measure."""
    p = panel.load_panel(spark, tables_dir, as_of, stored=stored)
    pairs = ", ".join(f"'{m}', {m}" for m in panel.MEASURES)
    long = p.select("type", "name", "date", F.expr(f"stack({len(panel.MEASURES)}, {pairs}) as (measure, value)"))
    pos = long.where(F.col("value") > 0)
    first = pos.groupBy("type", "name", "measure").agg(F.min(F.struct("date", (-F.col("value")).alias("neg"))).alias("f"))
    return first.select("type", "name", "measure", F.col("f.date").alias("first_date"),
                        (-F.col("f.neg")).alias("first_value"))


def case_fatality_ratio(
    spark: SparkSession, tables_dir: str, lag: int = 14, as_of: AsOf = None, stored: str | None = None
) -> DataFrame:
    """Deaths per case per entity-day, plain and against cases ``lag`` days earlier."""
    p = panel.load_panel(spark, tables_dir, as_of, stored=stored)
    day = largest_per_key(p, ["type", "name", "date"], ["cases", "deaths"])
    earlier = F.max("cases").over(_by_day(["type", "name"]).rangeBetween(-lag, -lag))
    return day.select(
        "type", "name", "date", "cases", "deaths",
        F.when(F.col("cases") > 0, F.try_divide("deaths", "cases")).alias("cfr"),
        F.when(earlier > 0, F.try_divide(F.col("deaths"), earlier)).alias("lagged_cfr"),
    )


def jurisdiction_rank_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Every jurisdiction ranked on every day by 7-row average new cases per million."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    v = _state_daily_values(p, "cases_ac_pm").where(F.col("cases_ac_pm").isNotNull())
    per_day = Window.partitionBy("date")
    return v.select(
        "name", "date", "cases_ac_pm",
        F.rank().over(per_day.orderBy(F.desc("cases_ac_pm"))).cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_day).cast("int").alias("ranked"),
    )


def doubling_time(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Calendar days each jurisdiction's cumulative cases took to double, per day."""
    from epipanel.operators.search import doubling_days

    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    v = _state_daily_values(p, "cases")
    return doubling_days(v, "name", "date", "cases")


def county_doubling_time(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Calendar days each county's cumulative cases took to double, per day."""
    from epipanel.operators.search import doubling_days

    county = ["code", "county", "state"]
    days = largest_per_key(feeds.county_cases_long(spark, tables_dir, as_of), [*county, "date"], ["cases"])
    found = doubling_days(days.withColumn("_county", F.to_json(F.struct(*county))), "_county", "date", "cases")
    parts = F.from_json("_county", ", ".join(f"{c} string" for c in county))
    return found.select(*[parts[c].alias(c) for c in county], "date", "cases", "doubling_days")


def vaccination_coverage(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of each jurisdiction's population with at least one dose, per day.

    Repeated rows count once, by their largest value; jurisdictions without a
    population keep their rows.
    """
    doses = read_feed(spark, tables_dir, "state_people_vaccinated").select(
        clean_name("Province_State").alias("state"),
        feeds.feed_date("Date", feeds.FMT_ISO, as_of).alias("date"),
        F.col("People_At_Least_One_Dose").alias("people"),
    )
    people = largest_per_key(doses.where(F.col("state").isNotNull()), ["state", "date"], ["people"])
    pop = feeds.state_population_from_pages(spark, tables_dir).withColumnRenamed("name", "state")
    pop = largest_per_key(pop, ["state"], ["pop"])
    share = F.when(F.col("pop") != 0, F.col("people") / F.col("pop"))
    return people.join(pop, "state", "left").select("state", "date", "people", "pop", share.alias("coverage"))


def days_since_threshold(
    spark: SparkSession, tables_dir: str, threshold: float = 100, as_of: AsOf = None, stored: str | None = None,
) -> DataFrame:
    """Every entity's series aligned on the day cumulative cases first reached ``threshold``."""
    p = panel.load_panel(spark, tables_dir, as_of, stored=stored)
    day = largest_per_key(p, ["type", "name", "date"], ["cases"])
    start = F.min(F.when(F.col("cases") >= threshold, F.col("date"))).over(Window.partitionBy("type", "name"))
    aligned = day.withColumn("_start", start).where(F.col("date") >= F.col("_start"))
    return aligned.select("type", "name", "date", "cases",
                          F.datediff("date", "_start").cast("int").alias("days_since"))


def wave_peaks(spark: SparkSession, tables_dir: str, w: int = 28, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Epidemic wave peaks of each jurisdiction in 7-row average new cases per million."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    v = _state_daily_values(p, "cases_ac_pm").where(F.col("cases_ac_pm").isNotNull())
    by_day = _by_day(["name"])
    around = F.max("cases_ac_pm").over(by_day.rangeBetween(-w, w))
    before = F.max("cases_ac_pm").over(by_day.rangeBetween(-w, -1))
    x = F.col("cases_ac_pm")
    peaks = v.where(F.lit(True)).withColumns({"_around": around, "_before": before}).where(
        (x > 0) & (x >= F.col("_around")) & (F.col("_before").isNull() | (x > F.col("_before")))
    )
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("cases_ac_pm"), F.asc("date")))
    return peaks.select("name", "date", "cases_ac_pm", rank.cast("int").alias("peak_rank"))


def report_anomalies(
    spark: SparkSession, tables_dir: str, days: int = 28, min_base: int = 10, k: float = 5.0,
    as_of: AsOf = None, stored: str | None = None,
) -> DataFrame:
    """Jurisdiction-days whose new cases stray more than k MADs from the median of
    the previous ``days`` calendar days (with at least ``min_base`` values)."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    v = _state_daily_values(p, "cases")
    by_day = _by_day(["name"])
    new = v.withColumn("new", F.col("cases") - F.max("cases").over(by_day.rangeBetween(-1, -1)))
    # The baseline and the value list are window outputs (plain columns), so the
    # optimizer cannot inline them back into later expressions and filters;
    # only the sorted deviation list is computed per row.
    frame = by_day.rangeBetween(-days, -1)
    scored = new.withColumns({
        "_n": F.count("new").over(frame),
        "baseline": F.percentile("new", 0.5).over(frame),
        "_vals": F.collect_list("new").over(frame),
    }).where(F.col("new").isNotNull() & (F.col("_n") >= min_base))
    scored = scored.withColumn("mad", median_of_sorted(deviations(F.col("_vals"), F.col("baseline"))))
    flagged = scored.where((F.col("mad") > 0) & (F.abs(F.col("new") - F.col("baseline")) > k * F.col("mad")))
    return flagged.select(
        "name", "date", F.col("new").alias("new_cases"), "baseline", "mad",
        ((F.col("new") - F.col("baseline")) / F.col("mad")).alias("score"),
    )


def approx_rate_quantiles(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Approximate daily median and 90th percentile of 7-row new cases per million
    across jurisdictions (values are always members of the day's data)."""
    p = panel.load_panel(spark, tables_dir, as_of, ("state",), stored)
    rows = p.where((F.col("type") == "state") & F.col("cases_ac_pm").isNotNull())
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cases_ac_pm", 0.5, 10000).alias("p50"),
        F.percentile_approx("cases_ac_pm", 0.9, 10000).alias("p90"),
    )


def entity_series_extract(
    spark: SparkSession,
    tables_dir: str,
    entities: list[tuple[str, str]] | None = None,
    measure: str = "cases_ac_pm",
    start: str | None = None,
    end: str | None = None,
    as_of: AsOf = None,
    stored: str | None = None,
) -> DataFrame:
    """Published rows of the requested (type, name) pairs for one measure between
    two dates (inclusive).  ``entities=None`` serves every published entity."""
    if measure not in RATE_MEASURES:
        raise ValueError(f"unknown measure {measure!r}")
    rows = panel.published_rows(panel.load_panel(spark, tables_dir, as_of, ("state", "country"), stored))
    if entities is not None:
        wanted = spark.createDataFrame(
            [(str(t).strip().lower(), str(n).strip().lower()) for t, n in entities], "type string, name string"
        ).distinct()
        rows = rows.join(wanted, ["type", "name"], "left_semi")
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return rows.select("type", "name", "date", F.col(measure).alias("value"))


# ---------------------------------------------------------------- counties

def county_hotspots(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 20, min_pop: float = 10000,
    as_of: AsOf = None, stored: str | None = None,
) -> DataFrame:
    """Counties ranked by 7-row average new cases per million on ``day``."""
    s = panel.county_panel_stats(spark, tables_dir, 7, as_of, stored)
    rows = s.where((F.col("date") == F.lit(day).cast("date")) & F.col("cases_ac_pm").isNotNull()
                   & (F.col("pop") >= min_pop))
    order = [F.desc("cases_ac_pm"), F.asc("name"), F.asc("code")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "code", "name", "pop", "cases_ac", "cases_ac_pm")


def county_top_per_state(
    spark: SparkSession, tables_dir: str, k: int = 3, as_of: AsOf = None, stored: str | None = None
) -> DataFrame:
    """The k fastest-growing counties of each jurisdiction on every day."""
    s = panel.county_panel_stats(spark, tables_dir, 7, as_of, stored)
    v = largest_per_key(s.where(F.col("cases_ac_pm").isNotNull()), ["name", "date"], ["cases_ac_pm"])
    v = v.withColumn("state", F.substring_index("name", ", ", 1))
    if stored is None:
        v = v.repartition(panel.series_partitions(spark, tables_dir, ("county",)), "state", "date")
    rank = F.row_number().over(Window.partitionBy("state", "date").orderBy(F.desc("cases_ac_pm"), F.asc("name")))
    return v.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "state", "date", "rank", "name", "cases_ac_pm")


def county_share_of_state(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each county's share of its jurisdiction's summed county cases, per day."""
    c = feeds.county_cases_long(spark, tables_dir, as_of)
    c = c.repartition(panel.series_partitions(spark, tables_dir, ("county",)), "state", "date")
    return c.withColumn("state_cases", F.sum("cases").over(Window.partitionBy("state", "date"))).select(
        "code", "county", "state", "date", "cases", "state_cases",
        F.when(F.col("state_cases") != 0, F.try_divide("cases", "state_cases")).alias("share"),
    )


# ---------------------------------------------------------------- jurisdiction feeds

def weekly_state_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly (Monday-start) cumulative cases and deaths with the change from the previous week."""
    r = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of)
    r = r.withColumn("week_start", F.date_trunc("week", "date").cast("date"))

    def at_latest(c: str) -> Column:
        return F.max(F.struct(F.when(F.col(c).isNotNull(), F.col("date")).alias("d"), F.col(c).alias("v")))["v"]

    weeks = r.groupBy("name", "week_start").agg(
        at_latest("cases").alias("cases_end"),
        at_latest("deaths").alias("deaths_end"),
        (F.count("cases") + F.count("deaths")).alias("_n"),
    ).where(F.col("_n") > 0)
    prev = Window.partitionBy("name").orderBy(day_number("week_start")).rangeBetween(-7, -7)
    return weeks.select(
        "name", "week_start", "cases_end", "deaths_end",
        (F.col("cases_end") - F.max("cases_end").over(prev)).alias("new_cases"),
        (F.col("deaths_end") - F.max("deaths_end").over(prev)).alias("new_deaths"),
    )


def test_positivity_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Positive share of cumulative test results per jurisdiction and day."""
    t = feeds.tests_rows(feeds.read_feed(spark, tables_dir, "state_tests"), as_of).where(F.col("name").isNotNull())
    agg = t.groupBy("name", "date").agg(
        F.sum(F.when(F.col("overall_outcome") == "Positive", F.col("total_results_reported"))).alias("positive"),
        F.sum("total_results_reported").alias("total"),
    )
    return agg.select("name", "date", "positive", "total",
                      F.when(F.col("total") != 0, F.try_divide("positive", "total")).alias("positivity"))


def hosp_bed_occupancy(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of inpatient beds taken by confirmed and suspected patients."""
    h = feeds.hosp_rows(feeds.read_feed(spark, tables_dir, "state_hosp"), as_of).where(F.col("name").isNotNull())
    agg = h.groupBy("name", "date").agg(F.sum("hosp").alias("hosp"), F.sum("beds").alias("beds"))
    return agg.select("name", "date", "hosp", "beds",
                      F.when(F.col("beds") != 0, F.try_divide("hosp", "beds")).alias("occupancy"))


def vaccine_type_mix(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of doses by vaccine type within each jurisdiction-day 'All' total."""
    v = feeds.vaccination_rows(feeds.read_feed(spark, tables_dir, "state_vaccinations"), as_of)
    v = v.where(F.col("state").isNotNull())
    doses = v.groupBy("state", "date", F.col("Vaccine_Type").alias("vaccine_type")).agg(
        F.max("vaccinations").alias("doses"))
    total = F.max(F.when(F.col("vaccine_type") == "All", F.col("doses"))).over(Window.partitionBy("state", "date"))
    out = doses.withColumn("total", total).where(F.col("vaccine_type") != "All")
    return out.select("state", "date", "vaccine_type", "doses", "total",
                      F.when(F.col("total") != 0, F.try_divide("doses", "total")).alias("share"))


def splice_overlap_check(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily versus weekly cumulative cases and deaths on days both feeds cover."""
    from epipanel.operators.reduce import sum_by_key

    daily = feeds.daily_cases_deaths(feeds.read_feed(spark, tables_dir, "state_daily"), as_of)
    weekly = sum_by_key(feeds.weekly_cases_deaths(feeds.read_feed(spark, tables_dir, "state_weekly"), as_of),
                        ["name", "date"], ["cases", "deaths"])
    d = daily.select("name", "date", F.col("cases").alias("daily_cases"), F.col("deaths").alias("daily_deaths"))
    w = weekly.select("name", "date", F.col("cases").alias("weekly_cases"), F.col("deaths").alias("weekly_deaths"))
    both = d.join(w, ["name", "date"], "inner")
    return both.select(
        "name", "date", "daily_cases", "weekly_cases", "daily_deaths", "weekly_deaths",
        (F.col("weekly_cases") - F.col("daily_cases")).alias("cases_diff"),
        (F.col("weekly_deaths") - F.col("daily_deaths")).alias("deaths_diff"),
    )


def lab_reporting_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per reporting laboratory: jurisdiction, span, rows, days and the last day's total."""
    t = feeds.tests_rows(feeds.read_feed(spark, tables_dir, "state_tests"), as_of).where(F.col("lab_id").isNotNull())
    per_day = t.groupBy("lab_id", "date").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("n"),
        F.sum("total_results_reported").alias("total"),
    )
    return per_day.groupBy("lab_id").agg(
        F.min("name").alias("name"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n").alias("n_rows"),
        F.count("date").alias("n_days"),
        F.max(F.struct("date", "total"))["total"].alias("last_total"),
    )


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative cases and deaths per continent over its member countries."""
    c = feeds.read_feed(spark, tables_dir, "country_daily")
    rows = c.where(F.col("continent").isNotNull() & F.col("iso_code").isNotNull()).withColumn(
        "date", F.try_to_date("date", feeds.FMT_ISO)).where(F.col("date").isNotNull())
    values = rows.groupBy("iso_code", "date").agg(
        F.max("total_cases").alias("cases"), F.max("total_deaths").alias("deaths"))
    members = rows.select("continent", "iso_code", "date").distinct()
    joined = members.join(values, ["iso_code", "date"], "inner")
    return joined.groupBy("continent", "date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.count("cases").alias("countries"),
    )


def aggregate_member_check(spark: SparkSession, tables_dir: str, world: str = "AGG_WRL") -> DataFrame:
    """Each day's world aggregate row against the sum of member countries."""
    c = feeds.read_feed(spark, tables_dir, "country_daily").withColumn(
        "date", F.try_to_date("date", feeds.FMT_ISO)).where(F.col("date").isNotNull())
    member = F.col("continent").isNotNull() & ~F.col("iso_code").startswith("AGG_")
    is_world = F.col("iso_code") == world
    per_iso = c.where(member | is_world).groupBy("iso_code", "date").agg(
        F.max(F.when(member, F.col("total_cases"))).alias("member_value"),
        F.max(F.when(is_world, F.col("total_cases"))).alias("world_value"),
        F.max(member.cast("int")).alias("is_member"),
        F.max(is_world.cast("int")).alias("is_world"),
    )
    per_day = per_iso.groupBy("date").agg(
        F.max("world_value").alias("world_cases"),
        F.sum("member_value").alias("member_cases"),
        F.count("member_value").alias("members"),
    )
    return per_day.select(
        "date", "world_cases", "member_cases", "members",
        (F.col("world_cases") - F.col("member_cases")).alias("diff"),
        F.when(F.col("world_cases") != 0, F.try_divide("member_cases", "world_cases")).alias("ratio"),
    )


def state_county_reconciliation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each jurisdiction's cumulative cases against the sum of its counties, per day."""
    lookup = feeds.state_lookup(spark, tables_dir)
    cases = feeds.county_cases_long(spark, tables_dir, as_of)
    labelled = panel.label_counties(cases, lookup)
    county = labelled.withColumn("name", F.substring_index("name", ", ", 1)).groupBy("name", "date").agg(
        F.sum("cases").alias("county_cases"), F.count(F.lit(1)).alias("n_counties"))
    state = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of).select(
        "name", "date", F.col("cases").alias("state_cases"))
    both = county.join(state, ["name", "date"], "full")
    return both.select(
        "name", "date", "county_cases", "state_cases",
        (F.col("state_cases") - F.col("county_cases")).alias("diff"),
        F.coalesce(F.col("n_counties"), F.lit(0)).cast("long").alias("n_counties"),
    )


def legacy_current_overlap(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The retired daily feed against the current feeds on days both cover."""
    legacy = feeds.legacy_state_daily(spark, tables_dir).select(
        "name", "date", F.col("cases").alias("legacy_cases"), F.col("deaths").alias("legacy_deaths"),
        F.col("tests").alias("legacy_tests"))
    current = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of).select(
        "name", "date", F.col("cases").alias("current_cases"), F.col("deaths").alias("current_deaths"))
    tests = feeds.state_tests_daily(spark, tables_dir, as_of).select(
        "name", "date", F.col("tests").alias("current_tests"))
    joined = legacy.join(current, ["name", "date"], "inner").join(tests, ["name", "date"], "left")
    return joined.select("name", "date", "legacy_cases", "current_cases", "legacy_deaths",
                         "current_deaths", "legacy_tests", "current_tests")


def population_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction population from the pages against the sum of county populations."""
    lookup = feeds.state_lookup(spark, tables_dir)
    wide = feeds.read_wide_county(spark, tables_dir, "deaths")
    counties = wide.where(F.col("FIPS").isNotNull() & F.col("Admin2").isNotNull()).select(
        feeds.clean_name("Province_State").alias("name"), F.col("Population").alias("pop"))
    counties = panel.to_codes(counties, "name", lookup).where(F.col("name").isNotNull())
    county_pop = counties.groupBy("name").agg(F.sum("pop").alias("county_pop"))
    pages = panel.to_codes(feeds.state_population_from_pages(spark, tables_dir).select("name", "pop"), "name", lookup)
    pairs = pages.where(F.col("name").isNotNull()).select("name", F.col("pop").alias("page_pop")).distinct()
    matched = pairs.join(county_pop, "name", "left")
    unmatched = county_pop.join(pairs, "name", "left_anti").withColumn("page_pop", F.lit(None).cast("double"))
    both = matched.unionByName(unmatched)
    return both.select(
        "name", "county_pop", "page_pop",
        F.when(F.col("page_pop") != 0, F.try_divide("county_pop", "page_pop")).alias("ratio"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

TEST_POSITIVITY_DAILY_SQL = f"""
SELECT name, date, positive, total,
       CASE WHEN total <> 0 THEN positive / total END AS positivity
FROM (
  SELECT name, date,
         sum(CASE WHEN overall_outcome = 'Positive' THEN total_results_reported END) AS positive,
         sum(total_results_reported) AS total
  FROM (SELECT {_s.state(_s.tokens_null('state'))} AS name, {_s.day('date', _s.SLASHED)} AS date,
               overall_outcome, total_results_reported FROM state_tests)
  WHERE name IS NOT NULL GROUP BY name, date)
"""

HOSP_BED_OCCUPANCY_SQL = f"""
SELECT name, date, hosp, beds, CASE WHEN beds <> 0 THEN hosp / beds END AS occupancy
FROM (
  SELECT name, date, sum(part) AS hosp, sum(inpatient_beds) AS beds
  FROM (SELECT {_s.state('state')} AS name, {_s.day('date', _s.SLASHED)} AS date, inpatient_beds,
               {feeds.HOSP_ADULT} + {feeds.HOSP_CHILD} AS part FROM state_hosp)
  WHERE name IS NOT NULL GROUP BY name, date)
"""

VACCINE_TYPE_MIX_SQL = f"""
WITH d AS (
  SELECT state, date, Vaccine_Type AS vaccine_type, max(Doses_admin) AS doses
  FROM (SELECT {_s.clean('Province_State')} AS state, {_s.day('Date', _s.ISO)} AS date, Vaccine_Type, Doses_admin
        FROM state_vaccinations)
  WHERE state IS NOT NULL GROUP BY ALL),
t AS (SELECT state, date, doses AS total FROM d WHERE vaccine_type = 'All')
SELECT d.state, d.date, d.vaccine_type, d.doses, t.total,
       CASE WHEN t.total <> 0 THEN d.doses / t.total END AS share
FROM d LEFT JOIN t ON d.state = t.state AND d.date = t.date
WHERE d.vaccine_type <> 'All'
"""

CONTINENT_DAILY_TOTALS_SQL = """
WITH r AS (SELECT iso_code, continent, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
                  total_cases, total_deaths
           FROM country_daily WHERE continent IS NOT NULL AND iso_code IS NOT NULL),
r2 AS (SELECT * FROM r WHERE date IS NOT NULL),
v AS (SELECT iso_code, date, max(total_cases) AS cases, max(total_deaths) AS deaths FROM r2 GROUP BY ALL),
m AS (SELECT DISTINCT continent, iso_code, date FROM r2)
SELECT m.continent, m.date, sum(v.cases) AS cases, sum(v.deaths) AS deaths,
       count(v.cases) AS countries
FROM m JOIN v USING (iso_code, date) GROUP BY m.continent, m.date
"""

AGGREGATE_MEMBER_CHECK_SQL = """
WITH r AS (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM country_daily),
mem AS (SELECT iso_code, d, max(total_cases) AS v FROM r
        WHERE d IS NOT NULL AND continent IS NOT NULL AND NOT starts_with(iso_code, 'AGG_') GROUP BY ALL),
wld AS (SELECT d, max(total_cases) AS v FROM r WHERE d IS NOT NULL AND iso_code = 'AGG_WRL' GROUP BY d),
days AS (SELECT d FROM mem UNION SELECT d FROM wld),
ms AS (SELECT d, sum(v) AS member_cases, count(v) AS members FROM mem GROUP BY d)
SELECT days.d AS date, wld.v AS world_cases, ms.member_cases, coalesce(ms.members, 0) AS members,
       wld.v - ms.member_cases AS diff,
       CASE WHEN wld.v <> 0 THEN ms.member_cases / wld.v END AS ratio
FROM days LEFT JOIN wld USING (d) LEFT JOIN ms USING (d)
"""

WEEKLY_STATE_SUMMARY_SQL = f"""
WITH r AS ({feeds.STATE_CASES_DEATHS_RECONCILED_SQL}),
w AS (
  SELECT name, CAST(date_trunc('week', date) AS DATE) AS week_start,
         arg_max(cases, date) FILTER (WHERE cases IS NOT NULL) AS cases_end,
         arg_max(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths_end,
         count(cases) + count(deaths) AS n
  FROM r GROUP BY ALL)
SELECT a.name, a.week_start, a.cases_end, a.deaths_end,
       a.cases_end - b.cases_end AS new_cases, a.deaths_end - b.deaths_end AS new_deaths
FROM w a LEFT JOIN w b ON a.name = b.name AND b.week_start = a.week_start - INTERVAL 7 DAY AND b.n > 0
WHERE a.n > 0
"""

COUNTY_SHARE_OF_STATE_SQL = f"""
WITH c AS ({feeds.COUNTY_CASES_LONG_SQL})
SELECT code, county, state, date, cases, state_cases,
       CASE WHEN state_cases <> 0 THEN cases / state_cases END AS share
FROM (SELECT *, sum(cases) OVER (PARTITION BY state, date) AS state_cases FROM c)
"""

SPLICE_OVERLAP_CHECK_SQL = f"""
WITH d AS ({feeds._DAILY_SUMMED}),
w AS (SELECT name, date, sum(cases) AS cases, sum(deaths) AS deaths
      FROM ({feeds._WEEKLY_ROWS}) WHERE name IS NOT NULL GROUP BY name, date)
SELECT d.name, d.date, d.cases AS daily_cases, w.cases AS weekly_cases,
       d.deaths AS daily_deaths, w.deaths AS weekly_deaths,
       w.cases - d.cases AS cases_diff, w.deaths - d.deaths AS deaths_diff
FROM d JOIN w ON d.name = w.name AND d.date = w.date
"""
