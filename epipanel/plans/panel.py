"""The unified entity-by-day panel: county, jurisdiction and country rows.

Levels are loaded separately and stacked (none is rolled up from another),
then one window pass adds the n-row statistics and one projection the
per-million rates.  The statistics are partitioned by ``(type, name)``; the
panel is at day grain, so each series is bounded by the calendar span and the
work spreads over entities.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import DATE_FLOOR
from epipanel.functions.numbers import round_cents
from epipanel.operators.reshape import columns_from, stack_by_name, value_array
from epipanel.operators.series import add_rates, add_series_stats
from epipanel.plans import feeds
from epipanel.plans.feeds import AsOf
from epipanel.session import fresh_path, output_path, path_exists
from epipanel.sources.csv import write_csv
from epipanel.sources.tables import COUNTY_DAY_OFFSET, read_feed, read_wide_county

MEASURES = ["cases", "deaths", "tests", "hosp", "vaccinations"]
COUNTERS = ["cases", "deaths", "tests", "vaccinations"]
GAUGES = ["hosp"]
RATE_COLUMNS = [
    "cases_ac", "cases", "deaths_ac", "deaths", "hosp_a", "hosp",
    "tests_ac", "tests", "vaccinations_ac", "vaccinations",
]
BASE_COLUMNS = ["type", "code", "name", "date", "pop", *MEASURES]
PANEL_COLUMNS = [
    *BASE_COLUMNS,
    "cases_ac", "deaths_ac", "tests_ac", "vaccinations_ac", "hosp_a",
    *[f"{c}_pm" for c in RATE_COLUMNS],
]
# Order of rows inside one (type, name) series: date, then every other base
# column, ascending with nulls first, so duplicate dates have a fixed order.
SERIES_ORDER = ["date", "code", "pop", *MEASURES]
SERIES_KEYS = ["type", "name"]
COUNTY_COLUMNS = [
    "code", "name", "date", "pop", "cases", "deaths", "cases_ac", "deaths_ac",
    "cases_pm", "cases_ac_pm", "deaths_pm", "deaths_ac_pm",
]
PUBLISH_CUTOFF = "2023-03-01"
# With a row for every day of three years, about 300,000 rows.
SERIES_PER_TASK = 256


class LookupMissError(ValueError):
    """A county's jurisdiction has no row in the code lookup."""


# ---------------------------------------------------------------- levels

def label_counties(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``name = '<code>, <county>'`` from the lookup code of each row's jurisdiction.

    A jurisdiction missing from the lookup fails the job, naming it.
    """
    codes = lookup.select(F.col("state_name").alias("_lk_name"), F.col("state_code").alias("_lk_code"))
    joined = rows.join(codes, rows["state"] == codes["_lk_name"], "left")
    missing = F.when(
        F.col("_lk_code").isNull(),
        F.raise_error(F.concat(F.lit("county jurisdiction missing from the code lookup: "),
                               F.coalesce(F.col("state"), F.lit("<null>")))),
    ).cast("string")
    label = F.coalesce(F.concat(F.col("_lk_code"), F.lit(", "), F.col("county")), missing)
    return joined.withColumn("name", label).drop("_lk_name", "_lk_code")


def county_panel_from(cases_long: DataFrame, deaths_long: DataFrame, lookup: DataFrame) -> DataFrame:
    """County rows: cases left-joined with deaths/pop, labelled '<code>, <county>'.

    Deaths rows without a cases row are lost; several matches give several rows.
    """
    keys = ["code", "county", "state", "date"]
    joined = cases_long.join(deaths_long, keys, "left")
    return label_counties(joined, lookup).select(
        F.lit("county").alias("type"), "code", "name", "date", "pop", "cases", "deaths",
    )


def county_panel_from_wide(
    cases: DataFrame, deaths: DataFrame, lookup: DataFrame, as_of: dt.date, partitions: int | None = None
) -> DataFrame:
    """The rows of ``county_panel_from``, joined as wide rows and made long afterwards.

    This pairs the day columns of both files.  Days that clamping moves onto one
    date, and days that only the cases file has, are joined as long rows.
    The wide rows are spread over ``partitions``, if given.
    """
    county = ["code", "county", "state"]
    floor = dt.date.fromisoformat(DATE_FLOOR)

    def clamped(wide: DataFrame, measure: str) -> dict[str, dt.date]:
        days = columns_from(wide, COUNTY_DAY_OFFSET[measure])
        return {c: min(max(feeds.day_column_date(c), floor), as_of) for c in days}

    case_days, death_days = clamped(cases, "cases"), clamped(deaths, "deaths")
    columns_of: dict[dt.date, list[str]] = {}
    for column, day in death_days.items():
        columns_of.setdefault(day, []).append(column)
    paired = {c: columns_of[day][0] for c, day in case_days.items() if len(columns_of.get(day, ())) == 1}
    parts = []
    if paired:
        left = feeds.identified_counties(cases).select(*feeds.county_ids("cases"), value_array(list(paired)).alias("_cases"))
        right = feeds.identified_counties(deaths).select(
            *feeds.county_ids("deaths"), value_array(list(paired.values())).alias("_deaths"))
        if partitions:
            left, right = left.repartition(partitions, *county), right.repartition(partitions, *county)
        # An array's estimated size is that of one value, so without a hint a whole file would be broadcast.
        wide = label_counties(left.join(right.hint("merge"), county, "left"), lookup)
        long = wide.select("code", "name", "pop", "_deaths", F.posexplode("_cases").alias("_pos", "cases"))
        days = F.expr("array(" + ", ".join(f"DATE'{case_days[c]}'" for c in paired) + ")")
        parts.append(long.select(
            F.lit("county").alias("type"), "code", "name", F.get(days, F.col("_pos")).alias("date"),
            "pop", "cases", F.get("_deaths", F.col("_pos")).alias("deaths"),
        ))
    if others := [c for c in case_days if c not in paired]:
        dates = {case_days[c] for c in others}
        drop = [c for c, day in death_days.items() if day not in dates]
        few_deaths = deaths.drop(*drop)
        if len(drop) == len(death_days):  # no such day in the deaths file: nothing to match
            long_deaths = few_deaths.select(*feeds.county_ids("deaths"), F.lit(None).cast("date").alias("date"),
                                            F.lit(None).cast("double").alias("deaths")).where("false")
        else:
            long_deaths = feeds.county_long_from(few_deaths, "deaths", as_of)
        long_cases = feeds.county_long_from(cases.drop(*paired), "cases", as_of)
        parts.append(county_panel_from(long_cases, long_deaths, lookup))
    return stack_by_name(parts)


def county_panel(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """County rows of the panel."""
    day = dt.date.fromisoformat(str(as_of)) if as_of else spark.sql("SELECT current_date()").head()[0]
    return county_panel_from_wide(
        read_wide_county(spark, tables_dir, "cases"), read_wide_county(spark, tables_dir, "deaths"),
        feeds.state_lookup(spark, tables_dir), day, series_partitions(spark, tables_dir, ("county",)),
    )


def to_codes(df: DataFrame, name_col: str, lookup: DataFrame) -> DataFrame:
    """Replace a full jurisdiction name by its lookup code (null when absent)."""
    codes = lookup.select(F.col("state_name").alias("_lk_name"), F.col("state_code").alias("_lk_code"))
    joined = df.join(codes, df[name_col] == codes["_lk_name"], "left")
    return joined.withColumn(name_col, F.col("_lk_code")).drop("_lk_name", "_lk_code")


def state_panel_from(
    cases_deaths: DataFrame,
    tests: DataFrame,
    hosp: DataFrame,
    vaccinations: DataFrame,
    population: DataFrame,
    lookup: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Jurisdiction rows: four feeds full-outer-joined on (name, date), plus pop.

    ``vaccinations`` is keyed by full name (``state``) and ``population`` by
    full name (``name``); both are turned into lookup codes first.
    The joins are spread over ``partitions``, if given.
    """
    vacc = to_codes(vaccinations, "state", lookup).withColumnRenamed("state", "name")
    pop = to_codes(population.select("name", "pop"), "name", lookup)
    keys = ["name", "date"]
    aligned = cases_deaths
    for feed in (tests, hosp, vacc):
        if partitions:
            aligned, feed = aligned.repartition(partitions, *keys), feed.repartition(partitions, *keys)
        aligned = aligned.join(feed, keys, "full")
    aligned = aligned.where(F.col("name").isNotNull())
    with_pop = aligned.join(pop.where(F.col("name").isNotNull()), "name", "left")
    return with_pop.select(
        F.lit("state").alias("type"), F.lit(None).cast("string").alias("code"),
        "name", "date", "pop", *MEASURES,
    )


def state_panel(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Jurisdiction rows of the panel."""
    return state_panel_from(
        feeds.state_cases_deaths_spliced(spark, tables_dir, as_of),
        feeds.state_tests_daily(spark, tables_dir, as_of),
        feeds.state_hosp_daily(spark, tables_dir, as_of),
        feeds.state_vaccinations_first(spark, tables_dir, as_of),
        feeds.state_population_from_pages(spark, tables_dir),
        feeds.state_lookup(spark, tables_dir),
        series_partitions(spark, tables_dir, ("state",)),
    )


def country_panel_from(country: DataFrame, population: DataFrame) -> DataFrame:
    """Country rows: the cleaned feed with population attached by canonical name."""
    pop = population.select("name", "pop").where(F.col("name").isNotNull())
    return country.join(pop, "name", "left").select(
        F.lit("country").alias("type"), "code", "name", "date", "pop", *MEASURES,
    )


def country_panel(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Country rows of the panel."""
    return country_panel_from(
        feeds.country_daily_clean(spark, tables_dir, as_of),
        feeds.country_population_from_pages(spark, tables_dir),
    )


# ---------------------------------------------------------------- statistics

def series_partitions(spark: SparkSession, tables_dir: str, levels: tuple[str, ...] = ("county", "state", "country")) -> int:
    """Number of partitions that gives each task about ``SERIES_PER_TASK`` series.

    Partitions sized by their shuffled bytes hold far more rows than a task should sort or
    group in memory, because days of one series compress to almost nothing.
    """
    series = read_feed(spark, tables_dir, "state_postal").count()
    if "county" in levels:
        series += read_wide_county(spark, tables_dir, "cases").count()
    return max(spark.sparkContext.defaultParallelism, math.ceil(series / SERIES_PER_TASK))


def panel_stats_from(panel: DataFrame, n: int = 7, partitions: int | None = None) -> DataFrame:
    """Add n-row average changes, the full-window hosp mean and per-million rates.

    A series is one ``(type, name)``; ``code`` is not part of it.  Rows with a
    null name are dropped.  One exchange, one sort and one window operator.
    The result is spread over ``partitions`` by series, if given.
    """
    rows = panel.where(F.col("name").isNotNull())
    if partitions:
        rows = rows.repartition(partitions, *SERIES_KEYS)
    for c in BASE_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("double" if c in MEASURES or c == "pop" else "string"))
    stats = add_series_stats(rows, SERIES_KEYS, SERIES_ORDER, COUNTERS, GAUGES, n)
    return add_rates(stats, RATE_COLUMNS).select(*PANEL_COLUMNS)


LEVEL_BUILDERS = {"county": county_panel, "state": state_panel, "country": country_panel}


def stacked_panel(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, levels: tuple[str, ...] = ("county", "state", "country")
) -> DataFrame:
    """Rows of the chosen levels (all three by default) stacked by column name.

    Levels left out are never read, so an extract without counties plans no
    scan of the wide county files.
    """
    unknown = [lv for lv in levels if lv not in LEVEL_BUILDERS]
    if unknown or not levels:
        raise ValueError(f"levels must be drawn from {sorted(LEVEL_BUILDERS)}, got {levels!r}")
    return stack_by_name([LEVEL_BUILDERS[lv](spark, tables_dir, as_of) for lv in levels])


def panel_stats(
    spark: SparkSession, tables_dir: str, n: int = 7, as_of: AsOf = None,
    levels: tuple[str, ...] = ("county", "state", "country"),
) -> DataFrame:
    """The stacked panel of the chosen levels with n-row statistics and rates.

    A series never crosses levels, so the statistics of one level do not
    depend on which other levels are stacked with it.
    """
    stacked = stacked_panel(spark, tables_dir, as_of, levels)
    return panel_stats_from(stacked, n, series_partitions(spark, tables_dir, levels))


def build_unified_panel(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The 25-column panel with n = 7, computed (not stored)."""
    return panel_stats(spark, tables_dir, 7, as_of)


def load_panel(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None,
    levels: tuple[str, ...] = ("county", "state", "country"), stored: str | None = None,
) -> DataFrame:
    """The chosen levels of the 25-column panel: read from the table ``stored`` (a
    path that ``unified_panel`` wrote) if given, else computed from the feeds."""
    if stored is None:
        return panel_stats(spark, tables_dir, 7, as_of, levels)
    return spark.read.parquet(stored).where(F.col("name").isNotNull() & F.col("type").isin(*levels)).select(*PANEL_COLUMNS)


def unified_panel(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, path: str | None = None
) -> DataFrame:
    """Build the 25-column panel with n = 7, store it (replacing the stored
    table whole), and return the stored table."""
    target = path or output_path(spark, "unified_panel", tables_dir)
    build_unified_panel(spark, tables_dir, as_of).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def published_rows(panel: DataFrame, cutoff: str = PUBLISH_CUTOFF) -> DataFrame:
    """Jurisdiction and country rows with population before ``cutoff``, rounded to cents."""
    kept = panel.where(
        (F.col("date") < F.lit(cutoff).cast("date"))
        & F.col("pop").isNotNull()
        & (F.col("type") != "county")
    )
    doubles = [c for c, t in kept.dtypes if t == "double"]
    return kept.withColumns({c: round_cents(c) for c in doubles})


def published_panel_csv(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    path: str | None = None,
    cutoff: str = PUBLISH_CUTOFF,
    single_file: bool = False,
) -> DataFrame:
    """Write the published extract as headed CSV (sorted by type, name, date),
    replacing the folder's contents, and return the rows read back.

    With ``single_file`` the extract is one file, written by one task.
    """
    target = path or output_path(spark, "published_panel_csv", tables_dir)
    # Counties are never published, so their level is not built at all.
    rows = published_rows(panel_stats(spark, tables_dir, 7, as_of, levels=("state", "country")), cutoff)
    write_csv(rows.orderBy("type", "name", "date"), target, single_file=single_file)
    return rows.sparkSession.read.schema(rows.schema).csv(
        target, header=True, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).select(*PANEL_COLUMNS)


def county_stats_from(county: DataFrame, n: int = 7, partitions: int | None = None) -> DataFrame:
    """County rows with n-row average changes and per-million rates, spread over ``partitions`` by name, if given."""
    rows = county.where(F.col("name").isNotNull())
    if partitions:
        rows = rows.repartition(partitions, "name")
    stats = add_series_stats(rows, ["name"], ["date", "code", "pop", "cases", "deaths"], ["cases", "deaths"], (), n)
    stats = add_rates(stats, ["cases", "cases_ac", "deaths", "deaths_ac"])
    return stats.select(*COUNTY_COLUMNS)


def county_panel_stats(
    spark: SparkSession, tables_dir: str, n: int = 7, as_of: AsOf = None, stored: str | None = None
) -> DataFrame:
    """n-row average daily change and per-million rates for every county series.

    A panel ``stored`` by ``unified_panel`` has them for n = 7.
    """
    if stored is not None:
        if n != 7:
            raise ValueError("a stored panel holds changes over 7 rows only")
        return load_panel(spark, tables_dir, as_of, ("county",), stored).select(*COUNTY_COLUMNS)
    return county_stats_from(county_panel(spark, tables_dir, as_of), n, series_partitions(spark, tables_dir, ("county",)))


def weekly_county_stats(stats: DataFrame) -> DataFrame:
    """County statistics as they stood at the end of each week, Sunday to Saturday.

    Each measure has its latest value of the week, so a missing Saturday does not lose it.
    """
    saturday = F.date_add("date", 7 - F.dayofweek("date"))
    measures = ["cases_ac", "deaths_ac", "cases_ac_pm", "deaths_ac_pm"]
    latest = [F.max(F.when(F.col(m).isNotNull(), F.struct("date", m)))[m].alias(m) for m in measures]
    return stats.groupBy("code", "name", saturday.alias("week_end")).agg(*latest)


def county_panel_stats_weekly(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None
) -> DataFrame:
    """Seven-day average changes of every county, one row per week, for the weekly map."""
    return weekly_county_stats(county_panel_stats(spark, tables_dir, 7, as_of, stored))


def county_panel_export(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, path: str | None = None,
    spread: int = 8,
) -> DataFrame:
    """Store county statistics (rounded to cents) as a table partitioned by
    jurisdiction code, replacing it whole, and return the stored table."""
    target = path or output_path(spark, "county_panel_export", tables_dir)
    stats = county_panel_stats(spark, tables_dir, 7, as_of)
    doubles = [c for c, t in stats.dtypes if t == "double"]
    out = stats.withColumns({c: round_cents(c) for c in doubles}).withColumn(
        "state_code", F.substring_index("name", ", ", 1)
    )
    cols = ["state_code", *[c for c in out.columns if c != "state_code"]]
    out = out.select(*cols)
    # Each jurisdiction is spread over at most `spread` writer tasks, so a hot
    # jurisdiction is not written by one task and no folder gets one file per task.
    salt = F.pmod(F.xxhash64("code"), F.lit(spread))
    (out.repartition("state_code", salt)
        .write.mode("overwrite").partitionBy("state_code").parquet(target))
    return spark.read.schema(out.schema).parquet(target).select(*cols)


def _entity_digest(df: DataFrame) -> DataFrame:
    """Per (type, name): row count and an order-free digest of every column."""
    # The hash skips nulls, so which columns are null goes into it as well.
    h = F.xxhash64(*PANEL_COLUMNS, *[F.col(c).isNull() for c in PANEL_COLUMNS]).cast("decimal(38,0)")
    return df.groupBy("type", "name").agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"))


def panel_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    path: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Refresh the stored panel from the current feeds, rewriting only the
    storage partitions that hold changed entities; the result equals a full rebuild.

    The stored table is partitioned by ``type`` and a hash bucket of the entity.
    Per-entity digests of the stored and the rebuilt rows find the changed
    entities; only their (type, bucket) partitions are overwritten (dynamic
    partition overwrite), so unchanged entities are never rewritten.  A partition
    whose entities are all gone is overwritten with one row without a name, which
    readers of the table leave out.
    """
    target = path or output_path(spark, "unified_panel_incremental", tables_dir)
    partitions = series_partitions(spark, tables_dir)

    def write(rows: DataFrame, **options: str) -> None:
        # Rows of a storage partition go to a few tasks, each with few enough to sort.
        part = F.pmod(F.hash("name"), F.lit(math.ceil(partitions / buckets)))
        (rows.repartition(partitions, "type", "bucket", part)
            .write.mode("overwrite").options(**options).partitionBy("type", "bucket").parquet(target))

    fresh = build_unified_panel(spark, tables_dir, as_of).withColumn(
        "bucket", F.pmod(F.xxhash64("type", "name"), F.lit(buckets)).cast("int"))
    schema = fresh.schema
    if path_exists(spark, target):
        # Read several times below, so the rebuilt rows are stored once.
        staged = fresh_path(spark, "rebuilt_panel")
        fresh.write.parquet(staged)
        fresh = spark.read.schema(schema).parquet(staged)
        stored = spark.read.schema(schema).parquet(target).where("name IS NOT NULL")
        old, new = _entity_digest(stored), _entity_digest(fresh)
        diff = old.join(new, ["type", "name"], "full").where(
            ~(old["n"].eqNullSafe(new["n"]) & old["h"].eqNullSafe(new["h"])))
        bucket_of = F.pmod(F.xxhash64("type", "name"), F.lit(buckets)).cast("int")
        # At most (levels x buckets) small values: the partitions to rewrite.
        touched = [(r["type"], r["bucket"]) for r in diff.select("type", bucket_of.alias("bucket")).distinct().collect()]
        if touched:
            wanted = F.lit(False)
            for t, b in touched:
                wanted = wanted | ((F.col("type") == t) & (F.col("bucket") == b))
            rows = fresh.where(wanted)
            left = {(r["type"], r["bucket"]) for r in rows.select("type", "bucket").distinct().collect()}
            if gone := [pair for pair in touched if pair not in left]:
                empty = spark.createDataFrame(gone, "type string, bucket int")
                blank = [F.col(f.name) if f.name in empty.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
                rows = rows.unionByName(empty.select(*blank))
            write(rows, partitionOverwriteMode="dynamic")
    else:
        write(fresh)
    return spark.read.schema(schema).parquet(target).where("name IS NOT NULL").select(*PANEL_COLUMNS)
