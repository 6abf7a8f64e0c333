"""Data-quality audits of the raw feeds and the unified panel.

Audits never stop a build: they count and list what they find.  Each feed's
entity and date are cleaned exactly as its loader cleans them, so an audit
talks about the same keys the panel uses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import DATE_FLOOR, as_of_column, clamp_date, compact_date, try_parse_date
from epipanel.functions.text import (
    canonical_country,
    canonical_state,
    clean_name,
    null_tokens,
    strip_spaces,
)
from epipanel.plans import feeds, panel
from epipanel.plans.feeds import AsOf
from epipanel.session import output_path
from epipanel.sources.tables import COUNTY_DAY_OFFSET, read_feed, read_wide_county, table_path


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed names its entity and dates its rows."""

    table: str
    entity: str
    date: str
    fmt: str | None  # None: yyyyMMdd digits
    kind: str  # 'code', 'full' or 'country'
    clamp: bool = True
    cumulative: tuple[str, ...] = ()


FEED_SPECS = {
    "state_daily": FeedSpec("state_daily", "state", "submission_date", feeds.FMT_DAILY, "code",
                            cumulative=("tot_cases", "tot_death")),
    "state_weekly": FeedSpec("state_weekly", "state", "date_updated", feeds.FMT_DAILY, "code",
                             cumulative=("tot_cases", "tot_deaths")),
    "state_tests": FeedSpec("state_tests", "state", "date", feeds.FMT_SLASHED, "code",
                            cumulative=("total_results_reported",)),
    "state_hosp": FeedSpec("state_hosp", "state", "date", feeds.FMT_SLASHED, "code"),
    "state_vaccinations": FeedSpec("state_vaccinations", "Province_State", "Date", feeds.FMT_ISO, "full",
                                   cumulative=("Doses_admin",)),
    "country_daily": FeedSpec("country_daily", "location", "date", feeds.FMT_ISO, "country",
                              cumulative=("total_cases", "total_deaths", "total_tests", "total_vaccinations")),
    "state_legacy": FeedSpec("state_legacy", "state", "date", None, "legacy", clamp=False,
                             cumulative=("positive", "death", "totalTestResults")),
}


def entity_name(spec: FeedSpec, tokens: bool = True) -> Column:
    """The entity name of a raw feed row as the feed's loader would clean it."""
    raw = null_tokens(spec.entity) if tokens else F.col(spec.entity)
    if spec.kind == "code":
        return canonical_state(raw)
    if spec.kind == "country":
        return canonical_country(raw)
    if spec.kind == "legacy":
        return clean_name(F.col(spec.entity))
    return clean_name(raw)


def feed_day(spec: FeedSpec, as_of: AsOf) -> Column:
    """The parsed (and, where the loader clamps, clamped) date of a raw row; null if unparseable."""
    if spec.fmt is None:
        return compact_date(spec.date)
    d = try_parse_date(spec.date, spec.fmt)
    return clamp_date(d, as_of) if spec.clamp else d


def feed_keys(spark: SparkSession, tables_dir: str, feed: str, as_of: AsOf = None) -> DataFrame:
    """Raw rows of one feed with ``name`` and ``day`` added (null names kept)."""
    spec = FEED_SPECS[feed]
    return read_feed(spark, tables_dir, spec.table).withColumns(
        {"_name": entity_name(spec), "_day": feed_day(spec, as_of)})


# ---------------------------------------------------------------- coverage

COVERAGE_FEEDS = ["state_daily", "state_weekly", "state_tests", "state_hosp",
                  "state_vaccinations", "state_legacy", "country_daily"]


def feed_coverage_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per feed and entity: span, rows, distinct dates and missing days inside the span."""
    parts = [
        feed_keys(spark, tables_dir, f, as_of).where(F.col("_name").isNotNull())
        .select(F.lit(f).alias("feed"), F.col("_name").alias("name"), F.col("_day").alias("date"))
        for f in COVERAGE_FEEDS
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("feed", "name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_dates"),
    )
    return agg.withColumn(
        "missing_days", (F.datediff("last_date", "first_date") + 1 - F.col("n_dates")).cast("long"))


def approx_distinct_entities(spark: SparkSession, tables_dir: str, as_of: AsOf = None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct entities and entity-days per feed (HyperLogLog++)."""
    out = None
    for f in ["state_daily", "state_tests", "state_hosp", "state_vaccinations", "country_daily"]:
        k = feed_keys(spark, tables_dir, f, as_of).where(F.col("_name").isNotNull())
        part = k.agg(
            F.approx_count_distinct("_name", rsd).alias("n_names"),
            F.approx_count_distinct(F.struct("_name", "_day"), rsd).alias("n_keys"),
        ).select(F.lit(f).alias("feed"), "n_names", "n_keys")
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATE_FEEDS = ["state_daily", "state_weekly", "state_tests", "state_hosp", "state_vaccinations", "country_daily"]


def duplicate_key_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Entity-day keys seen in two or more rows of a raw feed, with how many rows
    are distinct as whole rows."""
    out = None
    for f in DUPLICATE_FEEDS:
        raw = feed_keys(spark, tables_dir, f, as_of).where(F.col("_name").isNotNull())
        if f == "state_tests":
            detail = F.concat(F.col("overall_outcome"), F.lit("|"), F.coalesce(F.col("lab_id").cast("string"), F.lit("")))
            extra = ["overall_outcome", "lab_id"]
        elif f == "state_vaccinations":
            detail = F.col("Vaccine_Type")
            extra = ["Vaccine_Type"]
        else:
            detail = F.lit(None).cast("string")
            extra = []
        raw_cols = [c for c in read_feed(spark, tables_dir, f).columns]
        keyed = raw.withColumn("_detail", detail)
        key = ["_name", "_day", *extra]
        # Rows of one key are told apart by 128 bits of hash, so no whole row is shuffled.
        # The hash skips nulls, so which columns are null goes into it as well.
        values = [*raw_cols, *[F.col(c).isNull() for c in raw_cols]]
        prints = [F.xxhash64(F.lit(seed), *values).alias(f"_print{seed}") for seed in (0, 1)]
        whole = keyed.groupBy(*key, "_detail", *prints).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(*key).agg(
            F.first("_detail").alias("detail"), F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        part = per_key.where(F.col("n_rows") >= 2).select(
            F.lit(f).alias("feed"), F.col("_name").alias("name"), F.col("_day").alias("date"),
            "detail", "n_rows", "n_distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def counter_decrease_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Days where a cumulative counter falls below its previous reported value."""
    from pyspark.sql import Window

    r = feeds.state_cases_deaths_reconciled(spark, tables_dir, as_of)
    t = feeds.state_tests_daily(spark, tables_dir, as_of)
    long = (
        r.select("name", "date", F.lit("cases").alias("measure"), F.col("cases").alias("value"))
        .unionByName(r.select("name", "date", F.lit("deaths").alias("measure"), F.col("deaths").alias("value")))
        .unionByName(t.select("name", "date", F.lit("tests").alias("measure"), F.col("tests").alias("value")))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy("name", "measure").orderBy("date")
    prev = long.withColumns({"prev_date": F.lag("date").over(w), "prev_value": F.lag("value").over(w)})
    return prev.where(F.col("value") < F.col("prev_value")).select(
        "name", "measure", "date", "value", "prev_date", "prev_value",
        (F.col("prev_value") - F.col("value")).alias("drop"))


CLAMP_FEEDS = {
    "state_daily": ("submission_date", feeds.FMT_DAILY),
    "state_weekly": ("date_updated", feeds.FMT_DAILY),
    "state_tests": ("date", feeds.FMT_SLASHED),
    "state_hosp": ("date", feeds.FMT_SLASHED),
    "state_vaccinations": ("Date", feeds.FMT_ISO),
    "country_daily": ("date", feeds.FMT_ISO),
}


def _clamp_counts(text: Column, fmt: str, as_of: AsOf) -> list[Column]:
    d = try_parse_date(text, fmt)
    lo = F.lit(DATE_FLOOR).cast("date")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(d < lo, 1)).alias("n_early"),
        F.count(F.when(d > as_of_column(as_of), 1)).alias("n_late"),
        F.count(F.when(text.isNull(), 1)).alias("n_null"),
        F.count(F.when(text.isNotNull() & d.isNull(), 1)).alias("n_bad"),
    ]


def date_clamp_audit(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rows per feed whose parsed date the loaders would move by clamping, plus
    null and unparseable date texts (which the loaders reject)."""
    out = None
    for f, (col, fmt) in CLAMP_FEEDS.items():
        part = read_feed(spark, tables_dir, f).agg(*_clamp_counts(F.col(col), fmt, as_of)).select(
            F.lit(f).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    wide = read_wide_county(spark, tables_dir, "cases")
    days = wide.columns[COUNTY_DAY_OFFSET["cases"]:]
    # One row per day column: the header names come from the file's schema.
    names = spark.createDataFrame([(c,) for c in days], "name string")
    county = names.agg(*_clamp_counts(F.col("name"), feeds.FMT_DAY_COLUMN, as_of)).select(
        F.lit("county_cases_wide").alias("feed"), "*")
    return out.unionByName(county)


def lookup_miss_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Feed and page names with no lookup row, and lookup codes no feed uses."""
    postal = read_feed(spark, tables_dir, "state_postal")
    names = postal.select(F.col("state_name").alias("name")).distinct()
    vacc = read_feed(spark, tables_dir, "state_vaccinations").select(clean_name("Province_State").alias("name"))
    pages = feeds.state_population_from_pages(spark, tables_dir).select("name")
    wide = read_wide_county(spark, tables_dir, "cases")
    counties = wide.where(F.col("FIPS").isNotNull() & F.col("Admin2").isNotNull()).select(
        clean_name("Province_State").alias("name"))
    out = None
    for source, df in (("vaccinations", vacc), ("state_pages", pages), ("counties", counties)):
        miss = df.where(F.col("name").isNotNull()).join(names, "name", "left_anti")
        part = miss.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), "name", "n_rows")
        out = part if out is None else out.unionByName(part)
    used = feeds.state_cases_deaths_spliced(spark, tables_dir, as_of).select("name").distinct()
    codes = postal.select(clean_name("state_code").alias("name")).where(F.col("name").isNotNull())
    unused = codes.join(used, "name", "left_anti").groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    return out.unionByName(unused.select(F.lit("lookup").alias("source"), "name", "n_rows"))


def name_canonical_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw entity spelling of every feed with its canonical form."""
    sources = [
        ("state_daily", "state", "code"), ("state_weekly", "state", "code"),
        ("state_tests", "state", "code"), ("state_hosp", "state", "code"),
        ("state_legacy", "state", "code"),
        ("state_vaccinations", "Province_State", "full"), ("country_daily", "location", "country"),
    ]
    out = None
    for table, col, kind in sources:
        part = read_feed(spark, tables_dir, table).select(F.col(col).alias("raw"))
        part = part.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
        spec = FeedSpec(table, "raw", "", "", kind)
        part = part.select(F.lit(table).alias("feed"), "raw", entity_name(spec).alias("canonical"), "n_rows")
        out = part if out is None else out.unionByName(part)
    wide = read_wide_county(spark, tables_dir, "cases").select(F.col("Province_State").alias("raw"))
    county = wide.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
    county = county.select(F.lit("county_cases_wide").alias("feed"), "raw",
                           clean_name(null_tokens("raw")).alias("canonical"), "n_rows")
    return out.unionByName(county)


# ---------------------------------------------------------------- county files

# Id columns of the wide county files that must agree between the two files.
COUNTY_ATTRIBUTES = ["FIPS", "Admin2", "Province_State"]


def county_file_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties (by UID) found in only one wide county file, or described
    differently in each (FIPS, county or state name, null equal to null).

    Only the id columns are read; the day columns never leave the scan.
    """
    sides = {}
    for measure in ("cases", "deaths"):
        wide = read_wide_county(spark, tables_dir, measure)
        sides[measure] = wide.select(
            F.col("UID").alias("uid"), F.lit(True).alias(f"in_{measure}"),
            *[F.col(c).alias(f"{measure}_{c}") for c in COUNTY_ATTRIBUTES])
    both = sides["cases"].join(sides["deaths"], "uid", "full_outer")
    differ = None
    for c in COUNTY_ATTRIBUTES:
        d = ~F.col(f"cases_{c}").eqNullSafe(F.col(f"deaths_{c}"))
        differ = d if differ is None else differ | d
    issue = (F.when(F.col("in_deaths").isNull(), "cases_only")
             .when(F.col("in_cases").isNull(), "deaths_only")
             .when(differ, "attributes_differ"))
    return both.select(
        "uid", issue.alias("issue"),
        F.col("cases_Admin2").alias("cases_county"), F.col("deaths_Admin2").alias("deaths_county"),
        F.col("cases_Province_State").alias("cases_state"),
        F.col("deaths_Province_State").alias("deaths_state"),
    ).where(F.col("issue").isNotNull())


COUNTY_FILE_MISMATCH_SQL = """
SELECT COALESCE(c.UID, d.UID) AS uid,
       CASE WHEN d.UID IS NULL THEN 'cases_only'
            WHEN c.UID IS NULL THEN 'deaths_only'
            ELSE 'attributes_differ' END AS issue,
       c.Admin2 AS cases_county, d.Admin2 AS deaths_county,
       c.Province_State AS cases_state, d.Province_State AS deaths_state
FROM county_cases_wide c FULL OUTER JOIN county_deaths_wide d ON c.UID = d.UID
WHERE c.UID IS NULL OR d.UID IS NULL
   OR c.FIPS IS DISTINCT FROM d.FIPS
   OR c.Admin2 IS DISTINCT FROM d.Admin2
   OR c.Province_State IS DISTINCT FROM d.Province_State
"""


# ---------------------------------------------------------------- panel checks

CHECKS = ["repeated_key", "null_pop", "zero_pop", "negative_change", "all_null", "series"]
LEVELS = ["county", "state", "country"]


def panel_quality_checks(spark: SparkSession, tables_dir: str, as_of: AsOf = None, stored: str | None = None) -> DataFrame:
    """Counts per (check, level) over the unified panel; zero counts included."""
    p = panel.load_panel(spark, tables_dir, as_of, stored=stored)
    negative = F.lit(False)
    for c in ["cases_ac", "deaths_ac", "tests_ac", "vaccinations_ac"]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    all_null = F.lit(True)
    for m in panel.MEASURES:
        all_null = all_null & F.col(m).isNull()
    per_key = p.groupBy("type", "name", "date").agg(
        F.count(F.lit(1)).alias("k"),
        F.count(F.when(F.col("pop").isNull(), 1)).alias("null_pop"),
        F.count(F.when(F.col("pop") == 0, 1)).alias("zero_pop"),
        F.count(F.when(negative, 1)).alias("negative_change"),
        F.count(F.when(all_null, 1)).alias("all_null"),
    )
    # One row per series first, so that counting series needs no distinct names.
    per_series = per_key.groupBy("type", "name").agg(
        F.sum(F.when(F.col("k") > 1, F.col("k"))).alias("repeated_key"),
        *[F.sum(c).alias(c) for c in ("null_pop", "zero_pop", "negative_change", "all_null")],
        F.lit(1).alias("series"),
    )
    wide = per_series.agg(*[F.sum(F.when(F.col("type") == t, F.col(c))).alias(f"{c}|{t}") for c in CHECKS for t in LEVELS])
    pairs = ", ".join(f"'{c}', '{t}', CAST(COALESCE(`{c}|{t}`, 0) AS BIGINT)" for c in CHECKS for t in LEVELS)
    return wide.select(F.expr(f"stack({len(CHECKS) * len(LEVELS)}, {pairs}) as (check, type, n)"))


# ---------------------------------------------------------------- row validation

RULES = ["null_entity", "bad_date", "out_of_range", "negative_cumulative"]
_NULL_WORDS = ("", "NA", "N/A", "null", "NaN")


def rule_flags(spec: FeedSpec, as_of: AsOf = None) -> dict[str, Column]:
    """Boolean column per rule for one raw feed row."""
    ent = strip_spaces(spec.entity)
    if spec.fmt is None:
        text = F.col(spec.date).cast("string")
        parsed = F.try_to_date(text, "yyyyMMdd")
        bad = F.col(spec.date).isNull() | parsed.isNull() | ~text.rlike(r"^\d{8}$")
    else:
        text = F.col(spec.date)
        parsed = try_parse_date(text, spec.fmt)
        bad = text.isNull() | parsed.isNull()
    neg = F.lit(False)
    for m in spec.cumulative:
        neg = neg | F.coalesce(F.col(m) < 0, F.lit(False))
    return {
        "null_entity": F.col(spec.entity).isNull() | ent.isin(*_NULL_WORDS),
        "bad_date": bad,
        "out_of_range": ~bad & ((parsed < F.lit(DATE_FLOOR).cast("date")) | (parsed > as_of_column(as_of))),
        "negative_cumulative": neg,
    }


def validate_feed(df: DataFrame, spec: FeedSpec, as_of: AsOf = None) -> tuple[DataFrame, DataFrame]:
    """Split a raw feed into rows passing every rule (unchanged) and failing rows
    as ``(feed, rules array<string>, row json)``."""
    flags = rule_flags(spec, as_of)
    broken = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in flags.items()]), lambda x: x.isNotNull())
    marked = df.withColumn("_rules", broken)
    good = marked.where(F.size("_rules") == 0).drop("_rules")
    bad = marked.where(F.size("_rules") > 0).select(
        F.lit(spec.table).alias("feed"), F.col("_rules").alias("rules"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
    return good, bad


def raw_feed_validation(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, quarantine: str | None = None,
    accepted: str | None = None,
) -> DataFrame:
    """Check every raw feed row against its rules and count failures per (feed,
    rule) for all 28 pairs.

    Failing rows go to the table ``quarantine``.  All others go, unchanged, to a feed
    table of the same name in the folder ``accepted``, where the loaders can read them.
    """
    target = quarantine or output_path(spark, "raw_feed_quarantine", tables_dir)
    passed = accepted or output_path(spark, "raw_feed_accepted", tables_dir)
    bad_parts = []
    for spec in FEED_SPECS.values():
        good, failing = validate_feed(read_feed(spark, tables_dir, spec.table), spec, as_of)
        good.write.mode("overwrite").parquet(table_path(passed, spec.table))
        bad_parts.append(failing)
    bad = bad_parts[0]
    for b in bad_parts[1:]:
        bad = bad.unionByName(b)
    bad.write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    counts = stored.select("feed", F.explode("rules").alias("rule")).groupBy("feed", "rule").agg(
        F.count(F.lit(1)).alias("bad_rows"))
    # Every (feed, rule) pair of the rule book, so rules nothing broke report 0.
    book = spark.createDataFrame([(f, r) for f in FEED_SPECS for r in RULES], "feed string, rule string")
    return book.join(counts, ["feed", "rule"], "left").select(
        "feed", "rule", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))
