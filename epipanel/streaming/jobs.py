"""Streaming maintenance of keyed feed tables.

Each job reads a feed table as a stream (``maxFilesPerTrigger`` bounds a
micro-batch), cleans rows exactly as the batch loader does, and adds each
micro-batch's aggregated rows to a keyed table (see ``keyed``).  Progress lives
in the stream checkpoint, so a restart neither loses nor repeats rows, and the
result equals the batch job over the whole input.

* revisions: latest ``created_at`` wins; older late rows never replace it; one
  row is kept per filing time, so ``n_versions`` stays exact.
* filing gaps: all filing times are kept, and the gaps between them are found when read.
* test totals: sums per key add up across batches (late rows for old days
  update them).
* vaccinations: first stored row wins (stored order = file path, row index).
* countries: last stored row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.text import canonical_country
from epipanel.plans import feeds
from epipanel.plans.feeds import AsOf
from epipanel.plans.revisions import filing_gaps, latest_revisions, revision_rows
from epipanel.session import output_path
from epipanel.sources.tables import FEED_SCHEMAS, stored_order, table_path
from epipanel.streaming.keyed import read_parts, run_to_end


#: Input files of one micro-batch.
FILES_PER_BATCH = 1000


def feed_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A feed table read as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file's name.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _paths(spark: SparkSession, name: str, tables_dir: str, table: str | None, checkpoint: str | None):
    base = output_path(spark, name, tables_dir)
    return table or f"{base}/parts", checkpoint or f"{base}/_progress"


# ---------------------------------------------------------------- revisions

REVISION_STATE = T.StructType([
    T.StructField("reporter", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("tot_cases", T.DoubleType()),
    T.StructField("tot_death", T.DoubleType()),
])


def state_daily_revision_stream(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None,
    table: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Each reporter-day's latest revision, kept from the daily feed read as a stream."""
    table, checkpoint = _paths(spark, "state_daily_revisions", tables_dir, table, checkpoint)

    def filings(batch: DataFrame) -> DataFrame:
        winner = F.max(F.struct("tot_cases", "tot_death")).alias("r")
        rows = revision_rows(batch, as_of).groupBy("reporter", "date", "created_at").agg(winner)
        return rows.select("reporter", "date", "created_at", "r.tot_cases", "r.tot_death")

    run_to_end(feed_stream(spark, tables_dir, "state_daily"), table, checkpoint, filings)
    return latest_revisions(read_parts(spark, table, REVISION_STATE))


FILINGS_STATE = T.StructType([f for f in REVISION_STATE if f.name in ("reporter", "created_at")])


def filing_gaps_stream(
    spark: SparkSession, tables_dir: str, max_hours: float = 72.0,
    table: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Reporters that stopped filing for too long, watched in the daily feed as it arrives.

    The table keeps filing times, not gaps, so a late filing closes or splits a gap that an
    earlier run reported.
    """
    table, checkpoint = _paths(spark, "filing_times", tables_dir, table, checkpoint)

    def times(batch: DataFrame) -> DataFrame:
        return batch.select(feeds.clean_name("state").alias("reporter"), "created_at").dropna().distinct()

    run_to_end(feed_stream(spark, tables_dir, "state_daily"), table, checkpoint, times)
    return filing_gaps(read_parts(spark, table, FILINGS_STATE), max_hours)


# ---------------------------------------------------------------- test totals

TESTS_STATE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("total", T.DoubleType()),
])


def state_tests_stream_totals(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None,
    table: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Jurisdiction-day test totals maintained from the tests feed read as a stream."""
    table, checkpoint = _paths(spark, "state_tests_totals", tables_dir, table, checkpoint)

    def totals(batch: DataFrame) -> DataFrame:
        rows = feeds.tests_rows(batch, as_of).where(F.col("name").isNotNull())
        return rows.groupBy("name", "date").agg(
            F.sum("total_results_reported").alias("total"))

    run_to_end(feed_stream(spark, tables_dir, "state_tests"), table, checkpoint, totals)
    return read_parts(spark, table, TESTS_STATE).groupBy("name", "date").agg(F.sum("total").alias("tests"))


# ---------------------------------------------------------------- first / last stored row

ORDER_TYPE = T.StructType([T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])
VACC_STATE = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("seq", ORDER_TYPE), T.StructField("vaccinations", T.DoubleType()),
])


def _first_stored(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("state", "date").agg(F.min(F.struct("seq", "vaccinations")).alias("f"))
    return agg.select("state", "date", "f.seq", "f.vaccinations")


def vaccinations_stream_first(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None,
    table: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """First stored vaccination row per jurisdiction-day, kept from the feed read as a stream."""
    table, checkpoint = _paths(spark, "vaccinations_first", tables_dir, table, checkpoint)
    stream = feed_stream(spark, tables_dir, "state_vaccinations").withColumn("_seq", stored_order())

    def first_rows(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            feeds.clean_name("Province_State").alias("state"),
            feeds.feed_date("Date", feeds.FMT_ISO, as_of).alias("date"),
            F.col("_seq").alias("seq"), F.col("Doses_admin").alias("vaccinations"),
        ).where(F.col("state").isNotNull())
        return _first_stored(rows)

    run_to_end(stream, table, checkpoint, first_rows)
    return _first_stored(read_parts(spark, table, VACC_STATE)).select("state", "date", "vaccinations")


COUNTRY_STATE = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("seq", ORDER_TYPE), T.StructField("name", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in feeds.COUNTRY_MEASURES],
])


def _last_stored(rows: DataFrame) -> DataFrame:
    values = ["name", *feeds.COUNTRY_MEASURES]
    agg = rows.groupBy("code", "date").agg(F.max(F.struct("seq", *values)).alias("l"))
    return agg.select("code", "date", "l.seq", *[f"l.{v}" for v in values])


def country_daily_stream_upsert(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None,
    table: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """One row per country code and day, last stored row winning, from the feed read as a stream."""
    table, checkpoint = _paths(spark, "country_daily_upsert", tables_dir, table, checkpoint)
    stream = feed_stream(spark, tables_dir, "country_daily").withColumn("_seq", stored_order())

    def last_rows(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("iso_code").isNotNull()).select(
            F.col("iso_code").alias("code"),
            feeds.feed_date("date", feeds.FMT_ISO, as_of).alias("date"),
            F.col("_seq").alias("seq"),
            canonical_country("location").alias("name"),
            *[F.col(src).alias(dst) for dst, src in feeds.COUNTRY_MEASURES.items()],
        )
        return _last_stored(rows)

    run_to_end(stream, table, checkpoint, last_rows)
    return _last_stored(read_parts(spark, table, COUNTRY_STATE)).select("code", "date", "name", *feeds.COUNTRY_MEASURES)
