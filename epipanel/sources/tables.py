"""Feed tables read with declared schemas.

A feed is a Parquet table ``<name>.parquet`` or, where there is none, headed CSV as
published, ``<name>.csv``.  Either is read with the schema declared here, never an
inferred one, so a changed upstream file fails loudly instead of silently shifting
columns.  The
wide county files are the exception: their day columns are only known from the
file, so the leading id columns are declared and the day columns are taken by
position from the file's own schema.

``stored_order`` exposes the physical position of each row (file path, then
row index inside the file) for the loaders whose semantics depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.session import path_exists
from epipanel.sources.csv import csv_columns, read_csv_declared

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "state_postal": _schema(("state_code", S), ("state_name", S)),
    "state_daily": _schema(
        ("submission_date", S), ("state", S), ("tot_cases", D), ("new_case", D),
        ("tot_death", D), ("new_death", D), ("consent_cases", S), ("created_at", TS),
    ),
    "state_weekly": _schema(
        ("state", S), ("date_updated", S), ("start_date", S), ("end_date", S),
        ("tot_cases", D), ("new_cases", D), ("tot_deaths", D), ("new_deaths", D),
    ),
    "state_tests": _schema(
        ("state", S), ("state_name", S), ("state_fips", L), ("lab_id", L),
        ("overall_outcome", S), ("date", S), ("new_results_reported", D),
        ("total_results_reported", D),
    ),
    "state_hosp": _schema(
        ("state", S), ("date", S), ("inpatient_beds", D),
        ("total_adult_patients_hospitalized_confirmed_and_suspected", D),
        ("total_pediatric_patients_hospitalized_confirmed_and_suspected", D),
    ),
    "state_vaccinations": _schema(
        ("Province_State", S), ("Date", S), ("UID", L), ("Vaccine_Type", S),
        ("Doses_alloc", D), ("Doses_shipped", D), ("Doses_admin", D),
        ("Stage_One_Doses", D), ("Stage_Two_Doses", D),
    ),
    "state_people_vaccinated": _schema(
        ("Province_State", S), ("Date", S), ("UID", L), ("People_At_Least_One_Dose", D),
    ),
    "state_deaths_weekly": _schema(("state", S), ("week_ending_date", S), ("all_cause", D)),
    "country_daily": _schema(
        ("iso_code", S), ("continent", S), ("location", S), ("date", S),
        ("total_cases", D), ("new_cases", D), ("total_deaths", D), ("total_tests", D),
        ("hosp_patients", D), ("total_vaccinations", D),
    ),
    "population_pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "state_legacy": _schema(
        ("date", L), ("state", S), ("positive", D), ("death", D),
        ("totalTestResults", D), ("hospitalizedCurrently", D), ("fips", D),
    ),
}

# Leading id columns of the wide county files; day columns follow them.
COUNTY_ID_SCHEMA = _schema(
    ("UID", L), ("iso2", S), ("iso3", S), ("code3", L), ("FIPS", D), ("Admin2", S),
    ("Province_State", S), ("Country_Region", S), ("Lat", D), ("Long_", D),
    ("Combined_Key", S),
)
COUNTY_DAY_OFFSET = {"cases": 11, "deaths": 12}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _csv_path(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """Where the feed lies as CSV, if it lies there as CSV only."""
    path = f"{tables_dir.rstrip('/')}/{name}.csv"
    return path if not path_exists(spark, table_path(tables_dir, name)) and path_exists(spark, path) else None


def _require_columns(name: str, found: list[str], declared: T.StructType) -> None:
    """Fail if a table lacks declared columns; a reader would fill them with nulls."""
    there = {column.lower() for column in found}
    if missing := [column for column in declared.names if column.lower() not in there]:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema; a missing column is an error."""
    path, declared = table_path(tables_dir, name), FEED_SCHEMAS[name]
    if landed := _csv_path(spark, tables_dir, name):
        found = csv_columns(spark, landed)
        _require_columns(name, found, declared)
        return read_csv_declared(spark, landed, declared, header=found)
    _require_columns(name, spark.read.parquet(path).columns, declared)
    return spark.read.schema(declared).parquet(path)


def read_wide_county(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    """Read a wide county file (one row per county, one column per day).

    ``measure`` picks the file: ``cases`` or ``deaths``; anything else is an error.
    """
    if measure not in COUNTY_DAY_OFFSET:
        raise ValueError(f"unknown county measure {measure!r}; expected 'cases' or 'deaths'")
    name = f"county_{measure}_wide"
    path, ids = table_path(tables_dir, name), COUNTY_ID_SCHEMA
    if measure == "deaths":
        ids = T.StructType([*ids.fields, T.StructField("Population", D)])
    landed = _csv_path(spark, tables_dir, name)
    found = csv_columns(spark, landed) if landed else spark.read.parquet(path).columns
    _require_columns(name, found, ids)
    days = [T.StructField(column, D) for column in found if column not in ids.names]
    if landed:
        return read_csv_declared(spark, landed, T.StructType([*ids.fields, *days]), header=found)
    return spark.read.schema(T.StructType([*ids.fields, *days])).parquet(path)


def stored_order(rows: DataFrame | None = None) -> Column:
    """Physical row position: (file path, row index in the file), ascending = stored order.

    Text files have no row index.  ``rows`` read from them, which one task reads file by
    file, are counted as they come; the column must then be taken right from the scan.
    """
    row = F.col("_metadata.row_index")
    if rows is not None and "row_index" not in rows.select("_metadata").schema["_metadata"].dataType.names:
        row = F.monotonically_increasing_id()
    return F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row"))
