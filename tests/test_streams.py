"""Streams that stop and go on with more files give what the batch jobs give."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from epipanel.plans import feeds, revisions
from epipanel.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def last_of_each_country_day(spark, tables):
    rows = feeds.country_daily_clean(spark, tables).where("code IS NOT NULL")
    return rows.dropDuplicates(["code", "date"]).select("code", "date")


CASES = {
    "state_daily": (jobs.state_daily_revision_stream, revisions.state_daily_latest_revision),
    "state_tests": (jobs.state_tests_stream_totals, feeds.state_tests_daily),
    "state_vaccinations": (jobs.vaccinations_stream_first, feeds.state_vaccinations_first),
    "country_daily": (
        lambda *args, **kept: jobs.country_daily_stream_upsert(*args, **kept).select("code", "date"),
        last_of_each_country_day,
    ),
}


def gaps_in_table(spark, tables):
    rows = revisions.revision_rows(spark.read.parquet(f"{tables}/state_daily.parquet"))
    return revisions.filing_gaps(rows, 30)


CASES["state_daily, gaps"] = (lambda *args, **kept: jobs.filing_gaps_stream(*args, max_hours=30, **kept), gaps_in_table)


@pytest.mark.parametrize("case", sorted(CASES))
def test_a_restarted_stream_equals_the_batch_job(spark, tmp_path, case):
    (streamed, batch), feed = CASES[case], case.split(",")[0]
    whole, tables = tmp_path / "whole", tmp_path / "tables"
    source = spark.read.parquet(f"{data_dir('odd')}/{feed}.parquet")
    source.repartition(4).write.parquet(str(whole))
    landed = tables / f"{feed}.parquet"
    landed.mkdir(parents=True)
    files = sorted(name for name in os.listdir(whole) if name.endswith(".parquet"))
    places = {"table": str(tmp_path / "parts"), "checkpoint": str(tmp_path / "progress")}
    for share in (files[:1], files[1:3], [], files[3:]):
        for name in share:
            shutil.copy(whole / name, landed / name)
        got = streamed(spark, str(tables), **places)
        assert_same_rows(got.collect(), batch(spark, str(tables)).collect(), feed)
    parts = [spark.read.parquet(str(tmp_path / "parts" / name)).count() for name in os.listdir(tmp_path / "parts")]
    assert len(parts) == 3 and sum(parts) <= source.count()


def test_the_last_stored_row_of_a_country_day_wins(spark, tmp_path):
    tables = tmp_path / "tables"
    landed = tables / "country_daily.parquet"
    landed.mkdir(parents=True)
    schema = spark.read.parquet(f"{data_dir('odd')}/country_daily.parquet").schema
    places = {"table": str(tmp_path / "parts"), "checkpoint": str(tmp_path / "progress")}
    for name, cases in (("b", 5.0), ("a", 9.0), ("c", 2.0)):
        row = spark.range(1).select(*[
            F.lit({"iso_code": "XYZ", "location": "Xyland", "date": "2021-01-01", "total_cases": cases}.get(f.name))
            .cast(f.dataType).alias(f.name) for f in schema
        ])
        row.coalesce(1).write.parquet(str(tmp_path / name))
        part = next(n for n in os.listdir(tmp_path / name) if n.endswith(".parquet"))
        shutil.copy(tmp_path / name / part, landed / f"{name}.parquet")
        found = jobs.country_daily_stream_upsert(spark, str(tables), **places).collect()
        assert [r["cases"] for r in found] == [{"b": 5.0, "a": 5.0, "c": 2.0}[name]]
