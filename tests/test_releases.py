"""Releases: the published file as it lies on disk, feeds landed as CSV, and changes between releases."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from epipanel.plans import feeds, panel
from epipanel.sources.csv import write_csv
from epipanel.sources.tables import FEED_SCHEMAS
from tests.conftest import data_dir


def test_published_csv_is_written_in_order(spark, tmp_path):
    tables, target = data_dir("sf0.001"), tmp_path / "extract"
    panel.published_panel_csv(spark, tables, path=str(target))
    keys = []
    for part in sorted(target.glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == panel.PANEL_COLUMNS
        keys += [(row[0], row[2], row[3]) for row in rows]
    assert keys and keys == sorted(keys)


def test_first_vaccination_row_of_a_csv_file(spark, tmp_path):
    rows = [("Alpha", "2021-01-01", float(i)) for i in (3, 1, 2)] + [("Alpha [b]", "2021-01-02", None), ("alpha", "2021-01-02", 9.0)]
    made = spark.createDataFrame(rows, "Province_State string, Date string, Doses_admin double").coalesce(1)
    for name, kind in ((f.name, f.dataType) for f in FEED_SCHEMAS["state_vaccinations"] if f.name not in made.columns):
        made = made.withColumn(name, F.lit(None).cast(kind))
    write_csv(made, str(tmp_path / "state_vaccinations.csv"), single_file=True)
    found = feeds.state_vaccinations_first(spark, str(tmp_path)).orderBy("date").collect()
    assert [tuple(r) for r in found] == [("alpha", dt.date(2021, 1, 1), 3.0), ("alpha", dt.date(2021, 1, 2), None)]
