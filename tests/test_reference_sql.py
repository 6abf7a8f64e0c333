"""Each query with reference SQL gives exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from epipanel.oracles import ORACLES
from epipanel.plans import audits, feeds, geography, mortality, reports, revisions
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

TABLES = [
    "state_postal", "county_cases_wide", "county_deaths_wide", "state_daily", "state_weekly",
    "state_tests", "state_hosp", "state_vaccinations", "country_daily", "population_pages", "state_legacy",
    "state_people_vaccinated", "state_deaths_weekly",
]


def job(name: str):
    for module in (feeds, reports, revisions, audits, geography, mortality):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    got = job(name)(spark, tables).collect()
    want = duckdb_rows(tables, ORACLES[name], TABLES)
    assert_same_rows(got, want, f"{name}@{folder}")
