"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant lives beside its query's code; this module only collects them.
Tables are registered as views under their own names.
"""

from __future__ import annotations

from epipanel.plans import audits, feeds, geography, mortality, reports, revisions

ORACLES: dict[str, str] = {
    "state_lookup": feeds.STATE_LOOKUP_SQL,
    "county_cases_long": feeds.COUNTY_CASES_LONG_SQL,
    "county_deaths_long": feeds.COUNTY_DEATHS_LONG_SQL,
    "state_cases_deaths_spliced": feeds.STATE_CASES_DEATHS_SPLICED_SQL,
    "state_cases_deaths_reconciled": feeds.STATE_CASES_DEATHS_RECONCILED_SQL,
    "state_tests_daily": feeds.STATE_TESTS_DAILY_SQL,
    "state_hosp_daily": feeds.STATE_HOSP_DAILY_SQL,
    "country_daily_clean": feeds.COUNTRY_DAILY_CLEAN_SQL,
    "legacy_state_daily": feeds.LEGACY_STATE_DAILY_SQL,
    "test_positivity_daily": reports.TEST_POSITIVITY_DAILY_SQL,
    "hosp_bed_occupancy": reports.HOSP_BED_OCCUPANCY_SQL,
    "vaccine_type_mix": reports.VACCINE_TYPE_MIX_SQL,
    "continent_daily_totals": reports.CONTINENT_DAILY_TOTALS_SQL,
    "aggregate_member_check": reports.AGGREGATE_MEMBER_CHECK_SQL,
    "weekly_state_summary": reports.WEEKLY_STATE_SUMMARY_SQL,
    "county_share_of_state": reports.COUNTY_SHARE_OF_STATE_SQL,
    "splice_overlap_check": reports.SPLICE_OVERLAP_CHECK_SQL,
    "state_daily_latest_revision": revisions.STATE_DAILY_LATEST_REVISION_SQL,
    "state_daily_history": revisions.STATE_DAILY_HISTORY_SQL,
    "county_neighbourhood_rates": geography.COUNTY_NEIGHBOURHOOD_RATES_SQL,
    "case_death_lag": mortality.CASE_DEATH_LAG_SQL,
    "state_excess_deaths": mortality.STATE_EXCESS_DEATHS_SQL,
    "reporting_delay_summary": revisions.REPORTING_DELAY_SUMMARY_SQL,
    "county_file_mismatch": audits.COUNTY_FILE_MISMATCH_SQL,
}
