"""Reports over the unique stints agree with their DuckDB statements on generated and odd tables."""

from __future__ import annotations

import pytest

from stintmart.plans import reports as r
from stintmart.sources import tables
from tests.conftest import assert_same_rows

CASES = [
    (r.facility_usage_monthly, r.FACILITY_USAGE_MONTHLY_SQL, "detention_stints"),
    (r.length_of_stay_percentiles, r.LENGTH_OF_STAY_PERCENTILES_SQL, "detention_stints"),
    (r.age_cohorts_monthly, r.AGE_COHORTS_MONTHLY_SQL, "detention_stints"),
    (r.release_reason_counts, r.RELEASE_REASON_COUNTS_SQL, "detention_stints"),
    (r.bond_summary_by_state, r.BOND_SUMMARY_BY_STATE_SQL, "detention_stints"),
    (r.state_detention_summary, r.STATE_DETENTION_SUMMARY_SQL, "detention_stints"),
    (r.country_mix_by_facility, r.COUNTRY_MIX_BY_FACILITY_SQL, "detention_stints"),
    (r.top_facilities_by_people, r.TOP_FACILITIES_BY_PEOPLE_SQL, "detention_stints"),
    (r.open_stints_by_facility, r.OPEN_STINTS_BY_FACILITY_SQL, "detention_stints"),
    (r.arrests_monthly_by_state, r.ARRESTS_MONTHLY_BY_STATE_SQL, "arrests"),
    (r.hold_room_breach_stints, r.HOLD_ROOM_BREACH_STINTS_SQL, "detention_stints"),
    (r.hold_room_breaches_monthly, r.HOLD_ROOM_BREACHES_MONTHLY_SQL, "detention_stints"),
    (r.breaches_by_state, r.BREACHES_BY_STATE_SQL, "detention_stints"),
    (r.waiver_period_comparison, r.WAIVER_PERIOD_COMPARISON_SQL, "detention_stints"),
    (r.children_in_hold_rooms, r.CHILDREN_IN_HOLD_ROOMS_SQL, "detention_stints"),
    (r.length_of_stay_histogram, r.LENGTH_OF_STAY_HISTOGRAM_SQL, "detention_stints"),
]


@pytest.mark.parametrize("fn,sql,table", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql, table):
    data_dir = request.getfixturevalue(which)
    df = fn(tables.read_table(spark, data_dir, table))
    assert_same_rows(df, sql, data_dir)
