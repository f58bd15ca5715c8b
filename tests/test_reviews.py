"""Reviews across stints and arrests, against the same in SQL and on made-up cases."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from stintmart.plans import outcomes, reviews
from stintmart.sources import tables
from tests.conftest import assert_same_rows

CASES = {
    "confinements": (reviews.run_hold_room_confinements, reviews.HOLD_ROOM_CONFINEMENTS_SQL),
    "families": (reviews.run_possible_families_in_hold_rooms, reviews.POSSIBLE_FAMILIES_SQL),
    "singled out": (reviews.run_reidentification_risk, reviews.REIDENTIFICATION_RISK_SQL),
    "outcomes": (outcomes.run_arrest_outcomes, outcomes.ARREST_OUTCOMES_SQL),
}
START = datetime(2024, 5, 1)


@pytest.mark.parametrize("which", ["odd", "sf01"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, which, name):
    run, sql = CASES[name]
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def _stints(spark, rows):
    """Stints of (person, code, hours from the start to book-in, to book-out), and other columns by name."""
    full = []
    for i, (person, code, a, b, other) in enumerate(rows):
        row = dict.fromkeys(tables.STINT_COLUMNS) | {
            "stint_id": str(i), "stay_ID": person or "", "unique_identifier": person, "detention_facility_code": code, "likely_duplicate": False,
            "book_in_date_time": START + timedelta(hours=a), "book_out_date_time": None if b is None else START + timedelta(hours=b)} | other
        full.append(tuple(row[c] for c in tables.STINT_COLUMNS))
    return spark.createDataFrame(full, tables.STINT_SCHEMA)


def test_back_to_back_stints_are_one_confinement(spark):
    rows = [("p", "AHOLD", 0, 7, {}), ("p", "Bhold", 7, 13, {}), ("p", "BHOLD", 2, 3, {}), ("p", "AHOLD", 14, 20, {}),
            ("q", "AHOLD", 0, 12, {}), ("q", "JAIL", 12, 99, {}), (None, "AHOLD", 0, 99, {}), ("r", "AHOLD", 0, None, {})]
    found = {r.unique_identifier: tuple(r)[3:] for r in reviews.hold_room_confinements(_stints(spark, rows)).collect()}
    assert found == {"p": (13, 3, 3, 7, True), "q": (12, 1, 1, 12, False)}


def test_families_at_the_edge_of_the_hour(spark):
    child, woman = {"birth_year": 2015, "citizenship_country": "X"}, {"birth_year": 1990, "citizenship_country": "X", "gender": "Female"}
    rows = [("c", "AHOLD", 5, 6, child), ("w1", "AHOLD", 4, 6, woman), ("w2", "AHOLD", 6, 7, woman), ("late", "AHOLD", 6.001, 7, woman),
            ("other room", "BHOLD", 5, 6, woman), ("man", "AHOLD", 5, 6, woman | {"gender": "Male"}), ("c", "AHOLD", 5, 6, woman)]
    assert sorted(r.woman_id for r in reviews.possible_families(_stints(spark, rows)).collect()) == ["w1", "w2"]


def test_nobody_to_single_out(spark):
    rows = reviews.reidentification_risk(_stints(spark, [("p", "A", 0, 1, {})]).limit(0)).collect()
    assert len(rows) == 31 and {(r.people, r.share) for r in rows} == {(0, None)}


def test_each_set_of_details_is_summed_up_on_its_own(spark, sf001):
    """No row is multiplied by the number of sets, and empty tables give a row per set."""
    stints = tables.read_table(spark, sf001, "detention_stints")
    risk = reviews.reidentification_risk(stints)
    assert "Expand" not in risk._jdf.queryExecution().toString()
    none = reviews.reidentification_risk(stints.limit(0)).collect()
    assert len(none) == 31 and {(r.people, r.share) for r in none} == {(0, None)}
