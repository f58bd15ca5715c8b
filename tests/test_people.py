"""Reports that follow people, stays and facilities across tables, against the same in SQL and on made-up cases."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from stintmart.plans import changes, detainers, lookups, people
from stintmart.plans import stays as st
from stintmart.sources import tables
from tests.conftest import assert_same_rows

CASES = {
    "timeline": (people.run_person_event_timeline, people.PERSON_EVENT_TIMELINE_SQL),
    "detainers": (detainers.run_fact_detainers, detainers.FACT_DETAINERS_SQL),
    "survival": (st.run_custody_survival_curve, st.CUSTODY_SURVIVAL_CURVE_SQL),
    "published stays": (st.run_reconcile_published_stays, st.RECONCILE_PUBLISHED_STAYS_SQL),
    "revisions": (changes.run_facility_revision_report, changes.FACILITY_REVISION_REPORT_SQL),
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, which, name):
    run, sql = CASES[name]
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def _stint(stint, stay, book_in, book_out, **other):
    row = dict.fromkeys(tables.STINT_COLUMNS) | {"stint_id": stint, "stay_ID": stay, "book_in_date_time": book_in,
                                                 "book_out_date_time": book_out, "likely_duplicate": False} | other
    return tuple(row[c] for c in tables.STINT_COLUMNS)


def test_survival_by_hand(spark):
    start = datetime(2024, 5, 1)
    after = lambda days: None if days is None else start + timedelta(days=days)
    # Released after 1, 2, 2 and 5 days; one stay still open at day 5, one that ends before it begins.
    rows = [_stint(str(i), str(i), start, after(d)) for i, d in enumerate((1, 2.5, 2, 5, None, -1))]
    curve = st.custody_survival_curve(spark.createDataFrame(rows, tables.STINT_SCHEMA)).orderBy("day").collect()
    assert [tuple(r) for r in curve] == [("before_2025", 1, 5, 1, 0.8), ("before_2025", 2, 4, 2, 0.4), ("before_2025", 5, 2, 1, 0.2)]


def test_all_statuses_of_published_stays(spark):
    a, b = datetime(2024, 5, 1), datetime(2024, 5, 2)
    ours = {"agrees": (a, b), "open": (a, None), "in": (a, b), "out": (a, None), "both": (a, b), "ours": (a, b)}
    theirs = {"agrees": (a, b), "open": (a, None), "in": (None, b), "out": (a, b), "both": (b, None), "theirs": (None, None)}
    stints = spark.createDataFrame([_stint(k, k, *v) for k, v in ours.items()], tables.STINT_SCHEMA)
    published = spark.createDataFrame([(k, *v) for k, v in theirs.items()] * 2,
                                      "stay_ID string, stay_book_in_date_time timestamp_ntz, stay_book_out_date_time timestamp_ntz")
    assert {r.stay_ID: r.status for r in st.reconcile_published_stays(published, stints).collect()} == {
        "agrees": "agrees", "open": "agrees", "in": "book_in_differs", "out": "book_out_differs", "both": "both_differ",
        "ours": "only_in_stints", "theirs": "only_published"}


def test_no_changes_no_revisions(spark, odd):
    stints = tables.read_table(spark, odd, "detention_stints")
    feed = tables.read_table(spark, odd, "stint_changes").limit(0)
    rows = changes.facility_revision_report(stints, changes.apply_stint_changes(stints, feed)).collect()
    assert rows and all(r.status == "kept" and r[4::2] == r[5::2] for r in rows)


def test_offense_codes(spark):
    codes = ["12", " 0012\u00a0", "0012", "abc", "ABC", "", None, "99999", "\t7"]
    detained = spark.createDataFrame([(c,) for c in codes], "charge_code string").selectExpr(
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" if f.name != "charge_code" else "charge_code" for f in tables.DETAINER_SCHEMA])
    listed = spark.createDataFrame([("12 ", "older", "A"), ("0012", "newer", "B"), ("0012", "newer", "B"), ("abc", "x", "C"), (None, "y", "D")],
                                   "Code string, Description string, Category string")
    fact = detainers.fact_detainers(detained, listed)
    assert {(r.charge_code, r.offense_code, r.offense_description) for r in fact.collect()} == {
        ("12", "0012", "newer"), (" 0012\u00a0", "0012", "newer"), ("0012", "0012", "newer"), ("abc", "abc", "x"), ("ABC", "ABC", None),
        ("", None, None), (None, None, None), ("99999", "99999", None), ("\t7", "0007", None)}
    assert [tuple(r) for r in detainers.unlisted_offenses(fact).collect()] == [("0007", 1), ("99999", 1), ("ABC", 1)]


def test_lookup_files(spark, tmp_path):
    names = lookups.RESEARCH_FILE_COLUMNS
    value = 'two\nlines, "quoted" \\ é '
    line = ",".join(['"H1"', '" "', "NA", '"NA "', '"' + value.replace('"', '""') + '"', "", '""', "00979", "x", "x", "x"])
    (tmp_path / "research.csv").write_text(f"{','.join(names)}\n{line}\n", newline="")
    (tmp_path / "crosswalk.csv").write_text(f"{lookups.XCODE},office_id\nh1,o\nh1,o\n")
    rows = lookups.load_lookup_files(spark, f"{tmp_path}/research.csv", f"{tmp_path}/crosswalk.csv", f"{tmp_path}/out").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("crosswalk", "h1", *[None] * 10, "o"), ("crosswalk", "h1", *[None] * 10, "o"),
        ("research", "H1", " ", None, "NA ", value, None, None, "00979", "x", "x", "x", None)]
    with pytest.raises(ValueError, match="office_id"):
        (tmp_path / "short.csv").write_text(f"{lookups.XCODE}\nh1\n")
        lookups.load_lookup_files(spark, f"{tmp_path}/research.csv", f"{tmp_path}/short.csv", f"{tmp_path}/other")
