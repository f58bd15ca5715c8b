"""Versions of the mart: a refresh equals a rebuild, and a feed that was applied before changes nothing."""

from __future__ import annotations

import pytest

from stintmart.plans import changes, mart, refresh
from stintmart.sources import tables


def test_refresh_equals_rebuild(spark, odd, tmp_path):
    feed = tables.read_table(spark, odd, "stint_changes")
    first = refresh.first_version(spark, odd, f"{tmp_path}/0")
    second = refresh.refresh_mart(spark, f"{tmp_path}/0", feed, f"{tmp_path}/1")
    report = {r.table_name: r for r in refresh.audit_refresh(spark, first, second, feed).collect()}
    stint_tables = {"raw_detention_stints", "fact_stints", "dim_detention_facilities", "dim_hold_rooms"}
    assert len(report) == 12 and {n for n, r in report.items() if r.changed} == stint_tables

    read = lambda name: spark.read.parquet(second[name])
    current = changes.apply_stint_changes(tables.read_table(spark, odd, "detention_stints"), feed)
    rebuilt = {
        "raw_detention_stints": current, "fact_stints": mart.fact_stints(current),
        "dim_detention_facilities": mart.dim_detention_facilities(current, read("raw_facility_population")),
        "dim_hold_rooms": mart.dim_hold_rooms(current, read("ref_holdroom_research"), read("ref_holdroom_office_xwalk"), read("dim_ice_offices")),
    }
    for name, table in rebuilt.items():
        assert read(name).count() == report[name].rows_after == table.count()
        assert not refresh.differ(read(name), table), name

    third = refresh.refresh_mart(spark, f"{tmp_path}/1", feed, f"{tmp_path}/2")
    assert not any(r.changed for r in refresh.audit_refresh(spark, second, third, feed).collect())


def test_rows_are_compared_only_where_sums_agree(spark, tmp_path, monkeypatch):
    table = lambda name, rows: spark.createDataFrame(rows, "stint_id string, state string, amount double").write.parquet(f"{tmp_path}/{name}") or f"{tmp_path}/{name}"
    rows = [("a", "TX", 1.0), ("b", None, 2.0), ("b", None, 2.0)]
    before = table("before", rows)
    after = {"fewer": table("fewer", rows[:2]), "other": table("other", [("a", "CA", 1.0), *rows[1:]]),
             "same": table("same", rows[::-1]), "amount": table("amount", [("a", "TX", 1.5), *rows[1:]]), "shared": before}
    compared, differ = [], refresh.differ
    monkeypatch.setattr(refresh, "differ", lambda a, b: compared.append(1) or differ(a, b))
    feed = spark.createDataFrame([("a",), ("b",)], "stint_id string")
    report = refresh.audit_refresh(spark, dict.fromkeys(after, before), after, feed).collect()
    assert {r.table_name: (r.rows_before, r.rows_after, r.changed) for r in report} == {
        "fewer": (3, 2, True), "other": (3, 3, True), "same": (3, 3, False), "amount": (3, 3, True), "shared": (3, 3, False)}
    assert len(compared) == 2  # "same" and "amount"


@pytest.mark.parametrize("after,expected", [
    ([("a", 1.0 + 1e-12), ("a", 1.0), (None, None)], False), ([("a", 1.0), (None, None)], True),
    ([("a", 1.0), ("a", 1.001), (None, None)], True), ([("a", 1.0), ("a", None), (None, None)], True)])
def test_differ(spark, after, expected):
    table = lambda rows: spark.createDataFrame(rows, "k string, v double")
    assert refresh.differ(table([("a", 1.0), ("a", 1.0), (None, None)]), table(after)) is expected


def test_missing_input_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="detention_stays"):
        refresh.first_version(spark, f"{tmp_path}", f"{tmp_path}/out")
