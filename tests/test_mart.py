"""Mart builders: reference SQL on the tables, hand-computed edge rows, identifiers and the full rebuild."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stintmart.functions import ids
from stintmart.plans import mart
from stintmart.sources import tables
from tests.conftest import assert_same_rows

NS = "12345678-1234-5678-1234-567812345678"


def test_fact_stints_matches_sql(spark, sf01):
    assert_same_rows(mart.fact_stints(tables.read_table(spark, sf01, "detention_stints")), mart.FACT_STINTS_SQL, sf01)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dim_detention_facilities_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = mart.dim_detention_facilities(
        tables.read_table(spark, d, "detention_stints"), tables.read_table(spark, d, "facility_population")
    )
    assert_same_rows(df, mart.DIM_DETENTION_FACILITIES_SQL, d)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_hold_room_usage_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(mart.hold_room_usage(tables.read_table(spark, d, "detention_stints")), mart.HOLD_ROOM_USAGE_SQL, d)


def test_uuid5_vectors(spark):
    keys = ["AAAHOLD", "Alpha Office_Springfield_CO", "Alpha Office_nan_CO", "Añasco_PR", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(ids.uuid5(NS, F.col("k"))).collect()]
    assert got == [str(uuid.uuid5(uuid.UUID(NS), k)) for k in keys]
    assert got[0] == "4b0dbfee-412f-569b-bd99-bd0ef34eaef9"
    assert got[1] == "47c28b0d-3a29-50bf-b37f-7148bae74e24"
    assert got[2] == "fb769c0f-7b32-572b-95c8-31912847c973"


def test_composite_id_writes_null_as_nan(spark):
    df = spark.createDataFrame([("Alpha Office", None, "CO")], "n string, c string, s string")
    got = df.select(ids.uuid5_composite(NS, F.col("n"), F.col("c"), F.col("s"))).first()[0]
    assert got == "fb769c0f-7b32-572b-95c8-31912847c973"


def test_holdroom_ids_case_insensitive(spark, odd):
    out = mart.holdroom_ids(tables.read_table(spark, odd, "detention_stints")).collect()
    ns = uuid.UUID("87654321-4321-6789-4321-678943216789")
    assert out
    for r in out:
        assert r["detention_facility_code"].upper().endswith("HOLD")
        assert r["holdroom_id"] == str(uuid.uuid5(ns, r["detention_facility_code"].upper()))


def test_load_holdroom_research_ids(spark, odd):
    src = tables.read_table(spark, odd, "holdroom_research")
    out = mart.load_holdroom_research(src)
    assert out.columns == ["research_id"] + src.columns
    rows = out.collect()
    assert len(rows) == src.count()
    for r in rows:
        code = r["holdroom_detention_facility_code"]
        assert r["research_id"] == str(uuid.uuid5(uuid.UUID(NS), "nan" if code is None else code))


# Made-up stints for the test: the edge cases of the time limits, age bands and flags.
EDGE = [
    ("s1", "p1", "AAAHOLD", "2024-12-31 23:59:59", "2025-01-01 11:59:59", 2007, "1 a", "YES", False),
    ("s2", "p1", "AAAHOLD", "2025-01-01 00:00:00", "2025-01-01 11:59:59", 2007, "2 b", "NO", False),
    ("s3", "p2", "AAAHOLD", "2025-06-21 00:00:00", "2025-06-24 00:00:00", 1954, None, "yes", False),
    ("s3", "p2", "AAAHOLD", "2025-06-21 00:00:00", "2025-06-24 00:00:00", 1954, None, "yes", True),
    ("s4", "p3", "AAAHOLD", "2025-07-01 00:00:00", None, 1955, "3 c", None, None),
    ("s5", None, "AAAHOLD", "2025-03-01 00:00:00", "2025-03-31 00:00:00", None, "1 a", "YES", False),
    ("s6", "p4", "AAAHOLD", "2025-07-01 00:00:00", "2025-07-02 00:00:00", 1990, "2 b", "NO", False),
    ("s7", "p5", "bbbhold", "2025-02-01 12:00:00", "2025-02-01 11:00:00", 1990, "2 b", "NO", False),
    ("s8", "p6", "CCCJAIL", "2025-02-01 00:00:00", "2025-02-11 00:00:00", 1990, "1 a", "YES", False),
]


@pytest.fixture()
def edge_stints(spark):
    rows = [
        (s, "stay-" + s, p, datetime.fromisoformat(i), datetime.fromisoformat(o) if o else None, c, "Room " + c,
         "ST", None, None, None, dup, crim, by, fo, None, None)
        for s, p, c, i, o, by, crim, fo, dup in EDGE
    ]
    return spark.createDataFrame(rows, tables.STINT_SCHEMA)


def test_edge_rows_hold_rooms(edge_stints):
    got = {r["detention_facility_code"]: r for r in mart.hold_room_usage(edge_stints).collect()}
    assert set(got) == {"AAAHOLD", "bbbhold"}
    a = got["AAAHOLD"]
    assert (a["total_times_used"], a["total_times_used_before_2025"], a["total_times_used_since_2025"]) == (6, 1, 5)
    assert (a["total_unique_people"], a["children"], a["elderly_over_70"]) == (4, 1, 1)
    assert a["violations_over_12_hours_before_waiver"] == 2
    assert (a["violations_over_72_hours"], a["violations_over_72_hours_post_waiver"]) == (2, 1)
    assert a["average_hours_imprisoned"] == pytest.approx(151.999954, abs=1e-6)
    assert (a["imprisoned_over_7_days"], a["imprisoned_over_30_days"]) == (1, 1)
    b = got["bbbhold"]
    assert (b["total_times_used"], b["total_times_used_since_2025"], b["average_hours_imprisoned"]) == (1, 1, -1.0)


def test_edge_rows_facilities_and_fact(spark, edge_stints):
    pop = spark.createDataFrame([], tables.POPULATION_SCHEMA)
    fac = {r["detention_facility_code"]: r for r in mart.dim_detention_facilities(edge_stints, pop).collect()}
    a = fac["AAAHOLD"]
    assert a["pct_non_criminal"] == pytest.approx(2 / 7)
    assert a["pct_final_order_given"] == pytest.approx(2 / 7)
    assert a["average_days"] == pytest.approx(6.333331, abs=1e-6)
    assert a["max_days"] == pytest.approx(30.0)
    assert mart.fact_stints(edge_stints).count() == 7


def test_build_mart_audit_and_rebuild(spark, sf001, tmp_path):
    out1, out2 = str(tmp_path / "m1"), str(tmp_path / "m2")
    a1 = {r["table_name"]: (r["rows"], r["present"]) for r in mart.build_mart(spark, sf001, out1).collect()}
    a2 = {r["table_name"]: (r["rows"], r["present"]) for r in mart.build_mart(spark, sf001, out2).collect()}
    assert set(a1) == set(mart.MART_TABLES)
    assert all(p for _, p in a1.values())
    assert a1 == a2
    assert a1["raw_detention_stints"][0] == spark.read.parquet(f"{sf001}/detention_stints.parquet").count()
    with pytest.raises(FileExistsError):
        mart.build_mart(spark, sf001, out1)


def test_build_mart_fails_early_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="detention_stints"):
        mart.build_mart(spark, str(tmp_path / "nowhere"), str(tmp_path / "m"))


def test_ingest_reports_and_skips_broken_dataset(spark, sf001, tmp_path):
    manifest = [
        (tables.table_path(sf001, "arrests"), "raw_arrests"),
        (str(tmp_path / "absent.parquet"), "raw_missing"),
        (tables.table_path(sf001, "facility_population"), "raw_facility_population"),
    ]
    rep = {r["table_name"]: r for r in mart.ingest_manifest(spark, manifest, str(tmp_path / "raw")).collect()}
    assert rep["raw_missing"]["rows"] is None and rep["raw_missing"]["error"]
    assert rep["raw_arrests"]["error"] is None
    assert rep["raw_arrests"]["rows"] == spark.read.parquet(tables.table_path(sf001, "arrests")).count()
    assert not tables.path_exists(spark, str(tmp_path / "raw" / "raw_missing"))
