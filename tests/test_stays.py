"""Stays, paths, transfers, as-of bookings and the transfer network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stintmart.plans import stays as st
from stintmart.sources import tables
from tests.conftest import assert_same_rows, duckdb_rows


def _stints(spark, d):
    return tables.read_table(spark, d, "detention_stints")


CASES = [
    ("stay_summaries", lambda s, d: st.stay_summaries(_stints(s, d)), st.STAY_SUMMARIES_SQL),
    ("stay_facility_paths", lambda s, d: st.stay_facility_paths(_stints(s, d)), st.STAY_FACILITY_PATHS_SQL),
    ("facility_transfer_flows", lambda s, d: st.facility_transfer_flows(_stints(s, d)),
     st.FACILITY_TRANSFER_FLOWS_SQL),
    ("rebooked_people", lambda s, d: st.rebooked_people(_stints(s, d)), st.REBOOKED_PEOPLE_SQL),
    ("stay_custody_gaps", lambda s, d: st.stay_custody_gaps(_stints(s, d)), st.STAY_CUSTODY_GAPS_SQL),
    ("person_arrest_to_booking", lambda s, d: st.person_arrest_to_booking(
        tables.read_table(s, d, "arrests"), _stints(s, d)), st.PERSON_ARREST_TO_BOOKING_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stays_match_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(build(spark, data_dir), sql, data_dir)


def _graph(odd):
    flows = duckdb_rows(st.FACILITY_TRANSFER_FLOWS_SQL, odd)
    nodes = [r[0] for r in duckdb_rows(
        "SELECT DISTINCT detention_facility_code FROM detention_stints "
        "WHERE likely_duplicate = false AND detention_facility_code IS NOT NULL", odd)]
    edges = [(a, b, t) for a, b, t, _, _ in flows if a != b]
    return sorted(nodes), edges


def test_components_match_union_find(spark, odd):
    nodes, edges = _graph(odd)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r[0]: (r[1], r[2]) for r in st.transfer_graph_components(_stints(spark, odd)).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, odd):
    nodes, edges = _graph(odd)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, t in edges:
        w[idx[a], idx[b]] += t
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(100_000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row[0]: row[1] for row in st.facility_transfer_rank(_stints(spark, odd)).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], abs=1e-9)


def test_transfers_between_facilities_need_no_removal_of_copies(spark, odd, sf001):
    for folder in (odd, sf001):
        stints = tables.read_table(spark, folder, "detention_stints")
        flows = st.facility_transfer_flows(stints).where("from_code <> to_code").select("from_code", "to_code", "transfers")
        copied = stints.unionByName(stints).unionByName(stints.withColumn("state", lit("XX")))
        found = st.transfers_between_facilities(copied)
        assert "detention_facility_code" not in found.columns
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, flows.collect()))
