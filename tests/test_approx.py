"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import math

from stintmart.plans import approx as a
from stintmart.sources import tables
from tests.conftest import duckdb_rows

U = "WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false)"


def test_distinct_people_within_bound(spark, sf01):
    got = {r[0]: r[1] for r in a.approx_distinct_people_by_facility(
        tables.read_table(spark, sf01, "detention_stints")).collect()}
    exact = dict(duckdb_rows(f"{U} SELECT detention_facility_code, count(DISTINCT unique_identifier) FROM u "
                             "WHERE detention_facility_code IS NOT NULL GROUP BY 1", sf01))
    assert set(got) == set(exact)
    for code, e in exact.items():
        assert abs(got[code] - e) <= max(2, 0.05 * e), code


def test_quantiles_within_rank_bound(spark, odd):
    got = {r[0]: r for r in a.approx_length_of_stay_quantiles(
        tables.read_table(spark, odd, "detention_stints")).collect()}
    rows = duckdb_rows(f"{U} SELECT detention_facility_code, (epoch_us(book_out_date_time) - "
                       "epoch_us(book_in_date_time)) / 3600e6 FROM u WHERE detention_facility_code IS NOT NULL "
                       "AND book_out_date_time IS NOT NULL", odd)
    values = {}
    for code, h in rows:
        values.setdefault(code, []).append(h)
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code]["n"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            slack = max(1, 0.01 * n)
            lo, hi = max(1, math.ceil(q * n - slack)), min(n, math.floor(q * n + slack))
            allowed = {round(v, 9) for v in vs[lo - 1:hi]}
            assert round(got[code][col], 9) in allowed, (code, q)


def test_heavy_facilities_within_bound(spark, sf01):
    got = {r[0]: r[1] for r in a.approx_heavy_facilities(tables.read_table(spark, sf01, "detention_stints")).collect()}
    exact = dict(duckdb_rows(f"{U} SELECT detention_facility_code, count(DISTINCT stint_id) FROM u "
                             "WHERE detention_facility_code IS NOT NULL GROUP BY 1", sf01))
    t = duckdb_rows(f"{U} SELECT count(DISTINCT stint_id) FROM u", sf01)[0][0]
    for code, c in exact.items():
        if c >= 0.012 * t:
            assert code in got
        if c < 0.008 * t:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.002 * t
