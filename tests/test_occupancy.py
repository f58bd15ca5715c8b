"""Interval analytics agree with brute-force DuckDB statements (range joins over every day or instant)."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import types as T

from stintmart.plans import occupancy as o
from stintmart.sources import tables
from tests.conftest import assert_same_rows


def _stints(spark, d):
    return tables.read_table(spark, d, "detention_stints")


CASES = [
    ("daily_occupancy", lambda s, d: o.daily_occupancy(_stints(s, d)), o.DAILY_OCCUPANCY_FROM_STINTS_SQL),
    ("occupancy_vs_reported", lambda s, d: o.occupancy_vs_reported(
        _stints(s, d), tables.read_table(s, d, "facility_population")), o.OCCUPANCY_VS_REPORTED_SQL),
    ("peak_occupancy", lambda s, d: o.peak_occupancy(_stints(s, d)), o.PEAK_OCCUPANCY_SQL),
    ("person_custody_days", lambda s, d: o.person_custody_days(_stints(s, d)), o.PERSON_CUSTODY_DAYS_SQL),
    ("overlapping_person_stints", lambda s, d: o.overlapping_person_stints(_stints(s, d)),
     o.OVERLAPPING_PERSON_STINTS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_interval_analytics_match_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(build(spark, data_dir), sql, data_dir)


def _brute_force_overlaps(rows):
    spans = {(p, s, a, b) for p, s, a, b, dup in rows if p is not None and dup is False and b > a}
    best = {}
    for p, s, a, b in spans:
        for q, t, c, d in spans:
            if p == q and s < t and a < d and c < b:
                sec = int((min(b, d) - max(a, c)).total_seconds() // 1)
                best[(p, s, t)] = max(best.get((p, s, t), sec), sec)
    return sorted((p, s, t, v) for (p, s, t), v in best.items())


def test_overlaps_of_a_hot_person_match_brute_force(spark):
    # Made-up stints: one person holds most rows, with tied starts, touching ends, copies and flagged rows.
    rng = np.random.default_rng(11)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        start = base + timedelta(hours=int(rng.integers(0, 2000)))
        rows.append(("hot", f"s{i:04d}", start, start + timedelta(hours=int(rng.integers(1, 200))), False))
    rows.append(("hot", "s9000", base, base + timedelta(hours=5), False))
    rows.append(("hot", "s9001", base + timedelta(hours=5), base + timedelta(hours=9), False))
    rows.append(("hot", "s9002", base, base + timedelta(hours=5), False))
    rows.append(("hot", "s9000", base, base + timedelta(hours=5), False))
    rows.append(("hot", "s9003", base, base + timedelta(hours=50), True))
    rows.append(("hot", "s9004", base + timedelta(hours=3), base + timedelta(hours=2), False))
    for i in range(40):
        start = base + timedelta(hours=int(rng.integers(0, 300)))
        rows.append((f"p{i % 7}", f"t{i:03d}", start, start + timedelta(hours=int(rng.integers(1, 60))), False))
    rows.append((None, "n1", base, base + timedelta(hours=9), False))
    rows.append((None, "n2", base, base + timedelta(hours=9), False))
    schema = T.StructType([
        T.StructField("unique_identifier", T.StringType()), T.StructField("stint_id", T.StringType()),
        T.StructField("book_in_date_time", T.TimestampNTZType()),
        T.StructField("book_out_date_time", T.TimestampNTZType()), T.StructField("likely_duplicate", T.BooleanType()),
    ])
    got = sorted(tuple(r) for r in o.overlapping_person_stints(spark.createDataFrame(rows, schema)).collect())
    want = _brute_force_overlaps(rows)
    assert len(want) > 1000
    assert got == want
