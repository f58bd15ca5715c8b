"""Data-quality and population checks agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from stintmart.operators.metrics import population_stats
from stintmart.plans import quality as q
from stintmart.sources import tables
from tests.conftest import assert_same_rows


def _stints(spark, d):
    return tables.read_table(spark, d, "detention_stints")


def _pop(spark, d):
    return tables.read_table(spark, d, "facility_population")


CASES = [
    ("validate_stints", lambda s, d: q.validate_stints(_stints(s, d)), q.VALIDATE_STINTS_SQL),
    ("duplicate_flag_audit", lambda s, d: q.duplicate_flag_audit(_stints(s, d)), q.DUPLICATE_FLAG_AUDIT_SQL),
    ("facility_name_variants", lambda s, d: q.facility_name_variants(_stints(s, d)), q.FACILITY_NAME_VARIANTS_SQL),
    ("population_gaps", lambda s, d: q.population_gaps(_pop(s, d)), q.POPULATION_GAPS_SQL),
    ("population_rolling_average", lambda s, d: q.population_rolling_average(_pop(s, d)),
     q.POPULATION_ROLLING_AVERAGE_SQL),
    ("unmatched_population_codes", lambda s, d: q.unmatched_population_codes(_pop(s, d), _stints(s, d)),
     q.UNMATCHED_POPULATION_CODES_SQL),
    ("population_stats", lambda s, d: population_stats(_pop(s, d)), q.POPULATION_STATS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(build(spark, data_dir), sql, data_dir)


def test_quarantine_holds_breaking_rows_with_rules(spark, odd, tmp_path):
    stints = _stints(spark, odd)
    report = {r["rule"]: r["rows"] for r in q.validate_stints(stints, str(tmp_path / "q")).collect()}
    assert set(report) == set(q.RULES)
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    exploded = quarantined.selectExpr("explode(rules) AS rule").groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in exploded} == {k: v for k, v in report.items() if v}
    assert set(quarantined.columns) == set(stints.columns) | {"rules"}
