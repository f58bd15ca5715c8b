"""Physical plans of the main builders: no Python where built-ins suffice, pruned scans, late lookup joins."""

from __future__ import annotations

import contextlib
import io
import re

from stintmart.plans import mart
from stintmart.plans import reports as r
from stintmart.sources import tables

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def _stints(spark, data_dir):
    return tables.read_table(spark, data_dir, "detention_stints")


def _read_schema(formatted: str, table: str) -> set[str]:
    """Columns the scan of ``table`` reads, from a formatted plan (scan details list Location, then ReadSchema)."""
    lines = formatted.splitlines()
    at = next(i for i, x in enumerate(lines) if x.startswith("Location:") and f"{table}.parquet" in x)
    line = next(x for x in lines[at:] if x.startswith("ReadSchema:"))
    schema = re.search(r"ReadSchema: struct<(.*)>", line).group(1)
    return {field.split(":")[0] for field in schema.split(",")}


def test_builders_stay_in_the_jvm(spark, sf001):
    stints = _stints(spark, sf001)
    population = tables.read_table(spark, sf001, "facility_population")
    for df in (mart.fact_stints(stints), mart.dim_detention_facilities(stints, population),
               mart.hold_room_usage(stints), r.facility_usage_monthly(stints)):
        plan = _plan(df)
        assert not [n for n in PYTHON_NODES if n in plan], plan


def test_hold_room_scan_reads_only_used_columns_and_pushes_the_key_filter(spark, sf001):
    plan = _plan(mart.hold_room_usage(_stints(spark, sf001)), "formatted")
    read = _read_schema(plan, "detention_stints")
    assert read <= {"stint_id", "unique_identifier", "book_in_date_time", "book_out_date_time",
                    "detention_facility_code", "detention_facility", "state", "birth_year"}
    assert "citizenship_country" not in read and "gender" not in read
    assert "IsNotNull(detention_facility_code)" in plan


def test_population_joins_after_the_stint_aggregate(spark, sf001):
    stints = _stints(spark, sf001)
    population = tables.read_table(spark, sf001, "facility_population")
    lines = _plan(mart.dim_detention_facilities(stints, population)).splitlines()
    first_join = next(i for i, x in enumerate(lines) if "Join" in x)
    first_agg = next(i for i, x in enumerate(lines) if "HashAggregate" in x)
    assert first_join < first_agg
