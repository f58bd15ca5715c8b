"""Properties that hold whatever the data.

Results do not depend on the number of shuffle partitions or the session time
zone; period splits add up; counts never rise as a time limit grows; and
repeated lookup rows change no figure.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stintmart.plans import directory as d
from stintmart.plans import mart
from stintmart.plans import occupancy as o
from stintmart.plans import reports as r
from stintmart.plans import stays as st
from stintmart.sources import tables
from tests.conftest import normalise


def _stints(spark, data_dir):
    return tables.read_table(spark, data_dir, "detention_stints")


JOBS = {
    "fact_stints": lambda s, dd: mart.fact_stints(_stints(s, dd)),
    "dim_detention_facilities": lambda s, dd: mart.dim_detention_facilities(
        _stints(s, dd), tables.read_table(s, dd, "facility_population")),
    "hold_room_usage": lambda s, dd: mart.hold_room_usage(_stints(s, dd)),
    "length_of_stay_percentiles": lambda s, dd: r.length_of_stay_percentiles(_stints(s, dd)),
    "daily_occupancy": lambda s, dd: o.daily_occupancy(_stints(s, dd)),
    "peak_occupancy": lambda s, dd: o.peak_occupancy(_stints(s, dd)),
    "person_custody_days": lambda s, dd: o.person_custody_days(_stints(s, dd)),
    "overlapping_person_stints": lambda s, dd: o.overlapping_person_stints(_stints(s, dd)),
    "facility_transfer_flows": lambda s, dd: st.facility_transfer_flows(_stints(s, dd)),
    "stay_custody_gaps": lambda s, dd: st.stay_custody_gaps(_stints(s, dd)),
    "person_arrest_to_booking": lambda s, dd: st.person_arrest_to_booking(
        tables.read_table(s, dd, "arrests"), _stints(s, dd)),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_other_partitioning_and_time_zone(spark, odd, name):
    build = JOBS[name]
    want = normalise(build(spark, odd).collect())
    keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = normalise(build(spark, odd).collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(want) > 0
    assert got == want


def test_periods_add_up_when_each_stint_has_one_book_in(spark, odd):
    stints = _stints(spark, odd)
    single = stints.groupBy("stint_id").agg(F.count_distinct("book_in_date_time").alias("k")).where("k = 1")
    usage = mart.hold_room_usage(stints.join(single.select("stint_id"), "stint_id", "left_semi")).collect()
    assert len(usage) > 0
    for row in usage:
        assert row["total_times_used_before_2025"] + row["total_times_used_since_2025"] == row["total_times_used"]


def test_counts_never_rise_as_the_limit_grows(spark, odd):
    usage = mart.hold_room_usage(_stints(spark, odd)).collect()
    assert len(usage) > 0
    for row in usage:
        assert row["total_times_used"] >= row["violations_over_72_hours"]
        assert row["violations_over_72_hours"] >= row["violations_over_72_hours_post_waiver"]
        assert row["violations_over_72_hours"] >= row["imprisoned_over_7_days"] >= row["imprisoned_over_30_days"]


def test_repeated_lookup_rows_change_no_figure(spark, odd):
    def read(name):
        return tables.read_table(spark, odd, name)

    offices = d.dim_ice_offices(d.geocoded_directory_from(
        read("office_pages"), read("geocode_cache"), read("gazetteer"), read("aor_areas")))
    research = mart.load_holdroom_research(read("holdroom_research"))
    xwalk = read("holdroom_office_xwalk")
    stints = _stints(spark, odd)
    once = mart.dim_hold_rooms(stints, research, xwalk, offices)
    twice = mart.dim_hold_rooms(stints, research.unionByName(research), xwalk.unionByName(xwalk),
                                offices.unionByName(offices))
    want = normalise(once.collect())
    assert len(want) > 0
    assert normalise(twice.collect()) == want
