"""Change feed: merge, version history, incremental refresh and the streaming form with a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stintmart.plans import changes as c
from stintmart.plans import mart
from stintmart.plans import directory as d
from stintmart.sources import tables
from stintmart.streaming import change_feed as cf
from tests.conftest import assert_same_rows, normalise


def _feed(spark, data_dir):
    return tables.read_table(spark, data_dir, "detention_stints"), tables.read_table(spark, data_dir, "stint_changes")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_apply_and_history_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    stints, changes = _feed(spark, data_dir)
    assert_same_rows(c.apply_stint_changes(stints, changes), c.APPLY_STINT_CHANGES_SQL, data_dir)
    assert_same_rows(c.stint_version_history(changes), c.STINT_VERSION_HISTORY_SQL, data_dir)


def test_apply_is_idempotent_and_order_free(spark, odd):
    stints, changes = _feed(spark, odd)
    once = c.apply_stint_changes(stints, changes)
    twice = c.apply_stint_changes(once, changes)
    shuffled = c.apply_stint_changes(stints, changes.union(changes).orderBy(F.rand(7)))
    assert normalise(once.collect()) == normalise(twice.collect()) == normalise(shuffled.collect())


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}


def test_incremental_fact_matches_rebuild(spark, odd, tmp_path):
    stints, changes = _feed(spark, odd)
    assert_same_rows(c.incremental_fact_stints(stints, changes, str(tmp_path)), c.INCREMENTAL_FACT_STINTS_SQL, odd)
    before = _files(tmp_path)
    # The same batch again adds nothing, and no batch touches a file that is there.
    assert_same_rows(c.incremental_fact_stints(stints, changes, str(tmp_path)), c.INCREMENTAL_FACT_STINTS_SQL, odd)
    assert _files(tmp_path) == before
    assert_same_rows(c.incremental_fact_stints(stints, changes.limit(3), str(tmp_path), "late"), c.INCREMENTAL_FACT_STINTS_SQL, odd)
    assert before.items() < _files(tmp_path).items()


def test_kept_stints_survive_stops_and_compaction(spark, odd, tmp_path):
    stints, changes = _feed(spark, odd)
    table = c.held_stints(spark, str(tmp_path))
    c.start_stints(table, stints)
    halves = [changes.where(F.pmod(F.xxhash64("change_id"), F.lit(2)) == k) for k in (1, 0)]
    # Half a batch, left behind by a writer that was stopped: written files without the mark of completion.
    c.last_changes(halves[0]).select(*c.HELD_SCHEMA.names).limit(5).write.parquet(f"{tmp_path}/batches/1-stopped")
    (tmp_path / "batches/1-stopped/_SUCCESS").unlink()
    table.add(c.last_changes(halves[0]), "1")
    table.compact()
    # A base whose writer was stopped before it said what it holds does not count.
    stints.limit(1).write.parquet(f"{tmp_path}/base/99999999-stopped")
    table.add(c.last_changes(halves[1]), "2")  # older changes than those of the base among them
    assert_same_rows(c.current_stints(table), c.APPLY_STINT_CHANGES_SQL, odd)
    table.compact()
    assert_same_rows(c.current_stints(table), c.APPLY_STINT_CHANGES_SQL, odd)


def test_incremental_hold_rooms_match_full_recompute(spark, odd):
    stints, changes = _feed(spark, odd)

    def read(name):
        return tables.read_table(spark, odd, name)

    geocoded = d.geocoded_directory_from(read("office_pages"), read("geocode_cache"), read("gazetteer"),
                                         read("aor_areas"))
    offices = d.dim_ice_offices(geocoded)
    research = mart.load_holdroom_research(read("holdroom_research"))
    xwalk = read("holdroom_office_xwalk")
    previous = mart.dim_hold_rooms(stints, research, xwalk, offices)
    current = c.apply_stint_changes(stints, changes)
    refreshed = c.refresh_dim_hold_rooms(previous, current, c.touched_codes(stints, changes), research, xwalk, offices)
    full = mart.dim_hold_rooms(current, research, xwalk, offices)
    assert normalise(refreshed.collect()) == normalise(full.collect())


def test_stream_with_restart_matches_batch(spark, odd, tmp_path):
    stints, changes = _feed(spark, odd)
    # The feed split into four files in arbitrary order, one file redelivered.
    parts = changes.withColumn("_part", F.pmod(F.xxhash64("change_id"), F.lit(4)))
    src = tmp_path / "feed"
    for i in range(4):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(src / f"batch{i}"))
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")

    def land(i, name):
        f = next(p for p in (src / f"batch{i}").iterdir() if p.suffix == ".parquet")
        (landing / name).write_bytes(f.read_bytes())

    kept = {
        "stints": (c.held_stints(spark, f"{work}/stints/table"), c.last_changes),
        "alerts": (cf.breach_table(spark, f"{work}/alerts/table"), cf.summarize_changes),
        "log": (cf.log_table(spark, f"{work}/log/table"), cf.log_rows),
    }

    def follow():
        for name, (table, summary) in kept.items():
            cf.follow(spark, str(landing), f"{work}/{name}", table, summary, max_files_per_trigger=1)

    def check():
        assert_same_rows(c.current_stints(kept["stints"][0]), c.APPLY_STINT_CHANGES_SQL, odd)
        assert_same_rows(cf.breach_alerts(kept["alerts"][0]), cf.STREAM_HOLD_ROOM_BREACH_ALERTS_SQL, odd)
        assert_same_rows(cf.daily_counts(kept["log"][0]), cf.STREAM_CHANGE_COUNTS_DAILY_SQL, odd)

    c.start_stints(kept["stints"][0], stints)
    land(2, "a.parquet")
    land(0, "b.parquet")
    follow()
    for table, _ in kept.values():
        table.compact()
    land(3, "c.parquet")
    land(1, "d.parquet")
    land(0, "e.parquet")
    follow()
    check()
    # A third run finds nothing new and changes nothing.
    before = _files(tmp_path / "work")
    follow()
    assert _files(tmp_path / "work") == before
    check()
