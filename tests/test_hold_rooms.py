"""Hold rooms kept current by differences, against the same figures computed afresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stintmart.plans import changes, hold_rooms, mart
from stintmart.sources import tables
from tests.conftest import normalise


def _same(got, want):
    assert got.columns == want.columns
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batches_in_any_order_equal_a_rebuild(spark, request, tmp_path, which):
    stints, feed = (tables.read_table(spark, request.getfixturevalue(which), t) for t in ("detention_stints", "stint_changes"))
    rooms = hold_rooms.HoldRooms(spark, f"{tmp_path}/state")
    rooms.start(stints)
    _same(rooms.usage(), mart.hold_room_usage(stints))
    later = F.col("change_id") % 2 == 0
    rooms.add(feed.where(later), "later")
    _same(rooms.usage(), mart.hold_room_usage(changes.apply_stint_changes(stints, feed.where(later))))
    rooms.add(feed.where(~later), "earlier")
    rooms.add(feed.where(~later), "earlier")
    _same(rooms.usage(), mart.hold_room_usage(changes.apply_stint_changes(stints, feed)))


def test_stopped_refresh_is_repeated(spark, odd, tmp_path, monkeypatch):
    stints, feed = (tables.read_table(spark, odd, t) for t in ("detention_stints", "stint_changes"))
    rooms = hold_rooms.HoldRooms(spark, f"{tmp_path}/state")
    rooms.start(stints)
    with monkeypatch.context() as patch:
        patch.setattr(rooms.people, "add", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            rooms.add(feed, "feed")
    rooms.add(feed, "feed")
    _same(rooms.usage(), mart.hold_room_usage(changes.apply_stint_changes(stints, feed)))
    _same(rooms.people.read().where("total_unique_people > 0"), hold_rooms.people_in_rooms(changes.apply_stint_changes(stints, feed)))
