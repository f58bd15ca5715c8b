"""Lookup reviews against brute-force Python over the collected lookups (small by construction)."""

from __future__ import annotations

from stintmart.plans import lookups as lk
from stintmart.sources import tables


def _read(spark, d, n):
    return tables.read_table(spark, d, n)


def test_dangling_and_conflicts(spark, odd):
    offices = lk._offices(spark, odd)
    xwalk = _read(spark, odd, "holdroom_office_xwalk")
    research = _read(spark, odd, "holdroom_research")
    stints = _read(spark, odd, "detention_stints")
    office_rows = offices.select("office_id", "address").collect()
    office_ids = {r[0] for r in office_rows}
    x = {(r[0], r[1]) for r in xwalk.select("holdroom_detention_facility_code", "office_id").collect()}
    uses = {}
    for code, sid in stints.select("detention_facility_code", "stint_id").collect():
        uses.setdefault(code, set()).add(sid)
    want = {(c, o, len(uses.get(c, ()))) for c, o in x if o not in office_ids}
    got = {tuple(r) for r in lk.crosswalk_dangling_ids(xwalk, offices, stints).collect()}
    assert got == want

    res = research.select("holdroom_detention_facility_code", "address").collect()
    conflicts = set()
    for c, o in x:
        for oid, oaddr in office_rows:
            if oid != o:
                continue
            for rc, raddr in res:
                if rc == c and oaddr is not None and raddr is not None and \
                        oaddr.strip().lower() != raddr.strip().lower():
                    conflicts.add((c, oaddr, raddr))
    got2 = {tuple(r) for r in lk.research_office_address_conflicts(research, xwalk, offices).collect()}
    assert got2 == conflicts


def test_breaches_by_office_match_brute_force(spark, odd):
    from datetime import timedelta

    offices = lk._offices(spark, odd)
    xwalk = _read(spark, odd, "holdroom_office_xwalk")
    stints = _read(spark, odd, "detention_stints")
    names = {r["office_id"]: (r["office_name"], r["city"], r["state"]) for r in offices.collect()}
    links = {}
    for c, o in xwalk.select("holdroom_detention_facility_code", "office_id").collect():
        if o in names:
            links.setdefault(c, set()).add(o)
    want = {}
    for r in stints.collect():
        code, out, inn = r["detention_facility_code"], r["book_out_date_time"], r["book_in_date_time"]
        if r["likely_duplicate"] is not False or code is None or not code.lower().endswith("hold") or out is None:
            continue
        month = out.date().replace(day=1)
        dur = out - inn
        for o in links.get(code, ()):
            k = (o, *names[o], month)
            acc = want.setdefault(k, [set(), set(), set(), set(), set()])
            acc[0].add(code)
            acc[1].add(r["stint_id"])
            if dur >= timedelta(hours=12):
                acc[2].add(r["stint_id"])
            if dur >= timedelta(hours=72):
                acc[3].add(r["stint_id"])
                if out >= out.replace(year=2025, month=6, day=24, hour=0, minute=0, second=0, microsecond=0):
                    acc[4].add(r["stint_id"])
    got = {tuple(r[:5]): tuple(r[5:10]) for r in lk.hold_room_breaches_by_office(stints, xwalk, offices).collect()}
    assert want
    assert got == {k: tuple(len(x) for x in v) for k, v in want.items()}
