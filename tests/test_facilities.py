"""The facility master table and combined stint releases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stintmart.plans import facilities
from stintmart.sources import releases, tables
from tests.conftest import assert_same_rows, normalise


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_master_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(facilities.run_facility_master(spark, data_dir), facilities.FACILITY_MASTER_SQL, data_dir)


def test_spelling_changes_only_spellings(spark, odd):
    stints, population = (tables.read_table(spark, odd, t) for t in ("detention_stints", "facility_population"))
    respelled = stints.withColumn("detention_facility_code", F.concat(F.lit(" "), F.lower("detention_facility_code"), F.lit(" "))).withColumn(
        "detention_facility", F.concat(F.lit(" "), F.lower("detention_facility")))
    rows = lambda s: normalise(map(tuple, facilities.facility_master(s, population).drop("spellings").collect()))
    assert rows(stints) == rows(respelled)


def test_release_formats(spark, tmp_path):
    names = [c.upper().replace("_", " ") for c in reversed(tables.STINT_COLUMNS)]
    given = {"STINT ID": '" a\n""b"" é "', "BOOK IN DATE TIME": "1/5/2025 12:07:09.25 AM", "BOOK OUT DATE TIME": "11/15/2025 12:00:00 PM",
             "BOND POSTED DATE": "1/5/2025", "LIKELY DUPLICATE": "N", "BIRTH YEAR": "1990", "STATE": '""', "GENDER": "NA"}
    (tmp_path / "new.csv").write_text(",".join(names) + "\n" + ",".join(given.get(n, "") for n in names) + "\n")
    row, = releases.combine_releases(spark, {"new": f"{tmp_path}/new.csv"}, f"{tmp_path}/out").collect()
    assert (row.release, row.stint_id, row.book_in_date_time, row.book_out_date_time) == (
        "new", ' a\n"b" é ', datetime(2025, 1, 5, 0, 7, 9, 250000), datetime(2025, 11, 15, 12))
    assert (str(row.bond_posted_date), row.likely_duplicate, row.birth_year, row.state, row.gender) == ("2025-01-05", False, 1990, None, "NA")
    (tmp_path / "short.csv").write_text("stint id\na\n")
    with pytest.raises(ValueError, match="stay_ID"):
        releases.read_release(spark, f"{tmp_path}/short.csv")
