"""One row per facility, whatever the spelling of its code and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.functions import text
from stintmart.operators import metrics as m
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import tables

FACILITY = "facility_code"

FACILITY_MASTER_SQL = r"""
WITH s AS (SELECT *, upper(regexp_replace(detention_facility_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k,
                  upper(trim(regexp_replace(detention_facility, '[\s\p{Z}]+', ' ', 'g'))) AS n FROM detention_stints),
p AS (SELECT *, upper(regexp_replace(detention_facility_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k FROM facility_population),
c AS (SELECT k, detention_facility_code AS written FROM s UNION SELECT k, detention_facility_code FROM p)
SELECT k, count(DISTINCT written),
       (SELECT n FROM s WHERE s.k = c.k AND n <> '' GROUP BY n ORDER BY count(DISTINCT stint_id) DESC, n LIMIT 1),
       (SELECT state FROM s WHERE s.k = c.k AND state IS NOT NULL GROUP BY state ORDER BY count(DISTINCT stint_id) DESC, state LIMIT 1),
       k LIKE '%HOLD', (SELECT min(book_in_date_time) FROM s WHERE s.k = c.k), (SELECT max(book_in_date_time) FROM s WHERE s.k = c.k),
       (SELECT count(DISTINCT date) FROM p WHERE p.k = c.k AND n_detained IS NOT NULL)
FROM c WHERE k <> '' GROUP BY k"""


def facility_code(written: Column) -> Column:
    """The code in capitals, without white space at its ends."""
    return F.upper(text.strip(written))


def facility_codes(stints: DataFrame, population: DataFrame) -> DataFrame:
    """Every code as written in the stints or the daily population, with the facility that it stands for."""
    written = stints.select(m.CODE).distinct().unionByName(population.select(m.CODE).distinct()).distinct()
    return written.select(m.CODE, facility_code(F.col(m.CODE)).alias(FACILITY)).where(F.col(FACILITY) != "")


def _usual(stints: DataFrame, value: Column, name: str) -> DataFrame:
    """Per facility the value that most stints carry; of equally frequent ones the smallest."""
    known = stints.select(FACILITY, m.STINT, value.alias("value")).where("value IS NOT NULL")
    counted = known.groupBy(FACILITY, "value").agg(F.count_distinct(m.STINT).alias("stints"))
    return counted.groupBy(FACILITY).agg(F.min(F.struct(-F.col("stints"), "value"))["value"].alias(name))


def facility_master(stints: DataFrame, population: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per facility: its usual name and state, spellings of its code, first and last book-in, days reported.

    Everything is counted per facility before it is joined, so the joined
    tables have a row per facility at most.
    """
    coded = stints.withColumn(FACILITY, facility_code(F.col(m.CODE)))
    name = F.upper(text.squish(F.col("detention_facility")))
    reported = population.where("n_detained IS NOT NULL").groupBy(facility_code(F.col(m.CODE)).alias(FACILITY)).agg(
        F.count_distinct("date").alias("days"))
    parts = [
        _usual(coded, F.nullif(name, F.lit("")), "facility_name"),
        _usual(coded, F.col("state"), "facility_state"),
        coded.groupBy(FACILITY).agg(F.min(m.BOOK_IN).alias("first_book_in"), F.max(m.BOOK_IN).alias("last_book_in")),
        reported,
    ]
    master = facility_codes(stints, population).groupBy(FACILITY).agg(F.count(F.lit(1)).alias("spellings"))
    for part in parts:
        master = master.join(part, FACILITY, "left")
    return master.select(FACILITY, "spellings", "facility_name", "facility_state",
                         F.endswith(F.col(FACILITY), F.lit(policy.holdroom_suffix)).alias("is_hold_room"),
                         "first_book_in", "last_book_in", F.coalesce("days", F.lit(0)).alias("days_reported"))


def run_facility_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map from codes as written to facilities, and the master table; return the master table."""
    stints, population = (tables.read_table(spark, data_dir, t) for t in ("detention_stints", "facility_population"))
    out = tables.new_run_dir(spark, "facilities")
    facility_codes(stints, population).write.parquet(f"{out}/facility_codes")
    return tables.sink_overwrite(facility_master(stints, population), f"{out}/facility_master")
