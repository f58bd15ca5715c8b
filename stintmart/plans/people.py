"""People followed through the records: arrests, detainers and detention in one line of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators import running
from stintmart.sources import tables

#: Events at the same instant come in this order: a transfer's book-out before its book-in.
EVENT_TYPES = ("arrest", "detainer", "book_out", "book_in")

PERSON_EVENT_TIMELINE_SQL = """
WITH u AS (SELECT * FROM detention_stints WHERE likely_duplicate = false),
e AS (SELECT unique_identifier, apprehension_date AS event_time, 0 AS k, apprehension_state AS state, NULL AS facility_code FROM arrests
      UNION SELECT unique_identifier, detainer_prepare_date, 1, facility_state, NULL FROM detainers
      UNION SELECT unique_identifier, book_out_date_time, 2, state, detention_facility_code FROM u WHERE book_out_date_time IS NOT NULL
      UNION SELECT unique_identifier, book_in_date_time, 3, state, detention_facility_code FROM u)
SELECT unique_identifier, row_number() OVER w AS event_no, event_time, ['arrest', 'detainer', 'book_out', 'book_in'][k + 1] AS event_type,
       state, facility_code, (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3600e6 AS hours_since_previous
FROM e WHERE unique_identifier IS NOT NULL
WINDOW w AS (PARTITION BY unique_identifier ORDER BY event_time, k, state NULLS FIRST, facility_code NULLS FIRST)"""


def person_events(arrests: DataFrame, detainers: DataFrame, stints: DataFrame) -> DataFrame:
    """(unique_identifier, event_time, type_no, state, facility_code), once each, of every known person."""
    u = m.filter_not_duplicate(stints)
    nowhere = F.lit(None).cast("string")

    def events(rows: DataFrame, time: str, kind: str, state: str, facility) -> DataFrame:
        return rows.select("unique_identifier", F.col(time).alias("event_time"), F.lit(EVENT_TYPES.index(kind)).alias("type_no"),
                           F.col(state).alias("state"), facility.alias("facility_code"))

    parts = [
        events(arrests, "apprehension_date", "arrest", "apprehension_state", nowhere),
        events(detainers, "detainer_prepare_date", "detainer", "facility_state", nowhere),
        events(u.where(F.col(m.BOOK_OUT).isNotNull()), m.BOOK_OUT, "book_out", "state", F.col(m.CODE)),
        events(u, m.BOOK_IN, "book_in", "state", F.col(m.CODE)),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("unique_identifier").isNotNull()).distinct()


def person_event_timeline(arrests: DataFrame, detainers: DataFrame, stints: DataFrame) -> DataFrame:
    """Every person's events, numbered in order, with the hours since the one before.

    Events are dealt out by person and time, so someone with very many of them
    is spread over tasks. As events are in order, the latest time so far is
    that of the event before.
    """
    order = ["event_time", "type_no", "state", "facility_code"]
    events = person_events(arrests, detainers, stints).withColumn("micros", iv.epoch_micros(F.col("event_time")))
    numbered = running.group_rank(events, ["unique_identifier"], order, "event_no")
    timed = running.running_aggregate(numbered, ["unique_identifier"], ["event_no"], "micros", "before", "max", exclusive=True)
    names = F.array(*[F.lit(t) for t in EVENT_TYPES])
    return timed.select(
        "unique_identifier", "event_no", "event_time", F.element_at(names, F.col("type_no") + 1).alias("event_type"), "state",
        "facility_code", iv.to_hours(F.col("micros") - F.col("before")).alias("hours_since_previous"))


def run_person_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_event_timeline(*(tables.read_table(spark, data_dir, n) for n in ("arrests", "detainers", "detention_stints")))
