"""Structured Streaming over the stint change feed.

The feed arrives out of order and with redelivered messages, and every change
counts however late it is, so no watermark may drop rows. Each result keeps a
table of its own (``sources.deltas``), to which a micro-batch adds a summary
of its changes; nothing is read or rewritten while the stream runs. Summaries
merge to the same result in any order and however often they are repeated, so
a batch that Spark replays after a stop neither loses nor doubles anything.

* ``current_stints``: the snapshot and, per batch, each stint's last change;
* ``breach_alerts``: per stint, its last change so far and the earliest time a
  change put it over the 12-hour hold-room limit;
* ``change_log``: one row per distinct change for the daily counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.plans.changes import current_stints, distinct_changes, held_stints, last_changes, start_stints
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import deltas, tables

STATE_ORDER = ["published_at", "change_id"]
STATE_REST = [c for c in tables.CHANGE_SCHEMA.names if c not in ("stint_id", *STATE_ORDER)]
STATE_SCHEMA = T.StructType(
    [tables.CHANGE_SCHEMA["stint_id"]]
    + [tables.CHANGE_SCHEMA[c] for c in STATE_ORDER + STATE_REST]
    + [T.StructField("first_alert_at", T.TimestampNTZType())]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("stint_id", T.StringType()),
    ]
)


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as an unbounded stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(tables.CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def breach_alert_time(changes: DataFrame, policy: Policy = DEFAULT_POLICY):
    """``published_at`` of a change that leaves a hold-room stint at 12 hours or more, else NULL."""
    dur = iv.duration_micros(F.col(m.BOOK_IN), F.col(m.BOOK_OUT))
    qualifies = (
        F.col("change_type").isin("insert", "update")
        & m.holdroom_predicate(F.col(m.CODE), policy)
        & (dur >= F.lit(policy.limit_12h))
    )
    return F.when(qualifies, F.col("published_at"))


def summarize_changes(changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per stint: the last change among ``changes`` and the earliest qualifying alert time."""
    packed = F.max(F.struct(*[F.col(c) for c in STATE_ORDER + STATE_REST])).alias("_last")
    summary = (
        changes.withColumn("_alert", breach_alert_time(changes, policy))
        .groupBy("stint_id")
        .agg(packed, F.min("_alert").alias("first_alert_at"))
    )
    return summary.select("stint_id", *[F.col(f"_last.{c}").alias(c) for c in STATE_ORDER + STATE_REST],
                          "first_alert_at")


def summarize_states(states: DataFrame) -> DataFrame:
    """Combine state rows of the same stint: the later last change wins, the earliest alert time is kept."""
    packed = F.max(F.struct(*[F.col(c) for c in STATE_ORDER + STATE_REST])).alias("_last")
    merged = states.groupBy("stint_id").agg(packed, F.min("first_alert_at").alias("first_alert_at"))
    return merged.select("stint_id", *[F.col(f"_last.{c}").alias(c) for c in STATE_ORDER + STATE_REST],
                         "first_alert_at")


def breach_table(spark: SparkSession, path: str) -> deltas.DeltaTable:
    return deltas.DeltaTable(spark, path, STATE_SCHEMA, summarize_states)


def breach_alerts(table: deltas.DeltaTable, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stints whose last change leaves them over the limit, and when a change first did."""
    dur = iv.duration_micros(F.col(m.BOOK_IN), F.col(m.BOOK_OUT))
    state = table.read()
    return state.where(breach_alert_time(state, policy).isNotNull()).select(
        "stint_id", m.CODE, m.BOOK_IN, m.BOOK_OUT, iv.to_hours(dur).alias("hours"), "first_alert_at"
    )


def log_table(spark: SparkSession, path: str) -> deltas.DeltaTable:
    return deltas.DeltaTable(spark, path, LOG_SCHEMA, distinct_changes)


def log_rows(changes: DataFrame) -> DataFrame:
    return distinct_changes(changes).select("change_id", F.to_date("published_at").alias("date"), "change_type", "stint_id")


def daily_counts(table: deltas.DeltaTable) -> DataFrame:
    """Distinct changes, and the stints they concern, per day of publication and type."""
    return table.read().groupBy("date", "change_type").agg(
        F.count_distinct("change_id").alias("changes"), F.count_distinct("stint_id").alias("stints")
    )


def follow(spark: SparkSession, source: str, work_dir: str, table: deltas.DeltaTable,
           summary: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None) -> None:
    """Add a summary of everything new in ``source`` to ``table`` and stop; a later call with the same folder goes on from there."""
    query = (
        change_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, n: table.add(summary(batch), f"{n:012d}"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- runners -------------------------------------------------------------------------------------


def _source(data_dir: str) -> str:
    """The feed's files (a glob, so a single published file streams as well as a landing folder)."""
    return f"{data_dir.rstrip('/')}/stint_changes*.parquet"


def run_stream_current_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    work = tables.new_run_dir(spark, "stream_current_stints")
    table = held_stints(spark, f"{work}/current_stints")
    start_stints(table, tables.read_table(spark, data_dir, "detention_stints"))
    follow(spark, _source(data_dir), work, table, last_changes)
    return current_stints(table)


def run_stream_hold_room_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = tables.new_run_dir(spark, "stream_breach_alerts")
    table = breach_table(spark, f"{work}/breach_alerts")
    follow(spark, _source(data_dir), work, table, summarize_changes)
    return breach_alerts(table)


def run_stream_change_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    work = tables.new_run_dir(spark, "stream_change_counts")
    table = log_table(spark, f"{work}/change_log")
    follow(spark, _source(data_dir), work, table, log_rows)
    return daily_counts(table)


STREAM_CHANGE_COUNTS_DAILY_SQL = """
SELECT CAST(published_at AS DATE) AS date, change_type, count(DISTINCT change_id) AS changes,
       count(DISTINCT stint_id) AS stints
FROM stint_changes GROUP BY 1, 2"""

STREAM_HOLD_ROOM_BREACH_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM stint_changes),
q AS (SELECT *, coalesce(change_type IN ('insert', 'update') AND detention_facility_code ILIKE '%HOLD'
              AND epoch_us(book_out_date_time) - epoch_us(book_in_date_time) >= 12 * 3600e6, false) AS ok FROM c),
l AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY stint_id ORDER BY published_at DESC, change_id DESC) = 1),
f AS (SELECT stint_id, min(published_at) AS first_alert_at FROM q WHERE ok GROUP BY 1)
SELECT l.stint_id, l.detention_facility_code, l.book_in_date_time, l.book_out_date_time,
       (epoch_us(l.book_out_date_time) - epoch_us(l.book_in_date_time)) / 3600e6 AS hours, f.first_alert_at
FROM l JOIN f USING (stint_id) WHERE l.ok"""
