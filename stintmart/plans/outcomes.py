"""What became of arrests: each custody stay is led back to the arrest before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators.running import running_aggregate
from stintmart.plans.stays import STAY, UNIQUE
from stintmart.sources import tables

ARREST_OUTCOMES_SQL = f"""{UNIQUE},
s AS (SELECT stay_ID, min(unique_identifier) AS p, min(book_in_date_time) AS i, max(book_out_date_time) AS o,
             bool_or(book_out_date_time IS NULL) AS is_open FROM u GROUP BY 1),
r AS (SELECT s.*, (SELECT max(detention_release_reason) FROM u WHERE u.stay_ID = s.stay_ID AND u.book_out_date_time = s.o) AS reason FROM s),
a AS (SELECT unique_identifier AS p, apprehension_date AS d, min(apprehension_state) AS state FROM arrests WHERE p IS NOT NULL GROUP BY 1, 2),
b AS (SELECT r.*, (SELECT max(d) FROM a WHERE a.p = r.p AND a.d <= r.i) AS d FROM r),
f AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY p, d ORDER BY i, stay_ID) = 1),
x AS (SELECT a.*, i, o, CASE WHEN stay_ID IS NULL THEN 'not_booked' WHEN is_open THEN 'held' ELSE 'released' END AS status, reason
      FROM a LEFT JOIN f ON a.p = f.p AND a.d = f.d)
SELECT CAST(date_trunc('month', d) AS date), state, status, CASE WHEN status = 'released' THEN reason END, count(*), count(DISTINCT p),
       avg(epoch_us(i) - epoch_us(d)) / 86400e6, avg(CASE WHEN status = 'released' THEN epoch_us(o) - epoch_us(i) END) / 86400e6
FROM x GROUP BY 1, 2, 3, 4"""
_NO_ARREST = -(2**62)


def arrest_outcomes(arrests: DataFrame, stints: DataFrame) -> DataFrame:
    """Per month and state of arrest: never booked, still held or released, why, and after how long.

    A stay follows from its person's latest arrest before it. Arrests and
    stays form one time line per person, scanned in order over many tasks;
    an arrest's outcome is the first stay that follows from it.
    """
    caught = arrests.where(F.col(m.PERSON).isNotNull()).groupBy(m.PERSON, "apprehension_date").agg(
        F.min("apprehension_state").alias("apprehension_state")).withColumn("at", iv.epoch_micros(F.col("apprehension_date")))
    # NULL is the smallest value in a structure: the last book-out brings its greatest known reason along.
    last = F.max(F.struct(m.BOOK_OUT, "detention_release_reason"))
    stays = m.filter_not_duplicate(stints).groupBy(STAY).agg(
        F.min(m.PERSON).alias(m.PERSON), F.min(m.BOOK_IN).alias("first_book_in"), F.max(F.col(m.BOOK_OUT).isNull()).alias("is_open"),
        last[m.BOOK_OUT].alias("last_book_out"), last["detention_release_reason"].alias("reason")).where(F.col(m.PERSON).isNotNull())
    line = stays.select("*", iv.epoch_micros(F.col("first_book_in")).alias("at"), F.lit(1).alias("turn"), F.lit(_NO_ARREST).alias("arrest")).unionByName(
        caught.select(m.PERSON, "at", F.lit(0).alias("turn"), F.col("at").alias("arrest")), allowMissingColumns=True)
    followed = running_aggregate(line, [m.PERSON], ["at", "turn"], "arrest", "latest", "max")
    first = followed.where((F.col("turn") == 1) & (F.col("latest") != _NO_ARREST)).groupBy(m.PERSON, F.col("latest").alias("at")).agg(
        F.min(F.struct("first_book_in", STAY, "is_open", "last_book_out", "reason")).alias("stay"))

    status = F.when(F.col("stay").isNull(), "not_booked").when(F.col("stay.is_open"), "held").otherwise("released")
    cases = caught.join(first, [m.PERSON, "at"], "left").select(
        m.PERSON, iv.month_start(F.col("apprehension_date")).alias("month"), "apprehension_state", status.alias("status"), "stay",
        iv.duration_micros(F.col("apprehension_date"), F.col("stay.first_book_in")).alias("waited"))
    released = F.col("status") == "released"
    held = F.when(released, iv.duration_micros(F.col("stay.first_book_in"), F.col("stay.last_book_out")))
    return cases.groupBy("month", "apprehension_state", "status", F.when(released, F.col("stay.reason")).alias("release_reason")).agg(
        F.count(F.lit(1)).alias("arrests"), F.count_distinct(m.PERSON).alias("people"),
        m.mean_days("waited").alias("average_days_to_booking"), iv.to_days(F.avg(held)).alias("average_days_held"))


def run_arrest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_outcomes(tables.read_table(spark, data_dir, "arrests"), tables.read_table(spark, data_dir, "detention_stints"))
