"""Approximate dashboards: sketch-based distinct counts, quantiles and heavy hitters.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches merge partial aggregates, so each facility's
figure is computed map-side and only small sketches cross the shuffle, even
for the facility that holds a large share of all stints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.operators import metrics as m
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_HOUR, Policy
from stintmart.sources import tables


def approx_distinct_people_by_facility(stints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per code; repeats cannot change a distinct count, so no row removal."""
    s = m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull())
    return s.groupBy(m.CODE).agg(F.approx_count_distinct(m.PERSON, rsd).alias("people_estimate"))


def approx_length_of_stay_quantiles(stints: DataFrame, accuracy: int = 10_000,
                                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of stay hours per code.

    With ``accuracy`` a, the rank of each reported value is within n/a of the
    requested rank.
    """
    u = m.with_stint_measures(m.unique_stints(stints), policy)
    vals = u.where(F.col(m.CODE).isNotNull() & F.col("dur").isNotNull()).select(
        m.CODE, (F.col("dur") / F.lit(float(MICROS_PER_HOUR))).alias("hours")
    )
    q = vals.groupBy(m.CODE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(m.CODE, "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                    F.col("_q")[2].alias("p99_hours"))


def approx_heavy_facilities(stints: DataFrame, share: float = 0.01, rsd: float = 0.005) -> DataFrame:
    """Codes estimated to hold at least ``share`` of all distinct stints, with their estimated stint counts.

    One aggregation computes the per-code sketches and the overall sketch
    (``rollup``); the single overall row is then attached to every code.
    """
    s = m.filter_not_duplicate(stints)
    rolled = s.rollup(m.CODE).agg(
        F.approx_count_distinct(m.STINT, rsd).alias("stints_estimate"), F.grouping(m.CODE).alias("_total")
    )
    total = rolled.where(F.col("_total") == 1).select(F.col("stints_estimate").alias("_t"), F.lit(1).alias("_k"))
    codes = rolled.where((F.col("_total") == 0) & F.col(m.CODE).isNotNull()).withColumn("_k", F.lit(1))
    heavy = codes.join(F.broadcast(total), "_k").where(F.col("stints_estimate") >= F.lit(share) * F.col("_t"))
    return heavy.select(m.CODE, F.col("stints_estimate").cast("bigint"))


def run_approx_distinct_people_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_people_by_facility(tables.read_table(spark, data_dir, "detention_stints"))


def run_approx_length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_length_of_stay_quantiles(tables.read_table(spark, data_dir, "detention_stints"))


def run_approx_heavy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_facilities(tables.read_table(spark, data_dir, "detention_stints"))
