"""Stint filters and the aggregate expressions shared by the facility summaries.

Per-row quantities (duration, age, limit and period flags) are projected once
by ``with_stint_measures``; aggregates then refer to them by name. Distinct
counts restricted to a predicate are written ``count(DISTINCT x) FILTER (WHERE
p)``: Spark's distinct rewrite expands each row once per distinct column, not
once per predicate, so eleven filtered counts cost the same as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.policy import MICROS_PER_DAY, MICROS_PER_HOUR, Policy

CODE = "detention_facility_code"
PERSON = "unique_identifier"
STINT = "stint_id"
BOOK_IN = "book_in_date_time"
BOOK_OUT = "book_out_date_time"


def filter_not_duplicate(stints: DataFrame, flag: str = "likely_duplicate") -> DataFrame:
    """Rows whose duplicate flag is false; true and NULL are dropped. A text flag is parsed as a boolean."""
    return stints.where(F.col(flag).try_cast("boolean") == F.lit(False))


def unique_stints(stints: DataFrame) -> DataFrame:
    """Distinct rows of the stints that are not flagged as likely duplicates.

    Exact repeated rows are published copies of one record; removing them
    keeps row-weighted figures (means, sums, row counts) from double counting.
    """
    return filter_not_duplicate(stints).distinct()


def holdroom_predicate(code: Column, policy: Policy) -> Column:
    """Codes ending in the hold-room suffix, ignoring ASCII case."""
    suffix = policy.holdroom_suffix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return code.ilike("%" + suffix)


def filter_code_suffix(df: DataFrame, policy: Policy, code: str = CODE) -> DataFrame:
    return df.where(holdroom_predicate(F.col(code), policy))


def with_stint_measures(stints: DataFrame, policy: Policy) -> DataFrame:
    """Add ``dur`` (wall-clock microseconds), ``age`` and the limit, period and band flags."""
    dur = iv.duration_micros(F.col(BOOK_IN), F.col(BOOK_OUT))
    age = iv.age_at(F.col(BOOK_IN), F.col("birth_year"))
    df = stints.withColumn("dur", dur).withColumn("age", age)
    return df.select(
        "*",
        iv.is_child(F.col("age"), policy).alias("is_child"),
        iv.is_elderly(F.col("age"), policy).alias("is_elderly"),
        iv.before(F.col(BOOK_IN), policy.usage_split).alias("in_before_split"),
        iv.since(F.col(BOOK_IN), policy.usage_split).alias("in_since_split"),
        iv.before(F.col(BOOK_OUT), policy.waiver).alias("out_before_waiver"),
        iv.since(F.col(BOOK_OUT), policy.waiver).alias("out_since_waiver"),
        (F.col("dur") >= F.lit(policy.limit_12h)).alias("over_12h"),
        (F.col("dur") >= F.lit(policy.limit_72h)).alias("over_72h"),
        (F.col("dur") >= F.lit(policy.limit_7d)).alias("over_7d"),
        (F.col("dur") >= F.lit(policy.limit_30d)).alias("over_30d"),
    )


def count_distinct_where(col: str, predicate: str) -> Column:
    """``count(DISTINCT col) FILTER (WHERE predicate)``; the predicate is SQL over projected columns."""
    return F.expr(f"count(DISTINCT `{col}`) FILTER (WHERE {predicate})")


def unique_people() -> Column:
    return F.count_distinct(F.col(PERSON))


def share_with_prefix(col: str, prefix: str) -> Column:
    """Share of rows whose value starts with ``prefix``; NULL values count in the denominator as no."""
    return F.avg(F.when(F.col(col).startswith(prefix), 1).otherwise(0))


def share_equal(col: str, value: str) -> Column:
    """Share of rows exactly equal to ``value`` (case-sensitive); NULLs count as no."""
    return F.avg(F.when(F.col(col) == F.lit(value), 1).otherwise(0))


def mean_days(col: str = "dur") -> Column:
    return F.avg(F.col(col)) / F.lit(float(MICROS_PER_DAY))


def max_days(col: str = "dur") -> Column:
    return F.max(F.col(col)) / F.lit(float(MICROS_PER_DAY))


def mean_hours(col: str = "dur") -> Column:
    return F.avg(F.col(col)) / F.lit(float(MICROS_PER_HOUR))


def population_stats(population: DataFrame) -> DataFrame:
    """Mean and maximum reported head count per code as written; absent days are not zeros."""
    return population.groupBy(CODE).agg(
        F.avg("n_detained").alias("average_daily_population"),
        F.max("n_detained").alias("max_daily_population"),
        F.count_distinct("date").alias("days"),
    )
