"""Facility, state and hold-room reports over the unique stints.

"Unique stints" are the distinct rows of ``detention_stints`` not flagged as
likely duplicates (``operators.metrics.unique_stints``). Removing exact
repeats costs a shuffle of whole rows, so reports whose every figure is a
distinct count, a minimum or a maximum skip it: repeated rows cannot change
those figures. Reports with means, sums or one output row per input row use
the distinct rows.

Each report has a DuckDB statement beside it stating the same result over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators.running import running_aggregate
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_HOUR, Policy
from stintmart.sources import tables

UNIQUE_SQL = "WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false)"
DUR_SQL = "(epoch_us(book_out_date_time) - epoch_us(book_in_date_time))"
HOLD_SQL = "detention_facility_code ILIKE '%HOLD'"


def _measured(stints: DataFrame, policy: Policy, distinct: bool) -> DataFrame:
    base = m.unique_stints(stints) if distinct else m.filter_not_duplicate(stints)
    return m.with_stint_measures(base, policy)


def _hours(col: str = "dur"):
    return F.col(col) / F.lit(float(MICROS_PER_HOUR))


# ---- facility_usage_monthly ----------------------------------------------------------------------

FACILITY_USAGE_MONTHLY_SQL = f"""{UNIQUE_SQL}
SELECT detention_facility_code, CAST(date_trunc('month', book_in_date_time) AS DATE) AS month,
       count(DISTINCT stint_id) AS stints, count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) FILTER (WHERE book_out_date_time IS NULL) AS open_stints,
       avg({DUR_SQL}) / 3600e6 AS average_hours
FROM u GROUP BY 1, 2"""


def facility_usage_monthly(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per code (NULL a group) and book-in month: stints, people, open stints and mean stay in hours."""
    s = _measured(stints, policy, distinct=True).withColumn("is_open", F.col(m.BOOK_OUT).isNull())
    return s.groupBy(m.CODE, iv.month_start(F.col(m.BOOK_IN)).alias("month")).agg(
        F.count_distinct(m.STINT).alias("stints"),
        m.unique_people().alias("people"),
        m.count_distinct_where(m.STINT, "is_open").alias("open_stints"),
        m.mean_hours().alias("average_hours"),
    )


# ---- length_of_stay_percentiles ------------------------------------------------------------------

LENGTH_OF_STAY_PERCENTILES_SQL = f"""{UNIQUE_SQL},
h AS (SELECT detention_facility_code AS code, {DUR_SQL} / 3600e6 AS hours FROM u
      WHERE detention_facility_code IS NOT NULL AND book_out_date_time IS NOT NULL),
r AS (SELECT code, hours, row_number() OVER (PARTITION BY code ORDER BY hours) AS k,
             count(*) OVER (PARTITION BY code) AS n FROM h)
SELECT code AS detention_facility_code, max(n) AS n,
       max(hours) FILTER (WHERE k = (50 * n + 99) // 100) AS p50_hours,
       max(hours) FILTER (WHERE k = (90 * n + 99) // 100) AS p90_hours,
       max(hours) FILTER (WHERE k = (99 * n + 99) // 100) AS p99_hours,
       max(hours) AS max_hours
FROM r GROUP BY code"""


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per group: the k-th smallest value, k = ceil(p/100 * n).

    Equal values are counted before anything is ranked, so a value that very
    many rows share is one row of the ranking. The running counts stay
    balanced when one group holds most values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    upto = running_aggregate(counts, [group], [value], "_rows", "_upto")
    sizes = upto.groupBy(group).agg(F.max("_upto").alias("n"), F.max(value).alias("max"))

    def at(percent: int) -> Column:
        rank = ((F.lit(percent) * F.col("n") + 99) / 100).cast("bigint")
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_rows") < rank), F.col(value))).alias(f"p{percent}")

    return upto.join(sizes, group).groupBy(group, "n", "max").agg(*[at(p) for p in percents])


def length_of_stay_percentiles(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact median, 90th, 99th percentile (nearest rank) and maximum stay in hours per code."""
    s = _measured(stints, policy, distinct=True)
    vals = s.where(F.col(m.CODE).isNotNull() & F.col("dur").isNotNull()).select(
        m.CODE, _hours().alias("hours")
    )
    p = nearest_rank_percentiles(vals, m.CODE, "hours")
    return p.select(
        m.CODE, "n", F.col("p50").alias("p50_hours"), F.col("p90").alias("p90_hours"),
        F.col("p99").alias("p99_hours"), F.col("max").alias("max_hours"),
    )


# ---- age_cohorts_monthly -------------------------------------------------------------------------

AGE_COHORTS_MONTHLY_SQL = f"""{UNIQUE_SQL}
SELECT detention_facility_code, CAST(date_trunc('month', book_in_date_time) AS DATE) AS month,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT unique_identifier) FILTER (WHERE year(book_in_date_time) - birth_year < 18) AS children,
       count(DISTINCT unique_identifier) FILTER (WHERE year(book_in_date_time) - birth_year > 70) AS elderly,
       count(DISTINCT unique_identifier) FILTER (WHERE birth_year IS NULL) AS unknown_age
FROM u WHERE detention_facility_code IS NOT NULL GROUP BY 1, 2"""


def age_cohorts_monthly(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct people, children, elderly and people of unknown age per code and book-in month."""
    s = _measured(stints, policy, distinct=False).where(F.col(m.CODE).isNotNull())
    s = s.withColumn("unknown_age", F.col("birth_year").isNull())
    return s.groupBy(m.CODE, iv.month_start(F.col(m.BOOK_IN)).alias("month")).agg(
        m.unique_people().alias("people"),
        m.count_distinct_where(m.PERSON, "is_child").alias("children"),
        m.count_distinct_where(m.PERSON, "is_elderly").alias("elderly"),
        m.count_distinct_where(m.PERSON, "unknown_age").alias("unknown_age"),
    )


# ---- release_reason_counts -----------------------------------------------------------------------

RELEASE_REASON_COUNTS_SQL = f"""{UNIQUE_SQL}
SELECT detention_facility_code, detention_release_reason,
       count(DISTINCT stint_id) AS stints, count(DISTINCT unique_identifier) AS people
FROM u WHERE book_out_date_time IS NOT NULL AND detention_facility_code IS NOT NULL GROUP BY 1, 2"""


def release_reason_counts(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Closed stints and people per code and release reason (as written, NULL a value)."""
    s = m.filter_not_duplicate(stints).where(F.col(m.BOOK_OUT).isNotNull() & F.col(m.CODE).isNotNull())
    return s.groupBy(m.CODE, "detention_release_reason").agg(
        F.count_distinct(m.STINT).alias("stints"), m.unique_people().alias("people")
    )


# ---- bond_summary_by_state -----------------------------------------------------------------------

BOND_SUMMARY_BY_STATE_SQL = f"""{UNIQUE_SQL}
SELECT state, count(DISTINCT stint_id) AS bonded_stints, sum(bond_posted_amount) AS total_bond,
       avg(bond_posted_amount) AS average_bond, max(bond_posted_amount) AS max_bond,
       min(bond_posted_date) AS first_bond_date, max(bond_posted_date) AS last_bond_date
FROM u WHERE bond_posted_amount IS NOT NULL GROUP BY 1"""


def bond_summary_by_state(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bonded stints and the total, mean and largest bond per state (NULL a group)."""
    s = m.unique_stints(stints).where(F.col("bond_posted_amount").isNotNull())
    return s.groupBy("state").agg(
        F.count_distinct(m.STINT).alias("bonded_stints"),
        F.sum("bond_posted_amount").alias("total_bond"),
        F.avg("bond_posted_amount").alias("average_bond"),
        F.max("bond_posted_amount").alias("max_bond"),
        F.min("bond_posted_date").alias("first_bond_date"),
        F.max("bond_posted_date").alias("last_bond_date"),
    )


# ---- state_detention_summary ---------------------------------------------------------------------

STATE_DETENTION_SUMMARY_SQL = f"""{UNIQUE_SQL}
SELECT state, count(DISTINCT detention_facility_code) AS facilities, count(DISTINCT stint_id) AS stints,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT stint_id) FILTER (WHERE {HOLD_SQL}) AS hold_room_stints,
       avg({DUR_SQL}) / 86400e6 AS average_days
FROM u GROUP BY 1"""


def state_detention_summary(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per state (NULL a group): facilities, stints, people, hold-room stints and mean stay in days."""
    s = _measured(stints, policy, distinct=True).withColumn(
        "in_hold_room", m.holdroom_predicate(F.col(m.CODE), policy)
    )
    return s.groupBy("state").agg(
        F.count_distinct(m.CODE).alias("facilities"),
        F.count_distinct(m.STINT).alias("stints"),
        m.unique_people().alias("people"),
        m.count_distinct_where(m.STINT, "in_hold_room").alias("hold_room_stints"),
        m.mean_days().alias("average_days"),
    )


# ---- country_mix_by_facility ---------------------------------------------------------------------

COUNTRY_MIX_BY_FACILITY_SQL = f"""{UNIQUE_SQL},
c AS (SELECT detention_facility_code, citizenship_country, count(DISTINCT unique_identifier) AS people,
             count(DISTINCT stint_id) AS stints
      FROM u WHERE detention_facility_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT detention_facility_code, count(DISTINCT stint_id) AS total FROM u
      WHERE detention_facility_code IS NOT NULL GROUP BY 1)
SELECT c.detention_facility_code, citizenship_country, people, stints, stints / total AS share_of_facility_stints
FROM c JOIN t USING (detention_facility_code)"""


def country_mix_by_facility(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """People and stints per code and citizenship country, with the country's share of the code's stints."""
    s = m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull())
    mix = s.groupBy(m.CODE, "citizenship_country").agg(
        m.unique_people().alias("people"), F.count_distinct(m.STINT).alias("stints")
    )
    totals = s.groupBy(m.CODE).agg(F.count_distinct(m.STINT).alias("_total"))
    return mix.join(totals, m.CODE).select(
        m.CODE, "citizenship_country", "people", "stints",
        (F.col("stints") / F.col("_total")).alias("share_of_facility_stints"),
    )


# ---- top_facilities_by_people --------------------------------------------------------------------

TOP_FACILITIES_BY_PEOPLE_SQL = f"""{UNIQUE_SQL},
p AS (SELECT detention_facility_code, count(DISTINCT unique_identifier) AS people FROM u
      WHERE detention_facility_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY people DESC, detention_facility_code) AS INTEGER) AS rank,
       detention_facility_code, people
FROM p QUALIFY rank <= 20"""


def top_facilities_by_people(stints: DataFrame, policy: Policy = DEFAULT_POLICY, k: int = 20) -> DataFrame:
    """The ``k`` codes holding the most distinct people; ties by code; ranks 1..k without gaps.

    The per-code counts are one row per facility, so the final ordering runs
    over a table bounded by the number of facilities.
    """
    s = m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull())
    people = s.groupBy(m.CODE).agg(m.unique_people().alias("people"))
    top = people.orderBy(F.desc("people"), F.asc(m.CODE)).limit(k)
    w = Window.orderBy(F.desc("people"), F.asc(m.CODE))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), m.CODE, "people")


# ---- open_stints_by_facility ---------------------------------------------------------------------

OPEN_STINTS_BY_FACILITY_SQL = f"""{UNIQUE_SQL}
SELECT detention_facility_code, count(DISTINCT stint_id) AS open_stints,
       count(DISTINCT unique_identifier) AS people, min(book_in_date_time) AS oldest_book_in,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(min(book_in_date_time))) / 86400e6 AS max_open_days
FROM u WHERE book_out_date_time IS NULL AND book_in_date_time < TIMESTAMP '2026-01-01 00:00:00'
  AND detention_facility_code IS NOT NULL
GROUP BY 1"""


def open_stints_by_facility(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stints still open at ``policy.open_as_of`` per code, and how long the oldest has lasted in days."""
    as_of = iv.ts_literal(policy.open_as_of)
    s = m.filter_not_duplicate(stints).where(
        F.col(m.BOOK_OUT).isNull() & (F.col(m.BOOK_IN) < as_of) & F.col(m.CODE).isNotNull()
    )
    agg = s.groupBy(m.CODE).agg(
        F.count_distinct(m.STINT).alias("open_stints"),
        m.unique_people().alias("people"),
        F.min(m.BOOK_IN).alias("oldest_book_in"),
    )
    return agg.withColumn("max_open_days", iv.to_days(iv.duration_micros(F.col("oldest_book_in"), as_of)))


# ---- arrests_monthly_by_state --------------------------------------------------------------------

ARRESTS_MONTHLY_BY_STATE_SQL = """
SELECT CAST(date_trunc('month', apprehension_date) AS DATE) AS month, apprehension_state,
       count(*) AS arrests, count(DISTINCT unique_identifier) AS people,
       count(*) FILTER (WHERE apprehension_criminality LIKE '1%') AS with_prior_conviction
FROM arrests GROUP BY 1, 2"""


def arrests_monthly_by_state(arrests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Arrests (rows, repeats counted), distinct people and those with criminality prefix 1, per month and state."""
    return arrests.groupBy(iv.month_start(F.col("apprehension_date")).alias("month"), "apprehension_state").agg(
        F.count(F.lit(1)).alias("arrests"),
        m.unique_people().alias("people"),
        F.count_if(F.col("apprehension_criminality").startswith(policy.prior_conviction_prefix)).alias(
            "with_prior_conviction"
        ),
    )


# ---- hold_room_breach_stints ---------------------------------------------------------------------

HOLD_ROOM_BREACH_STINTS_SQL = f"""{UNIQUE_SQL},
h AS (SELECT *, {DUR_SQL} AS dur, year(book_in_date_time) - birth_year AS age FROM u WHERE {HOLD_SQL})
SELECT stint_id, unique_identifier, detention_facility_code, detention_facility, state,
       book_in_date_time, book_out_date_time, dur / 3600e6 AS hours,
       book_out_date_time < TIMESTAMP '2025-06-24 00:00:00' AS before_waiver,
       dur >= 72 * 3600e6 AS over_72_hours,
       dur >= 72 * 3600e6 AND book_out_date_time >= TIMESTAMP '2025-06-24 00:00:00' AS over_72_hours_post_waiver,
       age, coalesce(age < 18, false) AS child, coalesce(age > 70, false) AS elderly
FROM h WHERE dur >= 12 * 3600e6"""


def hold_room_breach_stints(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every unique hold-room stint row that reached the 12-hour limit, with waiver, 72-hour and age flags."""
    s = _measured(m.filter_code_suffix(stints, policy), policy, distinct=True).where(F.col("over_12h"))
    return s.select(
        m.STINT, m.PERSON, m.CODE, "detention_facility", "state", m.BOOK_IN, m.BOOK_OUT,
        _hours().alias("hours"),
        F.col("out_before_waiver").alias("before_waiver"),
        F.col("over_72h").alias("over_72_hours"),
        (F.col("over_72h") & F.col("out_since_waiver")).alias("over_72_hours_post_waiver"),
        "age",
        F.coalesce(F.col("is_child"), F.lit(False)).alias("child"),
        F.coalesce(F.col("is_elderly"), F.lit(False)).alias("elderly"),
    )


# ---- hold_room_breaches_monthly ------------------------------------------------------------------

HOLD_ROOM_BREACHES_MONTHLY_SQL = f"""{UNIQUE_SQL},
h AS (SELECT *, {DUR_SQL} AS dur FROM u WHERE {HOLD_SQL} AND book_out_date_time IS NOT NULL)
SELECT detention_facility_code, CAST(date_trunc('month', book_out_date_time) AS DATE) AS month,
       count(DISTINCT stint_id) AS stints,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 12 * 3600e6) AS over_12_hours,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6) AS over_72_hours,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 168 * 3600e6) AS over_7_days,
       count(DISTINCT unique_identifier) AS people
FROM h GROUP BY 1, 2"""


def hold_room_breaches_monthly(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per hold-room code as written and book-out month: closed stints and those reaching 12 h, 72 h, 7 days."""
    s = _measured(m.filter_code_suffix(stints, policy), policy, distinct=False).where(F.col(m.BOOK_OUT).isNotNull())
    cd = m.count_distinct_where
    return s.groupBy(m.CODE, iv.month_start(F.col(m.BOOK_OUT)).alias("month")).agg(
        F.count_distinct(m.STINT).alias("stints"),
        cd(m.STINT, "over_12h").alias("over_12_hours"),
        cd(m.STINT, "over_72h").alias("over_72_hours"),
        cd(m.STINT, "over_7d").alias("over_7_days"),
        m.unique_people().alias("people"),
    )


# ---- breaches_by_state ---------------------------------------------------------------------------

BREACHES_BY_STATE_SQL = f"""{UNIQUE_SQL},
h AS (SELECT *, {DUR_SQL} AS dur FROM u WHERE {HOLD_SQL})
SELECT state, count(DISTINCT detention_facility_code) AS hold_rooms, count(DISTINCT stint_id) AS stints,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 12 * 3600e6
           AND book_out_date_time < TIMESTAMP '2025-06-24 00:00:00') AS over_12_hours_before_waiver,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6) AS over_72_hours,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6
           AND book_out_date_time >= TIMESTAMP '2025-06-24 00:00:00') AS over_72_hours_post_waiver
FROM h GROUP BY 1"""


def breaches_by_state(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hold-room use and time-limit breaches before and after the waiver, per state (NULL a group)."""
    s = _measured(m.filter_code_suffix(stints, policy), policy, distinct=False)
    cd = m.count_distinct_where
    return s.groupBy("state").agg(
        F.count_distinct(m.CODE).alias("hold_rooms"),
        F.count_distinct(m.STINT).alias("stints"),
        cd(m.STINT, "over_12h AND out_before_waiver").alias("over_12_hours_before_waiver"),
        cd(m.STINT, "over_72h").alias("over_72_hours"),
        cd(m.STINT, "over_72h AND out_since_waiver").alias("over_72_hours_post_waiver"),
    )


# ---- waiver_period_comparison --------------------------------------------------------------------

WAIVER_PERIOD_COMPARISON_SQL = f"""{UNIQUE_SQL},
h AS (SELECT *, {DUR_SQL} AS dur,
             CASE WHEN book_out_date_time < TIMESTAMP '2025-06-24 00:00:00' THEN 'before' ELSE 'after' END AS period
      FROM u WHERE {HOLD_SQL} AND book_out_date_time IS NOT NULL),
a AS (SELECT period, count(DISTINCT stint_id) AS stints,
             count(DISTINCT stint_id) FILTER (WHERE dur >= 12 * 3600e6) AS over_12_hours,
             count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6) AS over_72_hours,
             avg(dur) / 3600e6 AS average_hours
      FROM h GROUP BY 1),
p AS (SELECT * FROM (VALUES ('before'), ('after')) t(period))
SELECT p.period, coalesce(stints, 0) AS stints, coalesce(over_12_hours, 0) AS over_12_hours,
       over_12_hours / stints AS share_over_12_hours, coalesce(over_72_hours, 0) AS over_72_hours,
       over_72_hours / stints AS share_over_72_hours, average_hours
FROM p LEFT JOIN a USING (period)"""


def waiver_period_comparison(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Closed hold-room stints before and after the waiver: counts, breach shares and mean hours.

    Both periods are always reported; one without stints has zero counts and
    NULL shares and mean.
    """
    s = _measured(m.filter_code_suffix(stints, policy), policy, distinct=True).where(F.col(m.BOOK_OUT).isNotNull())
    s = s.withColumn("is_before", F.col("out_before_waiver"))
    cd = m.count_distinct_where
    row = s.agg(
        cd(m.STINT, "is_before").alias("b_stints"),
        cd(m.STINT, "is_before AND over_12h").alias("b_12"),
        cd(m.STINT, "is_before AND over_72h").alias("b_72"),
        F.avg(F.when(F.col("is_before"), F.col("dur"))).alias("b_avg"),
        cd(m.STINT, "NOT is_before").alias("a_stints"),
        cd(m.STINT, "NOT is_before AND over_12h").alias("a_12"),
        cd(m.STINT, "NOT is_before AND over_72h").alias("a_72"),
        F.avg(F.when(~F.col("is_before"), F.col("dur"))).alias("a_avg"),
    )
    periods = []
    for tag, label in (("b", "before"), ("a", "after")):
        n = F.col(f"{tag}_stints")

        def share(c, n=n):
            return F.when(n > 0, F.col(c) / n)

        periods.append(F.struct(
            F.lit(label).alias("period"), n.alias("stints"), F.col(f"{tag}_12").alias("over_12_hours"),
            share(f"{tag}_12").alias("share_over_12_hours"), F.col(f"{tag}_72").alias("over_72_hours"),
            share(f"{tag}_72").alias("share_over_72_hours"),
            (F.col(f"{tag}_avg") / F.lit(float(MICROS_PER_HOUR))).alias("average_hours"),
        ))
    return row.select(F.explode(F.array(*periods)).alias("p")).select("p.*")


# ---- children_in_hold_rooms ----------------------------------------------------------------------

CHILDREN_IN_HOLD_ROOMS_SQL = f"""{UNIQUE_SQL},
h AS (SELECT *, year(book_in_date_time) - birth_year AS age FROM u WHERE {HOLD_SQL})
SELECT stint_id, unique_identifier, detention_facility_code, book_in_date_time, book_out_date_time, age,
       CASE WHEN age < 18 THEN 'child' ELSE 'elderly' END AS band, {DUR_SQL} / 3600e6 AS hours
FROM h WHERE age < 18 OR age > 70"""


def children_in_hold_rooms(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every unique hold-room stint row of a child (age < 18) or an elderly person (age > 70)."""
    s = _measured(m.filter_code_suffix(stints, policy), policy, distinct=True)
    s = s.where(F.col("is_child") | F.col("is_elderly"))
    return s.select(
        m.STINT, m.PERSON, m.CODE, m.BOOK_IN, m.BOOK_OUT, "age",
        F.when(F.col("is_child"), F.lit("child")).otherwise(F.lit("elderly")).alias("band"),
        _hours().alias("hours"),
    )


# ---- length_of_stay_histogram --------------------------------------------------------------------

LENGTH_OF_STAY_HISTOGRAM_SQL = f"""{UNIQUE_SQL},
b AS (SELECT detention_facility_code, stint_id,
             CASE WHEN book_out_date_time IS NULL THEN 'open'
                  WHEN {DUR_SQL} < 0 THEN 'negative'
                  WHEN {DUR_SQL} < 12 * 3600e6 THEN 'under_12h'
                  WHEN {DUR_SQL} < 72 * 3600e6 THEN '12h_to_72h'
                  WHEN {DUR_SQL} < 168 * 3600e6 THEN '72h_to_7d'
                  WHEN {DUR_SQL} < 720 * 3600e6 THEN '7d_to_30d'
                  ELSE '30d_plus' END AS band
      FROM u WHERE detention_facility_code IS NOT NULL)
SELECT detention_facility_code, band, count(DISTINCT stint_id) AS stints FROM b GROUP BY 1, 2"""


def stay_band(dur, policy: Policy = DEFAULT_POLICY):
    """Stay-length band at the limits of the detention standards; ``open`` without a book-out."""
    return (
        F.when(dur.isNull(), F.lit("open"))
        .when(dur < 0, F.lit("negative"))
        .when(dur < policy.limit_12h, F.lit("under_12h"))
        .when(dur < policy.limit_72h, F.lit("12h_to_72h"))
        .when(dur < policy.limit_7d, F.lit("72h_to_7d"))
        .when(dur < policy.limit_30d, F.lit("7d_to_30d"))
        .otherwise(F.lit("30d_plus"))
    )


def length_of_stay_histogram(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct stints per code and stay-length band."""
    s = _measured(stints, policy, distinct=False).where(F.col(m.CODE).isNotNull())
    return s.groupBy(m.CODE, stay_band(F.col("dur"), policy).alias("band")).agg(
        F.count_distinct(m.STINT).alias("stints")
    )


# ---- runners -------------------------------------------------------------------------------------


def _stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "detention_stints")


def run_facility_usage_monthly(spark, data_dir):
    return facility_usage_monthly(_stints(spark, data_dir))


def run_length_of_stay_percentiles(spark, data_dir):
    return length_of_stay_percentiles(_stints(spark, data_dir))


def run_age_cohorts_monthly(spark, data_dir):
    return age_cohorts_monthly(_stints(spark, data_dir))


def run_release_reason_counts(spark, data_dir):
    return release_reason_counts(_stints(spark, data_dir))


def run_bond_summary_by_state(spark, data_dir):
    return bond_summary_by_state(_stints(spark, data_dir))


def run_state_detention_summary(spark, data_dir):
    return state_detention_summary(_stints(spark, data_dir))


def run_country_mix_by_facility(spark, data_dir):
    return country_mix_by_facility(_stints(spark, data_dir))


def run_top_facilities_by_people(spark, data_dir):
    return top_facilities_by_people(_stints(spark, data_dir))


def run_open_stints_by_facility(spark, data_dir):
    return open_stints_by_facility(_stints(spark, data_dir))


def run_arrests_monthly_by_state(spark, data_dir):
    return arrests_monthly_by_state(tables.read_table(spark, data_dir, "arrests"))


def run_hold_room_breach_stints(spark, data_dir):
    return hold_room_breach_stints(_stints(spark, data_dir))


def run_hold_room_breaches_monthly(spark, data_dir):
    return hold_room_breaches_monthly(_stints(spark, data_dir))


def run_breaches_by_state(spark, data_dir):
    return breaches_by_state(_stints(spark, data_dir))


def run_waiver_period_comparison(spark, data_dir):
    return waiver_period_comparison(_stints(spark, data_dir))


def run_children_in_hold_rooms(spark, data_dir):
    return children_in_hold_rooms(_stints(spark, data_dir))


def run_length_of_stay_histogram(spark, data_dir):
    return length_of_stay_histogram(_stints(spark, data_dir))
