"""Reviews of stints that single rows do not show: long confinements, families held together, people singled out.

All start from the unflagged stints. Exact copies of a row change none of the
results, so they are removed only where rows would otherwise be paired twice.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators.running import running_aggregate
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_HOUR, Policy
from stintmart.sources import tables

COUNTRY = "citizenship_country"
_HOLD_ROOM_ROWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false
           AND detention_facility_code ILIKE '%HOLD' AND unique_identifier IS NOT NULL)"""

# ---- hold_room_confinements ----------------------------------------------------------------------

HOLD_ROOM_CONFINEMENTS_SQL = f"""{_HOLD_ROOM_ROWS_SQL},
n AS (SELECT unique_identifier AS p, book_in_date_time AS a, book_out_date_time AS b, stint_id, detention_facility_code AS c,
             coalesce(a > max(b) OVER (PARTITION BY p ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
      FROM r WHERE book_out_date_time > book_in_date_time),
g AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY p ORDER BY a, b, begins DESC ROWS UNBOUNDED PRECEDING) AS k FROM n),
f AS (SELECT p, min(a) AS started, max(b) AS ended, epoch_us(max(b)) - epoch_us(min(a)) AS lasted, count(DISTINCT stint_id) AS stints,
             count(DISTINCT c) AS rooms, max(epoch_us(b) - epoch_us(a)) AS longest FROM g GROUP BY p, k),
l AS (SELECT *, CASE WHEN ended < TIMESTAMP '2025-06-24' THEN 12 ELSE 72 END * 3600000000 AS most FROM f)
SELECT p, started, ended, lasted / 3600e6, stints, rooms, longest / 3600e6, longest < most FROM l WHERE lasted >= most"""


def hold_room_confinements(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unbroken times that a person spent in hold rooms, where they reach the limit in force when they ended.

    Stints that overlap or follow each other without a gap count as one time,
    so a person moved from one hold room to the next is found although no
    single stint is too long (``hidden``). Two ordered scans, spread over many
    tasks whatever a person's number of stints, find where each time begins.
    """
    rows = m.filter_code_suffix(m.filter_not_duplicate(stints), policy).where(
        F.col(m.PERSON).isNotNull() & (F.col(m.BOOK_OUT) > F.col(m.BOOK_IN))
    ).select(m.PERSON, m.STINT, m.CODE, m.BOOK_IN, m.BOOK_OUT,
             iv.epoch_micros(F.col(m.BOOK_IN)).alias("a"), iv.epoch_micros(F.col(m.BOOK_OUT)).alias("b"))
    seen = running_aggregate(rows, [m.PERSON], ["a", "b"], "b", "until", "max", exclusive=True)
    continues = F.coalesce(F.col("a") <= F.col("until"), F.lit(False))
    # A row that continues a time takes the latest beginning before it; of equal rows the beginning comes first.
    marked = seen.withColumn("later", continues.cast("int")).withColumn("begin", F.when(continues, F.lit(-2**62)).otherwise(F.col("a")))
    begun = running_aggregate(marked, [m.PERSON], ["a", "b", "later"], "begin", "start", "max")
    times = begun.groupBy(m.PERSON, "start").agg(
        F.min(m.BOOK_IN).alias("started_at"), F.max(m.BOOK_OUT).alias("ended_at"), (F.max("b") - F.min("a")).alias("lasted"),
        F.count_distinct(m.STINT).alias("stints"), F.count_distinct(m.CODE).alias("hold_rooms"), F.max(F.col("b") - F.col("a")).alias("longest"))
    limit = F.when(iv.before(F.col("ended_at"), policy.waiver), policy.limit_12h).otherwise(policy.limit_72h)
    return times.where(F.col("lasted") >= limit).select(
        m.PERSON, "started_at", "ended_at", iv.to_hours(F.col("lasted")).alias("hours"), "stints", "hold_rooms",
        iv.to_hours(F.col("longest")).alias("longest_stint_hours"), (F.col("longest") < limit).alias("hidden"))


# ---- possible_families_in_hold_rooms -------------------------------------------------------------

POSSIBLE_FAMILIES_SQL = f"""{_HOLD_ROOM_ROWS_SQL},
a AS (SELECT *, year(book_in_date_time) - birth_year AS age FROM r)
SELECT DISTINCT c.detention_facility_code, c.citizenship_country, c.unique_identifier, w.unique_identifier, c.book_in_date_time, w.book_in_date_time
FROM a c JOIN a w ON c.detention_facility_code = w.detention_facility_code AND c.citizenship_country = w.citizenship_country
 AND c.unique_identifier <> w.unique_identifier AND abs(epoch_us(c.book_in_date_time) - epoch_us(w.book_in_date_time)) <= 3600000000
WHERE c.age < 18 AND w.age >= 18 AND w.gender = 'Female'"""


def possible_families(stints: DataFrame, minutes: int = 60, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Children and women of one citizenship booked into the same hold room at most ``minutes`` apart.

    Rows meet by room, citizenship and a stretch of time as long as the
    allowed distance, so a busy room is spread over its whole history and only
    neighbours in time are compared.
    """
    width = max(1, minutes * MICROS_PER_HOUR // 60)
    key = [m.CODE, COUNTRY]
    rows = m.filter_code_suffix(m.filter_not_duplicate(stints), policy).withColumn("age", iv.age_at(F.col(m.BOOK_IN), F.col("birth_year")))
    stretch = F.floor(iv.epoch_micros(F.col(m.BOOK_IN)) / F.lit(width))

    def side(who: str, condition) -> DataFrame:
        return rows.where(condition & F.col(m.PERSON).isNotNull() & F.col(COUNTRY).isNotNull()).select(
            *key, F.col(m.PERSON).alias(f"{who}_id"), F.col(m.BOOK_IN).alias(f"{who}_book_in"), stretch.alias("stretch")).distinct()

    women = side("woman", (F.col("age") >= policy.child_under) & (F.col("gender") == "Female"))
    children = side("child", F.col("age") < policy.child_under).withColumn(
        "stretch", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])))
    apart = F.abs(iv.duration_micros(F.col("child_book_in"), F.col("woman_book_in")))
    return children.join(women, [*key, "stretch"]).where(
        (F.col("child_id") != F.col("woman_id")) & (apart <= minutes * MICROS_PER_HOUR // 60)
    ).select(*key, "child_id", "woman_id", "child_book_in", "woman_book_in")


# ---- reidentification_risk -----------------------------------------------------------------------

DETAILS = ("birth_year", "gender", COUNTRY, m.CODE, "book_in_month")
DETAIL_SETS = [s for n in range(1, len(DETAILS) + 1) for s in combinations(DETAILS, n)]

REIDENTIFICATION_RISK_SQL = """
WITH u AS (SELECT DISTINCT unique_identifier AS p, birth_year, gender, citizenship_country, detention_facility_code,
                  date_trunc('month', book_in_date_time) AS book_in_month
           FROM detention_stints WHERE likely_duplicate = false AND unique_identifier IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{'+'.join(s)}', count(DISTINCT p), count(DISTINCT p) / nullif((SELECT count(DISTINCT p) FROM u), 0) "
    f"FROM (SELECT min(p) AS p FROM u GROUP BY {', '.join(s)} HAVING count(DISTINCT p) = 1)" for s in DETAIL_SETS)


def reidentification_risk(stints: DataFrame) -> DataFrame:
    """For every set of personal details, how many people have a combination of values that nobody else has.

    A combination belongs to one person if its smallest and greatest person
    are the same. Both are found once per full combination and written; each
    smaller set is summed up from there on its own, so that a task holds the
    combinations of one set only.
    """
    people = m.filter_not_duplicate(stints).where(F.col(m.PERSON).isNotNull()).withColumn("book_in_month", iv.month_start(F.col(m.BOOK_IN)))
    spark = stints.sparkSession
    full = tables.sink_overwrite(people.groupBy(*DETAILS).agg(F.min(m.PERSON).alias("low"), F.max(m.PERSON).alias("high")),
                                 tables.new_run_dir(spark, "detail-combinations"))

    def singled_out(details: tuple[str, ...]) -> DataFrame:
        owners = full.groupBy(*details).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        return owners.where("low = high").agg(F.lit("+".join(details)).alias("details"), F.count_distinct("low").alias("people"))

    total = people.agg(F.count_distinct(m.PERSON).alias("total"))  # one row
    return reduce(DataFrame.unionByName, map(singled_out, DETAIL_SETS)).join(F.broadcast(total)).select(
        "details", "people", F.try_divide(F.col("people").cast("double"), F.col("total")).alias("share"))


# ---- runners -------------------------------------------------------------------------------------


def run_hold_room_confinements(spark: SparkSession, data_dir: str) -> DataFrame:
    return hold_room_confinements(tables.read_table(spark, data_dir, "detention_stints"))


def run_possible_families_in_hold_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return possible_families(tables.read_table(spark, data_dir, "detention_stints"))


def run_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reidentification_risk(tables.read_table(spark, data_dir, "detention_stints"))
