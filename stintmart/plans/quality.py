"""Data-quality checks on the raw stints and the daily population series.

The mart keeps dirty rows as published; these reports say where they are:
rule violations with a quarantine table, repeated stint ids, codes spelled
several ways, gaps and conflicts in the population series, and codes found in
only one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.operators import metrics as m
from stintmart.sources import tables

# ---- validate_stints -----------------------------------------------------------------------------

RULES = (
    "missing_facility_code",
    "missing_person",
    "negative_duration",
    "missing_duplicate_flag",
    "noncanonical_final_order",
)

VALIDATE_STINTS_SQL = """
WITH f AS (SELECT stint_id,
    detention_facility_code IS NULL OR trim(detention_facility_code) = '' AS missing_facility_code,
    unique_identifier IS NULL AS missing_person,
    coalesce(book_out_date_time < book_in_date_time, false) AS negative_duration,
    likely_duplicate IS NULL AS missing_duplicate_flag,
    coalesce(final_order_yes_no NOT IN ('YES', 'NO'), false) AS noncanonical_final_order
  FROM detention_stints)
SELECT 'missing_facility_code' AS rule, count(*) FILTER (WHERE missing_facility_code) AS rows,
       count(DISTINCT stint_id) FILTER (WHERE missing_facility_code) AS stints FROM f
UNION ALL SELECT 'missing_person', count(*) FILTER (WHERE missing_person),
       count(DISTINCT stint_id) FILTER (WHERE missing_person) FROM f
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE negative_duration),
       count(DISTINCT stint_id) FILTER (WHERE negative_duration) FROM f
UNION ALL SELECT 'missing_duplicate_flag', count(*) FILTER (WHERE missing_duplicate_flag),
       count(DISTINCT stint_id) FILTER (WHERE missing_duplicate_flag) FROM f
UNION ALL SELECT 'noncanonical_final_order', count(*) FILTER (WHERE noncanonical_final_order),
       count(DISTINCT stint_id) FILTER (WHERE noncanonical_final_order) FROM f"""


def rule_flags(stints: DataFrame) -> DataFrame:
    """Add one boolean column per rule (true when the row breaks it) and ``rules``, the list of broken rules."""
    code = F.col(m.CODE)
    flags = {
        "missing_facility_code": code.isNull() | (F.regexp_replace(code, r"(?U)^\s+|\s+$", "") == ""),
        "missing_person": F.col(m.PERSON).isNull(),
        "negative_duration": F.coalesce(F.col(m.BOOK_OUT) < F.col(m.BOOK_IN), F.lit(False)),
        "missing_duplicate_flag": F.col("likely_duplicate").isNull(),
        "noncanonical_final_order": F.coalesce(~F.col("final_order_yes_no").isin("YES", "NO"), F.lit(False)),
    }
    out = stints.select("*", *[v.alias(f"_rule_{k}") for k, v in flags.items()])
    listed = F.filter(F.array(*[F.when(F.col(f"_rule_{k}"), F.lit(k)) for k in RULES]), lambda x: x.isNotNull())
    return out.withColumn("rules", listed)


def validation_report(flagged: DataFrame) -> DataFrame:
    """One row per rule, all rules present: rows breaking it and the distinct stints among them."""
    aggs = []
    for k in RULES:
        aggs.append(F.count_if(F.col(f"_rule_{k}")).alias(f"{k}__rows"))
        aggs.append(m.count_distinct_where(m.STINT, f"_rule_{k}").alias(f"{k}__stints"))
    row = flagged.agg(*aggs)
    pairs = ", ".join(f"'{k}', `{k}__rows`, `{k}__stints`" for k in RULES)
    return row.select(F.expr(f"stack({len(RULES)}, {pairs}) AS (rule, rows, stints)"))


def validate_stints(stints: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Count violations per rule; with a path, write each breaking row and its rules there (quarantine).

    The stints themselves pass on unchanged: validation never drops rows.
    """
    flagged = rule_flags(stints)
    if quarantine_path is not None:
        bad = flagged.where(F.size("rules") > 0).select(*stints.columns, "rules")
        bad.write.mode("overwrite").parquet(quarantine_path)
    return validation_report(flagged)


# ---- duplicate_flag_audit ------------------------------------------------------------------------

DUPLICATE_FLAG_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM detention_stints),
a AS (SELECT stint_id, count(*) AS rows,
        count(*) FILTER (WHERE likely_duplicate) AS flagged,
        count(*) FILTER (WHERE NOT likely_duplicate) AS unflagged,
        count(*) FILTER (WHERE likely_duplicate IS NULL) AS null_flag,
        count(DISTINCT book_out_date_time) + max(CASE WHEN book_out_date_time IS NULL THEN 1 ELSE 0 END)
          AS distinct_book_outs
      FROM detention_stints GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT stint_id, count(*) AS distinct_rows FROM d GROUP BY 1)
SELECT a.stint_id, rows, flagged, unflagged, null_flag, distinct_rows, distinct_book_outs,
       distinct_rows = 1 AS exact_copies_only
FROM a JOIN r USING (stint_id)"""


def duplicate_flag_audit(stints: DataFrame) -> DataFrame:
    """Per repeated stint id: how its rows split by duplicate flag and whether they are exact copies.

    Copies are counted first; each distinct row then counts with its number of copies.
    """
    flag, copies = F.col("likely_duplicate"), F.col("_copies")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    audit = stints.groupBy(*[F.col(f"`{c}`") for c in stints.columns]).agg(F.count(F.lit(1)).alias("_copies")).groupBy(m.STINT).agg(
        F.sum(copies).alias("rows"),
        rows_where(flag).alias("flagged"),
        rows_where(~flag).alias("unflagged"),
        rows_where(flag.isNull()).alias("null_flag"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.count_distinct(m.BOOK_OUT) + F.max(F.col(m.BOOK_OUT).isNull().cast("int"))).alias("distinct_book_outs"),
    )
    return audit.where(F.col("rows") > 1).withColumn("exact_copies_only", F.col("distinct_rows") == 1)


# ---- facility_name_variants ----------------------------------------------------------------------

FACILITY_NAME_VARIANTS_SQL = """
WITH p AS (SELECT DISTINCT detention_facility_code, detention_facility, state FROM detention_stints
           WHERE detention_facility_code IS NOT NULL)
SELECT detention_facility_code, count(*) AS variants,
       list_sort(list_distinct(list(detention_facility))) AS names,
       list_sort(list_distinct(list(state))) AS states
FROM p GROUP BY 1 HAVING count(*) > 1"""


def facility_name_variants(stints: DataFrame) -> DataFrame:
    """Codes recorded under more than one (name, state) pair, with the distinct names and states sorted."""
    pairs = stints.where(F.col(m.CODE).isNotNull()).select(m.CODE, "detention_facility", "state").distinct()
    return (
        pairs.groupBy(m.CODE)
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("detention_facility")).alias("names"),
            F.array_sort(F.collect_set("state")).alias("states"),
        )
        .where(F.col("variants") > 1)
    )


# ---- population_gaps -----------------------------------------------------------------------------

POPULATION_GAPS_SQL = """
WITH d AS (SELECT detention_facility_code, date, count(*) AS rows,
                  count(DISTINCT n_detained) AS values_,
                  count(n_detained) AS non_null,
                  count(DISTINCT n_detained) + max(CASE WHEN n_detained IS NULL THEN 1 ELSE 0 END) AS distinct_rows
           FROM facility_population GROUP BY 1, 2)
SELECT detention_facility_code, min(date) AS first_date, max(date) AS last_date, count(*) AS days_reported,
       (max(date) - min(date) + 1) - count(*) AS missing_days,
       count(*) FILTER (WHERE values_ > 1) AS conflicting_days,
       count(*) FILTER (WHERE non_null = 0) AS null_days,
       sum(rows - distinct_rows) AS repeated_rows
FROM d GROUP BY 1"""


def population_gaps(population: DataFrame) -> DataFrame:
    """Per code as written: span, days reported, missing, conflicting and empty days, repeated rows."""
    n = F.col("n_detained")
    days = population.groupBy(m.CODE, "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(n).alias("_values"),
        F.count(n).alias("_non_null"),
        (F.count_distinct(n) + F.max(n.isNull().cast("int"))).alias("_distinct_rows"),
    )
    out = days.groupBy(m.CODE).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.count_if(F.col("_values") > 1).alias("conflicting_days"),
        F.count_if(F.col("_non_null") == 0).alias("null_days"),
        F.sum(F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )
    missing = (F.date_diff("last_date", "first_date") + 1 - F.col("days_reported")).cast("bigint")
    return out.select(
        m.CODE, "first_date", "last_date", "days_reported", missing.alias("missing_days"),
        "conflicting_days", "null_days", "repeated_rows",
    )


# ---- population_rolling_average ------------------------------------------------------------------

POPULATION_ROLLING_AVERAGE_SQL = """
WITH d AS (SELECT detention_facility_code, date, avg(n_detained) AS daily FROM facility_population GROUP BY 1, 2)
SELECT a.detention_facility_code, a.date, a.daily, avg(b.daily) AS rolling_7d, count(b.daily) AS days_in_window
FROM d a JOIN d b ON a.detention_facility_code = b.detention_facility_code
  AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2, 3"""


def population_rolling_average(population: DataFrame) -> DataFrame:
    """Seven-day trailing mean of the daily reported head count, over the days actually reported.

    The window runs over one row per (code, day), so each code's partition is
    bounded by the calendar, not by how many rows were published.
    """
    daily = population.groupBy(m.CODE, "date").agg(F.avg("n_detained").alias("daily"))
    w = Window.partitionBy(m.CODE).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        m.CODE, "date", "daily",
        F.avg("daily").over(w).alias("rolling_7d"),
        F.count("daily").over(w).alias("days_in_window"),
    )


# ---- unmatched_population_codes ------------------------------------------------------------------

UNMATCHED_POPULATION_CODES_SQL = """
WITH p AS (SELECT detention_facility_code, count(*) AS rows FROM facility_population
           WHERE detention_facility_code IS NOT NULL GROUP BY 1),
s AS (SELECT detention_facility_code, count(*) AS rows FROM detention_stints
      WHERE detention_facility_code IS NOT NULL GROUP BY 1)
SELECT detention_facility_code, 'population_only' AS side, rows FROM p
WHERE detention_facility_code NOT IN (SELECT detention_facility_code FROM s)
UNION ALL
SELECT detention_facility_code, 'stints_only', rows FROM s
WHERE detention_facility_code NOT IN (SELECT detention_facility_code FROM p)"""


def unmatched_population_codes(population: DataFrame, stints: DataFrame) -> DataFrame:
    """Codes (exact text, NULL ignored) present in only one of the population series and the stints."""
    p = population.where(F.col(m.CODE).isNotNull()).groupBy(m.CODE).agg(F.count(F.lit(1)).alias("p_rows"))
    s = stints.where(F.col(m.CODE).isNotNull()).groupBy(m.CODE).agg(F.count(F.lit(1)).alias("s_rows"))
    both = p.join(s, m.CODE, "full_outer").where(F.col("p_rows").isNull() | F.col("s_rows").isNull())
    return both.select(
        m.CODE,
        F.when(F.col("s_rows").isNull(), F.lit("population_only")).otherwise(F.lit("stints_only")).alias("side"),
        F.coalesce("p_rows", "s_rows").alias("rows"),
    )


POPULATION_STATS_SQL = """
SELECT detention_facility_code, avg(n_detained) AS average_daily_population,
       max(n_detained) AS max_daily_population, count(DISTINCT date) AS days
FROM facility_population GROUP BY 1"""


# ---- runners -------------------------------------------------------------------------------------


def run_validate_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    stints = tables.read_table(spark, data_dir, "detention_stints")
    return validate_stints(stints, tables.new_run_dir(spark, "stint_quarantine"))


def run_duplicate_flag_audit(spark, data_dir):
    return duplicate_flag_audit(tables.read_table(spark, data_dir, "detention_stints"))


def run_facility_name_variants(spark, data_dir):
    return facility_name_variants(tables.read_table(spark, data_dir, "detention_stints"))


def run_population_gaps(spark, data_dir):
    return population_gaps(tables.read_table(spark, data_dir, "facility_population"))


def run_population_rolling_average(spark, data_dir):
    return population_rolling_average(tables.read_table(spark, data_dir, "facility_population"))


def run_unmatched_population_codes(spark, data_dir):
    return unmatched_population_codes(
        tables.read_table(spark, data_dir, "facility_population"),
        tables.read_table(spark, data_dir, "detention_stints"),
    )
