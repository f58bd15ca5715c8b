"""Detainers: requests to local jails about people they hold, with the offense behind each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.functions import text as tx
from stintmart.sources import tables

FACT_DETAINERS_SQL = r"""
WITH o AS (SELECT regexp_replace("Code", '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS c, "Description" AS d, "Category" AS k FROM offense_codes),
l AS (SELECT CASE WHEN regexp_full_match(c, '[0-9]{1,3}') THEN lpad(c, 4, '0') ELSE c END AS code, d, k FROM o WHERE c <> ''),
b AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY code ORDER BY k DESC, d DESC) = 1),
r AS (SELECT *, nullif(regexp_replace(charge_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS c FROM detainers),
f AS (SELECT *, CASE WHEN regexp_full_match(c, '[0-9]{1,3}') THEN lpad(c, 4, '0') ELSE c END AS offense_code FROM r)
SELECT f.* EXCLUDE (c), b.d AS offense_description, b.k AS offense_category FROM f LEFT JOIN b ON b.code = f.offense_code"""


def offense_code(code: Column) -> Column:
    """A code without outer spaces, and with the leading zeros that codes read as numbers lose; an empty one is NULL."""
    bare = tx.strip(code)
    return F.when(bare.rlike(r"\A[0-9]{1,3}\z"), F.lpad(bare, 4, "0")).otherwise(F.nullif(bare, F.lit("")))


def fact_detainers(detainers: DataFrame, codes: DataFrame) -> DataFrame:
    """Every detainer row as given, with ``offense_code``, ``offense_description`` and ``offense_category``.

    Codes are cleaned alike on both sides. A code listed several times gives
    the greatest (category, description), so repeated lookup rows neither add
    nor drop a detainer.
    """
    listed = codes.groupBy(offense_code(F.col("Code")).alias("_listed")).agg(F.max(F.struct("Category", "Description")).alias("_offense"))
    rows = detainers.select(*tables.DETAINER_SCHEMA.names, offense_code(F.col("charge_code")).alias("offense_code"))
    return rows.join(listed, F.col("offense_code") == F.col("_listed"), "left").select(
        *rows.columns, F.col("_offense.Description").alias("offense_description"), F.col("_offense.Category").alias("offense_category"))


def unlisted_offenses(fact: DataFrame) -> DataFrame:
    """Codes that match no listed offense, with their number of detainers; most frequent first."""
    missing = fact.where(F.col("offense_code").isNotNull() & F.col("offense_category").isNull() & F.col("offense_description").isNull())
    return missing.groupBy("offense_code").agg(F.count("*").alias("detainers")).orderBy(F.desc("detainers"), "offense_code")


def run_fact_detainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, and beside it the codes without a listed offense."""
    out = tables.new_run_dir(spark, "detainers")
    fact = tables.sink_overwrite(fact_detainers(
        tables.read_table(spark, data_dir, "detainers"), tables.read_table(spark, data_dir, "offense_codes")), f"{out}/fact_detainers")
    unlisted_offenses(fact).write.parquet(f"{out}/unlisted_offenses")
    return fact
