"""Versions of the data mart: each refresh writes the tables that changes reach and shares the others with the version before.

A version is a folder with a listing of its tables and where they lie. The
listing is written last, so a version counts once all its tables are there,
and no refresh touches the files of an earlier one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.operators import metrics as m
from stintmart.operators.relational import sort_state_code, split_by_keys
from stintmart.plans import changes as ch
from stintmart.plans import mart
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import tables

#: Published tables that the mart keeps as given, besides those of ``build_mart``.
MORE_RAW = {"detainers": "raw_detainers", "detention_stays": "raw_detention_stays"}


def _publish(spark: SparkSession, folder: str, listing: dict[str, str]) -> dict[str, str]:
    spark.createDataFrame(list(listing.items()), "table_name string, path string").coalesce(1).write.parquet(f"{folder}/listing")
    return listing


def open_version(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each table of a version lies."""
    return {r.table_name: r.path for r in spark.read.parquet(f"{folder}/listing").collect()}


def first_version(spark: SparkSession, data_dir: str, folder: str, policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Build the whole mart; a missing input is an error that names it, before anything is written."""
    missing = [n for n in (*mart.MART_INPUTS, *MORE_RAW) if not tables.path_exists(spark, tables.table_path(data_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing required mart inputs: {', '.join(missing)}")
    mart.build_mart(spark, data_dir, f"{folder}/tables", policy)
    for source, name in MORE_RAW.items():
        mart.write_table(tables.read_table(spark, data_dir, source), f"{folder}/tables/{name}")
    return _publish(spark, folder, {n: f"{folder}/tables/{n}" for n in (*mart.MART_TABLES, *MORE_RAW.values())})


def refresh_facilities(previous: DataFrame, stints: DataFrame, touched: DataFrame, population: DataFrame,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The facility dimension with the facilities of ``touched`` codes (NULL being one) worked out anew, the others as they were."""
    codes = touched.select(F.col(m.CODE).alias("touched"))
    same = lambda df: df[m.CODE].eqNullSafe(codes["touched"])
    fresh = mart.dim_detention_facilities(stints.join(codes, same(stints), "left_semi"), population, policy)
    kept = previous.join(codes, same(previous), "left_anti")
    return sort_state_code(kept.unionByName(fresh), "detention_facility_state", m.CODE, ["detention_facility_name"])


def changed_stints(stints: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of stints that the change feed names."""
    return split_by_keys(stints, changes, m.STINT)[0].join(changes.select(m.STINT).distinct(), m.STINT, "left_semi")


def refresh_mart(spark: SparkSession, previous: str, changes: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Write the next version of the mart: the change feed applied to the stints, and what depends on them."""
    old = open_version(spark, previous)
    read = lambda name: spark.read.parquet(old[name])
    stints = read("raw_detention_stints")
    new = {n: f"{folder}/tables/{n}" for n in ("raw_detention_stints", "fact_stints", "dim_detention_facilities", "dim_hold_rooms")}
    current = mart.write_table(ch.apply_stint_changes(stints, changes), new["raw_detention_stints"])
    replaced = changed_stints(stints, changes).select(m.CODE)
    touched = mart.write_table(replaced.unionByName(changes.select(m.CODE)).distinct(), f"{folder}/touched_codes")
    mart.in_parallel([
        lambda: mart.write_table(mart.fact_stints(current), new["fact_stints"]),
        lambda: mart.write_table(refresh_facilities(
            read("dim_detention_facilities"), current, touched, read("raw_facility_population"), policy), new["dim_detention_facilities"]),
        lambda: mart.write_table(ch.refresh_dim_hold_rooms(
            read("dim_hold_rooms"), current, touched.where(F.col(m.CODE).isNotNull()), read("ref_holdroom_research"),
            read("ref_holdroom_office_xwalk"), read("dim_ice_offices"), policy), new["dim_hold_rooms"]),
    ])
    return _publish(spark, folder, old | new)


def _near(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def differ(before: DataFrame, after: DataFrame) -> bool:
    """Whether two tables of the same columns hold different rows, in whatever order; NULL equals NULL and repeats count.

    Doubles may differ in their last digits, as sums do that are worked out
    anew. Rows with equal doubles cancel out first, so only what is left is
    compared in pairs, among rows that agree in all other columns. Copies of a
    row must stay exact copies of each other to be taken as the same.
    """
    names = before.columns
    doubles = [f.name for f in before.schema if isinstance(f.dataType, T.DoubleType)]
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    left = both.groupBy(*names).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    if not doubles:
        return not left.isEmpty()
    values = F.struct(*doubles, F.abs("_n").alias("_n"))
    pairs = left.groupBy(*[n for n in names if n not in doubles]).agg(
        F.sort_array(F.collect_list(F.when(F.col("_n") > 0, values))).alias("_before"),
        F.sort_array(F.collect_list(F.when(F.col("_n") < 0, values))).alias("_after"))
    alike = lambda a, b: reduce(lambda x, y: x & y, [_near(a[d], b[d]) for d in doubles], a["_n"].eqNullSafe(b["_n"]))
    return not pairs.where(~F.forall(F.zip_with("_before", "_after", alike), lambda ok: ok)).isEmpty()


def checksum(table: DataFrame) -> int | None:
    """A number that is equal for equal rows in whatever order; doubles are left out, as their last digits may differ.

    Different numbers prove that two tables differ. Equal ones prove nothing.
    """
    return table.agg(F.bit_xor(F.xxhash64(*[f.name for f in table.schema if not isinstance(f.dataType, T.DoubleType)]))).first()[0]


def audit_refresh(spark: SparkSession, before: dict[str, str], after: dict[str, str], changes: DataFrame) -> DataFrame:
    """Rows of every table before and after a refresh, and whether they differ.

    A shared table cannot differ. One whose number of rows or checksum changed
    surely does, so rows are brought together only where both are the same. Of
    the stints only those of the change feed are then compared, since all
    others were carried over.
    """
    def audit(name: str) -> tuple[str, int, int, bool]:
        old = spark.read.parquet(before[name])
        rows = old.count()
        if before[name] == after[name]:
            return name, rows, rows, False
        new = spark.read.parquet(after[name])
        old, now = old.select(*new.columns), new.count()
        part = lambda df: changed_stints(df, changes) if m.STINT in new.columns else df
        return name, rows, now, rows != now or checksum(old) != checksum(new) or differ(part(old), part(new))

    found = mart.in_parallel([lambda name=name: audit(name) for name in after])
    return spark.createDataFrame(found, "table_name string, rows_before long, rows_after long, changed boolean")


def run_refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the snapshot, refresh it with the change feed and report what changed."""
    out = tables.new_run_dir(spark, "mart_versions")
    before = first_version(spark, data_dir, f"{out}/0")
    changes = tables.read_table(spark, data_dir, "stint_changes")
    return audit_refresh(spark, before, refresh_mart(spark, f"{out}/0", changes, f"{out}/1"), changes)
