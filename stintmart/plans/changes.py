"""The published change feed: merging it into the stint snapshot, version history, incremental refresh.

Semantics shared by every consumer: copies of a message (same ``change_id``)
count once; a stint's state is its last change in ``(published_at,
change_id)`` order, whatever order the messages arrived in; a delete removes
the stint, an insert or update replaces all of its snapshot rows with the
change's seventeen columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.operators import metrics as m
from stintmart.operators import running
from stintmart.operators.relational import split_by_keys
from stintmart.plans import directory as d
from stintmart.plans import mart
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import deltas, tables

STINT_COLUMNS = tables.STINT_COLUMNS
ORDER = ["published_at", "change_id"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; redelivered messages are identical copies."""
    return changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Each stint's last change (greatest published_at, then change_id), all columns.

    Copies of a change cannot change a maximum, so they need no removal first;
    the maximum is combined map-side, so a stint with many changes stays cheap.
    """
    rest = [c for c in changes.columns if c not in ("stint_id", *ORDER)]
    packed = F.max(F.struct(*[F.col(c) for c in ORDER + rest])).alias("_last")
    return (
        changes
        .groupBy("stint_id")
        .agg(packed)
        .select("stint_id", *[F.col(f"_last.{c}").alias(c) for c in ORDER + rest])
    )


def merge_changes(stints: DataFrame, last: DataFrame) -> DataFrame:
    """Snapshot rows of unchanged stints, plus the last change of every changed stint unless it is a delete."""
    untouched = stints.join(last.select("stint_id"), "stint_id", "left_anti").select(*STINT_COLUMNS)
    upserts = last.where(F.col("change_type") != "delete").select(*STINT_COLUMNS)
    return untouched.unionByName(upserts)


def apply_stint_changes(stints: DataFrame, changes: DataFrame) -> DataFrame:
    """The stints as of the last change; most rows of a large snapshot have none and stay where they are."""
    likely, others = split_by_keys(stints, changes, m.STINT)
    return others.select(*STINT_COLUMNS).unionByName(merge_changes(likely, last_changes(changes)))


APPLY_STINT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM stint_changes),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY stint_id ORDER BY published_at DESC, change_id DESC) = 1)
SELECT * FROM detention_stints WHERE stint_id NOT IN (SELECT stint_id FROM l)
UNION ALL
SELECT stint_id, stay_ID, unique_identifier, book_in_date_time, book_out_date_time, detention_facility_code,
       detention_facility, state, bond_posted_date, bond_posted_amount, detention_release_reason, likely_duplicate,
       book_in_criminality, birth_year, final_order_yes_no, gender, citizenship_country
FROM l WHERE change_type <> 'delete'"""

INCREMENTAL_FACT_STINTS_SQL = f"""
WITH a AS ({APPLY_STINT_CHANGES_SQL})
SELECT stint_id, stay_ID, unique_identifier, book_in_date_time, book_out_date_time, detention_facility_code,
       state, bond_posted_date, bond_posted_amount, detention_release_reason
FROM a WHERE likely_duplicate = false"""


def stint_version_history(changes: DataFrame) -> DataFrame:
    """One row per distinct change: its validity interval and whether it is the stint's current version.

    A version is valid until the stint's next change; the next change comes from
    ``group_lead``, which spreads a stint with a very long history over many tasks.
    """
    c = distinct_changes(changes).select("stint_id", "change_id", "change_type", "published_at",
                                         "book_out_date_time", "detention_facility_code")
    led = running.group_lead(c, ["stint_id"], ORDER, {"published_at": "valid_to", "change_id": "_next_id"})
    return led.select(
        "stint_id",
        "change_id",
        "change_type",
        F.col("published_at").alias("valid_from"),
        "valid_to",
        (F.col("_next_id").isNull() & (F.col("change_type") != "delete")).alias("is_current"),
        "book_out_date_time",
        "detention_facility_code",
    )


STINT_VERSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_id, published_at, change_type, stint_id, book_out_date_time,
                  detention_facility_code FROM stint_changes)
SELECT stint_id, change_id, change_type, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY stint_id ORDER BY published_at, change_id) AS valid_to,
       (row_number() OVER (PARTITION BY stint_id ORDER BY published_at DESC, change_id DESC) = 1
        AND change_type <> 'delete') AS is_current,
       book_out_date_time, detention_facility_code
FROM c"""


# ---- incremental refresh -------------------------------------------------------------------------

#: Stints as kept between refreshes: snapshot rows, and changes with their place in the feed.
HELD_SCHEMA = T.StructType([*tables.STINT_SCHEMA.fields, *[tables.CHANGE_SCHEMA[c] for c in [*ORDER, "change_type"]]])


def merge_held(rows: DataFrame) -> DataFrame:
    """Snapshot rows of unchanged stints and the last change of every other one, deletes included.

    A delete is kept because an older change of the stint may still arrive.
    """
    changed = last_changes(rows.where(F.col("change_id").isNotNull()))
    untouched = rows.where(F.col("change_id").isNull()).join(changed.select("stint_id"), "stint_id", "left_anti")
    return untouched.select(*HELD_SCHEMA.names).unionByName(changed.select(*HELD_SCHEMA.names))


def held_stints(spark: SparkSession, path: str) -> deltas.DeltaTable:
    """The stints under ``path``: a snapshot and the changes published since."""
    return deltas.DeltaTable(spark, path, HELD_SCHEMA, merge_held)


def start_stints(table: deltas.DeltaTable, stints: DataFrame) -> None:
    """Keep the snapshot as the base, unless there is one already."""
    table.start(stints.select(*STINT_COLUMNS, *[F.lit(None).cast(HELD_SCHEMA[c].dataType).alias(c) for c in [*ORDER, "change_type"]]))


def present(held: DataFrame) -> DataFrame:
    """The stints among merged rows: all but the deleted ones."""
    return held.where("change_type IS NULL OR change_type <> 'delete'").select(*STINT_COLUMNS)


def current_stints(table: deltas.DeltaTable) -> DataFrame:
    """The stints as of the last batch."""
    return present(table.read())


def incremental_fact_stints(stints: DataFrame, changes: DataFrame, work_dir: str, batch: str = "feed") -> DataFrame:
    """``fact_stints`` kept under ``work_dir``: a snapshot written once, and each batch of changes beside it.

    Only the last change of every changed stint is written. The same batch
    name is added once, so a refresh that was stopped can be repeated.
    """
    table = held_stints(stints.sparkSession, f"{work_dir}/stints")
    start_stints(table, stints)
    table.add(last_changes(changes), batch)
    return mart.fact_stints(current_stints(table))


def touched_codes(stints: DataFrame, changes: DataFrame) -> DataFrame:
    """Codes of the old rows (snapshot) and new rows (every distinct change) of the changed stints."""
    c = distinct_changes(changes)
    old = stints.join(c.select("stint_id").distinct(), "stint_id", "left_semi").select(m.CODE)
    new = c.select(m.CODE)
    return old.unionByName(new).where(F.col(m.CODE).isNotNull()).distinct()


def refresh_dim_hold_rooms(previous: DataFrame, current_stints: DataFrame, touched: DataFrame,
                           research_ref: DataFrame, xwalk: DataFrame, offices: DataFrame,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recompute only the hold rooms whose code was touched; keep every other row as it was.

    The recomputation reads only the current stints of touched codes (a
    semi-join on the code), so its cost follows the size of the change batch.
    """
    key = "detention_facility_code"
    affected = current_stints.join(touched, m.CODE, "left_semi")
    fresh = mart.dim_hold_rooms(affected, research_ref, xwalk, offices, policy)
    kept = previous.join(touched.withColumnRenamed(m.CODE, key), key, "left_anti")
    out = kept.unionByName(fresh)
    return out.orderBy(F.col("detention_facility_state").asc_nulls_first(), F.col(key).asc_nulls_first(),
                       F.col("detention_facility_name").asc_nulls_first())


# ---- revisions -----------------------------------------------------------------------------------

_FIGURES_SQL = """SELECT detention_facility_code AS c, detention_facility AS f, state AS s, count(DISTINCT unique_identifier) AS people,
       count(DISTINCT unique_identifier) FILTER (WHERE year(book_in_date_time) - birth_year < 18) AS children,
       count(DISTINCT unique_identifier) FILTER (WHERE year(book_in_date_time) - birth_year > 70) AS elderly,
       avg(epoch_us(book_out_date_time) - epoch_us(book_in_date_time)) / 86400e6 AS days"""
FACILITY_REVISION_REPORT_SQL = f"""
WITH n AS ({APPLY_STINT_CHANGES_SQL}),
b AS ({_FIGURES_SQL} FROM detention_stints GROUP BY 1, 2, 3), a AS ({_FIGURES_SQL} FROM n GROUP BY 1, 2, 3)
SELECT CASE WHEN b.people IS NULL THEN a.c ELSE b.c END AS detention_facility_code,
       CASE WHEN b.people IS NULL THEN a.f ELSE b.f END AS detention_facility_name,
       CASE WHEN b.people IS NULL THEN a.s ELSE b.s END AS detention_facility_state,
       CASE WHEN b.people IS NULL THEN 'added' WHEN a.people IS NULL THEN 'removed' ELSE 'kept' END AS status,
       b.people AS people_before, a.people AS people_after, b.children AS children_before, a.children AS children_after,
       b.elderly AS elderly_before, a.elderly AS elderly_after, b.days AS average_days_before, a.days AS average_days_after
FROM b FULL JOIN a ON b.c IS NOT DISTINCT FROM a.c AND b.f IS NOT DISTINCT FROM a.f AND b.s IS NOT DISTINCT FROM a.s"""


def facility_revision_report(before: DataFrame, after: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How each facility's published figures differ between two versions of the stints.

    Both versions are summed up first; what is compared has a row per facility
    (code, name and state as written, NULL a value) and version.
    """
    figures = {"people": m.unique_people(), "children": m.count_distinct_where(m.PERSON, "is_child"),
               "elderly": m.count_distinct_where(m.PERSON, "is_elderly"), "average_days": m.mean_days()}

    def side(stints: DataFrame, name: str) -> DataFrame:
        rows = m.with_stint_measures(stints, policy).groupBy(*mart.FACILITY_KEY).agg(*[c.alias(n) for n, c in figures.items()])
        return rows.select(*mart.FACILITY_KEY, F.lit(name).alias("side"), F.struct(*figures).alias("figures"))

    # The two rows of a facility are brought together by grouping, which takes NULLs as equal.
    pick = lambda name: F.max(F.when(F.col("side") == name, F.col("figures"))).alias(name)
    both = side(before, "before").unionByName(side(after, "after")).groupBy(*mart.FACILITY_KEY).agg(pick("before"), pick("after"))
    status = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("kept")
    return both.select(
        F.col(m.CODE), F.col("detention_facility").alias("detention_facility_name"), F.col("state").alias("detention_facility_state"),
        status.alias("status"), *[F.col(f"{s}.{n}").alias(f"{n}_{s}") for n in figures for s in ("before", "after")])


# ---- runners -------------------------------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str):
    return tables.read_table(spark, data_dir, "detention_stints"), tables.read_table(spark, data_dir, "stint_changes")


def run_apply_stint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current stints and the ids of the changes applied; return the current stints."""
    stints, changes = _feed(spark, data_dir)
    out = tables.new_run_dir(spark, "current_stints")
    distinct_changes(changes).select("change_id").write.parquet(f"{out}/applied_change_ids")
    return tables.sink_overwrite(apply_stint_changes(stints, changes), f"{out}/current_stints")


def run_stint_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_version_history(tables.read_table(spark, data_dir, "stint_changes"))


def run_incremental_fact_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    stints, changes = _feed(spark, data_dir)
    return incremental_fact_stints(stints, changes, tables.new_run_dir(spark, "incremental_fact"))


def run_facility_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stints, changes = _feed(spark, data_dir)
    return facility_revision_report(stints, apply_stint_changes(stints, changes))
