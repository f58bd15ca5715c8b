"""The custody data mart: raw landing, lookups, the stint fact and the facility dimensions.

Builders are DataFrame functions; ``build_mart`` writes them all into a new
folder and audits the row counts. Facility summaries aggregate the stints
first and join the small per-code lookups afterwards, so the lookups never
multiply the large side.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.functions import ids
from stintmart.functions import intervals as iv
from stintmart.operators import locations as loc
from stintmart.operators import metrics as m
from stintmart.operators.relational import sort_state_code
from stintmart.plans import directory as d
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import tables

FACT_COLUMNS = [
    "stint_id", "stay_ID", "unique_identifier", "book_in_date_time", "book_out_date_time",
    "detention_facility_code", "state", "bond_posted_date", "bond_posted_amount", "detention_release_reason",
]
FACILITY_KEY = ["detention_facility_code", "detention_facility", "state"]

FACT_STINTS_SQL = """
SELECT stint_id, stay_ID, unique_identifier, book_in_date_time, book_out_date_time, detention_facility_code,
       state, bond_posted_date, bond_posted_amount, detention_release_reason
FROM detention_stints WHERE likely_duplicate = false"""

DIM_DETENTION_FACILITIES_SQL = """
WITH s AS (SELECT *, epoch_us(book_out_date_time) - epoch_us(book_in_date_time) AS dur,
                  year(book_in_date_time) - birth_year AS age FROM detention_stints),
base AS (SELECT detention_facility_code, detention_facility AS detention_facility_name,
                state AS detention_facility_state,
                avg(CASE WHEN book_in_criminality LIKE '1%' THEN 1 ELSE 0 END) AS pct_non_criminal,
                count(DISTINCT unique_identifier) AS total_unique_people,
                count(DISTINCT unique_identifier) FILTER (WHERE age < 18) AS children,
                count(DISTINCT unique_identifier) FILTER (WHERE age > 70) AS elderly_over_70,
                avg(dur) / 86400e6 AS average_days, max(dur) / 86400e6 AS max_days,
                min(book_in_date_time) AS earliest_book_in_time_in_data,
                max(book_out_date_time) AS latest_book_out_time_in_data,
                avg(CASE WHEN final_order_yes_no = 'YES' THEN 1 ELSE 0 END) AS pct_final_order_given
         FROM s GROUP BY 1, 2, 3),
pop AS (SELECT detention_facility_code, avg(n_detained) AS average_daily_population,
               max(n_detained) AS max_daily_population FROM facility_population GROUP BY 1)
SELECT base.*, pop.average_daily_population, pop.max_daily_population
FROM base LEFT JOIN pop ON base.detention_facility_code IS NOT DISTINCT FROM pop.detention_facility_code
ORDER BY detention_facility_state NULLS FIRST, base.detention_facility_code NULLS FIRST"""

HOLD_ROOM_USAGE_SQL = """
WITH s AS (SELECT *, epoch_us(book_out_date_time) - epoch_us(book_in_date_time) AS dur,
                  year(book_in_date_time) - birth_year AS age FROM detention_stints
           WHERE detention_facility_code ILIKE '%HOLD')
SELECT detention_facility_code, detention_facility, state,
       count(DISTINCT stint_id) AS total_times_used,
       count(DISTINCT stint_id) FILTER (WHERE book_in_date_time < TIMESTAMP '2025-01-01') AS before_2025,
       count(DISTINCT stint_id) FILTER (WHERE book_in_date_time >= TIMESTAMP '2025-01-01') AS since_2025,
       count(DISTINCT unique_identifier) AS people,
       count(DISTINCT unique_identifier) FILTER (WHERE age < 18) AS children,
       count(DISTINCT unique_identifier) FILTER (WHERE age > 70) AS elderly,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 12 * 3600e6
           AND book_out_date_time < TIMESTAMP '2025-06-24') AS b12,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6) AS b72,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 72 * 3600e6
           AND book_out_date_time >= TIMESTAMP '2025-06-24') AS b72_post,
       avg(dur) / 3600e6 AS average_hours,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 7 * 86400e6) AS d7,
       count(DISTINCT stint_id) FILTER (WHERE dur >= 30 * 86400e6) AS d30
FROM s GROUP BY 1, 2, 3"""


def fact_stints(stints: DataFrame) -> DataFrame:
    """Unflagged stints (NULL flag dropped), ten columns, unreadable timestamps NULL; repeats kept."""
    kept = m.filter_not_duplicate(stints)
    cols = [
        iv.parse_timestamp(F.col(c)).alias(c) if c in (m.BOOK_IN, m.BOOK_OUT) else F.col(c)
        for c in FACT_COLUMNS
    ]
    return kept.select(*cols)


def _facility_key_out():
    return [
        F.col("detention_facility_code"),
        F.col("detention_facility").alias("detention_facility_name"),
        F.col("state").alias("detention_facility_state"),
    ]


def dim_detention_facilities(stints: DataFrame, population: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per (code, name, state) over all stint rows: shares, people, cohorts, stay lengths, coverage, population.

    Population figures are per code as written and joined on the code alone
    (NULL-safe), so a code recorded under two names carries them on both rows.
    """
    s = m.with_stint_measures(stints, policy)
    base = s.groupBy(*FACILITY_KEY).agg(
        m.share_with_prefix("book_in_criminality", policy.non_criminal_prefix).alias("pct_non_criminal"),
        m.unique_people().alias("total_unique_people"),
        m.count_distinct_where(m.PERSON, "is_child").alias("children"),
        m.count_distinct_where(m.PERSON, "is_elderly").alias("elderly_over_70"),
        m.mean_days().alias("average_days"),
        m.max_days().alias("max_days"),
        F.min(m.BOOK_IN).alias("earliest_book_in_time_in_data"),
        F.max(m.BOOK_OUT).alias("latest_book_out_time_in_data"),
        m.share_equal("final_order_yes_no", policy.final_order_value).alias("pct_final_order_given"),
    )
    pop = m.population_stats(population).select(
        F.col("detention_facility_code").alias("_p_code"), "average_daily_population", "max_daily_population"
    )
    joined = base.join(pop, base["detention_facility_code"].eqNullSafe(pop["_p_code"]), "left")
    out = joined.select(
        *_facility_key_out(),
        "pct_non_criminal", "total_unique_people", "children", "elderly_over_70",
        "average_days", "max_days", "earliest_book_in_time_in_data", "latest_book_out_time_in_data",
        "pct_final_order_given", "average_daily_population", "max_daily_population",
    )
    return sort_state_code(out, "detention_facility_state", "detention_facility_code", ["detention_facility_name"])


#: What is counted per hold room: distinct values of a column among the rows that meet a condition.
HOLD_ROOM_COUNTS = {
    "total_times_used": (m.STINT, "true"),
    "total_times_used_before_2025": (m.STINT, "in_before_split"),
    "total_times_used_since_2025": (m.STINT, "in_since_split"),
    "total_unique_people": (m.PERSON, "true"),
    "children": (m.PERSON, "is_child"),
    "elderly_over_70": (m.PERSON, "is_elderly"),
    "violations_over_12_hours_before_waiver": (m.STINT, "over_12h AND out_before_waiver"),
    "violations_over_72_hours": (m.STINT, "over_72h"),
    "violations_over_72_hours_post_waiver": (m.STINT, "over_72h AND out_since_waiver"),
    "imprisoned_over_7_days": (m.STINT, "over_7d"),
    "imprisoned_over_30_days": (m.STINT, "over_30d"),
}
HOLD_ROOM_USAGE = [*list(HOLD_ROOM_COUNTS)[:9], "average_hours_imprisoned", *list(HOLD_ROOM_COUNTS)[9:]]


def hold_room_usage(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per hold room (code, name, state): uses, period split, people, cohorts, breaches and stay length."""
    s = m.with_stint_measures(m.filter_code_suffix(stints, policy), policy)
    return s.groupBy(*FACILITY_KEY).agg(
        *[m.count_distinct_where(column, condition).alias(name) for name, (column, condition) in HOLD_ROOM_COUNTS.items()],
        m.mean_hours().alias("average_hours_imprisoned"),
    ).select(*FACILITY_KEY, *HOLD_ROOM_USAGE)


def dim_hold_rooms(stints: DataFrame, research_ref: DataFrame, xwalk: DataFrame, offices: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hold-room usage and breaches with the best-known location and its provenance.

    ``research_ref`` is the research table with ``research_id`` (see
    ``load_holdroom_research``) and ``offices`` the office dimension. Lookups
    join after the aggregate: they depend on the code alone, so joining first
    would only repeat every row of a group the same number of times.
    """
    return locate_hold_rooms(hold_room_usage(stints, policy), research_ref, xwalk, offices, policy)


def locate_hold_rooms(usage: DataFrame, research_ref: DataFrame, xwalk: DataFrame, offices: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The hold-room dimension from the usage of each room: location and provenance added, in order."""
    located = loc.attach_location(
        usage, "detention_facility_code", loc.pick_research(research_ref), loc.pick_office(xwalk, offices), policy
    )
    out = located.select(*_facility_key_out(), *[c for c in located.columns if c not in FACILITY_KEY])
    return sort_state_code(out, "detention_facility_state", "detention_facility_code", ["detention_facility_name"])


def holdroom_ids(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every hold-room code as written, with an id equal for codes that differ only in case."""
    codes = m.filter_code_suffix(stints.select(m.CODE).where(F.col(m.CODE).isNotNull()), policy).distinct()
    return codes.select(m.CODE, ids.uuid5_upper(policy.holdroom_namespace, F.col(m.CODE)).alias("holdroom_id"))


def load_holdroom_research(research: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Research rows unchanged with ``research_id`` first: the UUID of the code exactly as written."""
    rid = ids.uuid5(policy.research_namespace, F.coalesce(F.col(loc.RESEARCH_CODE), F.lit("nan")))
    return research.select(rid.alias("research_id"), *[F.col(f"`{c}`") for c in research.columns])


def offense_code_summary(codes: DataFrame) -> DataFrame:
    """One row: rows of the lookup and distinct non-NULL ``Code`` values (NULL without that column)."""
    distinct = F.count_distinct(F.col("Code")) if "Code" in codes.columns else F.lit(None).cast("bigint")
    return codes.agg(F.count(F.lit(1)).alias("rows"), distinct.alias("distinct_codes"))


def load_offense_codes(codes: DataFrame, out_path: str) -> DataFrame:
    """Write the lookup unchanged as ``ref_offense_codes`` and summarise the written table."""
    return offense_code_summary(tables.sink_overwrite(codes, out_path))


RAW_MANIFEST = (
    ("arrests", "raw_arrests"),
    ("detention_stints", "raw_detention_stints"),
    ("facility_population", "raw_facility_population"),
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table of the mart and return it; versions are kept side by side, so their files are packed tightly."""
    return tables.sink_overwrite(df, path, compression="zstd")


def ingest_manifest(spark: SparkSession, manifest: Sequence[tuple[str, str]], out_dir: str,
                    schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Land each ``(source path, table name)``: read with its declared schema, replace the table.

    A missing or unreadable source is reported with its error and the others
    still load. Returns ``(table_name, rows, error)``; rows are counted on the
    written table.
    """
    schemas = dict(tables.DECLARED_SCHEMAS if schemas is None else schemas)

    def land(source: str, table: str):
        try:
            df = spark.read.parquet(source)
            dataset = source.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
            if dataset in schemas:
                df = tables.conform(df, schemas[dataset])
            written = write_table(df, f"{out_dir}/{table}")
            return (table, written.count(), None)
        except Exception as exc:  # a broken dataset is reported, not fatal
            return (table, None, f"{type(exc).__name__}: {exc}")

    # Entries are independent, so their jobs run side by side.
    report = in_parallel([lambda src=src, dst=dst: land(src, dst) for src, dst in manifest])
    schema = "table_name string, rows bigint, error string"
    return spark.createDataFrame(report, schema)


def in_parallel(tasks, workers: int = 4) -> list:
    """Run independent Spark jobs from a few driver threads; results in task order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


MART_TABLES = (
    "raw_arrests", "raw_detention_stints", "raw_facility_population",
    "ref_offense_codes", "ref_holdroom_research", "ref_holdroom_office_xwalk",
    "dim_ice_offices", "fact_stints", "dim_detention_facilities", "dim_hold_rooms",
)
MART_INPUTS = (
    "detention_stints", "facility_population", "arrests", "offense_codes", "holdroom_research",
    "holdroom_office_xwalk", "office_pages", "geocode_cache", "gazetteer", "aor_areas",
)


def table_audit(spark: SparkSession, mart_dir: str, names: Sequence[str] = MART_TABLES) -> DataFrame:
    """Row count of every mart table, or ``present = false`` when it was not written."""
    parts = []
    for name in names:
        path = f"{mart_dir}/{name}"
        if tables.is_complete(spark, path):
            parts.append(spark.read.parquet(path).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(True).alias("present")
            ))
        else:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("rows"), F.lit(False).alias("present")
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Full rebuild into a new folder: raw tables, lookups, offices, fact and dimensions, then the audit.

    Fails before writing anything when a required input is missing. Later
    stages read the landed tables back, so each input is scanned from its
    landed copy and lineage is cut at every table.
    """
    missing = [n for n in MART_INPUTS if not tables.path_exists(spark, tables.table_path(data_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing required mart inputs: {', '.join(missing)}")
    out = out_dir or tables.new_run_dir(spark, "mart")
    if tables.path_exists(spark, out):
        raise FileExistsError(f"mart folder already exists: {out}")

    manifest = [(tables.table_path(data_dir, src), dst) for src, dst in RAW_MANIFEST]
    report = ingest_manifest(spark, manifest, out).collect()
    failed = [r for r in report if r["error"] is not None]
    if failed:
        raise RuntimeError("raw landing failed: " + "; ".join(f"{r['table_name']}: {r['error']}" for r in failed))

    def raw(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}")

    def read(name: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name)

    def offices() -> DataFrame:
        geocoded = d.geocoded_directory_from(read("office_pages"), read("geocode_cache"), read("gazetteer"),
                                             read("aor_areas"))
        return write_table(d.dim_ice_offices(geocoded, policy), f"{out}/dim_ice_offices")

    # Lookups and offices are independent of each other: write them side by side.
    _, research_ref, xwalk, office_dim = in_parallel([
        lambda: write_table(read("offense_codes"), f"{out}/ref_offense_codes"),
        lambda: write_table(load_holdroom_research(read("holdroom_research"), policy),
                            f"{out}/ref_holdroom_research"),
        lambda: write_table(read("holdroom_office_xwalk"), f"{out}/ref_holdroom_office_xwalk"),
        offices,
    ])

    stints = raw("raw_detention_stints")
    in_parallel([
        lambda: write_table(fact_stints(stints), f"{out}/fact_stints"),
        lambda: write_table(dim_detention_facilities(stints, raw("raw_facility_population"), policy),
                            f"{out}/dim_detention_facilities"),
        lambda: write_table(dim_hold_rooms(stints, research_ref, xwalk, office_dim, policy),
                            f"{out}/dim_hold_rooms"),
    ])

    audit = write_table(table_audit(spark, out), f"{out}/_audit")
    for row in audit.orderBy("table_name").collect():
        print(f"[build_mart] {row['table_name']}: {row['rows']}", file=sys.stderr)
    return audit


def register_mart_views(spark: SparkSession, mart_dir: str, names: Sequence[str] = MART_TABLES) -> list[str]:
    """Expose every written mart table as a temporary view under its own name."""
    registered = []
    for name in names:
        path = f"{mart_dir}/{name}"
        if tables.is_complete(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def mart_view_report(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """A SQL report over the views: each view's rows and columns, written as plain Spark SQL."""
    parts = [
        f"SELECT '{v}' AS view_name, COUNT(*) AS rows, {len(spark.table(v).columns)} AS columns FROM {v}"
        for v in views
    ]
    return spark.sql(" UNION ALL ".join(parts))


# ---- runners over a folder of input tables -------------------------------------------------------


def run_fact_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    stints = tables.read_table(spark, data_dir, "detention_stints")
    return tables.sink_overwrite(fact_stints(stints), tables.new_run_dir(spark, "fact_stints"))


def run_dim_detention_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    stints = tables.read_table(spark, data_dir, "detention_stints")
    pop = tables.read_table(spark, data_dir, "facility_population")
    out = tables.new_run_dir(spark, "dim_detention_facilities")
    return tables.sink_overwrite(dim_detention_facilities(stints, pop), out)


def hold_rooms_from(spark: SparkSession, data_dir: str, stints: DataFrame) -> DataFrame:
    def read(name: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name)

    geocoded = d.geocoded_directory_from(read("office_pages"), read("geocode_cache"), read("gazetteer"),
                                         read("aor_areas"))
    research_ref = load_holdroom_research(read("holdroom_research"))
    return dim_hold_rooms(stints, research_ref, read("holdroom_office_xwalk"), d.dim_ice_offices(geocoded))


def run_dim_hold_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    stints = tables.read_table(spark, data_dir, "detention_stints")
    out = tables.new_run_dir(spark, "dim_hold_rooms")
    return tables.sink_overwrite(hold_rooms_from(spark, data_dir, stints), out)


def run_holdroom_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdroom_ids(tables.read_table(spark, data_dir, "detention_stints"))


def run_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.population_stats(tables.read_table(spark, data_dir, "facility_population"))


def run_load_holdroom_research(spark: SparkSession, data_dir: str) -> DataFrame:
    research = tables.read_table(spark, data_dir, "holdroom_research")
    out = tables.new_run_dir(spark, "ref_holdroom_research")
    return tables.sink_overwrite(load_holdroom_research(research), out)


def run_load_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = tables.read_table(spark, data_dir, "offense_codes")
    return load_offense_codes(codes, tables.new_run_dir(spark, "ref_offense_codes"))


def run_ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = [(tables.table_path(data_dir, src), dst) for src, dst in RAW_MANIFEST]
    return ingest_manifest(spark, manifest, tables.new_run_dir(spark, "raw"))


def run_build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(spark, data_dir)


def run_mart_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out = tables.new_run_dir(spark, "mart")
    build_mart(spark, data_dir, out)
    return mart_view_report(spark, register_mart_views(spark, out))
