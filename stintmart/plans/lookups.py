"""Reviews of the hand-maintained lookups against the office dimension and the stints.

The crosswalk stores office ids computed from an office's name, city and
state, so an office that was renamed or moved leaves its crosswalk rows
pointing nowhere; researched addresses can disagree with the matched office's
address. Both reports join small lookups to the office dimension and, for
usage, aggregate the stints before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.functions import text as tx
from stintmart.operators import metrics as m
from stintmart.plans import directory as d
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import tables

XCODE = "holdroom_detention_facility_code"


def crosswalk_dangling_ids(xwalk: DataFrame, offices: DataFrame, stints: DataFrame) -> DataFrame:
    """Crosswalk pairs whose office id matches no office, with the hold room's distinct stints (0 if none)."""
    pairs = xwalk.select(XCODE, "office_id").distinct()
    known = offices.select("office_id").distinct()
    dangling = pairs.join(known, "office_id", "left_anti")
    uses = stints.join(dangling.select(F.col(XCODE).alias(m.CODE)).distinct(), m.CODE, "left_semi").groupBy(
        F.col(m.CODE).alias(XCODE)).agg(F.count_distinct(m.STINT).alias("uses"))
    return dangling.join(uses, XCODE, "left").select(
        XCODE, "office_id", F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses")
    )


def research_office_address_conflicts(research: DataFrame, xwalk: DataFrame, offices: DataFrame) -> DataFrame:
    """Hold rooms whose crosswalked office address and researched address differ (ignoring case and outer spaces)."""
    office_side = xwalk.select(XCODE, "office_id").join(
        offices.select("office_id", F.col("address").alias("office_address")), "office_id"
    ).select(XCODE, "office_address")
    research_side = research.select(XCODE, F.col("address").alias("research_address"))
    pairs = office_side.join(research_side, XCODE)

    def canon(c):
        return F.lower(tx.strip(F.col(c)))

    differ = (
        F.col("office_address").isNotNull() & F.col("research_address").isNotNull()
        & (canon("office_address") != canon("research_address"))
    )
    return pairs.where(differ).select(XCODE, "office_address", "research_address").distinct()


def _offices(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("office_pages", "geocode_cache", "gazetteer", "aor_areas")
    return d.dim_ice_offices(d.geocoded_directory_from(*(tables.read_table(spark, data_dir, n) for n in names)))


def run_crosswalk_dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosswalk_dangling_ids(tables.read_table(spark, data_dir, "holdroom_office_xwalk"),
                                  _offices(spark, data_dir), tables.read_table(spark, data_dir, "detention_stints"))


def run_research_office_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return research_office_address_conflicts(tables.read_table(spark, data_dir, "holdroom_research"),
                                             tables.read_table(spark, data_dir, "holdroom_office_xwalk"),
                                             _offices(spark, data_dir))


def hold_room_breaches_by_office(stints: DataFrame, xwalk: DataFrame, offices: DataFrame,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Closed hold-room stints and time-limit breaches per matched office and book-out month.

    A hold room counts for every office of the dimension that its crosswalk
    rows name. Stints are first reduced to one row per (code, month, stint)
    with their breach flags, then joined to the crosswalk (small, bounded by
    the lookups), then counted distinct per office, so a stint is counted once
    per office even when two of the office's hold rooms list it.
    """
    hold = m.with_stint_measures(m.filter_code_suffix(m.filter_not_duplicate(stints), policy), policy)
    per_stint = hold.where(F.col(m.BOOK_OUT).isNotNull()).groupBy(
        m.CODE, F.trunc(F.to_date(m.BOOK_OUT), "month").alias("month"), m.STINT
    ).agg(
        F.max("over_12h").alias("over_12h"),
        F.max("over_72h").alias("over_72h"),
        F.max(F.col("over_72h") & F.col("out_since_waiver")).alias("over_72h_post"),
    )
    links = xwalk.select(F.col(XCODE).alias(m.CODE), "office_id").distinct().join(
        offices.select("office_id", "office_name", "city", "state").distinct(), "office_id")
    cd = m.count_distinct_where
    out = per_stint.join(links, m.CODE).groupBy("office_id", "office_name", "city", "state", "month").agg(
        F.count_distinct(m.CODE).alias("hold_rooms"),
        F.count_distinct(m.STINT).alias("closed_stints"),
        cd(m.STINT, "over_12h").alias("over_12_hours"),
        cd(m.STINT, "over_72h").alias("over_72_hours"),
        cd(m.STINT, "over_72h_post").alias("over_72_hours_post_waiver"),
    )
    return out.withColumn("share_over_12_hours", F.col("over_12_hours") / F.col("closed_stints"))


def run_hold_room_breaches_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return hold_room_breaches_by_office(tables.read_table(spark, data_dir, "detention_stints"),
                                        tables.read_table(spark, data_dir, "holdroom_office_xwalk"),
                                        _offices(spark, data_dir))


RESEARCH_FILE_COLUMNS = (XCODE, "holdroom_detention_facility", "detention_facility_state", "research_name", "address", "Address_City",
                         "Address_State", "Address_Zip", "reason", "source_category", "source")


def load_lookup_files(spark: SparkSession, research_file: str, crosswalk_file: str, out_dir: str) -> DataFrame:
    """Land the two hand-kept CSV files as reference tables under ``out_dir``; return both, told apart by ``lookup``.

    Every value is text and stays as it is, line breaks and outer spaces
    included; only an empty one and ``NA`` become NULL. A missing column is an
    error that names it.
    """
    def land(path: str, columns: Sequence[str], table: str) -> DataFrame:
        rows = tables.conform(tables.scan_csv(spark, path), T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        return tables.sink_overwrite(rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]), f"{out_dir}/{table}")

    research = land(research_file, RESEARCH_FILE_COLUMNS, "ref_holdroom_research")
    crosswalk = land(crosswalk_file, (XCODE, "office_id"), "ref_holdroom_office_xwalk")
    both = research.withColumn("lookup", F.lit("research")).unionByName(crosswalk.withColumn("lookup", F.lit("crosswalk")), allowMissingColumns=True)
    return both.select("lookup", *RESEARCH_FILE_COLUMNS, "office_id")
