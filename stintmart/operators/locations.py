"""A hold room's best-known location: matched office first, then research, with provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintmart.policy import Policy

RESEARCH_CODE = "holdroom_detention_facility_code"


def pick_research(research_ref: DataFrame) -> DataFrame:
    """Per researched code (exact text) the greatest (research_id, address, city, state, zip)."""
    pick = F.max(
        F.struct(
            F.col("research_id").alias("id"),
            F.col("address").alias("address"),
            F.col("Address_City").alias("city"),
            F.col("Address_State").alias("state"),
            F.col("Address_Zip").cast("string").alias("zip"),
        )
    )
    return research_ref.groupBy(F.col(RESEARCH_CODE).alias("code")).agg(pick.alias("r"))


def pick_office(xwalk: DataFrame, offices: DataFrame) -> DataFrame:
    """Per crosswalk code the greatest (office_id, address, city, state, zip) of the offices it names.

    An office id that matches no office counts as no office.
    """
    o = offices.select("office_id", "address", "city", "state", F.col("zip").cast("string").alias("zip"))
    x = xwalk.select(F.col(RESEARCH_CODE).alias("code"), "office_id")
    pick = F.max(F.struct(F.col("office_id").alias("id"), "address", "city", "state", "zip"))
    return x.join(o, "office_id", "inner").groupBy("code").agg(pick.alias("o"))


def attach_location(summary: DataFrame, code: str, research_pick: DataFrame, office_pick: DataFrame,
                    policy: Policy) -> DataFrame:
    """Add address fields (office value, else research value, field by field), provenance and ids."""
    rp = research_pick.withColumnRenamed("code", "_r_code")
    op = office_pick.withColumnRenamed("code", "_o_code")
    joined = (
        summary.join(rp, F.col(code) == F.col("_r_code"), "left")
        .join(op, F.col(code) == F.col("_o_code"), "left")
    )
    source = (
        F.when(F.col("o.id").isNotNull(), F.lit(policy.label_office))
        .when(F.col("r.id").isNotNull(), F.lit(policy.label_research))
        .otherwise(F.lit(policy.label_incomplete))
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in summary.columns],
        F.coalesce("o.address", "r.address").alias("holdroom_address"),
        F.coalesce("o.city", "r.city").alias("holdroom_city"),
        F.coalesce("o.state", "r.state").alias("holdroom_state"),
        F.coalesce("o.zip", "r.zip").alias("holdroom_zip"),
        source.alias("source_of_holdroom_location_information"),
        F.col("o.id").alias("office_id"),
        F.col("r.id").alias("research_id"),
    )
