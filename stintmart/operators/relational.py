"""Generic relational steps: ordering and dropping geometry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_state_code(df: DataFrame, state: str, code: str, tie: Sequence[str] = ()) -> DataFrame:
    """Ascending by state then code, NULLs first, further columns breaking ties."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in (state, code, *tie)])


def drop_geometry(df: DataFrame, active: str | None = None) -> DataFrame:
    """Drop the active geometry column and every column whose name contains ``geometry_``."""
    drop = [c for c in df.columns if "geometry_" in c or c == active]
    return df.drop(*drop)


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two: those whose ``column`` may be among its values in ``keys``, and those where it surely is not.

    A join that looks for few matches in a large table then moves the first
    part only. Every value sets one bit at a place drawn from its hash, with 16
    places for each row of ``keys`` and 32 MB in all at most, which every task
    can hold. Where values share a bit, a row is in the first part for nothing.
    """
    blocks = 1 << min(13, (keys.count() * 16 >> 15).bit_length())
    place = F.pmod(F.xxhash64(column), F.lit(blocks << 15))
    bits = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 15).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_place") % (1 << 15)).alias("_bits"))
    # Bits are in bytes of a binary value; a byte is read as a number by way of its two hex digits.
    is_set = F.expr("getbit(CAST(conv(hex(substring(_bits, CAST(_place % 32768 DIV 8 AS int) + 1, 1)), 16, 10) AS int), CAST(_place % 8 AS int)) = 1")
    marked = rows.withColumn("_place", place).withColumn("_block", F.shiftright("_place", 15)).join(F.broadcast(bits), "_block", "left")
    likely = F.coalesce(is_set, F.lit(False))
    return marked.where(likely).select(*rows.columns), marked.where(~likely).select(*rows.columns)
