"""Stint releases as published over the years: CSV files whose column names and formats differ."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.sources import tables

# Month first, with an optional time of day on a twelve-hour clock: 1/5/2025 3:07:09.25 PM
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?) ([AP])M)?$"


def _standard_time(value: Column) -> Column:
    """A date or time written month first as year-month-day with a 24-hour clock; other text as it is."""
    part = lambda i: F.regexp_extract(value, MONTH_FIRST, i)
    two = lambda c: F.lpad(c, 2, "0")
    day = F.concat_ws("-", part(3), two(part(1)), two(part(2)))
    hour = part(4).try_cast("int") % 12 + F.when(part(7) == "P", 12).otherwise(0)
    clock = F.concat_ws(":", two(hour.cast("string")), part(5), part(6))
    return F.when(~value.rlike(MONTH_FIRST), value).when(part(4) == "", day).otherwise(F.concat_ws(" ", day, clock))


def _typed(value: Column, kind: T.DataType) -> Column:
    """Text as the given type, NULL where it cannot be read."""
    if isinstance(kind, (T.TimestampNTZType, T.DateType)):
        value = _standard_time(value)
    return value.try_cast(kind)  # flags may be true and false, or Y and N


def read_release(spark: SparkSession, path: str, schema: T.StructType = tables.STINT_SCHEMA) -> DataFrame:
    """One release with standard names and types.

    A column is found by its name whatever its case and place, with spaces or
    underscores; a missing one is an error that names it. Text stays exactly as
    it is, and only an empty field becomes NULL.
    """
    raw = tables.scan_csv(spark, path, null_values=())
    found = {c.strip().lower().replace(" ", "_"): c for c in raw.columns}
    missing = [f.name for f in schema if f.name.lower() not in found]
    if missing:
        raise ValueError(f"missing columns in {path}: {', '.join(missing)}")
    field = lambda f: F.nullif(F.col(f"`{found[f.name.lower()]}`"), F.lit(""))
    return raw.select(*[_typed(field(f), f.dataType).alias(f.name) for f in schema])


def combine_releases(spark: SparkSession, paths: Mapping[str, str], out_path: str) -> DataFrame:
    """Write all releases, each under its name in the column ``release``, as one table and return it."""
    parts = [read_release(spark, path).select(F.lit(name).alias("release"), "*") for name, path in paths.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return tables.sink_overwrite(combined, out_path)
