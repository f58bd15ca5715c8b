"""The hold-room dimension kept current by differences: a change costs what it touches, however busy the room.

A change replaces all rows of its stint. So a count of distinct stints moves by
the count over the new rows less the count over the old ones, and no other
stint of the room is read. A person can have more stints in the room, so the
number of rows that each person has there is kept too; the person enters or
leaves a count when that number leaves or reaches zero.

Three tables lie under one folder, each a base and the batches added since:
the stints, the rows of people in rooms, and the totals of rooms. A refresh
adds its batch to them in the reverse order. Each step reads only tables that
do not hold the batch yet, so a refresh that was stopped can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.operators import metrics as m
from stintmart.plans import changes as ch
from stintmart.plans import directory as d
from stintmart.plans import mart
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_HOUR, Policy
from stintmart.sources import deltas, tables

KEY = mart.FACILITY_KEY
PEOPLE = {name: condition for name, (column, condition) in mart.HOLD_ROOM_COUNTS.items() if column == m.PERSON}
STINTS = {name: condition for name, (column, condition) in mart.HOLD_ROOM_COUNTS.items() if column == m.STINT}
#: Rows, rows with a duration, and the sum of the durations, which outgrows a 64-bit number.
TIMES = {"rows": "count(1)", "timed_rows": "count(dur)", "micros": "coalesce(sum(CAST(dur AS decimal(20,0))), 0)"}


def _schema(keys: list[str], numbers: list[str]) -> T.StructType:
    kind = lambda name: T.DecimalType(38, 0) if name == "micros" else T.LongType()
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField(n, kind(n)) for n in numbers])


PEOPLE_SCHEMA = _schema([*KEY, m.PERSON], list(PEOPLE))
ROOM_SCHEMA = _schema(KEY, [*STINTS, *PEOPLE, *TIMES])


def _summed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Numbers added up per key, NULL being a value; numbers that a row does not have count as zero."""
    keys = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    present = set(rows.columns)
    numbers = [(F.coalesce(F.sum(f.name), F.lit(0)) if f.name in present else F.lit(0)).cast(f.dataType).alias(f.name)
               for f in schema if f.name not in keys]
    return rows.groupBy(*keys).agg(*numbers)


def _less(after: DataFrame, before: DataFrame, schema: T.StructType) -> DataFrame:
    """What ``after`` has more than ``before``, per key."""
    strings = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    negative = before.select(*[F.col(c) if c in strings else (-F.col(c)).alias(c) for c in before.columns])
    return _summed(after.unionByName(negative), schema)


def _measured(stints: DataFrame, policy: Policy) -> DataFrame:
    return m.with_stint_measures(m.filter_code_suffix(stints, policy), policy)


def people_in_rooms(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many rows each person has in each hold room: all, as a child, as an elderly person."""
    known = _measured(stints, policy).where(F.col(m.PERSON).isNotNull())
    return known.groupBy(*KEY, m.PERSON).agg(*[F.count_if(F.expr(condition)).alias(name) for name, condition in PEOPLE.items()])


def stints_in_rooms(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The totals of each hold room that depend on its stints alone."""
    return _measured(stints, policy).groupBy(*KEY).agg(
        *[m.count_distinct_where(m.STINT, condition).alias(name) for name, condition in STINTS.items()],
        *[F.expr(sum_).alias(name) for name, sum_ in TIMES.items()])


def _counted(people: DataFrame) -> DataFrame:
    """People with at least one row of a kind, per room."""
    return people.groupBy(*KEY).agg(*[F.count_if(F.col(name) > 0).alias(name) for name in PEOPLE])


class HoldRooms:
    """The state of the dimension under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.path, self.policy = spark, path.rstrip("/"), policy
        self.stints = ch.held_stints(spark, f"{self.path}/stints")
        self.people = deltas.DeltaTable(spark, f"{self.path}/people", PEOPLE_SCHEMA, lambda rows: _summed(rows, PEOPLE_SCHEMA))
        self.rooms = deltas.DeltaTable(spark, f"{self.path}/rooms", ROOM_SCHEMA, lambda rows: _summed(rows, ROOM_SCHEMA))

    def start(self, stints: DataFrame) -> None:
        """Take the snapshot as the first state, unless there is one."""
        ch.start_stints(self.stints, stints)
        first = ch.current_stints(self.stints)
        self.people.start(people_in_rooms(first, self.policy))
        if not self.rooms.started():
            totals = stints_in_rooms(first, self.policy).unionByName(_counted(self.people.read()), allowMissingColumns=True)
            self.rooms.start(_summed(totals, ROOM_SCHEMA))

    def add(self, changes: DataFrame, batch: str) -> None:
        """Apply a batch of changes; a batch of a name that was applied before does nothing."""
        # The batch and the rows it replaces feed several tables, so they are written once.
        out = tables.new_run_dir(self.spark, "changed", f"{self.path}/steps")
        last = tables.sink_overwrite(ch.last_changes(changes), f"{out}/last")
        held = tables.sink_overwrite(self.stints.read().join(last.select(m.STINT), m.STINT, "left_semi"), f"{out}/held")
        old, new = ch.present(held), ch.present(ch.merge_held(held.unionByName(last.select(*held.columns))))

        moved = tables.sink_overwrite(
            _less(people_in_rooms(new, self.policy), people_in_rooms(old, self.policy), PEOPLE_SCHEMA), f"{out}/people")
        # Grouping by person comes after this join in the plan, so only people of the batch are summed up.
        known = self.people.read().join(moved.select(m.CODE, m.PERSON).distinct(), [m.CODE, m.PERSON], "left_semi")
        people = _less(_counted(_summed(known.unionByName(moved), PEOPLE_SCHEMA)), _counted(known), ROOM_SCHEMA)
        stints = _less(stints_in_rooms(new, self.policy), stints_in_rooms(old, self.policy), ROOM_SCHEMA)

        self.rooms.add(_summed(people.unionByName(stints), ROOM_SCHEMA).where(
            reduce(lambda a, b: a | b, [F.col(f.name) != 0 for f in ROOM_SCHEMA if f.name not in KEY])), batch)
        self.people.add(moved, batch)
        self.stints.add(last, batch)

    def usage(self) -> DataFrame:
        """The same figures as ``mart.hold_room_usage`` over the current stints."""
        hours = F.try_divide(F.col("micros").cast("double"), F.col("timed_rows")) / F.lit(float(MICROS_PER_HOUR))
        return self.rooms.read().where("rows > 0").withColumn("average_hours_imprisoned", hours).select(*KEY, *mart.HOLD_ROOM_USAGE)


def run_incremental_dim_hold_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the snapshot, apply the change feed, and write the hold-room dimension."""
    def read(name: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name)

    out = tables.new_run_dir(spark, "incremental_hold_rooms")
    rooms = HoldRooms(spark, f"{out}/state")
    rooms.start(read("detention_stints"))
    rooms.add(read("stint_changes"), "feed")
    offices = d.dim_ice_offices(d.geocoded_directory_from(read("office_pages"), read("geocode_cache"), read("gazetteer"), read("aor_areas")))
    return tables.sink_overwrite(mart.locate_hold_rooms(
        rooms.usage(), mart.load_holdroom_research(read("holdroom_research")), read("holdroom_office_xwalk"), offices), f"{out}/dim_hold_rooms")
