"""Running totals within groups that stay balanced when one group holds much of the data.

A window ``PARTITION BY group ORDER BY t`` sends each group to one task, so a
facility code holding a tenth of all stints would be computed by one core.
``running_aggregate`` instead range-partitions on (group, order), so a hot
group is spread over many tasks in order, scans each partition once, and then
adds a per-(partition, group) carry computed from partition totals. Only a
group that continues across a partition boundary needs a carry, so the carry
table has fewer rows than there are partitions and is broadcast with a
proven size bound. ``group_lead`` gives the next row's values the same way:
only a partition's last row looks into the next partition.

The scanned rows feed two branches (the rows themselves and the boundary
table), so they are written once to a fresh folder under the session's
checkpoint folder and read back. Range bounds are sampled, and the order of
rows after a shuffle is not fixed, so two evaluations of the scan could
place the partition boundaries differently; one written copy makes both
branches agree, and a lost executor cannot make them diverge.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _segment_starts(arrays: list[np.ndarray], carry_key: tuple | None) -> np.ndarray:
    """Boolean array: row i starts a new group (NULLs equal); row 0 compares with the carried key."""
    n = len(arrays[0]) if arrays else 0
    new = np.zeros(n, dtype=bool)
    if n == 0:
        return new
    for a in arrays:
        if n > 1:
            new[1:] |= a[1:] != a[:-1]
    if carry_key is None:
        new[0] = True
    else:
        new[0] = any(a[0] != k for a, k in zip(arrays, carry_key))
    return new


def _scan_sum(values: np.ndarray, starts: np.ndarray, exclusive: bool, carry):
    """Segmented running sum without a Python loop: cumulative sum minus the sum before each segment."""
    cs = np.cumsum(values)
    before = np.concatenate([np.zeros(1, dtype=values.dtype), cs])
    seg = np.cumsum(starts)
    first_rows = np.flatnonzero(starts)
    seg_start = np.where(seg == 0, 0, first_rows[np.maximum(seg - 1, 0)] if len(first_rows) else 0)
    inc = cs - before[seg_start]
    if carry is not None and not starts[0]:
        inc = inc + np.where(seg == 0, carry, 0).astype(values.dtype)
    out = inc - values if exclusive else inc
    return out, np.ones(len(values), dtype=bool), inc[-1]


def _scan(values: np.ndarray, starts: np.ndarray, how: str, exclusive: bool, carry):
    """Segmented running sum or max; ``carry`` continues the first segment when it is not a new group."""
    if how == "sum":
        return _scan_sum(values, starts, exclusive, carry)
    n = len(values)
    out = np.empty(n, dtype=values.dtype)
    valid = np.ones(n, dtype=bool)
    bounds = list(np.flatnonzero(starts)) + [n]
    if bounds[0] != 0:
        bounds = [0] + bounds
    last = carry
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        seg = values[lo:hi]
        prior = carry if (i == 0 and not starts[0]) else None
        inc = np.maximum.accumulate(seg)
        if prior is not None:
            inc = np.maximum(inc, prior)
        if exclusive:
            out[lo + 1:hi] = inc[:-1]
            if prior is None:
                valid[lo] = False
                out[lo] = 0
            else:
                out[lo] = prior
        else:
            out[lo:hi] = inc
        last = inc[-1]
    return out, valid, last


def _scan_once(staged: DataFrame, scan, schema: T.StructType, label: str) -> DataFrame:
    """Run the per-partition ``scan`` once and return its rows, read back from a written table."""
    path = tables.new_run_dir(staged.sparkSession, label)
    staged.mapInArrow(scan, schema).write.parquet(path)
    return staged.sparkSession.read.parquet(path)


def running_aggregate(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str,
                      out_col: str, how: str = "sum", exclusive: bool = False,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum or max of ``value_col`` within each group in ``order_cols`` order.

    ``value_col`` must be a non-NULL bigint or double. With ``exclusive`` the
    value covers only the rows before the current one (NULL for the first row
    of a group when ``how`` is ``max``; 0 when ``sum``). Rows tied on
    (group, order) are taken in an arbitrary order.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    staged = (
        df.repartitionByRange(n_parts, *[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    vtype = staged.schema[value_col].dataType
    np_type = np.float64 if isinstance(vtype, (T.DoubleType, T.FloatType)) else np.int64
    out_schema = T.StructType(staged.schema.fields + [T.StructField("_local", T.DoubleType() if np_type is np.float64 else T.LongType())])
    group = list(group_cols)

    def scan(batches):
        carry_key = None
        carry_val = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            arrays = [batch.column(g).to_numpy(zero_copy_only=False) for g in group]
            arrays = [a.astype(object) if a.dtype.kind not in "O" else a for a in arrays]
            values = batch.column(value_col).to_numpy(zero_copy_only=False).astype(np_type)
            starts = _segment_starts(arrays, carry_key)
            out, valid, last = _scan(values, starts, how, exclusive, carry_val if not starts[0] else None)
            local = pa.array(out, mask=~valid)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [local], schema=batch.schema.append(
                pa.field("_local", local.type)))
            carry_key = tuple(a[-1] for a in arrays)
            carry_val = last

    local = _scan_once(staged, scan, out_schema, "running-aggregate")
    agg = F.sum if how == "sum" else F.max
    totals = local.groupBy("_pid", *group).agg(agg(F.col(value_col)).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        totals.withColumn("_carry", agg(F.col("_total")).over(before))
        .where(F.col("_carry").isNotNull())
        .select(F.col("_pid").alias("_c_pid"), *[F.col(g).alias(f"_c_{g}") for g in group], "_carry")
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_pid") == F.col("_c_pid")] + [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in group],
    )
    joined = local.join(F.broadcast(carries), cond, "left")
    if how == "sum":
        result = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        result = F.greatest(F.col("_local"), F.col("_carry"))
    drop = ["_pid", "_local", "_c_pid", "_carry", *[f"_c_{g}" for g in group]]
    return joined.withColumn(out_col, result.cast(vtype)).drop(*drop)


def group_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order (ties in arbitrary order)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_aggregate(ones, group_cols, order_cols, "_one", out_col, "sum", False, partitions).drop("_one")


def _same_group(cur: pa.RecordBatch, nxt: pa.RecordBatch, group: list[str]) -> pa.Array:
    """Row-wise: ``cur`` and ``nxt`` agree on every group column, NULL equal to NULL."""
    same = pa.array(np.ones(cur.num_rows, dtype=bool))
    for g in group:
        a, b = cur.column(g), nxt.column(g)
        eq = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
        same = pc.and_(same, eq)
    return same


def group_lead(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], leads: dict[str, str],
               partitions: int | None = None) -> DataFrame:
    """Add, for each ``value: out`` in ``leads``, the value of the next row of the same group in order.

    The same result as ``lead(value) OVER (PARTITION BY group ORDER BY order)``
    (NULL on a group's last row), but a hot group is range-partitioned over
    many tasks instead of one. Each sorted partition is scanned once; only a
    partition's last row needs the first row of the next non-empty partition,
    and that table has at most one row per partition, so it is broadcast.
    Rows tied on (group, order) are taken in an arbitrary order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    group = list(group_cols)
    values = list(leads)
    staged = (
        df.repartitionByRange(n_parts, *[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    lead_fields = [T.StructField(leads[v], staged.schema[v].dataType) for v in values]
    flag_fields = [T.StructField("_head", T.BooleanType()), T.StructField("_tail", T.BooleanType())]
    out_schema = T.StructType(staged.schema.fields + lead_fields + flag_fields)
    names = [f.name for f in out_schema.fields]

    def scan(batches):
        held = None
        first = True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            n = rows.num_rows
            if n > 1:
                cur, nxt = rows.slice(0, n - 1), rows.slice(1, n - 1)
                same = _same_group(cur, nxt, group)
                led = [pc.if_else(same, nxt.column(v), pa.nulls(n - 1, nxt.column(v).type)) for v in values]
                head = np.zeros(n - 1, dtype=bool)
                head[0] = first
                first = False
                flags = [pa.array(head), pa.array(np.zeros(n - 1, dtype=bool))]
                yield pa.RecordBatch.from_arrays(list(cur.columns) + led + flags, names=names)
            held = rows.slice(n - 1, 1)
        if held is not None:
            led = [pa.nulls(1, held.column(v).type) for v in values]
            flags = [pa.array([first]), pa.array([True])]
            yield pa.RecordBatch.from_arrays(list(held.columns) + led + flags, names=names)

    local = _scan_once(staged, scan, out_schema, "group-lead")
    # The first row of each non-empty partition, linked to the partition before it
    # (empty partitions are skipped).
    carried = list(dict.fromkeys(group + values))
    heads = local.where("_head").select(F.col("_pid").alias("_h_pid"), *[F.col(c).alias(f"_h_{c}") for c in carried])
    links = heads.withColumn("_t_pid", F.lag("_h_pid").over(Window.orderBy("_h_pid"))).where(
        F.col("_t_pid").isNotNull())
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_tail"), F.col("_pid") == F.col("_t_pid")] + [F.col(g).eqNullSafe(F.col(f"_h_{g}")) for g in group],
    )
    joined = local.join(F.broadcast(links), cond, "left")
    filled = [F.when(F.col("_t_pid").isNotNull(), F.col(f"_h_{v}")).otherwise(F.col(leads[v])).alias(leads[v])
              for v in values]
    keep = [F.col(f"`{c}`") for c in df.columns]
    return joined.select(*keep, *filled)
