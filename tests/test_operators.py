"""Generic operators: skew-safe running totals, CSV scanning, relational helpers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stintmart.operators import relational as rel
from stintmart.operators.running import group_lead, group_rank, running_aggregate
from stintmart.sources import tables


@pytest.fixture()
def skewed(spark):
    rng = np.random.default_rng(3)
    n = 6000
    # One group holds a third of the rows; the rest spread over 200 groups.
    groups = np.where(np.arange(n) < n // 3, "hot", np.char.add("g", (rng.integers(0, 200, n)).astype(str)))
    pdf = pd.DataFrame({"g": groups, "t": rng.integers(0, 10_000, n), "v": rng.integers(-3, 5, n)})
    pdf = pdf.drop_duplicates(["g", "t"])
    return spark.createDataFrame(pdf), pdf


@pytest.mark.parametrize("how,exclusive", [("sum", False), ("sum", True), ("max", False), ("max", True)])
def test_running_aggregate_matches_pandas(spark, skewed, how, exclusive):
    df, pdf = skewed
    got = running_aggregate(df, ["g"], ["t"], "v", "r", how, exclusive, partitions=7).toPandas()
    pdf = pdf.sort_values(["g", "t"]).copy()
    grouped = pdf.groupby("g")["v"]
    if how == "sum":
        pdf["r"] = grouped.cumsum() - (pdf["v"] if exclusive else 0)
    else:
        inc = grouped.cummax()
        pdf["r"] = inc.groupby(pdf["g"]).shift(1) if exclusive else inc
    merged = got.merge(pdf, on=["g", "t", "v"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    want = merged["r_want"].astype("float")
    assert np.allclose(merged["r"].astype("float").fillna(-1e18), want.fillna(-1e18))


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_aggregate_after_a_shuffle(spark, skewed, how):
    # Rows reach the range partitioning in an order a shuffle chose; every boundary must still carry over.
    df, pdf = skewed
    shuffled = df.dropDuplicates(["g", "t"])
    got = running_aggregate(shuffled, ["g"], ["t"], "v", "r", how, partitions=9).toPandas()
    pdf = pdf.sort_values(["g", "t"]).copy()
    pdf["r_want"] = pdf.groupby("g")["v"].cumsum() if how == "sum" else pdf.groupby("g")["v"].cummax()
    merged = got.merge(pdf, on=["g", "t", "v"])
    assert len(merged) == len(pdf)
    assert (merged["r"] == merged["r_want"]).all()


def test_hot_group_is_spread_over_partitions(spark, skewed):
    df, _ = skewed
    staged = df.repartitionByRange(7, "g", "t").withColumn("p", F.spark_partition_id())
    parts = staged.where(F.col("g") == "hot").select("p").distinct().count()
    assert parts > 1
    ranks = group_rank(df, ["g"], ["t"], "k", partitions=7).where(F.col("g") == "hot").orderBy("t")
    ks = [r["k"] for r in ranks.collect()]
    assert ks == list(range(1, len(ks) + 1))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_group_lead_matches_window_lead(spark, skewed, partitions):
    df, _ = skewed
    # NULL groups and NULL values must behave as in a window; many partitions leave some empty.
    df = df.withColumn("g", F.when(F.col("t") % 97 == 0, None).otherwise(F.col("g"))).withColumn(
        "s", F.when(F.col("v") == 0, None).otherwise(F.concat(F.lit("s"), F.col("v").cast("string")))).dropDuplicates(["g", "t"])
    got = group_lead(df, ["g"], ["t"], {"v": "next_v", "s": "next_s"}, partitions=partitions)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select("g", "t", F.lead("v").over(w).alias("next_v"), F.lead("s").over(w).alias("next_s"))
    key = ["g", "t"]
    got_rows = sorted(got.select(*key, "next_v", "next_s").collect(), key=lambda r: (r.g is None, r.g or "", r.t))
    want_rows = sorted(want.collect(), key=lambda r: (r.g is None, r.g or "", r.t))
    assert got.columns == [*df.columns, "next_v", "next_s"]
    assert len(got_rows) == len(want_rows) == df.count()
    assert [tuple(r) for r in got_rows] == [tuple(r) for r in want_rows]


def test_scan_csv_keeps_spaces_newlines_and_zeros(spark, tmp_path):
    # Made-up research rows for the test: a quoted line break, a trailing space, NA, a zip with a leading zero.
    path = tmp_path / "research.csv"
    path.write_text(
        'code,address,zip\n'
        'AHOLD,"12 Main St, Suite 4",00979\n'
        'BHOLD,"Line one\nLine two",NA\n'
        'CHOLD,9 Elm Rd ,123\n'
    )
    rows = {r["code"]: r for r in tables.scan_csv(spark, str(path)).collect()}
    assert len(rows) == 3
    assert rows["AHOLD"]["address"] == "12 Main St, Suite 4"
    assert rows["AHOLD"]["zip"] == "00979"
    assert rows["BHOLD"]["address"] == "Line one\nLine two"
    assert rows["BHOLD"]["zip"] is None
    assert rows["CHOLD"]["address"] == "9 Elm Rd "


def test_rows_split_by_keys(spark):
    rows = spark.range(20_000).selectExpr("CAST(nullif(id, 7) AS string) AS k", "id AS v", "array(id) AS x")
    keys = spark.range(0, 40_000, 20).selectExpr("CAST(id AS string) AS k").unionByName(spark.createDataFrame([(None,), ("0",)], "k string"))
    likely, others = rel.split_by_keys(rows, keys, "k")
    assert likely.columns == others.columns == rows.columns
    first, second = ({r.v for r in part.collect()} for part in (likely, others))
    assert len(first) + len(second) == 20_000 == len(first | second)
    assert first >= set(range(0, 20_000, 20)) and len(first) < 4000
    assert [part.count() for part in rel.split_by_keys(rows, keys.limit(0), "k")] == [0, 20_000]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), (None, 5, "z"), (None, 3, "w"), ("b", 1, "v")],
                               "k string, o int, v string")
    assert rel.drop_geometry(df.withColumn("geometry_x", F.lit(1)).withColumn("geometry", F.lit(2)),
                             "geometry").columns == ["k", "o", "v"]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_ordered_operators_match_windows_on_random_layouts(spark, seed):
    # Random group sizes (one group may dominate), NULL groups and more partitions than some groups have rows.
    rng = np.random.default_rng(seed)
    n = int(rng.integers(50, 1500))
    weights = rng.dirichlet(np.ones(int(rng.integers(1, 30))) * float(rng.choice([0.1, 1.0])))
    groups = rng.choice(len(weights), size=n, p=weights).astype(str)
    pdf = pd.DataFrame({"g": groups, "t": rng.permutation(n), "v": rng.integers(-50, 50, n)})
    pdf.loc[rng.random(n) < 0.05, "g"] = None
    df = spark.createDataFrame(pdf)
    parts = int(rng.integers(1, 25))
    w = Window.partitionBy("g").orderBy("t")
    want = df.select("g", "t", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     F.lead("v").over(w).alias("nv"))
    sums = running_aggregate(df, ["g"], ["t"], "v", "s", "sum", partitions=parts)
    maxes = running_aggregate(df, ["g"], ["t"], "v", "m", "max", partitions=parts)
    leads = group_lead(df, ["g"], ["t"], {"v": "nv"}, partitions=parts)
    got = sums.select("g", "t", "s").join(maxes.select("t", "m"), "t").join(leads.select("t", "nv"), "t")
    assert sorted(map(tuple, got.select("g", "t", "s", "m", "nv").collect()), key=lambda r: r[1]) == \
        sorted(map(tuple, want.collect()), key=lambda r: r[1])


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master, self.conf, self.dir = master, _Conf(conf), None

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_work_root_needs_a_shared_folder_on_a_cluster(tmp_path):
    # Stand-in sessions: a cluster master without a checkpoint folder must be refused.
    with pytest.raises(RuntimeError):
        tables.work_root(_Session("yarn", {}))
    shared = str(tmp_path / "shared")
    assert tables.work_root(_Session("yarn", {"spark.checkpoint.dir": shared})) == shared
    local = _Session("local[2]", {})
    root = tables.work_root(local)
    assert root and local.sparkContext.getCheckpointDir() == root
