"""Found neighbours against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintmart.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, node string, x int"


def exact(rows, count):
    """All candidates of every fifth row, sorted."""
    x = np.array([v for _, v in rows], float)
    ids = np.array([i for i, _ in rows])
    out = {}
    for k in np.flatnonzero(ids % 5 == 0):
        s = x @ x[k]
        out[ids[k]] = [(ids[j], s[j]) for j in sorted(set(range(len(ids))) - {k}, key=lambda j: (-s[j], ids[j]))[:count]]
    return out


@pytest.mark.parametrize("case", ["directions", "lengths", "copies"])
def test_recall(spark, case):
    draw = np.random.default_rng(7)
    x = draw.standard_normal((1500, 16))
    x /= np.linalg.norm(x, axis=1)[:, None] if case != "lengths" else 4
    if case == "copies":  # a third of all rows: one vector, with hardly any noise
        x[::3] = x[0] + 0.01 * draw.standard_normal((500, 16))
    rows = [(i, v) for i, v in enumerate(x.astype(np.float32).tolist())]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA), F.col("vec_id") % 5 == 0, 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = exact(rows, 10)
    assert found.keys() == expected.keys()
    hits = 0
    for q, near in found.items():
        near.sort()
        assert [r for r, *_ in near] == list(range(1, 11)) and [(-s, v) for _, v, s in near] == sorted((-s, v) for _, v, s in near)
        assert all(abs(s - float(np.dot(np.float64(rows[q][1]), np.float64(rows[v][1])))) < 1e-9 for _, v, s in near)
        hits += len({v for _, v, _ in near} & {v for v, _ in expected[q]})
    assert hits / (10 * len(found)) > 0.95


@pytest.mark.parametrize("case", ["directions", "lengths", "copies"])
def test_recall_over_many_groups(spark, case, monkeypatch):
    monkeypatch.setattr(neighbours, "_PART", 200)
    test_recall(spark, case)


def test_a_vector_joins_one_group_a_round(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PART", 50)
    x = np.random.default_rng(3).standard_normal((1000, 8)).astype(np.float32)
    x[::2] = x[0]  # half of all rows are one vector: more than a group may hold
    points = neighbours.prepare(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(x.tolist())], SCHEMA)).select("node", "x")
    for parts in (5, 20):
        dealt = neighbours._dealt(points, neighbours._centres(points, parts, 0), 0).select("node", "cell", "share").collect()
        sizes = np.unique([(r.cell, r.share) for r in dealt], axis=0, return_counts=True)[1]
        assert len(dealt) == len({r.node for r in dealt}) == 1000 and len(sizes) >= 5 and max(sizes) <= 150


def test_few_and_odd_rows(spark):
    bad = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0]]
    good = [(5, [1.0, 0.0]), (6, [0.5, 0.5]), (7, [0.5, -0.5]), (10, [3.0, 1.0]), (8, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "", 0) for r in good + [(20 + i, v) for i, v in enumerate(bad)]], SCHEMA)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest(table, F.col("vec_id") % 5 == 0).collect()}
    assert found == {(q, k + 1): pytest.approx(p) for q, near in exact(good, 20).items() for k, p in enumerate(near)}
    for rows in ([], [(5, [1.0], "", 0)], [(5, None, "", 0)]):
        assert neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
    same = neighbours.nearest(spark.createDataFrame([(5, [1.0], "", 0)] * 3, SCHEMA), F.col("vec_id") % 5 == 0, 1).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in same] == [(5, 1, 5)] * 3
