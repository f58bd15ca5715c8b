"""Whitening against numpy's own eigenvectors and whole-number sums in Python."""

import numpy as np
import pytest

from stintmart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


@pytest.mark.parametrize("case", ["random", "repeated", "close", "low rank", "diagonal", "one", "zero"])
def test_leading_eigenpairs(case):
    draw = np.random.default_rng(5)
    size = 1 if case == "one" else 24
    q = np.linalg.qr(draw.standard_normal((size, size)))[0]
    values = {"random": draw.random(size), "repeated": np.repeat([3.0, 2.0, 1.0], 8), "close": 1 + 1e-9 * np.arange(size),
              "low rank": np.r_[5.0, 4.0, np.zeros(max(0, size - 2))], "diagonal": np.arange(size) + 1.0, "one": np.ones(1),
              "zero": np.zeros(size)}[case]
    v = np.diag(values) if case == "diagonal" else q @ np.diag(values) @ q.T
    found, rows = whitening.leading_eigenpairs((v + v.T) / 2, 20)
    expected = np.sort(values[values > 0])[::-1][:20]
    assert np.allclose(found, expected, atol=1e-12) and len(found) == len(expected)
    assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-7 if case == "close" else 1e-12)
    assert np.abs(rows @ v - found[:, None] * rows).max(initial=0) < 1e-12


def test_against_numpy(spark):
    draw = np.random.default_rng(6)
    x = (draw.standard_normal((400, 10)) @ draw.standard_normal((10, 10))).astype(np.float32)
    bad = [None, [], [None] * 10, [float("nan")] * 10, [1.0] * 9 + [float("inf")], [1.0] * 3]
    rows = [(i, v, "a", 1) for i, v in enumerate([*x.tolist(), x[0].tolist(), *bad])]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), most=6).collect()
    x = np.vstack([x, x[:1]]).astype(float)
    steps = np.floor(64 * x).astype(int) + 1_000_000
    n, centred = len(x), steps - steps.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(n) for c in range(1, 7)]
    got = np.zeros((n, 6))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(s) - int(t)) ** 2 for s, t in zip(steps[r.vec_id], steps.sum(0)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    expected = centred @ directions[:, :6] / np.sqrt(values[:6])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(table([])).collect() == []
    assert whitening.whiten(table([(1, None, "", 0)])).collect() == []
    assert whitening.whiten(table([(1, [1.0, 2.0], "", 0)] * 3)).collect() == []
    huge = whitening.whiten(table([(None, [1e30, 0.0], "", 0), (2, [0.0, 0.0], "", 0)])).collect()
    assert [(r.vec_id, r.component, r.deviation) for r in huge] == [(None, 1, None), (2, 1, None)]
