"""Whitening embeddings: directions of equal variance that do not vary together.

Entries are taken in steps of 1/64, as whole numbers, so that sums over the
table are exact. The covariance is added up by Spark; its size depends on the
number of dimensions only. The leading eigenvalues are isolated by counting:
the signs of the pivots of a shifted matrix's LDLᵀ factors say how many
eigenvalues lie above the shift. Rayleigh quotient iteration then converges on
each, and a last count on both sides proves that it has the right number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.llm import vectors
from stintmart.sources import tables

STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this many steps count as this many; sums then stay exact.
FARTHEST = 1 << 40
_EPS = np.finfo(float).eps


def in_steps(entries: np.ndarray) -> np.ndarray:
    """floor(64 c) + 1,000,000 of every entry c."""
    return np.clip(np.floor(STEPS * entries), -FARTHEST, FARTHEST).astype(np.int64) + OFFSET


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``v``."""
    v = v.copy()
    for k in range(len(v) - 2):
        x = v[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if norm := np.linalg.norm(x):
            x /= norm
            v[k + 1:] -= 2 * np.outer(x, x @ v[k + 1:])
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ x, x)
    return np.diag(v).copy(), np.diag(v, 1) ** 2


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: positive pivots of the shifted matrix's LDLᵀ factors."""
    least = _EPS * max(1e-300, np.abs(diagonal).max(initial=0), side.max(initial=0))
    pivot, above = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for d, s in zip(diagonal, [0, *side]):
        pivot = d - shifts - s / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    size = len(v)
    scale = np.abs(v).sum(1).max(initial=0)
    close = 8 * size * _EPS * scale
    diagonal, side = tridiagonal(v)
    above = lambda shifts: count_above(diagonal, side, np.asarray(shifts, float))
    place = np.arange(1, min(most, int(above([4 * close])[0]) if scale else 0) + 1)
    low, high = np.full(len(place), 4 * close), np.full(len(place), scale + close)
    open_ = high > low
    while open_.any():
        middle = (low + high) / 2
        is_above = above(middle) >= place
        low, high = np.where(open_ & is_above, middle, low), np.where(open_ & ~is_above, middle, high)
        open_ = (above(low) - above(high) > 1) & (high - low > close)
    values, found = np.zeros(len(place)), np.zeros((len(place), size))
    for i, k in enumerate(place):
        values[i], found[i] = _converge(v, above, k, low[i], high[i], close, found[:i][values[:i] - high[i] <= 1e-3 * scale])
    if (above(values - close) < place).any() or (above(values + close) >= place).any():
        raise ArithmeticError("an eigenvalue has the wrong number")
    return values, found


def _converge(v: np.ndarray, above: Callable, k: int, low: float, high: float, close: float,
              others: np.ndarray) -> tuple[float, np.ndarray]:
    """The k-th eigenvalue, which lies between ``low`` and ``high``, and a unit vector at right angles to ``others``."""
    start = np.random.default_rng(k).standard_normal(len(v))

    def step(x: np.ndarray, shift: float) -> np.ndarray:
        for nudge in (0, close / 8, close):
            try:
                x = np.linalg.solve(v - (shift + nudge) * np.eye(len(v)), x)
                break
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                continue
        for _ in range(2):
            x = x - others.T @ (others @ x)
        return x / np.linalg.norm(x)

    while True:
        x = step(step(start, (low + high) / 2), (low + high) / 2)
        value, before = x @ v @ x, np.inf
        while low - close <= value <= high + close:
            off = np.linalg.norm(v @ x - value * x)
            if off >= before / 2:  # as near as rounding allows
                under, over = above([value - close, value + close])
                if off <= close and over < k <= under:
                    return value, x
                break
            before = off
            x = step(x, value)
            value = x @ v @ x
        if high - low <= close:
            return value, x
        middle = (low + high) / 2  # drawn to a neighbour: start from a narrower stretch
        low, high = (middle, high) if above([middle])[0] >= k else (low, middle)


@dataclass(frozen=True)
class Whitening:
    """Of the vectors it was fitted on: their number, sums, leading variances and directions, and the whole variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n x - S, exactly."""
        if not x.size or max(self.n * (int(np.abs(x).max()) + 1), int(np.abs(self.sums).max())) < 1 << 62:
            return self.n * x - self.sums
        return self.n * x.astype(object) - self.sums.astype(object)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x).astype(float) / self.n @ (self.directions / np.sqrt(self.variances)[:, None]).T


def _products(rows: DataFrame, column: str, size: int, made: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products between any two of the ``size`` values that ``made`` gives for a vector."""
    i, j = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = made(in_steps(vectors.matrix(batch.column(0))))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "v"])

    out = np.zeros((size, size))
    for r in rows.select(column).mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.v
    return out


def fit(rows: DataFrame, column: str = "embedding", most: int = 32) -> Whitening:
    """Learn from ``rows``, whose vectors are of one length and finite (see ``vectors.usable``).

    Only figures per dimension and per pair of dimensions reach Spark's driver.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = in_steps(vectors.matrix(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))),
                                              pa.array(x.sum(0))], names=["dimension", "n", "s"])

    per = rows.select(column).mapInArrow(summed, "dimension long, n long, s long").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("dimension").collect()
    n, sums = (per[0].n if per else 0), [int(r.s) for r in per]
    sums = np.array(sums, np.int64 if max(map(abs, sums), default=0) < 1 << 62 else object)
    raw = Whitening(n, sums, np.ones(len(per)), np.eye(len(per)), 0.0)
    covariance = _products(rows, column, len(per), raw.whitened) / max(n, 1)
    return Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)))


def whiten(rows: DataFrame, most: int = 32) -> DataFrame:
    """A row per vector of ``rows(vec_id, embedding)`` and component, components by falling variance.

    ``whitened`` is the vector's place along the component, over its standard
    deviation; ``deviation`` the squared length of n x - S over all dimensions;
    ``explained`` the component's share of the variance; ``identity_error`` how
    far the covariance of all ``whitened`` values is from the identity.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out, and so are those of another length than most. Repeated rows count
    each time. Components without variance are left out: a table without
    rows, or of equal vectors, gives no rows. A deviation that no long can hold
    is NULL.
    """
    rows = vectors.usable(rows)
    model = fit(rows, most=most)
    count = len(model.variances)
    error = np.abs(_products(rows, "embedding", count, model.whitened) / max(model.n, 1) - np.eye(count)).max(initial=0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = in_steps(vectors.matrix(batch.column(1)))
            off = model.deviations(x)
            if off.dtype == object or np.abs(off).max(initial=0) >= (1 << 31) / np.sqrt(max(1, off.shape[1])):
                exact = (off.astype(object) ** 2).sum(1)
                off = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            else:
                off = pa.array((off ** 2).sum(1))
            owner = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(owner), model.n)), off.take(pa.array(owner)), pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.variances / model.variance, len(x))), pa.array(np.full(len(owner), error))], names=names)

    kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = ["vec_id", *[c.split()[0] for c in kinds.split(", ")]]
    return rows.select("vec_id", "embedding").mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {kinds}")


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(tables.read_table(spark, data_dir, "embeddings"))
