"""Shared helpers for operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not empty, holds finite entries only and has the length that most such vectors have."""
    v = F.col(f"`{column}`")
    infinite = F.lit(float("inf"))  # NaN counts as larger than that
    good = rows.where((F.size(v) > 0) & F.forall(v, lambda x: F.coalesce((x < infinite) & (x > -infinite), F.lit(False))))
    usual = good.groupBy(F.size(v).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return good.where(F.size(v) == (usual.length if usual else 0))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Vectors of equal length and without NULLs as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1) if len(column) else np.empty((0, 0), kind)
