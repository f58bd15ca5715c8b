"""Tables kept as a base and the batches added since, merged when they are read.

A batch of changes touches a small share of a large table. It is written as a
folder of its own beside the base, so files of untouched rows stay as they are
and no stop, at any point, can damage what is there: a folder counts once
Spark has marked it complete, and an unfinished one is passed over.

``merge`` brings the base and the batches together. It must give the same
result whatever the order of the batches and however often one is repeated;
then a replayed batch does no harm. ``compact`` writes the merged table as the
next base. Readers of the old one are not disturbed; what the new base covers
can be removed once they are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stintmart.sources import tables


class DeltaTable:
    """Rows of one schema under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def _finished(self, kind: str) -> list[str]:
        """Names of the complete folders of a kind, oldest first."""
        return [n for n in tables.children(self.spark, f"{self.path}/{kind}") if tables.is_complete(self.spark, f"{self.path}/{kind}/{n}")]

    def started(self) -> bool:
        return bool(self._finished("covered"))

    def _write_base(self, rows: DataFrame, covered: list[str]) -> None:
        bases = self._finished("covered")
        name = f"{int(bases[-1][:8]) + 1 if bases else 0:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/base/{name}")
        # Written last: a base counts once it is known which batches it holds.
        self.spark.createDataFrame([(c,) for c in covered], "batch string").coalesce(1).write.parquet(f"{self.path}/covered/{name}")

    def start(self, rows: DataFrame) -> None:
        """Write the first base, unless there is one."""
        if not self.started():
            self._write_base(rows.select(*self.schema.names), [])

    def add(self, rows: DataFrame, batch: str) -> None:
        """Add a batch under a name of its own; a name that is there already is not written again."""
        if not any(n.rpartition("-")[0] == batch for n in self._finished("batches")):
            rows.select(*self.schema.names).write.parquet(f"{self.path}/batches/{batch}-{uuid.uuid4().hex[:8]}")

    def _parts(self) -> tuple[list[str], list[str]]:
        """The newest base, if any, and the batches it does not hold."""
        bases, batches = self._finished("covered"), self._finished("batches")
        if not bases:
            return [], batches
        held = {r.batch for r in self.spark.read.parquet(f"{self.path}/covered/{bases[-1]}").collect()}
        return [bases[-1]], [b for b in batches if b not in held]

    def read(self) -> DataFrame:
        """All rows, merged."""
        base, batches = self._parts()
        paths = [f"{self.path}/base/{n}" for n in base] + [f"{self.path}/batches/{n}" for n in batches]
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))

    def compact(self) -> None:
        """Write the merged table as the next base."""
        self._write_base(self.read(), self._finished("batches"))
