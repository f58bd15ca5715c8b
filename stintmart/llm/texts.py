"""Shared helpers for operators that read whole texts.

Texts reach Python as Arrow batches and are handled in blocks of bounded size,
so a task's memory does not depend on how many or how long the documents are
(a single text longer than a block is a block of its own).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stintmart.sources import tables

#: A word: a run of anything but ASCII white space. ``bytes.split()`` cuts at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of words in a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` at most."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, keep: Sequence[str], compute: Callable[[list[str]], Sequence[Iterable]],
              fields: Sequence[T.StructField], text: str = "text") -> DataFrame:
    """The kept columns, and new columns that ``compute`` makes from a block of texts (NULL texts arrive empty)."""
    names = [f"c{i}" for i in range(len(keep))]
    read = names[list(keep).index(text)] if text in keep else "t"  # a kept text travels once
    schema = T.StructType([T.StructField(n, docs.schema[c].dataType) for n, c in zip(names, keep)] + list(fields))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, read):
                made = compute([x or "" for x in block.column(read).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [block.column(n) for n in names] + [pa.array(v, type=t) for v, t in zip(made, types, strict=True)],
                    names=schema.names)

    picked = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)],
                         *([F.col(f"`{text}`").alias("t")] if read == "t" else []))
    out = picked.mapInArrow(run, schema)
    return out.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], *[f.name for f in fields])


class Words(NamedTuple):
    """The words of several texts in a row: a number per word, what the numbers stand for, where each text starts."""

    codes: np.ndarray
    vocabulary: np.ndarray
    starts: np.ndarray


def read_words(texts: Iterable[str]) -> Words:
    words: list[bytes] = []
    starts = [0]
    for t in texts:
        words += t.encode("utf-8", "surrogatepass").split()
        starts.append(len(words))
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    codes, vocabulary = pd.factorize(flat)
    return Words(codes.astype(np.int64), vocabulary, np.array(starts, dtype=np.int64))


def text_key(text: Column) -> Column:
    """A number that tells apart the texts of rows that share an id; with the id it names a document."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed(docs: DataFrame, needed: Sequence[str]) -> DataFrame:
    """The needed columns, and all others in one column ``others``, so that no name of theirs can clash with a step's own."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *rest).alias("others"))


def unpacked(columns: Sequence[str], needed: Sequence[str]) -> list[Column]:
    """``columns`` as they were before ``packed``."""
    return [F.col(c) if c in needed else F.col("others").getField(c).alias(c) for c in columns]


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared checkpoint space and read it back.

    Later steps then read one fixed copy, also after an executor is lost, and
    costly scans run once.
    """
    return tables.sink_overwrite(df, tables.new_run_dir(df.sparkSession, label))
