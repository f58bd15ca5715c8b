"""Marked stretches of a text and their compact written form."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: start, end (exclusive) in code points, place of the kind in its list of kinds
Span = tuple[int, int, int]
MARK = T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end", "kind")])


def written(found: list[Span], kinds: Sequence[str]) -> str:
    """kind:start:end by start, then kind, comma-joined."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, b, k in sorted(found, key=lambda s: (s[0], s[2], s[1])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merged(base: Column, added: Column, kinds: Sequence[str]) -> Column:
    """Two arrays of (start, end, kind) as one written list; repeats count once."""
    ordered = F.array_sort(F.array_distinct(F.transform(F.concat(base, added), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))))
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def no_marks() -> Column:
    return F.array().cast(T.ArrayType(MARK))


def replaced(text: str, found: list[dict], labels: Sequence[str]) -> str:
    """``text`` with every mark replaced by its kind's label; of marks that overlap the first one's label stands for all."""
    out, done = [], 0
    for s in sorted(found, key=lambda s: (s["start"], -s["end"], s["kind"])):
        if s["start"] >= done:
            out += [text[done:s["start"]], labels[s["kind"]]]
        done = max(done, s["end"])
    return "".join(out) + text[done:]


def replace_marked(docs: DataFrame, labels: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Columns ``names`` of ``docs``, with ``text`` rewritten by its column ``marks``."""
    schema = T.StructType([docs.schema[c] for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            rows = zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist())
            made = pa.array([replaced(t, m, labels) if t and m else t for t, m in rows], type=batch.schema.types[at])
            yield batch.set_column(at, batch.schema.field(at), made).select(names)

    return docs.mapInArrow(run, schema)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with its column ``n_chars``, if there is one, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
