"""Benchmark passages in a corpus, small edits included.

A passage changed by k edits still shares most of its character q-grams with
the original, near one diagonal of the comparison. Texts are scanned for
stretches dense in benchmark q-grams; only there are shared q-grams counted in
overlapping diagonal bands, and only bands that reach the count k edits must
leave are aligned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stintmart.llm import texts
from stintmart.sources import tables

Q = 8
_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FAR = 1 << 20


@cache
def _folding() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit unit: its lower case, white space being one character; and a byte that stands for it."""
    lower = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint16)
    lower[[c for c in range(1 << 16) if chr(c).isspace() or unicodedata.category(chr(c)) == "Zs"]] = 32
    return lower, (np.arange(1 << 16) ^ (np.arange(1 << 16) >> 8) * 37).astype(np.uint8)


def _units(text: str) -> np.ndarray:
    """One 16-bit unit per code point (the high bits of rare ones are dropped; the alignment sees the same units)."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint16)[::2]


class Index(NamedTuple):
    """A block of passages: where each q-gram occurs, and how many a region must share with a passage."""

    ids: list
    passages: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    known: np.ndarray
    span: int
    dense: int


def _grams(folded: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each character, as a number."""
    n = max(0, len(folded) - Q + 1)
    return np.lib.stride_tricks.sliding_window_view(folded, Q).copy().view("<u8").ravel() if n else np.empty(0, np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


def index(items: list[tuple[int, str]], edit_rate: float) -> Index:
    lower, fold = _folding()
    units = [_units(t) for _, t in items]
    size = np.array([len(u) for u in units])
    edits = np.maximum(0, np.minimum((edit_rate * size).astype(int), (size - Q) // Q))
    needed = size - Q + 1 - edits * Q  # the q-gram lemma
    grams = [_grams(fold[lower[u]]) for u in units]
    flat = np.concatenate(grams)
    owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    offset = np.concatenate([np.arange(len(g)) for g in grams])
    order = np.argsort(flat, kind="stable")
    known = np.zeros(1 << _BITS, bool)
    known[_slot(flat)] = True
    # Cut into stretches, a region has one with at least an even part of what its passage needs; the densest cut tells most.
    spans = [max(1, int((size + edits).min()) // n) for n in (1, 2, 3, 4)]
    span, dense = max(((w, int((-(-needed // -(-(size + edits) // w))).min())) for w in spans), key=lambda x: x[1] / x[0])
    return Index([i for i, _ in items], [lower[u] for u in units], edits, needed, flat[order], owner[order], offset[order],
                 known, span, max(1, dense))


def _hits(folded: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places whose q-gram may be in the index."""
    raw, found = folded.tobytes(), []
    for k in range(min(Q, max(0, len(raw) - Q + 1))):
        found.append(8 * np.flatnonzero(known[_slot(np.frombuffer(raw, "<u8", (len(raw) - k) // 8, k))]) + k)
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def _in_dense(hits: np.ndarray, span: int, dense: int, reach: int) -> np.ndarray:
    """The hits within ``reach`` of a stretch of ``span`` characters that holds at least ``dense`` of them."""
    if len(hits) < dense:
        return hits[:0]
    first = np.flatnonzero(hits[dense - 1:] - hits[:len(hits) - dense + 1] < span)
    if not len(first):
        return first
    a, b = np.searchsorted(hits, hits[first] - reach), np.searchsorted(hits, hits[first] + span + reach)
    edge = np.zeros(len(hits) + 1, np.int64)
    np.add.at(edge, a, 1)
    np.add.at(edge, b, -1)
    return hits[np.cumsum(edge[:-1]) > 0]


def align(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``text`` closest to ``passage`` along diagonals ``low`` to ``low + width``.

    A row per character of the passage, a column per diagonal. Costs carry the
    column they started from in their low bits, so the start comes for free.
    Places outside the text match nothing. An unchanged passage is found as it stands.
    """
    a, b = max(0, low), max(0, min(len(text), low + len(passage) + width + 1))
    same = text[a:b].tobytes().find(passage.tobytes())
    if same >= 0 and same % 2 == 0:
        return 0, a + same // 2, a + same // 2 + len(passage)
    near = np.full(len(passage) + width + 1, -1, np.int64)
    near[a - low:a - low + len(text[a:b])] = text[a:b]
    cost = np.arange(width + 1)
    slope = _FAR * cost
    for i, c in enumerate(passage.tolist()):
        through = cost + _FAR * (near[i:i + width + 1] != c)
        np.minimum(through[:-1], cost[1:] + _FAR, out=through[:-1])
        cost = np.minimum.accumulate(through - slope) + slope
    best = int(cost.argmin())
    start, end = low + int(cost[best]) % _FAR, low + best + len(passage)
    return int(cost[best]) // _FAR, min(max(0, start), len(text)), min(max(0, end), len(text))


def _bands(hits: np.ndarray, grams: np.ndarray, of: Index) -> tuple[np.ndarray, np.ndarray]:
    """Passages and diagonal bands that share as many q-grams as the passage's edit budget must leave."""
    a, b = np.searchsorted(of.grams, grams), np.searchsorted(of.grams, grams, side="right")
    times = b - a
    entry = np.repeat(a - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, diagonal = of.owner[entry], np.repeat(hits, times) - of.offset[entry]
    # Every band is twice as wide as the edits can stray, half overlapping: one of them holds the whole alignment.
    band = np.floor_divide(diagonal, of.edits[item] + 1)
    item, band = np.concatenate([item, item]), np.concatenate([band, band - 1])
    low = int(band.min(initial=0))
    reach = int(band.max(initial=0)) - low + 1
    key, count = np.unique(item * reach + (band - low), return_counts=True)
    key = key[count >= of.needed[key // reach]]
    return key // reach, key % reach + low


def search(block: list[str], of: Index) -> list[list[tuple[int, int, int, int]]]:
    """(item, start, end, edits) of every passage in each text; of overlapping finds of one passage, the closest.

    The texts are scanned in a row, with a gap that no q-gram crosses.
    """
    lower, fold = _folding()
    gap = np.zeros(Q, np.uint16)
    units = [_units(t) for t in block]
    starts = np.cumsum([0] + [len(u) + Q for u in units])
    row = lower[np.concatenate([x for u in units for x in (u, gap)])] if units else gap
    folded = fold[row]
    reach = int((np.array([len(p) for p in of.passages]) + of.edits).max())
    hits = _in_dense(_hits(folded, of.known), of.span, of.dense, reach)
    raw = np.lib.stride_tricks.sliding_window_view(folded, Q)[hits] if len(hits) else np.empty((0, Q), np.uint8)
    found: list[list] = [[] for _ in block]
    for i, band in zip(*map(np.ndarray.tolist, _bands(hits, np.ascontiguousarray(raw).view("<u8").ravel(), of))):
        step = int(of.edits[i]) + 1
        middle = band * step + step + len(of.passages[i]) // 2
        d = min(max(0, int(np.searchsorted(starts, middle, side="right")) - 1), len(block) - 1)
        text = row[starts[d]:starts[d + 1] - Q]
        edits, start, end = align(of.passages[i], text, band * step - int(starts[d]), 2 * step)
        if edits <= of.edits[i]:
            found[d].append((edits, i, start, end))
    return [_closest(f) if f else [] for f in found]


def _closest(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    out: list[tuple[int, int, int, int]] = []
    for edits, i, start, end in sorted(found):
        if not any(j == i and start < e and s < end for j, s, e, _ in out):
            out.append((i, start, end, edits))
    return sorted(out, key=lambda m: (m[1], m[0]))


def passage_blocks(benchmark: DataFrame, edit_rate: float, min_chars: int, block_chars: int = 4_000_000) -> Iterator[Index]:
    """Indexes over ``benchmark(item_id, text)``, each of at most ``block_chars`` characters and one passage more.

    The bound makes an index small enough to hand to every task, whatever the
    number of passages.
    """
    held, size = [], 0
    for r in benchmark.where(f"char_length(text) >= {max(min_chars, Q)}").select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        held.append((r["item_id"], r["text"]))
        size += len(r["text"])
        if size >= block_chars:
            yield index(held, edit_rate)
            held, size = [], 0
    if held:
        yield index(held, edit_rate)


FOUND = "item_id long, start long, end long, edits long"


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, min_chars: int = 40) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each benchmark passage in ``docs(doc_id, text)``.

    A passage is found if at most ``edit_rate`` of its characters were
    inserted, deleted or replaced; case and kind of white space do not count.
    Passages under ``min_chars`` characters are no evidence of a leak and are
    not searched; NULL texts hold nothing. Repeated rows are each reported.
    Every block of passages is a scan of the corpus; there is no shuffle.
    """
    spark, out = docs.sparkSession, None
    empty = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")
    names = empty.columns
    for of in passage_blocks(benchmark, edit_rate, min_chars):
        shared = spark.sparkContext.broadcast(of)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in texts.blocks(batch):
                    found = search([t or "" for t in block.column("text").to_pylist()], shared.value)
                    rows = [(d, *m) for d, ms in enumerate(found) for m in ms]
                    doc, item, *rest = zip(*rows) if rows else [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [block.column("doc_id").take(pa.array(doc, pa.int64())),
                         pa.array([shared.value.ids[i] for i in item], pa.int64()), *[pa.array(v, pa.int64()) for v in rest]],
                        names=names)

        part = docs.select("doc_id", "text").mapInArrow(run, empty.schema)
        out = part if out is None else out.unionByName(part)
    return empty if out is None else out


def decontaminate(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, min_chars: int = 40) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all others stay as they are."""
    for of in passage_blocks(benchmark, edit_rate, min_chars):
        shared = docs.sparkSession.sparkContext.broadcast(of)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in texts.blocks(batch):
                    found = search([t or "" for t in block.column("text").to_pylist()], shared.value)
                    yield block.filter(pa.array([not f for f in found], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "benchmark"))
