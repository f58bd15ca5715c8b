"""Removing long passages that an earlier document already holds.

Texts are recompressed: runs of one word, then pairs of neighbouring symbols,
get new names, round after round. A name is a 64-bit fingerprint of what it
stands for and whether a pair merges depends on its two names alone, so every
task names alike and equal passages consist of equal symbols except at their
edges. A few high-level symbols per passage then tell, in one small exchange,
where texts may repeat; only there are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.llm import texts
from stintmart.sources import tables

ROUNDS = 7
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = 1 << 40


def _name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A new name for each pair."""
    x = (a * _A) ^ ((b + _B) * _B)
    x ^= x >> np.uint64(29)
    x *= _A
    return x ^ (x >> np.uint64(32))


class Symbols(NamedTuple):
    """Symbols of several texts in a row. The words from ``low`` up to ``high`` alone decide that a symbol is there."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def read_names(block: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of several texts in a row, a name for each, and where each text starts."""
    words: list[bytes] = []
    starts = [0]
    for t in block:
        words += t.encode("utf-8", "surrogatepass").split()
        starts.append(len(words))
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(starts, np.int64)


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """The previous symbol's low and the next one's high; beyond a text's ends nothing can be said."""
    inside = s.text[1:] == s.text[:-1]
    before, after = np.full(len(s.low), -_NEVER), np.full(len(s.low), _NEVER)
    before[1:][inside] = s.low[:-1][inside]
    after[:-1][inside] = s.high[1:][inside]
    return before, after


def _name_runs(s: Symbols) -> Symbols:
    """Every run of one symbol becomes a symbol of its own. That a run ends shows only in its neighbours."""
    starts = np.ones(len(s.name), bool)
    starts[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(s.name)) - 1
    before, after = _neighbours(s)
    length = (last - first + 1).astype(np.uint64)
    name = np.where(length > 1, _name(s.name[first], length), s.name[first])
    return Symbols(name, before[first], after[last], s.text[first])


def _name_pairs(s: Symbols, turn: int) -> Symbols:
    """Names fall into left and right ones, anew each round; a left one merges with a right one after it."""
    right = (_name(s.name, np.full(1, turn, np.uint64)) >> np.uint64(40)) & np.uint64(1) == 1
    merged = np.zeros(len(s.name), bool)
    merged[:-1] = ~right[:-1] & right[1:] & (s.text[1:] == s.text[:-1])
    taken = np.zeros(len(s.name), bool)
    taken[1:] = merged[:-1]
    before, after = _neighbours(s)
    first = np.flatnonzero(merged)
    name = s.name.copy()
    name[first] = _name(s.name[first], s.name[first + 1])
    high = np.where(merged | ~right, after, s.high)  # a single left one shows in the next symbol,
    low = np.where(right, before, s.low)  # a single right one in the previous
    return Symbols(name[~taken], low[~taken], high[~taken], s.text[~taken])


def recompress(names: np.ndarray, starts: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    place = np.arange(len(names))
    s = Symbols(names, place, place + 1, np.repeat(np.arange(len(starts) - 1), np.diff(starts)))
    if len(names):
        s = _name_runs(s)
        for turn in range(rounds):
            s = _name_pairs(s, turn)
    return s


def _cover(low: list[int], high: list[int], first: int, last: int, window: int) -> tuple[list[int], bool]:
    """Symbols such that each window holds one whole, as few as possible; and whether some window holds none at all.

    ``first`` and ``last`` are the first words of the text's first and last window.
    """
    picked, covered, best, bare = [], first - 1, -1, False
    for i, (a, b) in enumerate(zip(low, high)):
        if b - a > window:
            continue
        if b - window > covered + 1 and best >= 0 and low[best] > covered:
            picked.append(best)
            covered = low[best]
        if b - window > covered + 1:
            bare = True
        if best < 0 or a >= low[best]:
            best = i
    if best >= 0 and covered < last and low[best] > covered:
        picked.append(best)
        covered = low[best]
    return picked, bare or covered < last


PICK = T.StructType([T.StructField("name", T.LongType()), T.StructField("low", T.IntegerType()),
                     T.StructField("high", T.IntegerType())])


def _scan(window: int):
    """Per text: its length, the digest of its words, its symbols, and the few that decide where it may repeat."""

    def scan(block: list[str]) -> list[list]:
        words, names, starts = read_names(block)
        s = recompress(names, starts)
        edges = np.searchsorted(s.text, np.arange(len(block) + 1)).tolist()
        signed, out = s.name.view(np.int64), ([], [], [], [])
        for begin, end, a, b in zip(starts.tolist(), starts[1:].tolist(), edges, edges[1:]):
            picks, own = [], signed[:0]
            if end - begin >= window:
                own, low, high = signed[a:b], s.low[a:b].tolist(), s.high[a:b].tolist()
                chosen, bare = _cover(low, high, begin, end - window, window)
                picks = [(int(own[i]), low[i] - begin, high[i] - begin) for i in chosen] + [(0, -1, -1)] * bare
            for column, v in zip(out, (end - begin, hashlib.sha256(b" ".join(words[begin:end])).hexdigest(), own,
                                       [dict(zip(PICK.names, p)) for p in picks])):
                column.append(v)
        return list(out)

    return scan


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A name for every run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    count = max(0, len(names) - size + 1)
    out, done, power, reach = None, 0, names, 1
    while count and done < size:
        if size & reach:
            part = power[done:done + count]
            out, done = part if out is None else _name(out, part), done + reach
        power, reach = _name(power[:-reach], power[reach:]) if len(power) > reach else power, 2 * reach
    return names[:0] if out is None else out


def _open_windows(count: int, closing: list[dict], window: int) -> np.ndarray:
    """Which windows hold none of the symbols ``closing``."""
    edge = np.zeros(count + 1, np.int64)
    for p in closing:
        edge[max(0, p["high"] - window)] += 1
        edge[min(count, p["low"] + 1)] -= 1
    return np.cumsum(edge[:-1]) <= 0


def _suspect_windows(window: int):
    """Per stretch of windows that may occur elsewhere: its place, the windows' names, and whether an earlier document may hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.blocks(batch):
                owner, place, earlier, made = [], [], [], []
                _, names, starts = read_names(block.column("text").to_pylist())
                for d, (begin, end, picks) in enumerate(zip(starts.tolist(), starts[1:].tolist(), block.column("picks").to_pylist())):
                    windows = window_names(names[begin:end], window).view(np.int64)
                    picks = [p for p in picks if p["low"] >= 0]
                    state = _open_windows(len(windows), [p for p in picks if not p["shared"]], window).astype(np.int8)
                    state += state * _open_windows(len(windows), [p for p in picks if not p["earlier"]], window)
                    cuts = [0, *(np.flatnonzero(np.diff(state)) + 1).tolist(), len(state)]
                    for i, j in zip(cuts, cuts[1:]):
                        if i < j and state[i]:
                            owner.append(d)
                            place.append(i)
                            earlier.append(bool(state[i] == 2))
                            made.append(windows[i:j])
                owner = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(owner), block.column("text_key").take(owner), pa.array(place, pa.int32()),
                     pa.array(earlier, pa.bool_()), pa.array(made, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "place", "earlier", "windows"])

    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests, kept_texts = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
                words = text.encode("utf-8", "surrogatepass").split()
                edge = np.zeros(len(words) + 1, np.int64)
                at = places.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                kept = b" ".join(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                removed.append(int((np.cumsum(edge[:-1]) > 0).sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept.decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(kept_texts, pa.string())], names=["doc_id", "text_key", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Take out every word of ``docs(doc_id, text)`` covered by ``window`` words that also start in a document of smaller id.

    Returns (per row: doc_id, text_key, n_words and the digest of all its
    words) and (for texts that lose words: doc_id, text_key, n_removed,
    kept_sha256, kept_text). Windows are judged on the texts as given. Rows of
    one id take nothing from each other; a row without an id neither gives nor
    loses words. A NULL text has no words. Empty tables give empty results.

    Names are 64-bit fingerprints: a window is taken for repeated if its own
    name and those of the symbols tested within it all occur elsewhere.
    """
    picked = docs.select("doc_id", "text", texts.text_key(F.col("text")).alias("text_key"))
    scanned = texts.stage(texts.map_texts(picked, ["doc_id", "text_key"], _scan(window), [
        T.StructField("n_words", T.LongType()), T.StructField("sha256", T.StringType()),
        T.StructField("symbols", T.ArrayType(T.LongType())), T.StructField("picks", T.ArrayType(PICK))]), "symbols")
    known = scanned.where("doc_id IS NOT NULL")
    shared = known.select("doc_id", F.explode("symbols").alias("name")).groupBy("name").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("name", "first")
    asked = known.select("doc_id", "text_key", F.explode("picks").alias("p")).select("doc_id", "text_key", "p.*")
    bare = F.col("low") < 0  # stands for windows without a whole symbol: always looked at
    marks = asked.join(shared, "name", "left").withColumn("shared", bare | F.col("first").isNotNull()).groupBy(
        "doc_id", "text_key").agg(F.max("shared").alias("any"), F.collect_list(F.struct(
            "low", "high", "shared", F.coalesce(F.col("first") < F.col("doc_id"), bare).alias("earlier"))).alias("picks"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = texts.stage(picked.join(marks.where("any").drop("any"), ["doc_id", "text_key"]).select(
        "doc_id", "text_key", "text", "picks").mapInArrow(
        _suspect_windows(window), f"doc_id {kind}, text_key long, place int, earlier boolean, windows array<long>"), "suspects")
    first = suspects.select("doc_id", F.explode("windows").alias("name")).groupBy("name").agg(F.min("doc_id").alias("first"))
    asked = suspects.where("earlier").select("doc_id", "text_key", "place", F.posexplode("windows").alias("i", "name")).select(
        "doc_id", "text_key", "name", (F.col("place") + F.col("i")).alias("place"))
    repeated = asked.join(first, "name").where("first < doc_id").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    removed = picked.join(repeated, ["doc_id", "text_key"]).mapInArrow(
        _without(window), f"doc_id {kind}, text_key long, n_removed long, kept_sha256 string, kept_text string")
    return scanned.select("doc_id", "text_key", "n_words", "sha256"), removed


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words held by an earlier one are gone."""
    every, removed = remove_repeats(tables.read_table(spark, data_dir, "documents"), window=50)
    removed = removed.drop("kept_text").dropDuplicates(["doc_id", "text_key"])
    return every.join(removed, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
