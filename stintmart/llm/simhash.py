"""Near-duplicate texts by 64-bit similarity fingerprints.

A fingerprint summarises a text's word shingles; near copies differ in few
bits. Pairs within the radius are found by ball hashing: every fingerprint is
filed under itself and all values within half the radius, so two fingerprints
within the radius meet under at least one value. No fingerprint is compared
with all others, and a value gathers at most as many different fingerprints as
the half-radius ball holds (65 for a radius of 2), however many copies exist.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stintmart.llm import texts
from stintmart.llm.components import connected_components
from stintmart.sources import tables

BITS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, joined by one space; of all words if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(size, len(words))
    first = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    last = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], 42) for a, b in zip(first, last)), np.uint64, len(first))


def fingerprints(block: list[str], size: int) -> np.ndarray:
    """A fingerprint per text: a bit is set if it is set in over half of the shingles' hashes."""
    out = np.zeros(len(block), np.uint64)
    hashes = [_shingle_hashes(t, size) for t in block]
    counts = np.array([len(h) for h in hashes], np.int64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    flat = np.concatenate(hashes)
    starts = (np.cumsum(counts) - counts)[full]
    for bit in range(BITS):
        ones = np.add.reduceat((flat >> np.uint64(bit)) & np.uint64(1), starts).astype(np.int64)
        out[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(bit)
    return out


def _ball(radius: int) -> list[int]:
    """Bit masks of at most ``radius`` set bits, as signed 64-bit values."""
    masks = [sum(1 << b for b in c) for n in range(radius + 1) for c in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between different values of ``prints(fp)`` that connect all pairs within ``max_bits`` bits.

    Fingerprints filed under one value are linked in order, each to the next.
    With an even radius all of them lie within it, so the chain joins exactly
    what a list of all pairs would; each link is checked before it counts. An
    odd radius files under the next larger ball and links all pairs of a value
    that pass the check.
    """
    even = max_bits % 2 == 0
    masks = F.array(*[F.lit(m).cast("long") for m in _ball((max_bits + 1) // 2)])
    filed = prints.select("fp").distinct().select("fp", F.explode(masks).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), "fp")
    if even:
        met = filed.select(F.lag("fp").over(Window.partitionBy("value").orderBy("fp")).alias("a"), F.col("fp").alias("b"))
    else:
        met = filed.select("value", F.col("fp").alias("a")).join(
            filed.select("value", F.col("fp").alias("b")), "value").where("a < b").select("a", "b")
    return met.where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, component, text_key) per row of ``docs(doc_id, text)``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; a
    component holds everything reachable and is named by its smallest doc_id;
    ``component``, its smallest fingerprint, tells components apart even where
    rows with different texts share that id.
    Only A-Z are lower-cased. A NULL text counts as empty; a text without
    words has fingerprint zero and links like any other. Repeated rows stay,
    each with the same result. A NULL doc_id never names a component unless
    its members have no other id. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", texts.text_key(F.col("text")).alias("text_key"))
    prints = texts.stage(
        texts.map_texts(keyed, ["doc_id", "text_key"], lambda b: [fingerprints(b, shingle_words).view(np.int64)],
                        [T.StructField("fp", T.LongType())]), "fingerprints")
    parts = connected_components(near_fingerprints(prints, max_bits))
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    named = least.join(parts, F.col("fp") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fp")).select("fp", "component", "least")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.select("fp", "component").join(smallest, "component")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_key")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each near-duplicate component: the one with the smallest doc_id.

    Rows that repeat that id with another text of the same component go too
    (the smallest text key stays). Exact repeats of the kept row are reduced
    to one. Rows without an id stay only where no member has one.
    """
    marked = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    best = marked.groupBy("component").agg(F.min(order).alias("k")).select("k.doc_id", "k.text_key")
    # Joined and made distinct on the same three columns, so the texts move once.
    names = ["known", "id", "key"]
    same = lambda key: (F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0)).cast("long"), key)
    best = best.select(*[c.alias(n) for n, c in zip(names, same(F.col("text_key")))])
    needed = ("doc_id", "text")
    keyed = texts.packed(docs, needed).withColumns(dict(zip(names, same(texts.text_key(F.col("text"))))))
    return keyed.join(best, names, "left_semi").dropDuplicates(names).select(*texts.unpacked(docs.columns, needed))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 2 differing bits."""
    found = near_duplicates(tables.read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", "fingerprint", "component_id")
