"""Credentials in texts, told apart by how widely their values are copied.

A key printed in a tutorial turns up with many owners; a leaked one stays with
its own. Candidate values are found by pattern, then counted over the whole
corpus by distinct repositories and owners.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.llm import spans, texts
from stintmart.sources import tables

#: Kinds found by pattern, then the two verdicts on a value.
KINDS = ("assign", "access", "hex", "live", "example")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORDS = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)

CANDIDATE = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.IntegerType()),
    T.StructField("value_start", T.IntegerType()), T.StructField("value_end", T.IntegerType()),
    T.StructField("value", T.LongType()), T.StructField("varied", T.BooleanType()),
])
_FIELDS = [T.StructField("candidates", T.ArrayType(CANDIDATE)), T.StructField("n_assign", T.LongType()),
           T.StructField("n_access", T.LongType()), T.StructField("n_hex", T.LongType()),
           T.StructField("base_sha256", T.StringType())]


def candidates(text: str) -> list[tuple]:
    """(start, end, kind, value start, value end, value hash, varied) of each match, without those that are too short."""
    found = []
    for m in _ASSIGN.finditer(text) if _WORDS.search(text) else ():
        if m.end(1) - m.start(1) >= 8:
            found.append((m.start(), m.end(), 0, *m.span(1)))
    for m in _ACCESS.finditer(text) if "AKIA" in text else ():
        if m.end() - m.start() >= 16:
            found.append((*m.span(), 1, *m.span()))
    found += [(*m.span(), 2, *m.span()) for m in _HEX.finditer(text)]
    out = []
    for start, end, kind, a, b in found:
        value = text[a:b]
        hashed = xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass"))
        out.append((start, end, kind, a, b, hashed - (1 << 63), len(set(value)) >= 6))
    return out


def _scan(block: list[str]) -> list[list]:
    found = [candidates(t) for t in block]
    return [[[dict(zip(CANDIDATE.names, c)) for c in f] for f in found],
            *[[sum(c[2] == k for c in f) for f in found] for k in range(3)],
            [spans.digest(spans.written([c[:3] for c in f], KINDS)) for f in found]]


def verdicts(found: DataFrame, example_owners: int = 3) -> DataFrame:
    """(value, places, repositories, owners, live) per value of ``found(repository, owner, candidates)``.

    A value held by ``example_owners`` or more owners, in as many repositories,
    is a copied example (one repository can have several owners), and so is one of fewer than six different characters; any other is
    owner-specific and looks live. A NULL owner counts as one owner.
    """
    each = found.select("repository", "owner", F.explode("candidates").alias("c")).select(
        "c.value", "c.varied", "repository", F.struct("owner").alias("owner"))
    return each.groupBy("value").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"),
        F.max("varied").alias("varied")).select(
        "value", "places", "repositories", "owners", (F.col("varied") & (F.least("owners", "repositories") < example_owners)).alias("live"))


def judged_places(found: DataFrame, example_owners: int) -> DataFrame:
    """(row, start, end, live) of every candidate in ``found(row, repository, owner, candidates)``.

    Values that hold at least one in a thousand of all places are few by that
    rule; their verdicts go to every task, so the places of a very common
    value stay where they are. Only those of rarer values are shuffled.
    """
    values = texts.stage(verdicts(found, example_owners), "verdicts")
    most = (values.agg(F.sum("places")).first()[0] or 0) / 1000
    common, rare = (values.where(c).select("value", "live") for c in (F.col("places") >= most, F.col("places") < most))
    places = found.select("row", F.explode("candidates").alias("c")).select(
        "row", "c.value", F.col("c.value_start").alias("start"), F.col("c.value_end").alias("end"))
    marked = places.join(F.broadcast(common), "value", "left")
    known = marked.where(F.col("live").isNotNull())
    return known.unionByName(marked.where(F.col("live").isNull()).drop("live").join(rare, "value")).drop("value")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: counts by pattern, their digest, all spans, and values by verdict.

    ``spans`` holds the pattern matches and, over each value, ``live`` or
    ``example``. A NULL or empty text has none. Repeated rows are each
    reported; as copies in one repository they count once. An empty table
    gives an empty result.
    """
    picked = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text")
    found = texts.map_texts(picked, ["doc_id", "repository", "owner"], _scan, _FIELDS)
    # The row number is written with the rows, so later steps agree on it.
    found = texts.stage(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    judged = judged_places(found, example_owners).groupBy("row").agg(
        F.collect_set(F.struct("start", "end", F.when(F.col("live"), 3).otherwise(4).alias("kind"))).alias("judged"))
    base = F.transform("candidates", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind")))
    judged_or_none = F.coalesce("judged", spans.no_marks())
    return found.join(judged, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", spans.merged(base, judged_or_none, KINDS).alias("spans"),
        F.size(F.filter(judged_or_none, lambda s: s["kind"] == 3)).cast("long").alias("n_live"),
        F.size(F.filter(judged_or_none, lambda s: s["kind"] == 4)).cast("long").alias("n_example"))


def mask_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 3, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with owner-specific credentials masked, all rows and columns kept; ``n_chars``, if there, follows the text.

    Only documents with a candidate are joined with the verdicts; all others
    pass from the scan to the output without a shuffle.
    """
    needed = tuple(dict.fromkeys(("doc_id", owner, "text")))
    held = (*needed, "others")
    found = texts.map_texts(texts.packed(docs, needed), held, lambda block: _scan(block)[:1], _FIELDS[:1])
    plain = found.where("size(candidates) = 0").select(*texts.unpacked(docs.columns, needed))
    found = texts.stage(found.where("size(candidates) > 0").withColumn("row", F.monotonically_increasing_id()), "secrets")
    places = judged_places(found.select("row", F.col("doc_id").alias("repository"), F.col(owner).alias("owner"), "candidates"), example_owners)
    marks = places.where("live").groupBy("row").agg(F.collect_set(F.struct("start", "end", F.lit(0).alias("kind"))).alias("marks"))
    masked = spans.replace_marked(found.join(marks, "row", "left"), [mask], held)
    return plain.unionByName(spans.with_length(masked.select(*texts.unpacked(docs.columns, needed))))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; each document counts as a repository, its source as the owner."""
    return find_secrets(tables.read_table(spark, data_dir, "documents"))
