"""Prepare a folder's documents for training: clean, de-duplicate, decontaminate, mask and mix them.

Each stage takes (spark, docs, data_dir) and returns what the next one works
on; ``run`` writes every result to the shared folder and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.llm import decontamination, mixing, secrets, simhash, texts, toxicity
from stintmart.sources import tables


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under 0.3. NULL and empty texts are scored like any other; repeated rows share a score."""
    labels = tables.read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.reject_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link. Texts without words, NULL ones included, form one group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage. NULL and empty texts hold none and stay."""
    return decontamination.decontaminate(docs, tables.read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, repeated ones and NULL texts included, with credentials masked that look live."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents the mix takes words from, with the number of words to take from each.

    Documents without words go. ``source_size``, ``target`` and ``taken`` are
    added and replace columns of those names; a column ``size`` stays as it is.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = mixing.mix(docs.select("doc_id", "source", texts.word_count(F.col("text")).alias("size"), row)).where("taken > 0")
    made = ("source_size", "target", "taken")
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in made], *made)


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = tables.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = texts.stage(stage(spark, docs, data_dir), name)
    return docs
