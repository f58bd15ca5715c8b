"""Mixing sources to target weights.

The corpus is dealt into shards, each holding a part of every source. A
source's words in a shard are laid in a line (documents in seeded order) and
cut into blocks of equal length. Sainte-Laguë apportionment then gives each
shard's block budget to the sources by highest quotients, so every source gets
a whole number of blocks, and a seeded draw says which blocks are taken and how
often. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stintmart.llm import texts
from stintmart.sources import tables


def source_targets(docs: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target, corpus_size) from ``docs(source, size)``.

    Sources in code-point order, NULL last, take the weights in turn and share
    the corpus's words by them. A target stops at ``most`` times its source's
    words; what lies above is shared again by weight until none is above. That
    end point is one level for all: each target is the smaller of its limit and
    level times weight. The windows order one row per source, not documents.
    """
    per = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    per = per.withColumn("corpus_size", F.sum("source_size").over(everything)).withColumn(
        "full_at", limit / F.col("weight")).withColumn(
        "level", (F.col("corpus_size") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return per.withColumn("target", F.least(limit, F.coalesce(reached, F.lit(0.0)) * F.col("weight"))).select(
        "source", "source_size", "target", "corpus_size")


def apportion(parties: DataFrame, most: float) -> DataFrame:
    """Add ``quota``: whole blocks for each row of ``parties(shard, source, blocks, wish)``.

    The seats of a shard, the rounded sum of its wishes, go one by one to the
    highest quotient wish / (k - 1/2). What a party gets differs from its wish
    by a bounded number of seats, so only the quotients around the wish are
    listed and ranked, a few per source and shard; the seats below are certain.
    No party gets more than ``most`` times its blocks.
    """
    shard = Window.partitionBy("shard")
    slack = F.count("*").over(shard) / F.greatest(F.lit(1.0), F.sum("wish").over(shard))
    parties = parties.withColumn("slack", slack).withColumn(
        "certain", F.greatest(F.lit(0), F.floor(F.col("wish") * (1 - F.col("slack")) - 1))).withColumn(
        "possible", F.least(F.floor(most * F.col("blocks")), F.ceil(F.col("wish") * (1 + F.col("slack")) + 1))).withColumn(
        "open", F.round(F.sum("wish").over(shard)) - F.sum("certain").over(shard))
    ranked = parties.where("wish > 0 AND possible > certain").select(
        "shard", "source", "open", "wish", F.explode(F.sequence(F.col("certain") + 1, F.col("possible"))).alias("k")).withColumn(
        "place", F.row_number().over(Window.partitionBy("shard").orderBy(
            (F.col("wish") / (F.col("k") - 0.5)).desc(), F.col("source").asc_nulls_last())))
    won = ranked.where("place <= open").groupBy("shard", "source").agg(F.count("*").alias("won"))
    p, w = parties.alias("p"), won.alias("w")
    return p.join(w, (F.col("p.shard") == F.col("w.shard")) & F.col("p.source").eqNullSafe(F.col("w.source")), "left").select(
        "p.*", (F.col("certain") + F.coalesce("won", F.lit(0))).alias("quota"))


def _taken_before(place: Column) -> Column:
    """Words taken, repeats counted, from the first ``place`` words of a source's line in a shard.

    Every block is taken quota // blocks times; the rest of the quota falls on
    blocks spread evenly over the line from a seeded start.
    """
    length = F.col("line_words") / F.col("blocks")
    block = F.least(F.col("blocks") - 1, F.floor(place / length))
    extra = F.col("quota") % F.col("blocks")
    drawn = lambda b: F.floor((b * extra + F.col("start")) / F.col("blocks"))
    return (F.floor(F.col("quota") / F.col("blocks")) * place + drawn(block) * length
            + (drawn(block + 1) - drawn(block)) * (place - block * length))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, block_words: int = 64,
        shard_words: int = 4_000_000, seed: int = 17) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``taken`` added (replacing columns of that name).

    ``taken`` is the number of words the mix takes from the document, repeats
    counted: at most ``most`` times its size, and 0 for one without words. A
    source's taken words differ from its target by about half a block per
    shard. The same rows and seed give the same mix, whatever their order.
    A NULL source is a source of its own. Rows that repeat are documents of
    their own. An empty table gives an empty mix.
    """
    columns, needed = docs.drop("source_size", "target", "taken").columns, ("doc_id", "source", "size")
    docs = texts.packed(docs, needed)
    goal = source_targets(docs, weights, most).withColumnRenamed("source", "goal_source")
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = docs.join(goal, docs["source"].eqNullSafe(goal["goal_source"])).drop("goal_source").withColumn(
        "shard", F.pmod(draw, F.greatest(F.lit(1), F.ceil(F.col("corpus_size") / shard_words))))
    lines = placed.groupBy("shard", "source").agg(
        F.sum("size").alias("line_words"), F.first("source_size").alias("s"), F.first("target").alias("t")).where("line_words > 0")
    blocks = F.greatest(F.lit(1), F.round(F.col("line_words") / block_words)).cast("long")
    lines = lines.withColumn("blocks", blocks).withColumn("wish", F.col("blocks") * F.col("t") / F.col("s"))
    quotas = apportion(lines, most).select(
        F.col("shard").alias("line_shard"), F.col("source").alias("line_source"), "line_words", "blocks", "quota",
        F.pmod(F.xxhash64(F.lit(seed), "shard", "source"), F.col("blocks")).alias("start"))
    line = Window.partitionBy("shard", "source").orderBy(draw, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("line_end", F.sum("size").over(line))
    both = placed.join(quotas, (F.col("shard") == F.col("line_shard")) & F.col("source").eqNullSafe(F.col("line_source")), "left")
    taken = F.round(_taken_before(F.col("line_end"))) - F.round(_taken_before(F.col("line_end") - F.col("size")))
    taken = F.least(F.coalesce(taken, F.lit(0)), most * F.col("size")).cast("long")
    return both.select(*texts.unpacked(columns, needed), "source_size", "target", taken.alias("taken"))


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that the sources come in weights 5, 2, 1 in turn."""
    docs = tables.read_table(spark, data_dir, "documents")
    sized = texts.stage(docs.select("doc_id", "source", texts.word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized)
