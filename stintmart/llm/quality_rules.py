"""Text quality rules whose cutoffs keep false rejection in check.

Each rule measures something junk has much of (symbols, repeated lines,
repeated passages, overlong words). How strict a cutoff may be is learned per
stratum from labelled good texts: a cutoff counts as safe only if an exact
binomial test shows that it rejects at most a stated share of good texts, at a
confidence shared out over all tests made.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.llm import texts
from stintmart.sources import tables

WINDOW = 8
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules: a rate in thousandths of a text's counts; the larger, the more like junk. A text without words has no rates.
RULES = {
    "symbols_per_word": lambda: F.try_divide(1000 * F.col("n_symbols"), F.col("n_words")),
    "repeated_lines_per_word": lambda: F.try_divide(1000 * F.col("n_dup_lines"), F.col("n_words")),
    "repeated_words": lambda: F.try_divide(1000 * F.col("n_repeat_words"), F.col("n_words")),
    "word_length": lambda: F.try_divide(10 * F.col("word_chars"), F.col("n_words")),
}


def repeated_words(words: texts.Words) -> np.ndarray:
    """Per text, the words covered by a window of eight that occurs twice or more in the text.

    Windows are named exactly, not hashed: pairs of names get a new name, three
    times over, and a text's own number keeps texts apart.
    """
    texts_of = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    name = words.codes
    for reach in (1, 2, 4):
        if len(name) <= reach:
            return np.zeros(len(words.starts) - 1, np.int64)
        pair = name[:-reach] * (int(name.max()) + 1) + name[reach:]
        name = np.unique(pair, return_inverse=True)[1]
    here = texts_of[:len(name)]
    whole = here == texts_of[WINDOW - 1:]
    _, place, times = np.unique((name * len(words.starts) + here)[whole], return_inverse=True, return_counts=True)
    twice = np.flatnonzero(whole)[times[place] > 1]
    edge = np.zeros(len(texts_of) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    return np.bincount(texts_of, np.cumsum(edge[:-1]) > 0, minlength=len(words.starts) - 1).astype(np.int64)


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    return sum(n - 1 for line, n in Counter(text.split("\n")).items() if n > 1 and line.encode("utf-8", "surrogatepass").split())


def measure(block: list[str]) -> list[np.ndarray | list[int]]:
    words = texts.read_words(block)
    lengths = np.fromiter((len(w) - sum(128 <= b < 192 for b in w) if not w.isascii() else len(w) for w in words.vocabulary),
                          np.int64, len(words.vocabulary))
    total = np.concatenate([[0], np.cumsum(lengths[words.codes])])
    return [np.diff(words.starts), total[words.starts[1:]] - total[words.starts[:-1]],
            [sum(map(t.count, _SYMBOLS)) for t in block], [_repeated_lines(t) for t in block], repeated_words(words)]


def at_most_chance(rejected: int, seen: int, share: float) -> float:
    """Probability of ``rejected`` or fewer out of ``seen`` if each is rejected with chance ``share``: the exact binomial tail."""
    if rejected >= seen:
        return 1.0
    k = np.arange(rejected + 1)
    steps = np.log(seen - k[:-1]) - np.log(k[:-1] + 1) + math.log(share) - math.log1p(-share)
    logs = seen * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs - logs.max()).sum() * math.exp(logs.max())))


def _capped(rate: Column) -> Column:
    """Rates are learned and compared up to 10,000, so few different ones are counted, and a cutoff there rejects nothing."""
    return F.least(rate, F.lit(10_000))


def cutoffs(good: DataFrame, false_rejection: float = 0.01, error: float = 0.05) -> dict[tuple[str | None, str], int]:
    """The strictest safe cutoff by (stratum, rule), from ``good(stratum, <rule>...)``, whole-number rates of good texts.

    Cutoffs are tried from the loosest down, and a stratum's rule stops at the
    first that fails the test, so each sequence spends its error once; the
    error is divided by the number of sequences (Bonferroni) and the allowed
    false rejection by the number of rules, so a stratum loses at most
    ``false_rejection`` of its good texts to all rules together. Rates are
    counted in Spark and only one count per distinct rate comes here. Where
    there are too few good texts to prove anything, a rule rejects nothing.
    """
    names = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _capped(F.col(r)).alias("rate")) for r in RULES]))
    rates = good.select("stratum", names.alias("r")).groupBy("stratum", "r.rule", "r.rate").count().collect()
    counts: dict = defaultdict(Counter)
    for r in rates:
        counts[r["stratum"], r["rule"]][r["rate"]] += r["count"]
    found = {}
    for key, by_rate in counts.items():
        seen, rejected = sum(by_rate.values()), 0
        for rate in sorted(by_rate, reverse=True):  # the cutoff at a rate rejects what lies above it
            if at_most_chance(rejected, seen, false_rejection / len(RULES)) > error / len(counts):
                break
            found[key] = rate
            rejected += by_rate[rate]
    return found


def assess(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.01) -> DataFrame:
    """(doc_id, counts, base_failed, kept) per row of ``docs(doc_id, text, <stratum>)``.

    Texts under 20 words or with over 30 % of their words in repeated passages
    fail outright. Others are kept unless a rate exceeds its stratum's cutoff,
    learned from ``labels(doc_id, quality)`` rows of quality 1. A NULL stratum
    is a stratum; one without labelled texts has no cutoffs. A NULL text counts
    as empty. Repeated rows are each assessed.
    """
    picked = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    measured = texts.map_texts(picked, ["doc_id", "stratum"], measure, [T.StructField(c, T.LongType()) for c in COUNTS])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = texts.stage(measured.withColumn("base_failed", failed), "quality")
    rates = measured.where("NOT base_failed").select(
        "doc_id", "stratum", *[_capped(F.floor(rate())).cast("int").alias(rule) for rule, rate in RULES.items()])
    good = labels.where("quality = 1").select("doc_id").distinct()
    limits = cutoffs(rates.join(good, "doc_id"), false_rejection)
    too_much = F.lit(False)
    for rule, rate in RULES.items():  # strata by rules: a short list of literals
        for (name, of), limit in limits.items():
            if of == rule:
                too_much = too_much | (F.col("stratum").eqNullSafe(F.lit(name)) & (_capped(F.floor(rate())) > limit))
    return measured.select("doc_id", *COUNTS, "base_failed",
                           (~F.col("base_failed") & ~F.coalesce(too_much, F.lit(False))).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs per language."""
    return assess(tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "labels"))
