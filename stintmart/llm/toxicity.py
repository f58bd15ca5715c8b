"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say whether a document is toxic, not where. Words and word beginnings
that stand out in toxic documents turn them into labelled tokens; a two-state
chain learns from those which words are toxic, given their neighbours.
Forward-backward marginals of every word are then summed up to a score for the
document and the offsets of its toxic words.
"""

from __future__ import annotations

import pickle
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.llm import texts
from stintmart.sources import tables

PREFIXES = (3, 4, 5, 6, 7)
#: Evidence a word or beginning needs to label tokens: log-likelihood ratio (p about 1e-6) and ratio of shares.
EVIDENCE, TIMES_AS_COMMON = 24.0, 8.0
_EDGES = string.punctuation + "«»“”„‘’‚…–—¿¡"
_WORD = re.compile(texts.WORD)


class Tagger(NamedTuple):
    """Log-odds of a word being toxic (by feature), of any word, the bonus for a toxic neighbour, and the document rule."""

    weights: dict[str, float]
    bias: float
    follow: float
    document: tuple[float, float, float]


def _features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings."""
    word = word.lower().strip(_EDGES)
    return [word, *("^" + word[:n] for n in PREFIXES if len(word) >= n)] if word else []


def _features_of(vocabulary: np.ndarray) -> list[list[str]]:
    one = {}  # equal beginnings share one string
    return [[one.setdefault(f, f) for f in _features(w.decode("utf-8", "replace"))] for w in vocabulary]


def _weight(tagger: Tagger, word: bytes) -> float:
    """Sum of a word's weights. A word with any feature known to the tagger has its shortest beginning known, too."""
    text = word.decode("utf-8", "replace").lower().strip(_EDGES)
    if len(text) >= PREFIXES[0] and "^" + text[:PREFIXES[0]] not in tagger.weights:
        return 0.0
    return sum(tagger.weights.get(f, 0.0) for f in _features(text))


def chain(odds: np.ndarray, starts: np.ndarray, follow: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of every token; their product is the odds that the token is toxic given its whole text.

    ``odds`` holds each token's own odds, ``starts`` where each text begins,
    and an end. All texts advance together, one position a step.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    at, lengths = starts[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest + 1), side="left").tolist()
    gain = np.exp(follow)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    r = np.zeros(len(at))
    for t in range(longest):
        n = active[t]
        i = at[:n] + t
        r = odds[i] * (1 + gain * r[:n]) / (1 + r[:n])
        forward[i] = r
    b = np.ones(len(at))
    for t in range(longest - 2, -1, -1):
        n = active[t + 1]
        i = at[:n] + t
        x = odds[i + 1] * b[:n]
        b[:n] = (1 + gain * x) / (1 + x)
        backward[i] = b[:n]
    return forward, backward


def _evidence(features: list[list[str]], words: texts.Words, toxic: np.ndarray) -> set[str]:
    """Features found in clearly more toxic documents than clean ones."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for d, label in enumerate(toxic):
        own = np.unique(words.codes[words.starts[d]:words.starts[d + 1]])
        seen[int(label)].update({f for c in own for f in features[c]})
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    found = set()
    for f, a in seen[1].items():
        b = seen[0][f]
        if a * n0 < TIMES_AS_COMMON * (b + 0.5) * n1:
            continue
        share = (a + b) / (n1 + n0)
        parts = ((a, n1 * share), (n1 - a, n1 * (1 - share)), (b, n0 * share), (n0 - b, n0 * (1 - share)))
        if 2 * sum(o * np.log(o / e) for o, e in parts if o) >= EVIDENCE:
            found.add(f)
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _document_inputs(odds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals per token; per text a constant, the expected number of toxic words and the length, both as logs."""
    marginal = odds / (1 + odds)
    total = np.concatenate([[0.0], np.cumsum(marginal)])
    expected = np.maximum(total[starts[1:]] - total[starts[:-1]], 0)
    return marginal, np.stack([np.ones(len(expected)), np.log(expected + 0.01), np.log1p(np.diff(starts))], axis=1)


def train(sample: list[tuple[str, bool]], toxic_share: float, piece_words: int = 64, steps: int = 60) -> Tagger:
    """Fit the chain on labelled texts. ``toxic_share``: of toxic documents among all labelled ones."""
    toxic = np.array([label for _, label in sample], dtype=bool)
    if not toxic.any() or toxic.all():
        return Tagger({}, -30.0, 0.0, (float(np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3))), 0.0, 0.0))
    words = texts.read_words(t for t, _ in sample)
    features = _features_of(words.vocabulary)
    found = _evidence(features, words, toxic)
    words = words._replace(vocabulary=words.vocabulary[:0], codes=words.codes.astype(np.int32))
    marked = np.array([not found.isdisjoint(f) for f in features], dtype=bool)
    lengths = np.diff(words.starts)
    label = marked[words.codes] & np.repeat(toxic, lengths)
    # Only features of tokens labelled toxic get a weight; any other word has the bias alone.
    names = {f: i for i, f in enumerate(sorted({f for c in np.unique(words.codes[label]) for f in features[c]}))}
    pairs = np.fromiter((i for c, fs in enumerate(features) for f in fs if f in names for i in (c, names[f])), np.int64).reshape(-1, 2)
    n_words = len(features)
    del features
    # The chain is learned on pieces of the texts, so that all advance in few steps.
    pieces = np.concatenate([np.arange(a, b, piece_words) for a, b in zip(words.starts, words.starts[1:])] + [words.starts[-1:]])
    inner = np.ones(len(label), dtype=bool)
    inner[pieces[1:] - 1] = False
    inner = np.flatnonzero(inner).astype(np.int32)
    # Classes are sampled apart: a text counts by its class's true share.
    share = toxic.mean()
    weight = np.where(toxic, toxic_share / share, (1 - toxic_share) / (1 - share))
    token_weight = np.repeat(weight.astype(np.float32), lengths)
    theta = np.concatenate([np.zeros(len(names)), [-6.0, 0.0]])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    both = label[inner] & label[inner + 1]
    for step in range(1, steps + 1):
        own = np.full(n_words, theta[-2])
        np.add.at(own, pairs[:, 0], theta[pairs[:, 1]])
        odds = np.exp(np.clip(own, -30, 30)).astype(np.float32)[words.codes]
        forward, backward = chain(odds, pieces, theta[-1])
        p = forward * backward
        p /= 1 + p
        missed = np.bincount(words.codes, (label - p) * token_weight, minlength=n_words)
        ahead = odds[inner + 1] * backward[inner + 1]
        joint = forward[inner] * np.exp(theta[-1]) * ahead
        joint /= 1 + forward[inner] + ahead + joint
        slope = np.concatenate([np.bincount(pairs[:, 1], missed[pairs[:, 0]], minlength=len(names)),
                                [missed.sum(), ((both - joint) * token_weight[inner]).sum()]])
        slope -= 0.1 * theta * np.append(np.ones(len(theta) - 2), [0, 1])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.4 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    own = np.full(n_words, theta[-2])
    np.add.at(own, pairs[:, 0], theta[pairs[:, 1]])
    forward, backward = chain(np.exp(np.clip(own, -30, 30))[words.codes], words.starts, theta[-1])
    x = _document_inputs(forward * backward, words.starts)[1]
    rule = np.zeros(3)
    for _ in range(30):  # logistic regression by Newton steps
        p = _sigmoid(x @ rule)
        slope = x.T @ (weight * (toxic - p)) - 0.01 * rule
        rule = rule + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return Tagger({f: float(theta[i]) for f, i in names.items()}, float(theta[-2]), float(theta[-1]), tuple(map(float, rule)))


def tag(tagger: Tagger, block: list[str], threshold: float = 0.5) -> tuple[list[float], list[str]]:
    """Each text's score, and its toxic words as start:end in code points, comma-joined."""
    words = texts.read_words(block)
    own = np.array([_weight(tagger, w) for w in words.vocabulary], dtype=float) + tagger.bias
    forward, backward = chain(np.exp(np.clip(own, -30, 30))[words.codes], words.starts, tagger.follow)
    marginal, x = _document_inputs(forward * backward, words.starts)
    spans = [""] * len(block)
    hits = np.flatnonzero(marginal >= threshold)
    owner = np.searchsorted(words.starts, hits, side="right") - 1
    for d in np.unique(owner):
        places = set((hits[owner == d] - words.starts[d]).tolist())
        spans[d] = ",".join(f"{m.start()}:{m.end()}" for i, m in enumerate(_WORD.finditer(block[d])) if i in places)
    return _sigmoid(x @ np.array(tagger.document)).tolist(), spans


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 1500) -> Tagger:
    """Learn from ``labels(doc_id, toxic)`` on at most ``most_toxic`` toxic and twice as many clean documents.

    The bound keeps training in one task, which returns the tagger alone, so the
    texts never reach the driver; which rows are taken depends on their ids
    alone. A document labelled both ways counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return train([], 0.0)
    toxic_share = counts.get(1, 0) / sum(counts.values())
    draw = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((0, 2 * most_toxic), (1, most_toxic))]
    picked = F.broadcast(draw[0].unionByName(draw[1]))  # 3 * most_toxic ids at most
    rows = docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [(t or "", c == 1) for b in batches for t, c in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(sample, toxic_share))], pa.binary())], names=["tagger"])

    made = rows.repartition(1).sortWithinPartitions("doc_id").select("text", "toxic").mapInArrow(run, "tagger binary").collect()
    return pickle.loads(made[0]["tagger"]) if made else train([], toxic_share)


def score(docs: DataFrame, tagger: Tagger, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns with ``score`` (0 to 1) and ``toxic_spans`` for every row. A NULL or empty text has no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return texts.map_texts(docs, keep, lambda block: tag(shared.value, block),
                           [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.StringType())])


def reject_toxic(docs: DataFrame, tagger: Tagger, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.blocks(batch):
                scores, _ = tag(shared.value, [t or "" for t in block.column("text").to_pylist()])
                yield block.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document's labels are kept for testing: a quarter of all ids. A NULL id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic words of every document, learned from the labels that are not held out."""
    docs, labels = tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "labels")
    scored = score(docs, fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
