"""Token counts that follow edits without encoding whole texts again.

A tokenizer first splits a text into pre-tokens and encodes each on its own.
Every document keeps a segment tree over groups of pre-tokens, with characters
and tokens summed up. An edit re-encodes from the group before it to the first
group boundary after it where old and new splits agree again; the rest of the
tree only has its sums updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintmart.llm import texts
from stintmart.sources import tables

#: How the vocabulary's tokenizer splits text. What it matches at a place depends on the text from there on only.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT)
GROUP = 64
#: A group boundary holds if an edit starts at least this many characters after it: a split looks one character past its end.
CONTEXT = 2

EDIT = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("text", T.StringType())])


class Counter:
    """Tokens of single pre-tokens, by a rank file's content; counts of those seen are kept, up to a bound."""

    _made: dict[int, Counter] = {}

    def __init__(self, ranks: bytes, held: int = 300_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
        self.held, self.seen = held, {}

    @classmethod
    def of(cls, ranks: bytes) -> Counter:
        """One per process and rank file."""
        key = hash(ranks)
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def count(self, piece: str) -> int:
        n = self.seen.get(piece)
        if n is None:
            if len(self.seen) >= self.held:
                self.seen.clear()
            n = self.seen[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class Tree:
    """Characters and tokens of groups of pre-tokens; node i sums nodes 2i and 2i + 1, the leaves are the last half."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, groups: list[tuple[int, int]]) -> Tree:
        leaves = 1 << max(0, len(groups) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int64)
        if groups:
            sums[leaves:leaves + len(groups)] = groups
        while leaves > 1:
            leaves //= 2
            sums[leaves:2 * leaves] = sums[2 * leaves:4 * leaves:2] + sums[2 * leaves + 1:4 * leaves:2]
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The last leaf that starts at or before ``place`` and holds text there, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def _groups(text: str, counter: Counter) -> list[tuple[int, int]]:
    counts = [(len(p), counter.count(p)) for p in _SPLIT.findall(text)]
    return [tuple(map(sum, zip(*counts[i:i + GROUP]))) for i in range(0, len(counts), GROUP)]


def plant(text: str, counter: Counter) -> Tree:
    return Tree.build(_groups(text, counter))


def edit(tree: Tree, text: str, start: int, end: int, put: str, counter: Counter) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``put``; returns the new text and how many characters were encoded again."""
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    new, shift = text[:start] + put + text[end:], len(put) - (end - start)
    leaf, begin = tree.find(max(0, start - CONTEXT))
    last, boundary = leaf, begin + int(tree.sums[leaf + tree.leaves, 0])  # in the old text
    at, tokens = begin, 0
    while at < len(new):
        piece = _SPLIT.match(new, at)[0]
        at += len(piece)
        tokens += counter.count(piece)
        while last + 1 < tree.leaves and boundary < at - shift:
            last += 1
            boundary += int(tree.sums[last + tree.leaves, 0])
        if at - shift == boundary >= end:
            break
    else:
        last = tree.leaves - 1
    for i in range(leaf + 1, last + 1):
        if tree.sums[i + tree.leaves].any():
            tree.put(i, 0, 0)
    tree.put(leaf, at - begin, tokens)
    return new, at - begin


def joined(tree: Tree, text: str, edits: list[dict]) -> list[tuple[int, int, str]]:
    """``edits`` from the last to the first, with those that touch the same group of pre-tokens made one."""
    out: list[tuple[int, int, list[str]]] = []
    for e in sorted(edits, key=lambda e: (-e["start"], -e["end"])):
        start = max(0, min(e["start"], len(text)))
        end, put = max(start, min(e["end"], len(text))), [e["text"] or ""]  # what is put, from its end to its start
        if out and end <= out[-1][0] and tree.find(max(0, out[-1][0] - CONTEXT))[0] <= tree.find(end)[0]:
            after, last, later = out.pop()
            later += [text[end:after], *put]
            put, end = later, last
        out.append((start, end, put))
    return [(start, end, "".join(reversed(put))) for start, end, put in out]


def edit_all(tree: Tree, text: str, edits: list[dict], counter: Counter) -> tuple[str, int]:
    """Apply edits given in places of ``text``; returns the new text and how many characters were encoded again."""
    encoded = 0
    for start, end, put in joined(tree, text, edits):
        text, n = edit(tree, text, start, end, put, counter)
        encoded += n
    return text, encoded


def with_token_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree``, the tree's node sums (characters, tokens) in a row.

    Columns of those names are replaced. A NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("n_tokens", "token_tree")

    def compute(block: list[str]) -> list[list]:
        trees = [plant(t, Counter.of(shared.value)) for t in block]
        return [[t.tokens for t in trees], [t.sums.ravel() for t in trees]]

    return texts.map_texts(docs, docs.columns, compute, [
        T.StructField("n_tokens", T.LongType()), T.StructField("token_tree", T.ArrayType(T.LongType()))])


def recount(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Apply the column ``edits`` to ``docs(text, token_tree, edits, ...)`` and bring text, tree and count up to date.

    Edits are (start, end, text) in code points of the text before any of
    them; they must not overlap and are applied from the last to the first,
    neighbouring ones together, so that what lies between is encoded once.
    Places outside the text are moved to its ends. ``n_encoded`` says how many
    characters had to be encoded again. A row whose edits are NULL or empty
    passes unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [c for c in docs.columns if c not in ("edits", "n_encoded")]
    schema = T.StructType([docs.schema[c] for c in names] + [T.StructField("n_encoded", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.blocks(batch):
                made = {"text": [], "token_tree": [], "n_tokens": [], "n_encoded": []}
                for text, flat, edits in zip(*(block.column(c) for c in ("text", "token_tree", "edits"))):
                    text, edits, encoded = text.as_py(), edits.as_py(), 0
                    tree = Tree(flat.values.to_numpy().reshape(-1, 2).copy())
                    if edits:
                        text, encoded = edit_all(tree, text or "", edits, Counter.of(shared.value))
                    for c, v in zip(made, (text, tree.sums.ravel(), tree.tokens, encoded)):
                        made[c].append(v)
                types = {f.name: f.type for f in block.schema} | {"n_encoded": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[c], types[c]) if c in made else block.column(c) for c in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def repeated_lines(text: str) -> list[dict]:
    """Edits that take out lines with a word that equal an earlier line, with the line break before them."""
    out, seen, at = [], set(), 0
    for line in text.split("\n") if "\n" in text else ():
        if line in seen:
            out.append({"start": at - 1, "end": at + len(line), "text": ""})
        elif line.strip():
            seen.add(line)
        at += len(line) + 1
    return out


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document before and after its repeated lines are taken out."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    edited = texts.map_texts(docs, ["doc_id", "text"], lambda block: [[repeated_lines(t) for t in block]],
                             [T.StructField("edits", T.ArrayType(EDIT))])
    trees = with_token_trees(edited, ranks).withColumn("n_tokens_before", F.col("n_tokens"))
    return recount(trees.withColumn("n_edits", F.size("edits").cast("long")), ranks).select(
        "doc_id", F.col("n_tokens_before").alias("n_tokens"), "n_edits", F.col("n_tokens").alias("n_tokens_after"), "n_encoded")
