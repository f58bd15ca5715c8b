"""Which tokens of two tokenizers stand for each other.

Both tokenizers cut the same bytes. Where a token of either ends at the same
byte, the cuts agree, and the tokens between two such places form a group. Most
groups hold one token of each side, so the ends are compared in whole stretches
at the current shift between the two sides, twice as long each time; only where
they differ are tokens stepped through one by one until the ends meet again,
which gives the shift of the next stretch.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.llm import texts
from stintmart.llm.token_counts import SPLIT
from stintmart.sources import tables

#: Texts are encoded in blocks of about this size.
ENCODED_BYTES = 1 << 20
_WIDTH = 8


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i, j with a[i] == b[j], in two rising arrays of int64 that end in the same value."""
    ends_a, ends_b, bytes_a, bytes_b = a.tolist(), b.tolist(), a.tobytes(), b.tobytes()
    starts_a, starts_b, lengths = [], [], []
    i = j = 0
    while i < len(ends_a):
        x, y = ends_a[i], ends_b[j]
        while x != y:  # inside an irregular group: the side that lies behind moves on
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        same, step, growing = 1, 1, True
        while step:
            at, to = _WIDTH * (i + same), _WIDTH * (j + same)
            ahead = bytes_a[at:at + _WIDTH * step]
            if ahead and len(ahead) == _WIDTH * step and ahead == bytes_b[to:to + _WIDTH * step]:
                same += step
                step = 2 * step if growing else step // 2
            else:
                growing, step = False, step // 2
        starts_a.append(i)
        starts_b.append(j)
        lengths.append(same)
        i += same
        j += same
    n = np.array(lengths, np.int64)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.array(starts_a, np.int64), n) + inside, np.repeat(np.array(starts_b, np.int64), n) + inside


def byte_level_tokens(definition: bytes) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in a byte-level tokenizer's JSON file.

    There printable Latin-1 characters stand for their own byte, and characters
    from U+0100 on for the other bytes in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found = json.loads(definition)
    special = {t["content"] for t in found["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in found["model"]["vocab"].items() if t not in special}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Aligned(NamedTuple):
    """Per text: tokens of either side, links as ``a << 32 | b``, and the digest of its groups ('' without tokens)."""

    n_a: np.ndarray
    n_b: np.ndarray
    links: list[np.ndarray]
    digests: list[str]


class Aligner:
    """A byte-level tokenizer (A) and a piece tokenizer (B) side by side."""

    _made: dict[int, Aligner] = {}

    def __init__(self, byte_level: bytes, pieces: bytes):
        tokens = byte_level_tokens(byte_level)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.a_sizes[i] = len(token)
        self.b_bytes = [_piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(p) for p in self.b_bytes], np.int64)
        # Each id with what follows it inside and at the end of its half of a group.
        self.written = np.array([f"{i}{end}" for n, ends in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;"))
                                 for i in range(n) for end in ends], object)

    @classmethod
    def of(cls, byte_level: bytes, pieces: bytes) -> Aligner:
        """One per process and pair of files."""
        key = hash((byte_level, pieces))
        if key not in cls._made:
            cls._made[key] = cls(byte_level, pieces)
        return cls._made[key]

    def align(self, block: list[str]) -> Aligned:
        """Texts that are empty, or that B's tokens do not spell out, have no tokens."""
        n_a, n_b = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        links, digests = [np.empty(0, np.int64)] * len(block), [""] * len(block)
        ids_a, ids_b, used = [], [], []
        for k, (text, b) in enumerate(zip(block, self.b.encode(block, num_threads=1))):
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode():
                ids_a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64))
                ids_b.append(np.array(b, np.int64))
                used.append(k)
        if not used:
            return Aligned(n_a, n_b, links, digests)
        n_a[used], n_b[used] = [len(x) for x in ids_a], [len(x) for x in ids_b]
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        # Texts end together on both sides, so all of them are aligned in one go.
        last_a, last_b = shared_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        pairs, ordered = a[last_a] << 32 | b[last_b], self._in_groups(a, b, last_a, last_b)
        ends_a = np.cumsum(n_a[used])
        groups = np.searchsorted(last_a, ends_a)
        ends = ends_a + np.cumsum(n_b[used])
        for k, g, h, start, end in zip(used, [0, *groups], groups, [0, *ends], ends):
            links[k] = pairs[g:h]
            digests[k] = hashlib.sha256("".join(ordered[start:end].tolist())[:-1].encode()).hexdigest()
        return Aligned(n_a, n_b, links, digests)

    def _in_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """All ids as written, group by group, each with the sign that follows it."""
        out = np.empty(len(a) + len(b), np.int64)
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        ends = np.zeros(len(a), np.int64)
        ends[last_a] = 1
        out[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = 2 * a + ends
        ends = np.zeros(len(b), np.int64)
        ends[last_b] = 1
        out[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = 2 * (b + len(self.a_sizes)) + ends
        return self.written[out]


_DOCUMENT = "n_a long, n_b long, n_groups long, groups_sha256 string"


def _aligned_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes, block_bytes: int) -> DataFrame:
    """A row per document with its links as numbers, and a row per block of documents with what the numbers stand for.

    Numbers are given by falling frequency in a block of bounded size, and
    packed, so that links take little room however many there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    schema = f"block long, doc_id long, {_DOCUMENT}, links binary, pairs array<long>, times array<long>"
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = [c.split()[0] for c in schema.split(", ")]

    def numbered(block: int, ids: list[pa.Array], done: list[Aligned]) -> Iterator[pa.RecordBatch]:
        links = [x for part in done for x in part.links]
        codes, pairs = pd.factorize(np.concatenate(links))
        times = np.bincount(codes, minlength=len(pairs))
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        sizes = np.array([len(x) for x in links], np.int64)
        packed = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) if len(x) else b""
                  for x in np.split(rank[codes], np.cumsum(sizes)[:-1])]
        n, none = len(links), lambda k: pa.nulls(1, k)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, block)), pa.concat_arrays(ids), pa.array(np.concatenate([d.n_a for d in done])),
            pa.array(np.concatenate([d.n_b for d in done])), pa.array(sizes), pa.array([x for d in done for x in d.digests]),
            pa.array(packed, pa.binary()), pa.nulls(n, kinds[7]), pa.nulls(n, kinds[8])], names=names)
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), *map(none, kinds[1:7]), pa.array([pairs[order]], kinds[7]), pa.array([times[order]], kinds[8])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(*shared.value)
        block, held, ids, done = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for part in texts.blocks(batch, "text", ENCODED_BYTES):
                ids.append(part.column("doc_id"))
                done.append(aligner.align([t or "" for t in part.column("text").to_pylist()]))
                held += part.column("text").nbytes
                if held >= block_bytes:
                    yield from numbered(block, ids, done)
                    block, held, ids, done = block + 1, 0, [], []
        if done:
            yield from numbered(block, ids, done)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count, best): how often each id pair is linked, and whether no A id is linked to its B id more often."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.times").alias("count")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, block_bytes: int = 16 << 20) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: tokens, groups and links of both tokenizers, and how usual its links are.

    ``byte_level`` is the content of a byte-level tokenizer's JSON file (A),
    ``pieces`` that of a piece model (B). A link joins the tokens of A and B
    that end a group together. ``count_sum`` adds up, over the links of the
    text, how often their id pair is linked in all texts; ``n_best`` counts
    those whose pair is the most frequent one of its B id, ties included.
    ``groups_sha256`` is the digest of the groups, written as ``a,a|b;a|b,b``.
    Links wait for their counts in blocks of about ``block_bytes`` of text.

    NULL and empty texts, and those B cannot spell out byte by byte (its
    normal form differs, or they hold U+2581), have no tokens: zeros and ''.
    Repeated rows are each reported and counted. An empty table gives an empty
    result.
    """
    blocks = texts.stage(_aligned_blocks(docs, byte_level, pieces, block_bytes), "aligned")
    numbers = blocks.where("pairs IS NOT NULL")
    known = numbers.select("block", F.posexplode(F.col("pairs")).alias("number", "pair")).join(
        link_counts(numbers), "pair").select(F.col("block").alias("of"), "number", "count", "best")
    rows = blocks.where("pairs IS NULL").select("block", "doc_id", *[c.split()[0] for c in _DOCUMENT.split(", ")], "links")

    def summed(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right.column("number").to_numpy())
        count = right.column("count").to_numpy()[order]
        best = right.column("best").to_numpy()[order].astype(np.int64)
        n = left.column("n_groups").to_numpy()
        found = [[0, 0] if not k else [int(best[x].sum()), int(count[x].sum())] for k, x in (
            (k, np.frombuffer(pa.decompress(p.as_py(), 4 * k, "zstd"), np.int32) if k else None)
            for k, p in zip(n.tolist(), left.column("links")))]
        made = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([*[left.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")], left.column("n_groups"),
                         pa.array(made[:, 0]), pa.array(made[:, 1]), left.column("groups_sha256")], names=out)

    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    out = [c.split()[0] for c in kinds.split(", ")]
    return rows.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(summed, kinds)


def run_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the 50k byte-level tokens and the 32k pieces of every document correspond."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            found.append(f.read())
    return align_tokens(tables.read_table(spark, data_dir, "documents"), *found)
