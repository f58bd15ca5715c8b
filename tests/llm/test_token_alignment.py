"""Aligned tokens against sets of shared ends, with the tokenizers' own library on the one side."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from stintmart.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def contents(files):
    return [open(f, "rb").read() for f in files]


def test_shared_ends():
    draw = random.Random(3)
    for _ in range(3_000):
        last = draw.randint(1, 60)
        a, b = ([*sorted(draw.sample(range(1, last), draw.randint(0, last - 1))), last] for _ in range(2))
        if draw.random() < 0.3:
            b = a[draw.randint(0, len(a) - 1):]
        i, j = token_alignment.shared_ends(np.array(a), np.array(b))
        both = sorted(set(a) & set(b))
        assert [a[x] for x in i] == both and [b[x] for x in j] == both


def plain(rows, files):
    """(id, text) rows the slow way: ends as sets, groups cut where both sides end."""
    a_model, b_model = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    vocabulary = {i: t for t, i in token_alignment.byte_level_tokens(open(files[0], "rb").read()).items()}

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    def cut(ids, size):
        ends = np.cumsum([size(i) for i in ids]).tolist()
        return dict(zip(ends, range(1, len(ids) + 1)))

    held, out = [], []
    for key, text in rows:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        raw = (" " + (text or "")).encode()
        if not text or b"".join(map(piece, b)) != raw or b"".join(map(vocabulary.get, a)) != raw:
            held.append((key, [], [], []))
            continue
        ends_a, ends_b = cut(a, lambda i: len(vocabulary[i])), cut(b, lambda i: len(piece(i)))
        groups, at = [], (0, 0)
        for e in sorted(ends_a.keys() & ends_b.keys()):
            groups.append((a[at[0]:ends_a[e]], b[at[1]:ends_b[e]]))
            at = ends_a[e], ends_b[e]
        held.append((key, a, b, groups))
    counts = Counter((x[-1], y[-1]) for *_, groups in held for x, y in groups)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    for key, a, b, groups in held:
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((key, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


def test_against_plain_version(spark, files, contents):
    # Small blocks, so that links of several blocks are counted together; texts and markers are made up.
    draw = random.Random(4)
    parts = ["the ", "Unbelievable", " ", "\n", "  ", "tokenisation", "é", "漢字", "\U0001f600", "123456", "<s>", "<|endoftext|>", "'s", "\t", "ﬁ"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(1, 30)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " "), (203, "a▁b"), (204, "same text"), (204, "same text"), (None, "x\0y"),
             (205, "word " * 5_000), (206, "abcdefghij" * 3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS links").repartition(3)
    found = [tuple(r) for r in token_alignment.align_tokens(docs, *contents, block_bytes=300).collect()]
    order = lambda r: (r[0] is None, r)
    assert sorted(found, key=order) == sorted(plain(rows, files), key=order)
    assert [r[1:] for r in found if r[0] == 203] == [(0, 0, 0, 0, 0, 0, "")]


def test_empty_table(spark, contents):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *contents).collect() == []
