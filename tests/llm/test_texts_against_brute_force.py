"""Operators on texts against plain versions that do the same the slow way. All texts, numbers and credentials are made up."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash

from stintmart.llm import decontamination, pii, quality_rules, secrets, simhash, spans, substrings, texts, token_counts, toxicity, warc

PII = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
       r"\+[0-9][\x20().0-9-]+[0-9]")


def random_text(draw, alphabet, longest):
    return "".join(draw.choice(alphabet) for _ in range(draw.randint(0, longest)))


def luhn(digits):
    twice = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 if t > 9 else t for t in twice)) % 10 == 0


def test_personal_data_patterns():
    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (True, kind == 1 and all(int(p) <= 255 for p in found.split(".")), 14 <= len(digits) <= 19 and luhn(digits),
                10 <= len(digits) <= 15)[kind]

    draw = random.Random(1)
    fixed = ["a@b.c@d.e", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "+1 (017) 555-7713", "x" * 9 + "@"]
    for text in fixed + [random_text(draw, "ab.@-+ 0123459()%_é\n", 60) for _ in range(20_000)]:
        expected = sorted((*m.span(), k) for k, p in enumerate(PII) for m in re.finditer(p, text) if passes(k, m[0]))
        assert sorted(pii.patterns(text)) == expected, text


def test_secret_patterns():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    draw = random.Random(2)
    parts = ["token", "Secret", "API_KEY", "=", ":", " ", '"', "AKIA", "ABCDEFGH1234", "0a1b2c3d", "0a1b2c3d" * 4, "\n", "ſecret", "é"]
    for _ in range(5_000):
        text = random_text(draw, parts, 12)
        expected = [(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(c[:3] for c in secrets.candidates(text)) == sorted(expected), text


def test_replacing_marks():
    marks = [{"start": a, "end": b, "kind": k} for a, b, k in ((2, 4, 0), (3, 6, 1), (7, 8, 1))]
    assert spans.replaced("0123456789", marks, ["<a>", "<b>"]) == "01<a>6<b>89"


def test_fingerprints():
    def plain(text):
        words = re.findall(texts.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    draw = random.Random(3)
    block = ["", " ", "One", "Two words", *(random_text(draw, ["A", "b", "É", " ", "\n", "\xa0", "c d"], 40) for _ in range(300))]
    assert simhash.fingerprints(block, 3).tolist() == [plain(t) for t in block]


def test_chain_against_all_taggings():
    draw = np.random.default_rng(4)
    odds, starts, follow = np.exp(draw.normal(size=9)), np.array([0, 4, 4, 5, 9]), 0.7
    forward, backward = toxicity.chain(odds, starts, follow)
    for a, b in zip(starts, starts[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = math.prod(o for o, t in zip(odds[a:b], tags) if t) * math.exp(follow * sum(map(int.__mul__, tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
        p = forward[a:b] * backward[a:b]
        assert np.allclose(p / (1 + p), toxic / total)


def test_tagger_learns_words_from_document_labels():
    draw = random.Random(5)
    calm = [f"calm{i}" for i in range(200)]

    def text(toxic):
        words = draw.choices(calm, k=60)
        for _ in range(3 * toxic):
            words[draw.randrange(60)] = draw.choice(("vile!", "Rotten", "foul"))
        return " ".join(words)

    tagger = toxicity.train([(text(i % 4 == 0), i % 4 == 0) for i in range(400)], 0.25)
    fresh = [(text(i % 2), i % 2) for i in range(200)]
    scores, found = toxicity.tag(tagger, [t for t, _ in fresh])
    assert np.mean([(s >= 0.3) == bool(label) for s, (_, label) in zip(scores, fresh)]) > 0.97
    for (t, label), spans_found in zip(fresh, found):
        marked = {t[slice(*map(int, s.split(":")))] for s in spans_found.split(",") if s}
        assert marked == ({w for w in t.split() if not w.startswith("calm")} if label else set())


def test_quality_counts():
    def repeated(text):
        words = re.findall(texts.WORD, text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)})

    draw = random.Random(6)
    block = ["", "a", *(random_text(draw, ["a ", "b ", "é\n", "c#"], 60) for _ in range(300)), "x " * 30]
    n_words, chars, symbols, lines, repeats = map(list, quality_rules.measure(block))
    for i, t in enumerate(block):
        words, ls = re.findall(texts.WORD, t), t.split("\n")
        assert (n_words[i], chars[i], symbols[i]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)))
        assert lines[i] == sum(bool(re.search(texts.WORD, x)) and x in ls[:k] for k, x in enumerate(ls))
        assert repeats[i] == repeated(t), t


def test_binomial_tail():
    for k, n, p in ((0, 10, 0.1), (3, 50, 0.02), (7, 7, 0.5)):
        assert quality_rules.at_most_chance(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_token_trees_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        counter = token_counts.Counter(f.read())
    draw = random.Random(7)
    alphabet = ["a", " ", "  ", "\n", "'", "s", "'ll", "é", "23", ".", "漢", "wor", "ld"]
    for i in range(400):
        text = random_text(draw, alphabet, 3000 if i % 20 == 0 else 200)
        tree = token_counts.plant(text, counter)
        for _ in range(4):
            start = draw.randint(0, len(text))
            end, put = min(len(text), start + draw.choice((0, 1, 5, 100))), random_text(draw, alphabet, draw.choice((0, 1, 300)))
            expected = text[:start] + put + text[end:]
            text, _ = token_counts.edit(tree, text, start, end, put, counter)
            assert text == expected and tree.tokens == len(counter.encoding.encode_ordinary(text))
    for i in range(300):
        text = random_text(draw, alphabet, 4000 if i % 10 == 0 else 300)
        places = sorted(draw.randint(0, len(text)) for _ in range(2 * draw.randint(1, 30)))
        edits = [{"start": a, "end": b, "text": random_text(draw, alphabet, 5)} for a, b in zip(places[::2], places[1::2]) if a < b]
        expected = text
        for e in reversed(edits):
            expected = expected[:e["start"]] + e["text"] + expected[e["end"]:]
        tree = token_counts.plant(text, counter)
        assert token_counts.edit_all(tree, text, draw.sample(edits, len(edits)), counter)[0] == expected
        assert tree.tokens == len(counter.encoding.encode_ordinary(expected))
    lines = "".join(f"line {i} of a text\nthe same again\n" for i in range(500))
    kept, encoded = token_counts.edit_all(token_counts.plant(lines, counter), lines, token_counts.repeated_lines(lines), counter)
    assert kept.count("the same again") == 1 and encoded <= len(kept)
    long = "some plain words " * 20_000
    assert token_counts.edit(token_counts.plant(long, counter), long, 100_000, 100_005, "x", counter)[1] < 2_000


def test_benchmark_passages_with_edits():
    draw = random.Random(8)
    prose = lambda n: " ".join(random_text(draw, "abcdeé", 7) + "x" for _ in range(n))
    items = [(i, prose(draw.randint(15, 60))) for i in range(30)]
    index = decontamination.index(items, 0.06)
    for _ in range(150):
        j = draw.randrange(len(items))
        changed = list(items[j][1].upper() if draw.random() < 0.2 else items[j][1])
        for _ in range(draw.randint(0, int(index.edits[j]))):
            at = draw.randrange(len(changed))
            changed[at:at + draw.randint(0, 1)] = draw.choice(("", "q", "\U0001f600"))
        before = prose(draw.randint(0, 80))
        hits, none = decontamination.search([before + "".join(changed) + prose(9), prose(200)], index)
        assert [h[0] for h in hits] == [j] and none == []
        assert abs(hits[0][1] - len(before)) <= index.edits[j] + 1


def test_salvage_after_damage():
    rows = [(f"urn:page:{i}", f"<p>{i}</p>" * 50) for i in range(40)]
    members = [warc.encode(i, "u", warc.payload_digest(p.encode()), len(p), p.encode(), None) for i, p in rows]
    data = bytearray(b"".join(members))
    hit = sum(map(len, members[:10])) + 60  # damage made up for the test: inside the eleventh record
    data[hit:hit + 5] = b"#####"
    plain = bytearray(b"".join(warc._member(m, 0)[0] for m in members))
    plain[plain.index(b"<p>10</p>") + 1] ^= 1
    for damaged in (data, plain):
        found = list(warc.salvage(bytes(damaged)))
        kept = [r.headers["warc-record-id"] for r in found if isinstance(r, warc.Record)]
        assert kept == [f"<{i}>" for i, _ in rows if i != "urn:page:10"]
        (start, end, reason), = [r for r in found if not isinstance(r, warc.Record)]
        assert reason and 0 < end - start < len(damaged) / 20
    assert list(warc.salvage(b"")) == [] and len(list(warc.salvage(b"no archive"))) == 1
    assert warc.gzip_member(b"x" * (1 << 24))[-1] == 0


def test_salvage_from_one_member_of_many_records():
    """A whole archive in one gzip member, with damage made up for the test: in a record, in the compressed bytes, and cut short."""
    draw = random.Random(10)
    pages = [random_text(draw, "abcdefgh <>", 4000).encode() for _ in range(40)]
    plain = bytearray(b"".join(warc._member(warc.encode(f"{i}", "u", "", len(p), p, None), 0)[0] for i, p in enumerate(pages)))
    whole = warc.gzip_member(bytes(plain))
    plain[plain.index(b"<10>") + 600] ^= 1
    hit = bytearray(whole)
    hit[len(hit) // 2:len(hit) // 2 + 40] = b"\xff" * 40
    for damaged, least in ((warc.gzip_member(bytes(plain)), 39), (bytes(hit), 15), (whole[:len(whole) // 2], 15)):
        found = list(warc.salvage(damaged))
        kept = [int(r.headers["warc-record-id"][1:-1]) for r in found if isinstance(r, warc.Record)]
        assert least <= len(kept) < 40 and kept == [i for i in range(40) if i in kept]
        assert all(r.block.endswith(pages[i]) for i, r in zip(kept, (r for r in found if isinstance(r, warc.Record))))
        (start, end, reason), = [r for r in found if not isinstance(r, warc.Record)]
        assert reason and 0 <= start < end <= len(damaged)


def test_interior_symbols_agree():
    """Equal passages in different surroundings get equal symbols wherever their own words decide."""
    draw = random.Random(9)
    words = lambda n: "".join(draw.choice(("a ", "b ", "b ", "c ")) for _ in range(n))
    for _ in range(50):
        passage, before = words(200), draw.randint(1, 50)
        found = []
        for n in (0, before):
            _, names, starts = substrings.read_names([words(n) + passage + words(20)])
            s = substrings.recompress(names, starts)
            own = (s.low >= n) & (s.high <= n + 200)
            found.append(list(zip(s.name[own].tolist(), (s.low[own] - n).tolist(), (s.high[own] - n).tolist())))
        assert found[0] == found[1] and found[0]


def removed_by_brute_force(rows, window):
    first, out = {}, []
    split = [(d, (t or "").split()) for d, t in rows]
    for d, w in split:
        for i in range(len(w) - window + 1) if d is not None else ():
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, d), d)
    for d, w in split:
        gone = {i + k for i in range(len(w) - window + 1) if d is not None and first[tuple(w[i:i + window])] < d for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((-1 if d is None else d, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)
