"""Operators that compare documents with each other, against plain versions on small tables. All texts are made up."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stintmart.llm import mixing, pii, quality_rules, secrets, simhash, substrings, texts, toxicity, warc
from stintmart.sources import tables
from tests.llm.test_texts_against_brute_force import removed_by_brute_force


def test_repeated_passages(make_docs):
    draw = random.Random(1)
    words = lambda n: " ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("xyz") for _ in range(n))
    passages = [words(draw.randint(20, 90)) for _ in range(12)]
    rows = [(i, f"{words(draw.randint(0, 40))} {draw.choice(passages)} {draw.choice(passages)} {words(draw.randint(0, 9))}")
            for i in range(120)]
    rows += [(5, rows[9][1]), (None, rows[3][1]), (200, "a " * 130), (201, "b " + "a " * 90), (202, None), (7, rows[7][1])]
    every, removed = substrings.remove_repeats(make_docs(rows), window=20)
    removed = removed.dropDuplicates(["doc_id", "text_key"])
    got = every.join(removed, ["doc_id", "text_key"], "left").select(
        F.coalesce("doc_id", F.lit(-1)), "n_words", F.coalesce("n_removed", F.lit(0)), F.coalesce("kept_sha256", "sha256"))
    assert sorted(map(tuple, got.collect())) == removed_by_brute_force(rows, 20)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_near_duplicate_components(spark, bits):
    draw = random.Random(bits)
    prints = []
    for _ in range(40):
        p = draw.getrandbits(64)
        for _ in range(draw.randint(1, 6)):
            prints.append(p)
            for _ in range(draw.randint(0, 4)):
                p ^= 1 << draw.randrange(64)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    parent = {p: p for p in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in signed:
        for b in signed:
            if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), bits)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == {p: root(p) for p in signed}


def test_mix_meets_targets(make_docs):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 400), draw.choice(["a", "b", "b", "b", "B", None, "é"])) for i in range(1200)]
    docs = make_docs(rows).withColumn("size", texts.word_count(F.col("text")))
    size = {}
    for _, t, s in rows:
        size[s] = size.get(s, 0) + len(t.split())
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest, open_ = {}, sum(size.values()), set(names)
    while True:  # share, stop those above their limit, share the rest again
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 3.0 * size[s] for s in full}
        rest -= sum(3 * size[s] for s in full)
        open_ -= full
    for shard_words in (4_000_000, 30_000):
        mixed = mixing.mix(docs, shard_words=shard_words).collect()
        assert len(mixed) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in mixed)
        for s in names:
            mine = [r for r in mixed if r.source == s]
            assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == size[s]
            assert abs(sum(r.taken for r in mine) - target[s]) <= max(100, 0.01 * target[s])
    again = mixing.mix(docs.repartition(7), shard_words=30_000).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in mixed)


def test_owner_specific_secrets_are_masked(make_docs):
    """Credentials made up for the test: one held by four owners, one by a single owner."""
    copied, own = "0123456789abcdef" * 2, "fedcba9876543210" * 2
    docs = make_docs([(i, f'token = "{copied}" and more', f"s{i}") for i in range(4)] + [(9, f"see {own}!", "s9"), (10, "none")])
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert (found[0].n_example, found[0].n_live, found[9].n_live) == (1, 0, 1)
    assert found[9].spans == f"hex:4:{4 + 32},live:4:{4 + 32}"
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[9].text == "see [SECRET]!" and masked[9].n_chars == 13 and copied in masked[0].text and len(masked) == 6


def test_terms_that_reveal_an_entity(make_docs):
    """A name that only ever stands beside one address gives it away; common words do not. All made up."""
    common = "these words stand everywhere"
    docs = make_docs([(i, f"{common} {'Zanzibarov mail@example.org' if i < 4 else ''} tail{'abcdefghijklmnopqrst'[i]}") for i in range(20)])
    rows = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    a = len(common) + 1
    assert rows[0].spans == f"reveals:{a}:{a + 10},email:{a + 11}:{a + 27}" and rows[10].spans == ""
    assert {r.text for r in pii.sanitise(docs).where("doc_id = 0").collect()} == {f"{common}  [EMAIL] taila"}


def test_copies_do_not_hide_a_revealing_term(make_docs):
    """A name and an address that stand together in two texts, one of them copied many times. All made up."""
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"these words stand everywhere tail{letters[i]}{' Zanzibarov mail@example.org' * (i < 2)}") for i in range(20)]
    found = pii.find_personal_data(make_docs(rows + [rows[0]] * 300)).where("doc_id < 2").collect()
    assert len(found) == 302 and all("reveals:" in r.spans for r in found)


def test_revealing_terms_are_found_in_the_whole_text(make_docs):
    """A short name far from the address, and again later on, all made up; a longer word that starts like it stays."""
    far = "these words stand everywhere " * 20
    docs = make_docs([(i, f"Ngo {far}mail@example.org {far}NGO Ngong{' these' * i}" if i < 4 else f"{far}Ngong{' these' * i}")
                      for i in range(20)])
    assert {r.text for r in pii.sanitise(docs).where("doc_id < 4").collect()} == {
        f" {far}[EMAIL] {far} Ngong{' these' * i}" for i in range(4)}


def test_terms_that_narrow_down_addresses_of_one_text_each(make_docs):
    """No address occurs twice, but a company's name only stands beside addresses of its domain. All made up."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = make_docs([(i, f"everywhere {letters[i % 26] * 9}{i} {f'Zanzico u{i}@zanzi.example' if i < 5 else ''}") for i in range(100)])
    assert {r.text for r in pii.sanitise(docs).where("doc_id = 3").collect()} == {"everywhere ddddddddd3 [TERM] [EMAIL]"}


def test_cutoffs_spare_good_texts(spark):
    draw = random.Random(3)
    good = [("en", *(draw.randint(0, 100) for _ in quality_rules.RULES)) for _ in range(20_000)] + [("xx", 1, 1, 1, 1)]
    limits = quality_rules.cutoffs(spark.createDataFrame(good, ["stratum", *quality_rules.RULES]), false_rejection=0.08)
    for i, rule in enumerate(quality_rules.RULES, 1):
        lost = sum(g[i] > limits["en", rule] for g in good) / len(good)
        assert 0 < lost < 0.02
        assert ("xx", rule) not in limits  # one text proves nothing


def test_training_sample_is_taken_whole(make_docs, spark, monkeypatch):
    """1500 toxic and 3000 clean texts are learned from, and none of them reaches the calling process. All made up."""
    docs = make_docs([(i, f"calm{i % 50} {'vile' if i % 3 == 0 else 'kind'} w{i}") for i in range(4500)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(4500)], "doc_id long, toxic int")
    expected = toxicity.train([(r.text, r.doc_id % 3 == 0) for r in docs.orderBy("doc_id").collect()], 1 / 3)
    monkeypatch.setattr(toxicity.texts, "read_words", None)
    found = toxicity.fit(docs, labels)
    assert found.weights == pytest.approx(expected.weights) and found.document == pytest.approx(expected.document)


def test_very_high_rates_of_good_texts_are_kept(make_docs, spark):
    """Good texts whose words are all longer than any cutoff can say. All made up."""
    docs = make_docs([(i, " ".join(f"{i}w{k}".ljust(15_000, "x") for k in range(20))) for i in range(100)])
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    assert all(r.kept for r in quality_rules.assess(docs, labels, false_rejection=0.4).select("kept").collect())


def test_a_secret_of_one_shared_repository_looks_live(make_docs):
    """A credential made up for the test, in one repository that has four owners."""
    docs = make_docs([(1, f"see {'0123456789abcdef' * 2} {i}", f"s{i}") for i in range(4)])
    assert {(r.n_live, r.n_example) for r in secrets.find_secrets(docs).collect()} == {(1, 0)}


def test_archives_against_plain_version(spark):
    """Type, size, digest and reference of every record, from made-up pages with many copies."""
    draw = random.Random(8)
    pages = [(i, f"u{i}", draw.choice(["", None, "<p>é</p>", "x" * 50, f"<p>{i}</p>", "漢字" * i])) for i in draw.sample(range(1000), 150)]
    path = tables.new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5), path)
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html or "", i)
    expected = {}
    for i, url, html in pages:
        payload, again = (html or "").encode(), first[html or ""] != i
        expected[f"urn:page:{i}"] = (url, "revisit" if again else "response", f"urn:page:{first[html or '']}" if again else None, len(payload),
                                     base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if again else payload)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(pages)
    assert {":".join(r.record_id.split(":")[:3]): (r.uri, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                                                    None if r.payload is None else bytes(r.payload)) for r in found} == expected


def test_verdicts_on_common_and_rare_values(make_docs):
    """Credentials made up for the test: a third of all places hold one value of one owner, some rarer ones have several owners."""
    values = [f"{i:026x}abcdef" for i in range(1_100)]
    rows = [(i, f"{i} {'0123456789abcdef' * 2}", "own") for i in range(700)]
    rows += [(1_000 + 4 * i + k, f"see {v} {k}", f"s{k}") for i, v in enumerate(values) for k in range(1 + 3 * (i % 9 == 0))]
    owners = {}
    for _, text, source in rows:
        owners.setdefault(next(w for w in text.split() if len(w) == 32), set()).add(source)
    live = {v: len(set(v)) >= 6 and len(o) < 3 for v, o in owners.items()}
    expected = {i: live[next(w for w in text.split() if len(w) == 32)] for i, text, _ in rows}
    found = secrets.find_secrets(make_docs(rows)).collect()
    assert {r.doc_id: r.n_live == 1 for r in found} == expected and all(r.n_live + r.n_example == 1 for r in found)
    masked = secrets.mask_secrets(make_docs(rows)).collect()
    assert {r.doc_id: "[SECRET]" in r.text for r in masked} == expected
