"""Every operator gives a defined result on odd rows and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from stintmart.llm import (
    decontamination, mixing, pii, quality_rules, secrets, simhash, substrings, texts, token_counts, toxicity, warc,
)
from stintmart.sources import tables


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def operators(spark, ranks):
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None), (1, 0, 1)], "doc_id long, quality int, toxic int")
    passages = spark.createDataFrame([(1, "a benchmark passage that is long enough to be searched"), (None, None), (2, "")],
                                     "item_id long, text string")
    return {
        "mix": lambda d: mixing.mix(d.withColumn("size", texts.word_count(F.col("text")))),
        "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, labels)),
        "reject toxic": lambda d: toxicity.reject_toxic(d, toxicity.fit(d, labels.limit(0))),
        "personal data": pii.find_personal_data,
        "sanitise": pii.sanitise,
        "near duplicates": simhash.near_duplicates,
        "quality": lambda d: quality_rules.assess(d, labels),
        "repeats": lambda d: substrings.remove_repeats(d)[0],
        "tokens": lambda d: token_counts.with_token_trees(d, ranks),
        "decontaminate": lambda d: decontamination.decontaminate(d, passages),
        "secrets": secrets.find_secrets,
        "mask": secrets.mask_secrets,
    }


NAMES = ("mix", "toxicity", "reject toxic", "personal data", "sanitise", "near duplicates", "quality", "repeats", "tokens",
         "decontaminate", "secrets", "mask")


@pytest.mark.parametrize("name", NAMES)
def test_one_result_per_odd_row(operators, odd_docs, name):
    assert len(operators[name](odd_docs).collect()) == odd_docs.count()


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(operators, odd_docs, name):
    assert operators[name](odd_docs.limit(0)).collect() == []


def test_texts_without_words_beside_learned_cutoffs(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(25)), "ab"[i % 2]) for i in range(6000)]
    docs = spark.createDataFrame(good + [(7000, "", "a"), (7001, None, "b"), (7002, " \n", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(6000)], "doc_id long, quality int")
    found = quality_rules.assess(docs, labels, false_rejection=0.04).select("doc_id", "base_failed", "kept").collect()
    assert sorted(r.doc_id for r in found if r.base_failed and not r.kept) == [7000, 7001, 7002]
    assert len(found) == 6003 and sum(r.kept for r in found) >= 5760


def test_one_of_each_keeps_odd_rows_apart(odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    # Blank texts share fingerprint zero; "one two three four" is kept once, under id 1.
    assert sorted((r.doc_id or -1, (r.text or "")[:7]) for r in kept.collect()) == [
        (1, "another"), (1, "one two"), (2, ""), (5, "word wo"), (6, "é漢字 \U0001f600 x")]
    assert simhash.keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_archives_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (1, "u", "<p>a</p>"), (2, None, "<p>a</p>"), (None, "x\r\ny%", None),
                                   (3, "v", "")], "page_id long, url string, html string")
    for rows, expected in ((pages, 5), (pages.limit(0), 0)):
        path = tables.new_run_dir(spark, "archives")
        warc.write_archives(rows, path)
        back = warc.read_archives(spark, path).collect()
        assert len(back) == expected and all(r.reason is None for r in back)
    kinds = sorted((r.payload_bytes, r.record_type, r.uri or "") for r in warc.read_archives(spark, path).collect())
    assert kinds == []
