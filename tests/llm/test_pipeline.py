"""The whole pipeline on a small folder of made-up documents with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_pass_unchanged(spark, tmp_path):
    """Names that the stages use themselves survive with their values; copies and empty texts go."""
    words = "the quick brown fox jumps over the lazy dog while rain falls on quiet hills near old towns".split()
    text = lambda k: " ".join(words[(k * j + j) % len(words)] + str(k * j % 7) for j in range(1, 60))
    rows = [(k, text(k), "en", "ab"[k % 2], len(text(k))) for k in range(1, 40)]
    rows += [(100, text(1), "en", "a", 0), (2, text(2), "en", "a", 0), (101, None, None, None, None), (None, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mine = {"keep_id": "doc_id * 3", "keep_key": "'k'", "size": "doc_id + 1000", "known": "7", "row": "'r'", "others": "'o'", "fp": "1"}
    docs.selectExpr("*", *[f"{v} AS {c}" for c, v in mine.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 9 == 0)) for k in range(1, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, text(5))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == [*docs.columns, *mine, "source_size", "target", "taken"]
    ids = [r.doc_id for r in kept.collect()]
    assert ids and len(ids) == len(set(ids)) and not {5, 100, 101, None} & set(ids)
    changed = kept.where(" OR ".join(f"{c} IS DISTINCT FROM {v}" for c, v in mine.items()))
    assert changed.select("doc_id", *mine).collect() == []
    assert kept.where(F.col("taken") <= 0).count() == 0
