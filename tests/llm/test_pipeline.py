"""The whole pipeline on a few documents (texts, ids and secrets are made up)."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tardio.llm.storage import stored


def test_each_stage_takes_effect(spark, scratch, data_dir):
    rng = random.Random(2)
    base = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    known = [r.text for r in base.where("lang = 'en' AND n_chars BETWEEN 600 AND 3000").collect()]
    words = sorted({w for t in known for w in t.split() if w.isalpha()})
    clean = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(6)]
    exam = " ".join(rng.choice(words) for _ in range(30))
    secret = "password = hunter2hunter2"  # made up
    texts = {1: clean[0], 2: clean[0] + " end", 3: clean[1] + " " + exam, 4: clean[2] + " " + secret,
             5: "щжъ ыэю ьчц " * 40, 6: "", 7: None, 8: clean[3]}
    rows = [(i, t, None if i == 5 else "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [(None, clean[4], None, None, None), rows[-1], (8, clean[5], "en", "web", 1)]
    added = spark.createDataFrame(rows, base.schema)
    docs = stored(base.where("doc_id > 100").unionByName(added))
    spark.createDataFrame([(1, exam), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch))
        own = docs.where("doc_id <= 8 OR doc_id IS NULL") if "text" in docs.columns else docs
        left.append(sorted(-1 if r.doc_id is None else r.doc_id for r in own.collect()))
        if "text" in docs.columns:
            assert docs.columns == base.columns
            texts = {r.doc_id: r.text for r in own.collect()}
    assert left[0] == [-1, 1, 2, 3, 4, 8, 8, 8]
    assert left[1] == [-1, 1, 3, 4, 8, 8]
    assert left[2] == left[3] == [-1, 1, 4, 8, 8]
    assert texts[4].startswith(clean[2]) and "hunter2" not in texts[4]
    assert texts[1] == clean[0]
    assert docs.agg(F.sum("length")).first()[0] > 1000


def test_columns_with_clashing_names(spark, scratch):
    text = "password = hunter2hunter2 and the rest of a text"  # made up
    rows = [(1, text, "en", "web", 1, 7, "s", 2, "x"), (2, "other words", "en", "web", 2, 7, "s", 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "id long, spans string, row long, language string")
    spark.createDataFrame([(1, "some other exam")], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch))
        assert docs.count() == 2
    assert docs.where("doc_id = 1").first()[5:] == (7, "s", 2, "x")


def test_rows_without_id_are_told_apart(spark):
    texts = ["plumless", "buckeroo"]  # their CRC-32 is the same
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
