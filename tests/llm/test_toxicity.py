"""Toxicity learned from texts of made-up words; the insults are invented too."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tardio.llm.toxicity import fold, score_toxicity, toxic_documents, train_toxicity

RNG = random.Random(6)
PLAIN = ["".join(RNG.choice("bdklmnr") + RNG.choice("aeiou") for _ in range(3)) for _ in range(300)]
INSULTS = ["sniblot", "gorfid", "zwax"]


def text(toxic, n=60):
    words = [RNG.choice(PLAIN) for _ in range(n)]
    for _ in range(max(1, n // 20) if toxic else 0):
        words[RNG.randrange(n)] = RNG.choice([*INSULTS, "flurb" + RNG.choice(PLAIN)])
    return " ".join(words)


def trained(spark, rows):
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "doc_id long, text string, toxic int")
    return train_toxicity(table, table.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    rows += [(f"{text(False)} zwax lamp {text(False)}", 0) for _ in range(60)]  # a harmless phrase
    rows += [(None, 0), ("", 0), ("gorfid", None)]
    return trained(spark, rows)


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.score for r in score_toxicity(rows, model).orderBy("id").collect()]


def test_held_out_texts(spark, model):
    found = scores(spark, model, [text(i % 2 == 0, RNG.randrange(20, 200)) for i in range(400)])
    assert sum((s >= 0.5) == (i % 2 == 0) for i, s in enumerate(found)) >= 380


def test_disguises_exceptions_and_length(spark, model):
    clean = text(False)
    plain, disguised, other_ending, harmless, nothing, empty, long = scores(spark, model, [
        f"{clean} gorfid gorfid", f"{clean} G0rf1d, gоrfіd!", f"{clean} flurbzzz flurbyyy",
        f"{clean} zwax lamp\nzwax  lamp", clean, None, f"gorfid {text(False, 30_000)}"])
    assert plain == disguised and min(plain, other_ending) > 0.5
    assert harmless == nothing == empty < 0.5 and long < 0.5


def test_folding(spark):
    row = spark.createDataFrame([("1D10T -- Été,\nокеу",), ("",), (None,), ("  a",)], "t string")
    assert [r[0] for r in row.select(fold(F.col("t"))).collect()] == [" idiot été okey ", " ", " ", " a "]


def test_nothing_to_learn_from(spark):
    none = trained(spark, [])
    assert scores(spark, none, ["a", None]) == [0.5, 0.5]
    one_label = trained(spark, [("a b", 0)] * 20)
    assert max(scores(spark, one_label, ["a", ""])) < 0.5


def test_documents_that_no_label_was_learned_from(spark, data_dir):
    found = toxic_documents(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.9
    assert found.count() == spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").count()
