"""Rearranged documents against a plain rendering of the same cuts (texts are made up)."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tardio.llm import fill_in_middle as fim

RNG = random.Random(4)
SIGNS = ["a", "bC", "Z", " ", "\n", "é", "ß", "中", "\U0001f600", "7", "<", "P", ">", "@", "[", "`", "{"]
TEXTS = [None, "", "a", "é", "\n", "ab cd", "has <P> inside", "ends <S", "<", "P>x", "xyz" * 60_000,
         "中" * 70_000, ("word " * 30 + "\U0001f600é") * 3000] + [
             "".join(RNG.choice(SIGNS) for _ in range(RNG.randrange(1, 80))) for _ in range(600)]


def plain_rendering(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_at_its_ranks_and_can_be_restored(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id here", "x"), (3, "é", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = fim.fill_in_middle(docs)
    got = done.withColumn("text", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    expected = sorted([(i, *plain_rendering(i, t), t or "") for i, t, _ in rows], key=str)
    assert sorted(map(tuple, got), key=str) == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("stretch", [1, 7, 64])
def test_units_may_cross_stretches(monkeypatch, stretch):
    monkeypatch.setattr(fim, "STRETCH", stretch)
    for text in TEXTS[1:10] + TEXTS[13:73]:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        data = np.frombuffer(text.encode(), np.uint8)
        for rank in range(len(units) + 1):
            place = len("".join(units[:rank]))
            assert fim.cut_places(data, rank, len(units)) == (len(units), place, len(text))


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table_against_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{folder}/documents.parquet')")
    wanted = con.execute(fim.REARRANGED_DOCUMENTS_SQL)
    got = fim.rearranged_documents(spark, folder)
    assert got.columns == [d[0] for d in wanted.description]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted.fetchall(), key=str)
