"""Benchmark passages in documents, also with replaced words (all texts are made up)."""

from __future__ import annotations

import math
import random
from itertools import combinations

from tardio.llm.decontamination import benchmark_overlaps

RNG = random.Random(3)


def words(n):
    return ["".join(RNG.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def test_overlaps(spark):
    item, other, short = words(40), words(30), words(8)
    replaced = [w if i % 7 else "changed" for i, w in enumerate(item)]
    half = [w if i % 2 else "changed" for i, w in enumerate(item)]
    texts = {
        1: words(50) + item + words(50),
        2: replaced,                            # every seventh word replaced
        3: words(5) + item[10:24],              # part of the passage, at the end
        4: half,                                # too little in common
        5: words(5000) + [w.upper() + "," for w in other] + item[:9],
        6: short, 7: words(300), 8: [], 9: item[20:33] + words(9),
    }
    rows = [(i, " ".join(t), 0) for i, t in texts.items()] + [(10, None, 0), (1, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(
        [(1, " ".join(item), 1), (2, " ".join(other), 1), (2, " ".join(other), 1),
         (3, " ".join(short), 1), (4, None, 1), (5, "", 1), (None, "of the", 1)],
        "item_id long, text string, doc_id int")
    got = sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(docs, bench).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (5, 2), (6, 3), (9, 1)]
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    item = words(20)
    texts = [" ".join(words(7) + item), *[" ".join(words(30)) for _ in range(20)]]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for order in (texts, texts[::-1]):
        docs = spark.createDataFrame([(None, t) for t in order], "doc_id long, text string").coalesce(1)
        assert [tuple(r) for r in benchmark_overlaps(docs, bench).collect()] == [(None, 1, 12)]


def test_seeds_are_joined_without_words(spark):
    docs = spark.createDataFrame([(1, " ".join(words(30)))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words(30)))], "item_id long, text string")
    plan = benchmark_overlaps(docs, bench)._jdf.queryExecution().optimizedPlan().toString()
    join = next(x for x in plan.splitlines() if "Join Inner, (seed" in x)
    below = plan[plan.index(join):].splitlines()[1]
    assert "Project [doc_id" in below and "words" not in below


def test_short_items_with_any_allowed_replacement(spark):
    items = {n: words(n) for n in range(1, 14)}
    docs, want = [], set()
    for n, item in items.items():
        allowed = 0 if n < 6 else min(n, 12) - math.ceil(min(n, 12) * 0.8)
        for k in (allowed, allowed + 1):
            for places in combinations(range(min(n, 12)), k):
                changed = ["changed" if i in places else w for i, w in enumerate(item)]
                if k == allowed:
                    want.add((len(docs), n))
                elif n == 13:
                    continue  # the window from its second word on may still agree
                docs.append((len(docs), " ".join(words(3) + changed + words(2))))
    found = benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
            [(n, " ".join(t)) for n, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
