"""Near-duplicate groups, against a comparison of all pairs (texts are made up)."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from tardio.llm import near_duplicates
from tardio.llm.hashing import row_slices
from tardio.llm.near_duplicates import SYMBOLS, allowed_distance, near_duplicate_groups

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(300)]


def text(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return words


def corpus():
    rows = [None, "", " \n", "one", "ONE", "two  three", "Two\tthree", "É a", "é a"]
    for size in (30, 90, 200):
        base = text(size)
        for _ in range(40):
            base = edited(base, 1) if RNG.random() < .2 else base
            rows.append(" ".join(edited(base, RNG.randrange(size // 15))))
    rows += [" ".join(text(RNG.randrange(1, 60))) for _ in range(40)]
    ids = list(range(10, 10 + len(rows)))
    RNG.shuffle(ids)
    return [*zip(ids, rows, strict=True), (ids[-1], rows[-1]), (ids[0], "one"), (None, "two three")]


def shingles(value):
    lower = "".join(c.lower() if c.isascii() else c for c in value or "")
    words = lower.encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for k, (doc_id, _) in zip(label, rows, strict=True):
        doc_id = -1 if doc_id is None else doc_id
        least[k] = min(least.get(k, doc_id), doc_id)
    return [(-1 if d is None else d, len(s), least[k], least[k] == (-1 if d is None else d))
            for (d, _), s, k in zip(rows, sets, label, strict=True)]


@pytest.mark.parametrize("split", [False, True])
def test_same_groups_as_all_pairs(spark, monkeypatch, split):
    if split:  # large groups are compared in parts
        monkeypatch.setattr(near_duplicates, "PART_NODES", 7)
        monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 900)
        monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 100)
    rows, percent = corpus(), 80 if split else 85
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = near_duplicate_groups(df, percent).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles,
                   -1 if r.component_id is None else r.component_id, r.kept)
                  for r in got) == sorted(expected(rows, percent))


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_distance_leaves_room_for_chance():
    assert SYMBOLS * 0.15 < allowed_distance(85) < allowed_distance(80) < SYMBOLS / 2


def test_slices_hold_all_rows_in_order():
    texts = ["ab " * RNG.randrange(9) for _ in range(500)] + [None, "long " * 900] + ["cd " * 90] * 40
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(t, pa.string())})
               for t in (texts, [], texts[::-1])]
    slices = list(row_slices(batches, 2000))
    assert [t for s in slices for t in s["text"].to_pylist()] == texts + texts[::-1]
    assert all(len(s) == 1 or s.nbytes <= 4000 for s in slices)


def test_signing_holds_few_texts_at_once():
    class Rows:  # gives back the function that Spark would run on each partition
        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            return function

    text = " ".join(f"w{i}" for i in range(400))
    batch = pa.RecordBatch.from_pydict({
        "doc": range(10_000), "row": range(10_000), "text": [text] * 10_000})
    tracemalloc.start()
    signed = sum(len(b) for b in near_duplicates.sign(Rows())(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == 10_000
    assert peak < 2 * batch.nbytes
