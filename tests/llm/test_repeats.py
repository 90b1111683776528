"""Removing repeated bytes and passages, against plain searches (texts are made up)."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from tardio.llm import repeats
from tardio.llm.byte_dedup import remove_repeated_bytes
from tardio.llm.passage_dedup import remove_repeated_passages
from tardio.llm.suffix_array import suffix_array

RNG = random.Random(7)
WORDS = ["sea", "law", "a", "of", "harbour", "é́t", "ships", "0", "the", "under", "x" * 30, "moon"]
PASSAGE = " ".join(RNG.choice(WORDS) for _ in range(60))


def text(n):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "s", "ed"]) for _ in range(n))


def corpus():
    long_text = text(400)
    edited = long_text.replace("harbour", "port", 3)
    mixed = [text(RNG.randrange(40)) + RNG.choice(" \n\t") + PASSAGE[RNG.randrange(99):] + " "
             + text(RNG.randrange(30)) for _ in range(60)]
    rows = [None, "", " \t\n", "short", "a" * 700, "ab" * 300, long_text, edited, long_text,
            long_text[50:900] + long_text[:400], " ".join(["again and"] * 90), PASSAGE * 3, *mixed]
    ids = list(range(len(rows)))
    RNG.shuffle(ids)
    return [*zip(ids, rows, strict=True), (None, PASSAGE), (ids[-1], rows[-1]), (ids[6], PASSAGE)]


def place(doc_id, value):
    """Documents of one id are ordered by the checksum of their text."""
    return -1 if doc_id is None else doc_id, zlib.crc32((value or "").encode())


def expected(rows, width, split, same_text):
    first = {}
    units = {r: split((r[1] or "").encode()) for r in set(rows)}
    for r in sorted(units, key=lambda r: place(*r)):
        for at in range(len(units[r]) - width + 1):
            first.setdefault(tuple(units[r][at:at + width]), (*place(*r), at))
    result = {}
    for r, own in units.items():
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - width + 1):
            seen = first[tuple(own[at:at + width])]
            if seen != (*place(*r), at) if same_text else seen[0] != place(*r)[0]:
                gone[at:at + width] = True
        result[r] = gone
    return units, result


@pytest.fixture(params=["whole", "single"])
def dealt(request, monkeypatch):
    """Once as usual, once with many anchors whose windows are dealt one by one."""
    if request.param == "single":
        monkeypatch.setattr(repeats, "CROWDED", 3)


def test_repeated_bytes(spark, dealt, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 9000)
    rows = corpus()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted((r.doc_id is not None, r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
                 for r in remove_repeated_bytes(df.repartition(3)).collect())
    units, gone = expected(rows, 100, list, same_text=True)
    want = sorted((r[0] is not None, r[0], len(gone[r]), int(gone[r].sum()),
                   int((np.diff(np.append(0, gone[r].astype(int))) == 1).sum()),
                   hashlib.sha256(bytes(np.array(units[r], np.uint8)[~gone[r]])).hexdigest())
                  for r in rows)
    assert got == want


def test_repeated_passages(spark, dealt, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 9000)
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id is not None, r.doc_id, r.n_words, r.n_removed, r.kept_sha256, r.kept)
                 for r in remove_repeated_passages(df.repartition(3)).collect())
    units, gone = expected(rows, 13, bytes.split, same_text=False)
    kept = {r: b" ".join(w for w, g in zip(units[r], gone[r], strict=True) if not g) for r in units}
    assert got == sorted((r[0] is not None, r[0], len(gone[r]), int(gone[r].sum()),
                          hashlib.sha256(kept[r]).hexdigest(), kept[r].decode()) for r in rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == 0


def test_suffix_array():
    for _ in range(500):
        symbols = RNG.choice([1, 2, 3, 9])
        numbers = [RNG.randrange(symbols) for _ in range(RNG.randrange(50))]
        assert suffix_array(numbers) == sorted(range(len(numbers)), key=lambda i: numbers[i:])
