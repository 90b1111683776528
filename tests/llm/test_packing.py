"""Packing keeps every token once, in sequences without gaps (texts are made up)."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from tardio.llm.packing import ShardIndex, WordEncoder, pack_documents, read_tokenizer

RNG = random.Random(1)
VOCABULARY = {t: [f"{t}{''.join(RNG.choice('aeiourst') for _ in range(5))}" for _ in range(60)]
              for t in ("sea", "law", "art")}


def text(topic, n):
    return " ".join(RNG.choice(VOCABULARY[topic]) for _ in range(n))


TEXTS = [None, "", "   ", "A<|endoftext|>b c's <|startoftext|>", "x\x1cy \x85 é ́a É",
         text("sea", 9000), "same text", "same text"] + [
             text(t, RNG.randrange(1, 60)) for t in VOCABULARY for _ in range(60)]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@lru_cache
def plain_tokenizer(tokenizer):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer)


def plain_ids(tokenizer, t):
    return plain_tokenizer(tokenizer).encode(t or "", add_special_tokens=False).ids


def test_words_encode_like_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("tardio.llm.packing._CACHED_WORDS", 50)
    monkeypatch.setattr("tardio.llm.packing._ENCODED_WORDS", 7)
    monkeypatch.setattr("tardio.llm.packing._SLICE_BYTES", 11)
    encoder = WordEncoder(tokenizer)
    for texts in (TEXTS[:20], TEXTS[:5], TEXTS[20:], []):
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [
            plain_ids(tokenizer, t) for t in texts]


@pytest.mark.parametrize("shard_tokens", [3000, 10**9])
def test_each_token_lies_in_one_piece(spark, tokenizer, shard_tokens):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, tokenizer, window=256, shard_tokens=shard_tokens).collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    for i, t in enumerate(TEXTS):
        mine = sorted((r.start, k) for k, r in enumerate(rows) if r.doc_id == i)
        assert sum((ids[k] for _, k in mine), []) == [*plain_ids(tokenizer, t), 2]
        at = 0
        for start, k in mine:
            assert start == at
            at += rows[k].length
        assert {rows[k].doc_tokens for _, k in mine} == {at}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_windows_hold_related_documents(spark, tokenizer):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)][8:],
                                 "doc_id long, text string")
    rows = pack_documents(docs, tokenizer, window=1024).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    topics = [TEXTS[r.doc_id][:3] for r in rows]
    changes = sum(a != b for a, b in zip(topics, topics[1:], strict=False))
    assert changes < len(rows) / 5


def test_related_documents_meet_in_one_shard(spark, tokenizer):
    model = plain_tokenizer(tokenizer)
    words = sorted({w for w in (model.decode([i]).strip() for i in range(5000, 15000))
                    if w.isalpha() and len(plain_ids(tokenizer, w)) == 1})
    RNG.shuffle(words)
    common, families = words[:100], [words[i:i + 3] for i in range(100, 700, 3)]
    texts = [" ".join(RNG.choices(common, k=40) + [
        w for w in own for _ in range(RNG.randrange(3, 9))]) for own in families for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer, window=256, shard_tokens=3000).collect()
    shards = [set() for _ in families]
    for r in rows:
        shards[r.doc_id // 5].add(r.sequence_id >> 32)
    assert len(set.union(*shards)) > 10
    assert sum(len(s) == 1 for s in shards) > 0.8 * len(families)


def test_copies_of_one_row_fill_several_shards(spark, tokenizer):
    docs = spark.createDataFrame([(7, text("law", 300))] * 400, "doc_id long, text string")
    rows = pack_documents(docs, tokenizer, window=256, shard_tokens=20_000).collect()
    per_shard = Counter()
    for r in rows:
        per_shard[r.sequence_id >> 32] += r.length
    assert len(per_shard) > 3 and max(per_shard.values()) < 60_000


def test_very_long_texts_take_little_memory(tokenizer):
    encoder = WordEncoder(tokenizer)
    long = (text("sea", 50_000) + " ") * 40
    encoder.encode(pa.array([long[:100_000]]))
    tracemalloc.start()
    ids, ends = encoder.encode(pa.array([long, "x" * 100, long]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ends[1] == ends[3] - ends[2] and peak < 4 * ids.nbytes + 60_000_000


def test_any_shared_term_makes_a_neighbour():
    docs = [np.arange(30), np.array([29, 40]), np.array([41])]
    index = ShardIndex(docs, np.linspace(3, 1, 50).astype(np.float32), 11)
    index.used[0] = True
    assert index.neighbours(0, 64).tolist() == [1]


def test_no_documents(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer).count() == 0
