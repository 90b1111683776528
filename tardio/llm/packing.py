"""Packing documents into fixed-length training sequences of lexically related texts.

Documents are tokenized and dealt over shards of bounded size by their leading terms, so
that related ones meet however large the corpus is. Each shard builds a BM25 inverted index
of its documents, with document frequencies counted over the whole corpus. A window starts
with a seed document; the index returns its nearest unused neighbours, which fill the window
greedily. The neighbour that does not fit is cut, and its rest is the seed of the next
window, so nothing is lost and only a shard's last window is short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.hashing import Words, row_slices, split_bytes, text_bytes, word_slices
from tardio.llm.storage import corpus_table, stored

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 4_000_000
LEADING_TERMS = 4
SAMPLED, SAMPLED_IN_ALL = 200, 1_000_000  # documents per shard, to find shards of even size
K1, B = 1.2, 0.75
QUEUED = 64  # neighbours fetched by one search
COMMON_TERM = 1 / 8  # share of a shard's documents from which a term has a row for all
_ENCODED_WORDS = 20_000  # at once, since the tokenizer's own results take much memory
_SLICE_BYTES = 1 << 21  # of text whose words are held at once
_CACHED_WORDS = 2_000_000  # about 25 bytes each


class WordEncoder:
    """Token ids of texts as packed integers, remembering the words already encoded.

    The tokenizer treats white space only as a word boundary, so the ids of a text are those
    of its words in turn. Words are looked up by their hash.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where each word's ids stand in ``ids``."""
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, ids = [], []
        for i in range(0, len(words), _ENCODED_WORDS):
            some = words[i:i + _ENCODED_WORDS]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.append(0, np.cumsum([len(w) + 1 for w in some]))
            tokens_at = np.array([start for start, _ in encoded.offsets], np.int64)
            sizes.append(np.diff(np.searchsorted(tokens_at, begins)))
            ids.append(np.array(encoded.ids, self.dtype))
        size = np.concatenate(sizes)
        known = np.concatenate([self.hashes, hashes])
        order = np.argsort(known, kind="stable")
        self.hashes = known[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(size) - size])[order]
        self.sizes = np.concatenate([self.sizes, size])[order]
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many stand before each text."""
        data, ends = text_bytes(texts)
        ids, before = [np.empty(0, self.dtype)], np.zeros(len(ends), np.int64)
        for part in word_slices(data, ends, _SLICE_BYTES):
            found, counts = self._encode_words(split_bytes(*part))
            ids.append(found)
            before += counts
        return np.concatenate(ids), before

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED_WORDS:
            self._forget()
        near = np.searchsorted(self.hashes, distinct)
        fresh = np.flatnonzero(np.append(self.hashes, np.uint64(0))[near] != distinct)
        if len(fresh):
            data = words.data.tobytes()
            at = first[fresh]
            self._learn(distinct[fresh], [data[a:b].decode() for a, b in zip(
                words.starts[at].tolist(), words.stops[at].tolist(), strict=True)])
        known = np.searchsorted(self.hashes, distinct)[which]
        size = self.sizes[known]
        ends = np.append(0, np.cumsum(size))
        place = np.repeat(self.starts[known] - ends[:-1], size)
        return self.ids[place + np.arange(ends[-1])], ends[words.before]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian), ``end_id`` included."""
    model = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in row_slices(batches, _SLICE_BYTES):
            ids, ends = encoder.encode(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": np.diff(ends) + 1,
                "ids": [ids[a:b].tobytes() + end for a, b in zip(ends[:-1], ends[1:], strict=True)]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary")


def document_frequencies(tokens: DataFrame, dtype: np.dtype, vocabulary: int) -> np.ndarray:
    """In how many documents each token id occurs; one number per entry of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total[np.unique(np.frombuffer(ids, dtype))] += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    rows = (tokens.select("ids").mapInPandas(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).toPandas())
    frequencies = np.zeros(vocabulary, np.int64)
    frequencies[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return frequencies


def subject_key(ids: np.ndarray, idf: np.ndarray, frequencies: np.ndarray) -> int:
    """A number (40 bits) that is near for documents with the same leading terms.

    These are the terms with most weight, repeated use counted in full, that other documents
    have too; terms far below the heaviest say little about the subject. The most common of
    them comes first, since related documents agree on it even if they stress their terms
    differently; the next one divides large subjects.
    """
    term, tf = np.unique(ids, return_counts=True)
    weight = np.where(frequencies[term] > 1, idf[term] * tf, 0)
    best = np.argsort(-weight, kind="stable")[:LEADING_TERMS]
    best = term[best[weight[best] >= weight.max() / 3]].astype(np.int64)
    first, second = best[np.lexsort((best, -frequencies[best]))][[0, min(1, len(best) - 1)]]
    return int(first % (1 << 20) << 20 | second % (1 << 20))


def deal_by_subject(tokens: DataFrame, dtype: np.dtype, idf: np.ndarray, frequencies: np.ndarray,
                    shards: int, documents: int) -> DataFrame:
    """``doc_id``, ``ids`` and ``shard``; shards are stretches of documents in order of subject.

    A sample of bounded size tells how many tokens lie before a place in that order. Between
    sampled documents places count as evenly filled; those of one subject are spread by
    their number ``mixed``.
    """
    spark = tokens.sparkSession
    model = spark.sparkContext.broadcast((idf, frequencies))

    def keyed(known: np.ndarray | None, filled: np.ndarray | None):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                subject = np.array([subject_key(np.frombuffer(i.as_buffer(), dtype), *model.value)
                                    for i in batch["ids"]], np.int64)
                key = subject << 23 | batch["mixed"].to_numpy() >> 41 & (1 << 23) - 1
                if known is None:
                    yield pa.RecordBatch.from_pydict({"key": key, "n": batch["n_tokens"]})
                else:
                    place = np.interp(key, known, filled) if len(known) else np.zeros(len(key))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"], "ids": batch["ids"],
                        "shard": np.minimum(place.astype(np.int64), shards - 1)})
        return deal

    known = filled = np.empty(0)
    if shards > 1:
        share = max(1, documents // min(shards * SAMPLED, SAMPLED_IN_ALL))
        sample = (tokens.where(F.pmod("mixed", F.lit(share)) == 0)
                  .mapInArrow(keyed(None, None), "key long, n long").toPandas().sort_values("key"))
        known = sample["key"].to_numpy(float)
        filled = sample["n"].cumsum().to_numpy() * (shards / max(sample["n"].sum(), 1))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(keyed(known, filled), f"doc_id {kind}, ids binary, shard long")


class ShardIndex:
    """BM25 index over the documents of one shard.

    Terms of many documents have a row with a weight for every document, which one
    multiplication adds up; the others have lists of the documents that hold them.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.used = np.zeros(len(docs), bool)
        terms, weights = [], []
        for ids in docs:
            term, tf = np.unique(ids, return_counts=True)
            norm = K1 * (1 - B + B * len(ids) / mean_length)
            weight = (idf[term] * tf * (K1 + 1) / (tf + norm)).astype(np.float32)
            terms.append(term)
            weights.append(weight)
        self.terms = terms
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in terms])
        term, weight = np.concatenate(terms), np.concatenate(weights)
        common = np.flatnonzero(np.bincount(term) > COMMON_TERM * len(docs))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        listed = self.row[term] < 0
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        self.rows[self.row[term[~listed]], owner[~listed]] = weight[~listed]
        term, owner, weight = term[listed], owner[listed], weight[listed]
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))

    def neighbours(self, seed: int, most: int) -> np.ndarray:
        """The ``most`` unused documents nearest to ``seed`` that share a term, best first."""
        terms = self.terms[seed]
        wanted = np.zeros(len(self.rows), np.float32)
        row = self.row[terms]
        wanted[row[row >= 0]] = 1
        spans = [slice(a, b) for a, b in zip(self.first[terms], self.first[terms + 1]) if a < b]
        scores = wanted @ self.rows
        if spans:
            scores = scores + np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                          np.concatenate([self.weight[s] for s in spans]),
                                          len(self.used))
        scores[self.used] = 0
        least = np.partition(scores, -most)[-most] if most < len(scores) else 0
        found = np.flatnonzero((scores > 0) & (scores >= least))
        return found[np.argsort(-scores[found], kind="stable")][:most]


def reading_order(index: ShardIndex, lengths: np.ndarray, window: int) -> Iterator[int]:
    """Every document once: a seed, then its neighbours until they fill the window."""
    filled, next_free = 0, 0
    queue: list[int] = []
    last = 0
    for _ in range(len(lengths)):
        queue = [d for d in queue if not index.used[d]]
        if not queue:  # further neighbours are asked for again when these are used
            queue = list(index.neighbours(last, QUEUED)) if index.used.any() else []
        if queue:
            doc = queue.pop(0)
        else:
            while index.used[next_free]:
                next_free += 1
            doc = next_free
        index.used[doc] = True
        filled += int(lengths[doc])
        if filled >= window:  # the document that is cut seeds the next window
            filled, last, queue = filled % window, doc, []
        yield doc


def _pieces(order: list[int], lengths: np.ndarray, window: int) -> Iterator[tuple]:
    """(document, start, length, sequence, offset) of the documents laid end to end.

    The rest after the last full window is cut into sequences whose lengths are powers of
    two, which need no padding.
    """
    left = int(lengths.sum())
    sequence, offset, room = 0, 0, 0
    for doc in order:
        start = 0
        while start < lengths[doc]:
            if room == 0:
                size = window if left >= window else 1 << (left.bit_length() - 1)
                sequence, offset, room, left = sequence + 1, 0, size, left - size
            length = min(int(lengths[doc]) - start, room)
            yield doc, start, length, sequence - 1, offset
            start, offset, room = start + length, offset + length, room - length


def pack_documents(documents: DataFrame, tokenizer_json: str, window: int = WINDOW,
                   end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents laid into sequences, one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``; a null or empty text is that token alone. Repeated rows
    are packed as documents of their own; other columns are ignored; an empty table gives
    no rows. A single document larger than a shard makes that shard as large.
    """
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    dtype = np.uint16 if vocabulary <= 1 << 16 else np.uint32
    tokens = stored(tokenize(documents, tokenizer_json, end_id).withColumn(
        "mixed", F.xxhash64(F.monotonically_increasing_id())))
    n_docs, n_tokens = tokens.agg(F.count("*"), F.sum("n_tokens")).first()
    frequencies = document_frequencies(tokens, dtype, vocabulary)
    idf = np.log1p((n_docs - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)
    mean_length = (n_tokens or 1) / max(n_docs, 1)
    shared = documents.sparkSession.sparkContext.broadcast(idf)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        docs = [np.frombuffer(i, dtype) for i in shard["ids"]]
        lengths = np.array([len(d) for d in docs])
        order = list(reading_order(ShardIndex(docs, shared.value, mean_length), lengths, window))
        doc, start, length, sequence, offset = zip(*_pieces(order, lengths, window), strict=True)
        first = int(shard["shard"].iloc[0]) << 32
        return pd.DataFrame({
            "doc_id": shard["doc_id"].to_numpy()[list(doc)], "start": start, "length": length,
            "ids": [docs[d][s:s + n].astype("<u4").tobytes()
                    for d, s, n in zip(doc, start, length, strict=True)],
            "doc_tokens": lengths[list(doc)], "sequence_id": np.array(sequence) + first,
            "offset": offset})

    shards = max(1, round((n_tokens or 0) / shard_tokens))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (deal_by_subject(tokens, dtype, idf, frequencies, shards, n_docs)
            .groupBy("shard").applyInPandas(
                pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                      "sequence_id long, offset long"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus packed into training sequences."""
    return piece_digests(pack_documents(corpus_table(spark, folder, "documents"),
                                        read_tokenizer()))
