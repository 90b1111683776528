"""Remove every stretch of bytes that an earlier text, or an earlier place, already holds.

Texts that share an anchor are compared with a suffix array. Equal windows have the anchor
at the same distance, so their bytes can be cut into blocks aligned with it: the suffix
array sorts sequences of blocks, a sixteenth as long as the bytes. Neighbours in it that
share all whole blocks of a window are equal windows if their first and last bytes agree too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardio.llm.hashing import mix, text_bytes
from tardio.llm.repeats import Runs, Windows, occurs_earlier, removed_units, with_repeats
from tardio.llm.storage import corpus_table
from tardio.llm.suffix_array import suffix_array

BLOCK = 16
REPEAT_BYTES = 100
SEED_BYTES = 32


def match_by_suffix_array(kind: Windows, runs: Runs, data: np.ndarray) -> np.ndarray:
    windows = runs["windows"].astype(np.int64)
    length = windows + kind.width - 1
    starts = np.cumsum(length) - length
    words = np.lib.stride_tricks.as_strided(  # eight bytes from every place on
        np.append(data, np.zeros(8, np.uint8)), (len(data) + 1, 8), (1, 1))

    def load(at: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(words[at]).view(np.uint64).ravel()

    lead = runs["lead"].astype(np.int64) % BLOCK  # the first block begins here
    blocks = (length - lead) // BLOCK
    first = np.cumsum(blocks + 1) - blocks - 1  # each run's blocks end with a separator
    run = np.repeat(np.arange(len(blocks)), blocks)
    inside = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = (starts + lead)[run] + inside * BLOCK
    values = mix(mix(load(at)) + load(at + 8))
    text = np.zeros(int((blocks + 1).sum()), np.int64)
    text[first[run] + inside] = np.unique(values, return_inverse=True)[1] + 1

    core = (kind.width - BLOCK + 1) // BLOCK  # whole blocks in any window
    usable = np.zeros(len(text), bool)
    usable[(first[run] + inside)[inside + core <= blocks[run]]] = True
    ranked = np.array(suffix_array(text.tolist()), np.int64)
    ranked = ranked[usable[ranked]]
    fresh = np.zeros(len(ranked), bool)
    for k in range(core):
        symbols = text[ranked + k]
        fresh[1:] |= symbols[1:] != symbols[:-1]
    group = np.zeros(len(text), np.int64)
    group[ranked] = np.cumsum(fresh)
    shared = np.bincount(group[ranked], minlength=1) > 1

    run = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    block = first[run] + -((lead[run] - offset) // BLOCK)
    some = np.flatnonzero(shared[group[block]])
    run, offset, block = run[some], offset[some], block[some]
    key = group[block].astype(np.uint64)
    for k in [*range(0, BLOCK, 8), *range(core * BLOCK, kind.width - 8, 8), kind.width - 8]:
        key = mix(key + load(starts[run] + offset + k))
    result = np.zeros(int(windows.sum()), bool)
    result[some] = occurs_earlier(kind, key, runs["doc"][run], runs["row"][run],
                                  runs["at"][run] + offset)
    return result


def remove_repeated_bytes(documents: DataFrame, width: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    Removes each byte inside a string of ``width`` bytes that also starts earlier: in a
    document with a smaller id, or further up in the same one. Strings are judged on the
    input. A null text is empty; exact repeats of a row are one document and get the same
    result; other columns are ignored. ``kept`` is binary, as cuts may split a character.
    """
    kind = Windows(width, min(SEED_BYTES, width // 2), words=False, same_text=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            text, start, stop = removed_units(batch["ranges"], width)
            first = np.searchsorted(text, np.arange(len(batch) + 1))
            removed = np.bincount(text, stop - start, len(batch)).astype(np.int64)
            kept = []
            for i in range(len(batch)):
                own = slice(first[i], first[i + 1])
                edges = [0, *np.column_stack([start[own], stop[own]]).ravel(), ends[i + 1] - ends[i]]
                part = data[ends[i]:ends[i + 1]]
                kept.append(b"".join(part[a:b].tobytes() for a, b in
                                     zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_bytes": np.diff(ends), "n_removed": removed,
                "n_spans": np.diff(first), "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                "kept": pa.array(kept, pa.binary())})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return with_repeats(documents, kind, match_by_suffix_array).mapInArrow(
        cut, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, "
             "kept_sha256 string, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document, as sizes and a digest."""
    return remove_repeated_bytes(corpus_table(spark, folder, "documents")).drop("kept")
