"""Remove passages of words that a document with a smaller id already holds.

Documents are parsed relative to reference blocks, as in Lempel-Ziv compression: a block
holds the passages that share anchors, in order of their documents, with an index of all
their windows. A passage is factored greedily against what earlier documents put into the
block: at each word the longest factor that the reference holds is taken. Long factors are
duplicates. Windows that lie across the end of a factor are looked up one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardio.llm.hashing import RunHashes
from tardio.llm.repeats import Runs, Windows, removed_units, with_repeats
from tardio.llm.storage import corpus_table

REPEAT_WORDS = 13
SEED_WORDS = 3
#: Places kept for one window. All hold the window itself; more only lengthen factors.
REFERENCES = 4


def _factor(units: list[int], at: int, stop: int, places: list[tuple[int, int]]) -> int:
    """Length of the longest match of ``units[at:stop]`` among the reference's places."""
    longest = 0
    for place, end in places:
        if end - place <= longest:
            continue
        n = 0
        while at + n < stop and place + n < end and units[place + n] == units[at + n]:
            n += 1
        longest = max(longest, n)
    return longest


def match_by_factors(kind: Windows, runs: Runs, units: np.ndarray) -> np.ndarray:
    windows = runs["windows"].astype(np.int64)
    length = windows + kind.width - 1
    starts = (np.cumsum(length) - length).tolist()
    flags = np.cumsum(windows) - windows
    seeds = RunHashes(units).all(kind.width).tolist()
    words = units.tolist()
    doc = runs["doc"]
    order = np.lexsort((runs["at"], doc))
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    reference: dict[int, list[tuple[int, int]]] = {}
    result = np.zeros(int(windows.sum()), bool)
    for own in np.split(order, cuts):
        for run in own.tolist():
            start, count = starts[run], int(windows[run])
            at = 0
            while at < count:
                places = reference.get(seeds[start + at])
                n = places and _factor(words, start + at, start + count + kind.width - 1, places)
                if n and n >= kind.width:
                    covered = n - kind.width + 1
                    result[flags[run] + at:flags[run] + at + covered] = True
                    at += covered  # the next window lies across the factor's end
                else:
                    at += 1
        for run in own.tolist():  # now later documents can refer to these passages
            start, end = starts[run], starts[run] + int(length[run])
            for at in range(start, end - kind.width + 1):
                places = reference.setdefault(seeds[at], [])
                if len(places) < REFERENCES:
                    places.append((at, end))
    return result


def remove_repeated_passages(documents: DataFrame, width: int = REPEAT_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` (words and spaces).

    Removes each word inside a window of ``width`` words that also starts in a document with
    a smaller id. Windows are judged on the input. A null text has no words; rows with the
    same id, repeated or not, are never compared; other columns are ignored.
    """
    kind = Windows(width, min(SEED_WORDS, width), words=True, same_text=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, stop = removed_units(batch["ranges"], width)
            first = np.searchsorted(text, np.arange(len(batch) + 1))
            counts, kept = [], []
            for i, value in enumerate(batch["text"]):
                words = value.as_buffer().to_pybytes().split()
                counts.append(len(words))
                for j in range(first[i + 1] - 1, first[i] - 1, -1):
                    del words[start[j]:stop[j]]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": counts,
                "n_removed": np.bincount(text, stop - start, len(batch)).astype(np.int64),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return with_repeats(documents, kind, match_by_factors).mapInArrow(
        cut, f"doc_id {doc_id}, n_words long, n_removed long, kept_sha256 string, kept string")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document, as sizes and a digest."""
    return remove_repeated_passages(corpus_table(spark, folder, "documents")).drop("kept")
