"""Fast hashes of byte runs and words, computed on whole Arrow columns of texts.

The hash of a run of units (bytes or words) is a polynomial over their random values, so
running sums give the hash of every run in one pass. Words are separated by space and the
control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + 1
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # A to Z only


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, factor: int) -> np.ndarray:
    steps = np.full(n + 1, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RunHashes:
    """Hashes of any runs of ``units`` (bytes, or 64-bit values)."""

    def __init__(self, units: np.ndarray):
        n = 1 << max(len(units), CHUNK).bit_length()
        values = _VALUES[units] if units.dtype == np.uint8 else units
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(values * _powers(n, _FACTOR)[:len(units)], out=self.sums[1:])
        self.back = _powers(n, _INVERSE)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def all(self, length: int) -> np.ndarray:
        """Of every run of ``length`` units."""
        runs = self.sums[length:] - self.sums[:-length]
        return mix(runs * self.back[:len(runs)])


def row_slices(batches: Iterable[pa.RecordBatch], size: int = 1 << 21
               ) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in turn, in batches of about ``size`` bytes or one longer row.

    At the end freed memory goes back to the system, since Spark keeps the process for later
    tasks, which may need none of it.
    """
    for batch in batches:
        rows, at = max(1, len(batch) * size // max(batch.nbytes, 1)), 0
        while at < len(batch):
            part = batch.slice(at, rows)
            while len(part) > 1 and part.nbytes > 2 * size:  # long texts stand together here
                part = part.slice(0, len(part) // 2)
            yield part
            at += len(part)
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@dataclass(frozen=True)
class Words:
    """All words of some texts in a row."""
    data: np.ndarray  # bytes of the texts
    starts: np.ndarray  # of the words in them
    stops: np.ndarray
    hashes: np.ndarray
    before: np.ndarray  # how many words stand before each text, and in all


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of ``texts``. With ``lower``, A to Z count as a to z."""
    return split_bytes(*text_bytes(texts), lower)


def word_slices(data: np.ndarray, ends: np.ndarray, size: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in slices of about ``size`` bytes, cut between words, with each text's ends.

    Every slice has the offsets of all texts, so those outside it are empty there.
    """
    low = 0
    while low < len(data):
        cut, width = low, size
        while cut == low:  # wider where a single word is longer
            cut = ends[np.searchsorted(ends, low + width, "right") - 1]
            if cut <= low:
                spaces = np.flatnonzero(_SPACE[data[low:low + width]])
                cut = low + (spaces[-1] + 1 if len(spaces) else 0)
            width *= 2
        yield data[low:cut], np.clip(ends, low, cut) - low
        low = cut


def split_bytes(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> Words:
    """As ``split_words``, of UTF-8 bytes and the offsets where texts start and end."""
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    low, size = 0, CHUNK
    while low < len(data):
        part = data[low:low + size]
        solid = ~_SPACE[part]
        edge = cut[low:low + len(part) + 1]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        stops = solid.copy()
        stops[:-1] &= ~solid[1:] | edge[1:-1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        step = len(part)
        if len(starts) and stops[-1] == len(part) and not edge[-1]:  # the last word may go on
            step = int(starts[-1])
            starts, stops = starts[:-1], stops[:-1]
            if step == 0:
                size *= 2
                continue
        hashes = RunHashes(_LOWER[part] if lower else part).of(starts, stops)
        found.append((starts + low, stops + low, hashes))
        low, size = low + step, CHUNK
    starts, stops, hashes = map(np.concatenate, zip(*found, strict=True))
    return Words(data, starts, stops, hashes, np.searchsorted(starts, ends))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and how many stand before each text."""
    words = split_words(texts, lower)
    return words.hashes, words.before


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width``."""
    least, span = values, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least
