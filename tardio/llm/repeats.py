"""Find every window of a text (so many bytes or words in a row) that occurs earlier too.

All windows are far too many to shuffle, so those next to each other travel together. Each
window is represented by its anchor, the short run of units in it with the least hash;
equal windows have equal anchors, and neighbours mostly share theirs. A *run* is a stretch
of windows with one anchor.

1. Runs are dealt out by anchor. A run whose whole stretch occurs earlier is a repeat. A run
   whose anchor also occurs in other surroundings stays open: parts of it may repeat.
2. The units of open runs, a small share of the text, are dealt out by anchor once more, and
   a ``Matcher`` finds their repeated windows.

Anchors that occur in very many surroundings, such as those at the edge of a line that is
in every document, would load one task. They are found in a sample, and their windows are
dealt out one by one, by their own hash. The sample decides only how work is spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardio.llm.hashing import CHUNK, RunHashes, sliding_minimum, text_bytes, word_hashes
from tardio.llm.storage import stored

BUCKET_BYTES = 16 << 20  # of text that one task compares
SAMPLE_DOCUMENTS = 10_000
CROWDED = 20  # surroundings of an anchor in the sample from which its windows are dealt singly
_PLACE = np.uint64((1 << CHUNK.bit_length() + 1) - 1)
#: doc and row (a hash that tells texts of one id apart) name a text; `at` is the first
#: window, `windows` their number and `lead` the distance from there to the anchor.
FIELDS = {"anchor": "u8", "whole": "u8", "doc": "i8", "row": "i8", "at": "u4", "windows": "u2",
          "lead": "u2"}
_RANGES = "doc long, row long, at long, windows int, lead int, anchor long"
Runs = dict[str, np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``width`` units, found by anchors of ``seed`` units."""
    width: int
    seed: int
    words: bool
    same_text: bool  # whether a window that starts earlier in the same text counts

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(texts) if self.words else text_bytes(texts)


#: Flags each window of the runs (in order) that occurs earlier; gets the runs and all their
#: units in a row.
Matcher = Callable[[Windows, Runs, np.ndarray], np.ndarray]


def anchored_runs(kind: Windows, texts: pa.Array, crowded: np.ndarray) -> Runs:
    """All windows of all texts in runs; ``text`` is the index of the text."""
    units, ends = kind.units(texts)
    found = []
    for low in range(0, max(len(units) - kind.width + 1, 0), CHUNK):
        part = units[low:low + CHUNK + kind.width - 1]
        hashes = RunHashes(part)
        seeds = hashes.all(kind.seed)
        places = np.arange(len(seeds), dtype=np.uint64)
        least = sliding_minimum(seeds & ~_PLACE | places, kind.width - kind.seed + 1)
        heads = ends[np.searchsorted(ends, low):np.searchsorted(ends, low + len(least))] - low
        starts = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, np.append(heads, 0))
        text = np.searchsorted(ends, starts + low, "right") - 1
        stops = np.minimum(np.append(starts[1:], len(least)), ends[text + 1] - kind.width + 1 - low)
        keep = stops > starts
        starts, stops, text = starts[keep], stops[keep], text[keep]
        place = (least[starts] & _PLACE).astype(np.int64)
        anchor = seeds[place] | np.uint64(1)  # 0 will stand for none
        whole = hashes.of(starts, stops + kind.width - 1)
        single = np.isin(anchor, crowded)
        if single.any():
            count = np.where(single, stops - starts, 1)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts, text, place, anchor, whole, single, stops = (np.repeat(x, count) for x in (
                starts, text, place, anchor, whole, single, stops))
            starts = starts + offset
            stops = np.where(single, starts + 1, stops)
            own = hashes.of(starts[single], starts[single] + kind.width)
            anchor[single], whole[single] = own | np.uint64(1), own
        found.append((text, anchor, whole, starts + low - ends[text],
                      stops - starts, place - starts))
    columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 6
    return dict(zip(("text", "anchor", "whole", "at", "windows", "lead"),
                    map(np.concatenate, columns), strict=True))


def occurs_earlier(kind: Windows, key: np.ndarray, doc: np.ndarray, row: np.ndarray,
                   at: np.ndarray) -> np.ndarray:
    """Flags each entry whose key also belongs to an earlier place."""
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    some = order[np.append(same, False) | np.append(False, same)] if len(key) else order
    some = some[np.lexsort((at[some], row[some], doc[some], key[some]))]
    fresh = np.append(True, key[some][1:] != key[some][:-1])[:len(some)]
    first = some[np.maximum.accumulate(np.where(fresh, np.arange(len(some)), 0))]
    earlier = doc[some] != doc[first]
    if kind.same_text:
        earlier |= (row[some] != row[first]) | (at[some] != at[first])
    result = np.zeros(len(key), bool)
    result[some[earlier]] = True
    return result


def _pack(bucket: np.ndarray, fields: Runs) -> pa.RecordBatch:
    """One row per bucket with the values of all fields that belong there."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = [np.split(fields[f][order].astype(t), cuts) for f, t in FIELDS.items()]
    rows = [b"".join(p.tobytes() for p in group) for group in zip(*parts, strict=True)]
    firsts = bucket[order][np.append(0, cuts)] if len(order) else []
    return pa.RecordBatch.from_pydict({"bucket": pa.array(firsts, pa.int64()),
                                       "runs": pa.array(rows if len(order) else [], pa.binary())})


def _unpack(rows: pa.ChunkedArray) -> Runs:
    each = sum(np.dtype(t).itemsize for t in FIELDS.values())
    parts: dict[str, list[np.ndarray]] = {f: [] for f in FIELDS}
    for row in rows:
        data, at = row.as_buffer(), 0
        n = len(data) // each
        for field, kind in FIELDS.items():
            parts[field].append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return {f: np.concatenate(p) for f, p in parts.items()}


def _ranges(runs: Runs, anchor: np.ndarray) -> dict[str, np.ndarray]:
    return {"doc": runs["doc"], "row": runs["row"], "at": runs["at"].astype(np.int64),
            "windows": runs["windows"].astype(np.int32), "lead": runs["lead"].astype(np.int32),
            "anchor": anchor.astype(np.int64)}


def document_key() -> Column:
    """``doc_id``, or the smallest number for a null id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))


def text_checksum() -> Column:
    """Tells texts of one id apart, also where very many rows have no id: 64 bits, of which a
    CRC fills the upper half and another hash the lower."""
    text = F.coalesce("text", F.lit(""))
    return F.shiftleft(F.crc32(text) - (1 << 31), 32).bitwiseOR(
        F.xxhash64(text).bitwiseAND(F.lit((1 << 32) - 1)))


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id``, its key ``doc``, ``row`` (the checksum) and ``text`` (empty for null)."""
    return documents.select("doc_id", document_key().alias("doc"), text_checksum().alias("row"),
                            F.coalesce("text", F.lit("")).alias("text"))


def _crowded_anchors(texts: DataFrame, kind: Windows, documents: int) -> np.ndarray:
    """Anchors in many surroundings; at most the sample's runs divided by ``CROWDED``."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = anchored_runs(kind, batch["text"], np.empty(0, np.uint64))
            yield pa.RecordBatch.from_pydict({"anchor": runs["anchor"].astype(np.int64),
                                              "whole": runs["whole"].astype(np.int64)})

    share = max(1, documents // SAMPLE_DOCUMENTS)
    rows = (texts.where(F.pmod(F.xxhash64("doc"), F.lit(share)) == 0).select("text")
            .mapInArrow(sampled, "anchor long, whole long").distinct()
            .groupBy("anchor").count().where(F.col("count") >= CROWDED).select("anchor"))
    return rows.toArrow()["anchor"].to_numpy().astype(np.uint64)


def _compare_runs(texts: DataFrame, kind: Windows, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Repeated runs (``anchor`` 0) and open ones."""
    shared = texts.sparkSession.sparkContext.broadcast(crowded)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = anchored_runs(kind, batch["text"], shared.value)
            for field in ("doc", "row"):
                runs[field] = batch[field].to_numpy(zero_copy_only=False)[runs["text"]]
            bucket = (runs["anchor"] >> np.uint64(1)) % np.uint64(buckets)
            known = occurs_earlier(kind, *(runs[f] for f in ("whole", "doc", "row", "at")))
            runs["anchor"][known] = runs["whole"][known] = 0  # need not be compared again
            yield _pack(bucket.astype(np.int64), runs)

    def compare(table: pa.Table) -> pa.Table:
        runs = _unpack(table["runs"])
        fresh = np.flatnonzero(runs["anchor"])
        some = {f: v[fresh] for f, v in runs.items()}
        repeated = occurs_earlier(kind, *(some[f] for f in ("whole", "doc", "row", "at")))
        order = np.lexsort((some["whole"], some["anchor"]))
        anchor, whole = some["anchor"][order], some["whole"][order]
        varied = (anchor[1:] == anchor[:-1]) & (whole[1:] != whole[:-1])
        is_open = np.zeros(len(fresh), bool)
        is_open[order] = np.isin(anchor, anchor[1:][varied])
        is_open &= ~repeated
        left = np.zeros(len(runs["anchor"]), np.uint64)
        left[fresh[is_open]] = some["anchor"][is_open]
        keep = runs["anchor"] == 0
        keep[fresh] = repeated | is_open
        return pa.table({f: v[keep] for f, v in _ranges(runs, left).items()})

    return (texts.select("doc", "row", "text").mapInArrow(deal, "bucket long, runs binary")
            .groupBy("bucket").applyInArrow(compare, _RANGES))


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Each text with its ranges as an array; it has at most one per window."""
    own = ranges.groupBy("doc", "row").agg(F.collect_list(F.struct(
        "at", "windows", "lead", "anchor")).alias("ranges"))
    return texts.join(own, ["doc", "row"], how)


def _flat(ranges: pa.Array) -> tuple[np.ndarray, Runs]:
    """The index of the text that each range belongs to, and the ranges' fields."""
    counts = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = ranges.flatten()
    return np.repeat(np.arange(len(ranges)), counts), {
        f: values.field(f).to_numpy(zero_copy_only=False) for f in ("at", "windows", "lead", "anchor")}


def _match_open_runs(texts: DataFrame, found: DataFrame, kind: Windows, buckets: int,
                     matcher: Matcher) -> DataFrame:
    """Repeated windows within open runs, as ranges with ``anchor`` 0."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, runs = _flat(batch["ranges"])
            units, ends = kind.units(batch["text"])
            length = runs["windows"] + kind.width - 1
            for field in ("doc", "row"):
                runs[field] = batch[field].to_numpy(zero_copy_only=False)[text]
            runs["whole"] = np.zeros(len(text))
            bucket = (runs["anchor"].astype(np.uint64) >> np.uint64(1)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            packed = _pack(bucket.astype(np.int64), runs)
            starts, length = (ends[text] + runs["at"])[order], length[order]
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            taken = units[np.repeat(starts, length) + inside]
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            at = np.cumsum(length)[cuts - 1]
            parts = [p.tobytes() for p in np.split(taken, at)][:len(packed)]
            yield packed.append_column("units", pa.array(parts, pa.binary()))

    def match(table: pa.Table) -> pa.Table:
        runs = _unpack(table["runs"])
        units = np.concatenate([np.frombuffer(u.as_buffer(), np.uint64 if kind.words else np.uint8)
                                for u in table["units"]])
        repeated = matcher(kind, runs, units)
        count = runs["windows"].astype(np.int64)
        run = np.repeat(np.arange(len(count)), count)[repeated]
        at = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))[repeated]
        fresh = np.append(True, (np.diff(run) != 0) | (np.diff(at) != 1))[:len(run)]
        first = np.flatnonzero(fresh)
        ranges = {f: v[run[first]] for f, v in runs.items()}
        ranges["at"] = ranges["at"] + at[first]
        ranges["windows"] = np.diff(np.append(first, len(run)))
        return pa.table(_ranges(ranges, np.zeros(len(first))))

    return (_with_ranges(texts, found.where("anchor != 0"), "inner")
            .mapInArrow(cut, "bucket long, runs binary, units binary")
            .groupBy("bucket").applyInArrow(match, _RANGES))


def with_repeats(documents: DataFrame, kind: Windows, matcher: Matcher) -> DataFrame:
    """``doc_id``, ``text`` and ``ranges``: its repeated windows (``at``, ``windows``).

    Documents are ordered by id; rows with one id by a hash of their text, and exact repeats
    of a row are one document that is returned for each. Null texts are empty.
    """
    texts = keyed(documents)
    size, count = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = max(1, (size or 0) // BUCKET_BYTES)
    crowded = _crowded_anchors(texts, kind, count)
    found = stored(_compare_runs(texts, kind, buckets, crowded))
    matched = _match_open_runs(texts, found, kind, buckets, matcher)
    repeated = found.where("anchor = 0").unionByName(matched)
    return _with_ranges(texts, repeated, "left").select("doc_id", "text", "ranges")


def removed_units(ranges: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of units inside repeated windows: text index, start and stop."""
    text, runs = _flat(ranges)
    order = np.lexsort((runs["at"], text))
    text, start = text[order], runs["at"][order].astype(np.int64)
    stop = start + runs["windows"][order] + width - 1
    if not len(text):
        return text, start, stop
    # Texts are laid far apart, so that one running maximum serves all of them.
    shift = text * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + shift)
    fresh = np.append(True, (start + shift)[1:] > reach[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(text)) - 1
    return text[first], start[first], reach[last] - shift[first]
