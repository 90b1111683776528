"""Group documents whose sets of five-word shingles are nearly equal.

Each distinct set gets a signature: the least shingle under each of ``SYMBOLS`` hash
functions, kept to 16 bits. Similar sets differ in few symbols. A multi-index join finds all
pairs of signatures within that distance: signatures are cut into chunks, so many that in
one of them at most one symbol can differ (pigeonhole); that error is allowed for by leaving
out each symbol of the chunk in turn. Sets that share such a key are compared symbol by
symbol, and those within the distance form families. Within a family links are confirmed on
the full sets, and linked sets form the groups.

Equal sets are one node throughout, and no step emits all pairs of a group: a comparison
returns a link only where it connects nodes that are not connected yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.hashing import mix, row_slices, word_hashes
from tardio.llm.links import components, connect, edge_table
from tardio.llm.repeats import keyed
from tardio.llm.storage import corpus_table, stored

SHINGLE_WORDS = 5
SYMBOLS = 40
SIMILAR_PERCENT = 85
PART_NODES = 2048  # nodes of one key that are compared at once; more are split into parts
PART_SHINGLES = 2_000_000  # of one family, likewise
BUCKET_ROWS = 200_000
_HASHERS = np.random.default_rng(3).integers(1, 1 << 63, SYMBOLS).astype(np.uint64) * 2 + np.uint64(1)
_NO_ID = -1 << 63


def allowed_distance(percent: int) -> int:
    """Differing symbols that fewer than 1 in 1,000 pairs of just this similarity exceed."""
    differ = 1 - percent / 100
    return math.ceil(SYMBOLS * differ + 3.7 * math.sqrt(SYMBOLS * differ * (1 - differ)))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles, sorted, and how many stand before each text.

    Letters A to Z are lower-cased. A text with fewer words is one shingle; one without words has none.
    """
    words, ends = word_hashes(texts, lower=True)
    sets = []
    for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        n = min(SHINGLE_WORDS, stop - start)
        last = stop - n + 1
        shingle = words[start:last].copy() if n else words[:0]
        for k in range(1, n):
            shingle = mix(shingle * np.uint64(31) + words[start + k:last + k])
        sets.append(np.unique(shingle))
    counts = np.cumsum([0, *map(len, sets)])
    return np.concatenate([words[:0], *sets]), counts


def sign(texts: DataFrame) -> DataFrame:
    """``doc``, ``row``, ``n`` shingles, ``node`` (a hash of the set) and its ``signature``."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            shingles, ends = shingle_sets(batch["text"])
            some = np.flatnonzero(np.diff(ends))
            symbols = np.zeros((len(batch), SYMBOLS), np.uint16)
            node = np.zeros(len(batch), np.uint64)
            if len(some):
                for k, factor in enumerate(_HASHERS):
                    least = np.minimum.reduceat(shingles * factor, ends[some])
                    symbols[some, k] = mix(least) >> np.uint64(48)
                node[some] = mix(np.add.reduceat(mix(shingles), ends[some]))
            yield pa.RecordBatch.from_pydict({
                "doc": batch["doc"], "row": batch["row"], "n": np.diff(ends),
                "node": node.astype(np.int64), "signature": [s.tobytes() for s in symbols]})

    return texts.select("doc", "row", "text").mapInArrow(
        signed, "doc long, row long, n long, node long, signature binary")


def chunk_keys(distance: int) -> Column:
    """Array of all keys of a ``signature``; any two within ``distance`` share one."""
    chunks = np.array_split(np.arange(SYMBOLS), distance // 2 + 1)
    return F.array(*[F.xxhash64(F.lit(int(left_out)), *[
        F.substring("signature", int(2 * k + 1), 2) for k in chunk if k != left_out])
        for chunk in chunks for left_out in chunk])


def _parts(key: Column, node: Column, size: Column, most: int) -> Column:
    """Array of hashes of the comparisons that ``node`` takes part in, over ``key``.

    A group of more than ``most`` is split into parts, and each two parts meet once, so any
    two nodes do, without a task that holds the whole group.
    """
    parts = F.ceil(size / most)
    own = F.pmod(node, parts)
    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.xxhash64(
        key, F.least(own, other), F.greatest(own, other)))


def _close_signatures(distance: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        part, node = table["part"].to_numpy(), table["node"].to_numpy()
        symbols = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16)
        symbols = symbols.reshape(-1, SYMBOLS)
        parent, step = np.arange(len(part)), 1
        first = np.flatnonzero(part[step:] == part[:-step])
        while len(first):
            apart = first[parent[first] != parent[first + step]]
            near = (symbols[apart] != symbols[apart + step]).sum(axis=1) <= distance
            if near.any():
                parent = connect(parent, apart[near], apart[near] + step)
            step += 1
            first = first[first < len(part) - step]
            first = first[part[first] == part[first + step]]
        return edge_table(node, parent)

    return compare


def _similar_sets(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        part, node = table["part"].to_numpy(), table["node"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        size = np.array([len(s) for s in sets])
        parent = np.arange(len(part))
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            n = stop - start
            own = size[start:stop]
            # Which sets hold each shingle: those of one shingle stand together in `holder`.
            _, shingle = np.unique(np.concatenate(sets[start:stop]), return_inverse=True)
            holder = np.repeat(np.arange(n), own)[np.argsort(shingle, kind="stable")]
            count = np.bincount(shingle)
            first = np.cumsum(count) - count
            at = np.cumsum(own) - own
            for i in range(n - 1):
                mine = shingle[at[i]:at[i] + own[i]]
                times = count[mine]
                place = np.repeat(first[mine] - np.cumsum(times) + times, times)
                common = np.bincount(holder[place + np.arange(len(place))], minlength=n)
                linked = 100 * common >= percent * (own[i] + own - common)
                linked &= parent[start:stop] != parent[start + i]
                others = np.flatnonzero(linked) + start
                if len(others):
                    parent = connect(parent, np.full(len(others), start + i), others)
        return edge_table(node, parent)

    return compare


def _buckets(rows: float) -> int:
    return max(1, math.ceil(rows / BUCKET_ROWS))


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row`` and ``first``.

    Documents are linked if ``100 * common >= percent * all`` of their shingles; a component
    is named by its smallest id, and only that document is ``kept``. A document without
    words (null, empty or white space) is linked with nothing. A null id counts as the
    smallest. Where several similar rows have the smallest id, all are ``kept``; just one of
    them, told from the others by ``row``, a checksum of its text, is the ``first``. Other
    columns are ignored.
    """
    distance = allowed_distance(percent)
    texts = keyed(documents)
    signed = stored(sign(texts))
    nodes = stored(signed.where("n > 0").groupBy("node").agg(
        F.min(F.struct("doc", "row", "n")).alias("first"), F.first("signature").alias("signature")))

    keys = nodes.select("node", F.explode(chunk_keys(distance)).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    meeting = keys.join(shared, "key").select("node", F.explode(_parts(
        F.col("key"), F.col("node"), F.col("size"), PART_NODES)).alias("part"))
    meeting = stored(meeting)
    close = (meeting.join(nodes.select("node", "signature"), "node")
             .groupBy(F.pmod("part", F.lit(_buckets(meeting.count()))).alias("bucket"))
             .applyInArrow(_close_signatures(distance), "u long, v long"))
    families = stored(components(close))

    members = families.join(nodes.select("node", "first.*"), "node")
    sizes = members.groupBy("label").agg(F.sum("n").alias("size"))
    members = stored(members.join(sizes, "label").select("node", "doc", "row", "n", _parts(
        F.col("label"), F.col("node"), F.col("size"), PART_SHINGLES).alias("parts")))
    shingles = members.agg(F.sum(F.col("n") * F.size("parts"))).first()[0] or 0

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found, ends = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "node": batch["node"], "parts": batch["parts"], "shingles": pa.array(
                    [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)],
                    pa.binary())})

    # Without the hint, few members would be broadcast and many would not.
    similar = (texts.join(members.hint("merge"), ["doc", "row"]).select("node", "parts", "text")
               .mapInArrow(read_sets, "node long, parts array<long>, shingles binary")
               .select("node", "shingles", F.explode("parts").alias("part"))
               .groupBy(F.pmod("part", F.lit(_buckets(shingles / 10))).alias("bucket"))
               .applyInArrow(_similar_sets(percent), "u long, v long"))
    labels = stored(nodes.select("node", F.struct("first.doc", "first.row").alias("first"))
                    .join(components(similar), "node", "left")
                    .withColumn("label", F.coalesce("label", "node")))
    least = labels.groupBy("label").agg(F.min("first").alias("least"))
    named = signed.join(labels.join(least, "label").select("node", "least"), "node", "left")
    least = F.when(F.col("n") > 0, F.col("least")).otherwise(F.struct("doc", "row"))
    named = named.withColumn("least", least)
    return named.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"),
                        F.col("n").alias("n_shingles"),
                        F.when(F.col("least.doc") != _NO_ID, F.col("least.doc")).alias("component_id"),
                        (F.col("least.doc") == F.col("doc")).alias("kept"), "row",
                        (F.struct("doc", "row") == F.col("least")).alias("first"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))
