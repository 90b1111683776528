"""Link vectors of one label that point in nearly the same direction.

Every vector is compared with every other of its label, so no link is missed however the
vectors lie. Distinct vectors are dealt over blocks of bounded size, and each pair of blocks
is one task's: it compares them in double precision and joins what it links at once, so
pairs are counted but never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.links import components, connect, edge_table
from tardio.llm.storage import corpus_table, stored

LEAST_COSINE = 0.93
BLOCK_BYTES = 16 << 20  # of vectors; a task holds two blocks at a time
BLOCK = 2048  # vectors on each side of one comparison
_NO_ID = -1 << 63
_NO_LINKS = pa.table({c: pa.array([], pa.int64()) for c in ("u", "v", "links")})


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(v.as_buffer()) for v in vectors])


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec``, ``label`` and ``unit`` (packed doubles of length 1; null if unusable)."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch["embedding"]:
                x = np.array([] if value.as_py() is None else value.values.to_numpy(
                    zero_copy_only=False), np.float64)
                largest = np.abs(x).max(initial=0.0)
                usable = np.isfinite(x).all() and largest > 0
                x = x / largest if usable else x  # squares of tiny or huge numbers would be lost
                units.append((x / np.linalg.norm(x)).tobytes() if usable else None)
            yield pa.RecordBatch.from_pydict({"vec": batch["vec"], "label": batch["label"],
                                              "unit": pa.array(units, pa.binary())})

    return rows.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(_NO_ID)).alias("vec"),
                       F.col("label").cast("string").alias("label"), "embedding").mapInArrow(
                           scale, "vec long, label string, unit binary")


def _by_kind(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """The places of the rows of each label and vector length."""
    kinds: dict[tuple[str, int], list[int]] = {}
    sizes = pc.binary_length(rows["unit"]).to_pylist()
    for i, kind in enumerate(zip(rows["label"].to_pylist(), sizes, strict=True)):
        kinds.setdefault(kind, []).append(i)
    for kind, places in kinds.items():
        yield kind, np.array(places)


def linked(node: np.ndarray, units: np.ndarray, others: np.ndarray, copies: np.ndarray,
           other_units: np.ndarray, least: float) -> pa.Table:
    """Links of each ``node`` with ``others`` (in rows where u = v), and edges that join them."""
    names, place = np.unique(np.concatenate([node, others]), return_inverse=True)
    own, far = place[:len(node)], place[len(node):]
    parent, links = np.arange(len(names)), np.zeros(len(node), np.int64)
    for i in range(0, len(node), BLOCK):
        for j in range(0, len(others), BLOCK):
            a, b = np.nonzero(units[i:i + BLOCK] @ other_units[j:j + BLOCK].T >= least)
            a, b = a + i, b + j
            apart = own[a] != far[b]
            a, b = a[apart], b[apart]
            if not len(a):
                continue
            links += np.bincount(a, copies[b], len(node)).astype(np.int64)
            u, v = own[a], far[b]
            while (apart := parent[u] != parent[v]).any():
                u, v = u[apart], v[apart]
                first = np.union1d(np.unique(parent[u], return_index=True)[1],
                                   np.unique(parent[v], return_index=True)[1])
                parent = connect(parent, u[first], v[first])
    edges = edge_table(names, parent)
    return pa.table({"u": np.concatenate([edges["u"].to_numpy(), node]),
                     "v": np.concatenate([edges["v"].to_numpy(), node]),
                     "links": np.concatenate([np.zeros(len(edges), np.int64), links])})


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """The results of ``linked`` between the two blocks in ``rows``, or within the only one."""
    found = []
    for _, at in _by_kind(rows):
        kind = rows.take(pa.array(at))
        own = pc.equal(kind["block"], kind["i"])
        sides = [(part["node"].to_numpy(), _matrix(part["unit"]), part["copies"].to_numpy())
                 for part in (kind.filter(own), kind.filter(pc.invert(own))) if len(part)]
        pairs = [sides * 2] if rows["i"][0] == rows["j"][0] else [sides, sides[::-1]]
        found += [linked(node, units, others, copies, other_units, least)
                  for (node, units, _), (others, other_units, copies) in (
                      pair for pair in pairs if len(pair) == 2)]
    return pa.concat_tables(found) if found else _NO_LINKS


def _all_links(nodes: DataFrame, least: float) -> DataFrame:
    """``u``, ``v`` and ``links``: the results of ``linked`` for all nodes.

    The vectors of a label are dealt over blocks of bounded size, and every two blocks of it
    meet in one task.
    """
    blocks = F.ceil(F.sum(F.length("unit")) / BLOCK_BYTES).alias("blocks")
    dealt = (nodes.join(nodes.groupBy("label").agg(blocks), "label")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    return stored(dealt.select("label", "node", "unit", "copies", "block", F.inline(met))
                  .groupBy("label", "i", "j")
                  .applyInArrow(lambda rows: _compare(rows, least), "u long, v long, links long"))


def vector_groups(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows with one label (not null) are linked if their cosine is ``least`` or more. Vectors
    that are null, empty, zero, or hold null or infinite numbers are linked with nothing, as
    are those of different lengths. Equal directions are one node with copies, so repeated
    rows are linked with each other. A null id counts as the smallest. Other columns are
    ignored.
    """
    scaled = stored(unit_vectors(rows).withColumn("node", F.when(
        F.col("unit").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", "unit"))))
    nodes = stored(scaled.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"),
        F.count("*").alias("copies"), F.min("vec").alias("least")))
    found = _all_links(nodes, least)
    links = found.where("u = v").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    labels = components(found.where("u != v").select("u", "v"))
    grouped = stored(nodes.select("node", "copies", "least").join(links, "node", "left")
                     .join(labels, "node", "left")
                     .withColumn("label", F.coalesce("label", "node")))
    least_id = grouped.groupBy("label").agg(F.min("least").alias("component"))
    named = scaled.select("vec", "node").join(
        grouped.join(least_id, "label").select("node", "component", (
            F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "node", "left")
    component = F.coalesce("component", "vec")
    return named.select(F.when(F.col("vec") != _NO_ID, F.col("vec")).alias("vec_id"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.when(component != _NO_ID, component).alias("component_id"),
                        (component == F.col("vec")).alias("kept"))


def grouped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every vector."""
    return vector_groups(corpus_table(spark, folder, "embeddings"))
