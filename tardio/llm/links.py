"""Linking nodes without listing all pairs: joined at once where found, then over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.llm.storage import stored
from tardio.operators.clusters import connected_components


def _flatten(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (flat) after also connecting each a with its b."""
    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        i, j = root(i), root(j)
        if i != j:
            parent[max(i, j)] = min(i, j)
    return _flatten(parent)


def edge_table(node: np.ndarray, parent: np.ndarray) -> pa.Table:
    """One edge for each node that hangs on another."""
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.table({"u": node[linked], "v": node[parent[linked]]})


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` of every node that has an edge."""
    # The hub is the end that has few edges, so no hub gathers a large component.
    links = stored(edges.select(F.col("u").alias("node"), F.col("u").alias("hub"))
                   .union(edges.select("v", "u")).distinct())
    return connected_components(links.select("node"), links)
