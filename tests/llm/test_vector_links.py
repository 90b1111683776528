"""Linked vectors against a comparison of all pairs (vectors are made up)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tardio.llm import vector_links
from tardio.llm.vector_links import linked, vector_groups

RNG = np.random.default_rng(5)


def corpus():
    rows = []
    for label in (1, 2):
        for _ in range(12):
            centre = RNG.normal(size=16)
            rows += [((centre + RNG.normal(size=16) * spread).tolist(), label)
                     for spread in RNG.uniform(0, 0.35, RNG.integers(1, 30))]
    first = rows[0][0]
    rows += [(first, 1), (first, 2), (first, None), ([x * 1e-200 for x in first], 1), (None, 1),
             ([], 1), ([0.0] * 16, 1), ([math.nan] + first[1:], 1), ([None] + first[1:], 1),
             ([math.inf] + first[1:], 1), (first[:8], 1)]
    ids = RNG.permutation(len(rows)).tolist()
    return [(i, *r) for i, r in zip(ids, rows, strict=True)] + [(None, first, 2), (ids[3], *rows[3])]


def expected(rows, least):
    def unit(x):
        x = np.array([np.nan if v is None else v for v in x or [0.0]])
        return x / np.abs(x).max() / np.linalg.norm(x / np.abs(x).max()) if (
            np.isfinite(x).all() and x.any()) else None

    units = [unit(x) for _, x, _ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if (a is not None and b is not None and len(a) == len(b) and rows[i][2] is not None
                    and rows[i][2] == rows[j][2] and a @ b >= least):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [-1 if r[0] is None else r[0] for r in rows]
    smallest = {g: min(i for i, h in zip(ids, group, strict=True) if h == g) for g in group}
    return sorted((i, n, smallest[g], smallest[g] == i)
                  for i, n, g in zip(ids, links, group, strict=True))


@pytest.mark.parametrize("parts", [False, True])
def test_same_links_as_all_pairs(spark, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(vector_links, "BLOCK_BYTES", 5_000)
        monkeypatch.setattr(vector_links, "BLOCK", 30)
    rows = corpus()
    df = spark.createDataFrame([(*r, 1) for r in rows],
                               "vec_id long, embedding array<double>, label int, node int")
    got = sorted((-1 if r.vec_id is None else r.vec_id, r.n_links,
                  -1 if r.component_id is None else r.component_id, r.kept)
                 for r in vector_groups(df, 0.93).collect())
    assert got == expected(rows, 0.93)


def test_search_finds_what_is_in_range():
    centres = RNG.normal(size=(60, 24))
    units = np.concatenate([centres + RNG.normal(size=(60, 24)) * s for s in (0, .1, .15, .2, .25)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    node = np.arange(len(units))
    found = linked(node, units, node, np.ones(len(units), int), units, 0.93).to_pandas()
    assert (found[found.u == found.v].links == (units @ units.T >= 0.93).sum(axis=1) - 1).all()


def test_large_groups_keep_all_links(spark):
    centre = RNG.normal(size=16)
    rows = [(i, (centre + RNG.normal(size=16) * 0.02).tolist(), 1) for i in range(9000)]
    got = vector_groups(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"))
    assert got.groupBy("n_links", "component_id").count().collect() == [(8999, 0, 9000)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_groups(none).count() == 0
