"""Whitened vectors against plain floating-point and whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardio.llm.whitening import cross_products, identity_error, whiten, whitened_vectors

RNG = np.random.default_rng(3)


def test_cross_products_are_exact():
    for x in (RNG.integers(99_000, 101_000, (1000, 7)), RNG.integers(-(1 << 40), 1 << 40, (70, 3)),
              np.full((5, 2), 7), np.array([[1, -2]])):
        sums, products = cross_products(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all()
        assert (products == exact.T @ exact).all()


def vector_table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def test_against_plain_arithmetic(spark):
    good = RNG.normal(size=(400, 10)) @ RNG.normal(size=(10, 10)) * 0.2
    good[5] = good[6]
    bad = [None, [math.nan] + [0] * 9, [math.inf] * 10, [None] + [1] * 9]
    table = vector_table(spark, [*good, *bad])
    done = whiten(table)
    got = sorted(done.collect())
    assert [r.vec_id for r in got] == list(range(400))
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in good.tolist()]
    sums = [sum(column) for column in zip(*x)]
    assert [int(r.deviation) for r in got] == [
        sum((400 * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array(x) - np.mean(x, axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    plain = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :8]
    found = np.array([r.whitened for r in got])
    assert np.allclose(found * np.sign(found[0] * plain[0]), plain, atol=1e-8)
    assert np.allclose(got[0].explained, (variances / variances.sum())[::-1][:8])
    assert identity_error(done) < 1e-9


def test_few_equal_short_and_large_vectors(spark):
    assert whiten(vector_table(spark, [])).count() == 0
    assert whiten(vector_table(spark, [None])).count() == 0
    one = whiten(vector_table(spark, [[1, 2], [1, 2]])).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in one] == [(2, 0, [None, None])] * 2
    mixed = whiten(vector_table(spark, [[1], [0, 1], [], [1e300, 0]])).collect()
    assert len(mixed) == 4 and all(r.whitened[0] is not None for r in mixed)


@pytest.mark.parametrize("size", ["sf0.001"])
def test_whole_table(spark, data_dir, size):
    done = whitened_vectors(spark, f"{data_dir}/{size}")
    table = spark.read.parquet(f"{data_dir}/{size}/embeddings.parquet")
    assert done.count() == 8 * table.where("embedding IS NOT NULL").count()
    worst = done.agg(F.max("identity_error"), F.count_if(F.col("deviation").isNull())).first()
    assert worst[0] < 1e-4 and worst[1] == 0
