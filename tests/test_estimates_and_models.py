"""Jobs without an exact statement: checked against brute force or held-out accuracy."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tardio.operators.analytics import approx_distinct_items_per_supplier
from tardio.operators.clusters import connected_components
from tardio.operators.lines import current_overdue_lines
from tardio.operators.ordering import global_rank
from tardio.operators.risk import labelled_examples
from tardio.plans import contact_reports, delivery_reports, line_reports

from conftest import data_root


def _overdue(spark, folder):
    return current_overdue_lines(spark.read.parquet(f"{folder}/backorder_lines.parquet"))


def test_distinct_items_estimate_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    est = line_reports.approx_distinct_items_per_supplier(spark, folder)
    exact = _overdue(spark, folder).groupBy("supplier_id").agg(
        F.count_distinct("item").alias("items"), F.count("*").alias("n"))
    rows = est.join(exact, "supplier_id", "full").collect()
    assert rows
    for r in rows:
        assert r.lines == r.n
        assert abs(r.items_estimate - r.items) <= 0.05 * r.items


def test_lateness_quantiles_have_ranks_within_one_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    q = {r.supplier_id: r for r in line_reports.approx_days_late_quantiles(spark, folder).collect()}
    values = {}
    for r in _overdue(spark, folder).select("supplier_id", "days_late").collect():
        values.setdefault(r.supplier_id, []).append(r.days_late)
    assert set(q) == set(values)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[sid].n == n
        for p, got in ((0.5, q[sid].p50), (0.9, q[sid].p90), (0.99, q[sid].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_heavy_suppliers_shares(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.supplier_id: r.share_estimate
           for r in line_reports.approx_heavy_suppliers(spark, folder).collect()}
    counts = {r.supplier_id: r["count"]
              for r in _overdue(spark, folder).groupBy("supplier_id").count().collect()}
    total = sum(counts.values())
    for sid, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert abs(got[sid] - share) <= 0.001
        if share < 0.009:
            assert sid not in got


def _components_brute_force(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for n, h in links:
        by_hub.setdefault(h, []).append(n)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    # A chain across hubs, a star, an isolated node and a node with no links.
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (9, "c"),
             (5, "d"), (6, "d"), (7, "d"), (8, "e")]
    nodes = [1, 2, 3, 5, 6, 7, 8, 9, 10]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    l_df = spark.createDataFrame(links, "node long, hub string")
    got = {r.node: r.label for r in connected_components(n_df, l_df).collect()}
    assert got == _components_brute_force(nodes, links)


def test_connected_components_long_chain_and_random_graphs(spark):
    import random
    rng = random.Random(7)
    # A 64-node chain whose ids are shuffled, so labels must travel far in both directions.
    ids = list(range(100, 164))
    rng.shuffle(ids)
    cases = [(ids, [(ids[i], f"c{i}") for i in range(63)] + [(ids[i + 1], f"c{i}")
                                                              for i in range(63)])]
    for _ in range(3):
        nodes = rng.sample(range(1, 200), 60)
        links = [(rng.choice(nodes), f"h{rng.randrange(40)}") for _ in range(70)]
        cases.append((nodes, links))
    for nodes, links in cases:
        n_df = spark.createDataFrame([(n,) for n in nodes], "node long")
        l_df = spark.createDataFrame(links, "node long, hub string")
        got = {r.node: r.label for r in
               connected_components(n_df, l_df, max_rounds=12).collect()}
        assert got == _components_brute_force(nodes, links)


def test_identity_clusters_on_the_master(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = contact_reports.supplier_identity_clusters(spark, folder).collect()
    ids = {r.supplier_id for r in rows}
    master_ids = {r.supplier_id for r in spark.read.parquet(
        f"{folder}/supplier_master.parquet").select("supplier_id").distinct().collect()}
    assert ids == master_ids
    sizes = {}
    for r in rows:
        assert r.cluster_id <= r.supplier_id
        sizes.setdefault(r.cluster_id, set()).add(r.supplier_id)
    for r in rows:
        assert r.size == len(sizes[r.cluster_id])


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_bounce_risk_auc_on_later_receipts(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scores = delivery_reports.bounce_risk_scores(spark, folder)
    receipts = spark.read.parquet(f"{folder}/delivery_receipts.parquet")
    assert scores.count() == scores.select("mail_to").distinct().count()
    held_out = labelled_examples(receipts).where(F.col("sent_at") >= F.lit("2026-03-09"))
    pairs = [(r.bounce_probability, r.label)
             for r in held_out.join(scores, "mail_to").collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert _auc(pairs) >= 0.8


def test_global_rank_matches_a_sorted_list(spark):
    df = spark.createDataFrame([(i % 7, (i * 37) % 101, i) for i in range(500)],
                               "a int, b int, c int")
    ranked = global_rank(df, [F.col("a").asc(), F.col("b").desc(), F.col("c").asc()], "r")
    got = [(r.a, r.b, r.c) for r in ranked.orderBy("r").collect()]
    want = sorted([(r.a, r.b, r.c) for r in df.collect()], key=lambda t: (t[0], -t[1], t[2]))
    assert got == want
    assert [r.r for r in ranked.orderBy("r").collect()] == list(range(1, 501))


def test_suppliers_with_few_items_are_counted_all_but_exactly(spark):
    items = spark.range(12_000).select((F.col("id") % 12).alias("supplier_id"),
                                       F.concat(F.lit("A-"), "id").alias("item"))
    odd = spark.createDataFrame([(99, ""), (99, None), (99, "B"), (98, None)],
                                "supplier_id long, item string")
    got = {r.supplier_id: (r.items_estimate, r.lines) for r in
           approx_distinct_items_per_supplier(items.unionByName(odd)).collect()}
    assert got.pop(99) == (2, 3) and got.pop(98) == (0, 1)
    assert len(got) == 12
    assert all(abs(estimate - 1000) <= 1 and n == 1000 for estimate, n in got.values())
