"""Replies of suppliers on small built tables (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import T0, line, lines_df
from tardio.operators import arrivals as A
from tardio.operators import replies as R
from tardio.schemas import (DELIVERY_RECEIPTS_SCHEMA, LINE_CLOSINGS_SCHEMA, SEND_HISTORY_SCHEMA,
                            SUPPLIER_REPLIES_SCHEMA)
from tardio.sources import ingest

DAY = dt.timedelta(days=1)
TYPED = {"5/3/2026": (2026, 3, 5), " 05/12/2026 ": (2026, 12, 5), "2026-02-28": (2026, 2, 28),
         "31/02/2026": None, "2026-2-8": None, "pendiente": None, "5/3/26": None, "29/02/2028": (2028, 2, 29),
         "05-03-2026": None, "2026-02-28 x": None, "0/1/2026": None}


def replies_df(spark, rows):
    """Rows of (reply_id, received_at, receipt_id, po_number, po_line, new_commit_date)."""
    return spark.createDataFrame(rows, SUPPLIER_REPLIES_SCHEMA)


def closings_df(spark, rows=()):
    return spark.createDataFrame(list(rows), LINE_CLOSINGS_SCHEMA)


def test_typed_dates(spark):
    rows = spark.createDataFrame([(t,) for t in TYPED], "t string")
    got = rows.select("t", R.typed_date(F.trim("t")).alias("d")).collect()
    assert {r.t: r.d for r in got} == {t: d and dt.date(*d) for t, d in TYPED.items()}


def test_every_distinct_reply_has_one_outcome(spark, scratch):
    rows = [(1, T0, None, 1, 1, "5/3/2026"), (1, T0, None, 1, 1, "5/3/2026"), (2, T0, None, 1, 1, None),
            (3, T0, None, 1, 1, "  "), (4, T0, None, 9, 9, ""), (5, T0, None, 9, 9, "5/3/2026"),
            (6, T0, None, 9, 9, "luego"), (7, T0, None, 1, 1, "luego")]
    stored = ingest.ingest_supplier_replies(replies_df(spark, rows), lines_df(spark, [line(1)]),
                                            f"{scratch}/replies")
    found = {k: sorted((r.reply_id, r.reject_reason) for r in t.collect()) for k, t in stored.items()}
    assert found == {"accepted": [(1, None)], "blank": [(2, None), (3, None), (4, None)],
                     "quarantine": [(5, "unknown_line"), (6, "unreadable_date"), (7, "unreadable_date")]}


def test_history_takes_the_ids_that_held_at_its_send(spark):
    lines = [line(1, buyer_id=b, extracted_at=T0 + d * DAY) for b, d in ((1, 0), (2, 2), (2, 2), (None, 4))]
    times = [-1, 0, 1, 2, 3, 5, 5]
    sends = [{"po_number": 1, "po_line": 1, "sent_at": T0 + d * DAY} for d in times]
    sends += [{"po_number": 8, "po_line": 1, "sent_at": T0}]
    history = spark.createDataFrame([tuple(s.get(c) for c in SEND_HISTORY_SCHEMA.fieldNames())
                                     for s in sends], SEND_HISTORY_SCHEMA)
    got = R.backfill_history_ids(history, lines_df(spark, lines)).orderBy("po_number", "sent_at")
    assert [(r.buyer_id, r.supplier_id) for r in got.collect()] == [
        (1, 1), (1, 1), (1, 1), (2, 1), (2, 1), (None, 1), (None, 1), (None, None)]


def test_answers_count_once_per_report_and_within_a_week(spark):
    def receipt(name, supplier, delivered=True, warehouse=1, day=0):
        return (name, supplier, 1, 7, warehouse, "a@example.com", "b@example.com", T0 + day * DAY, T0,
                delivered, None)
    receipts = spark.createDataFrame([
        receipt("a", 1), receipt("b", 1, warehouse=2), receipt("c", 1, day=1), receipt("d", 2),
        receipt("e", 3, delivered=False), receipt("f", 4, delivered=None)], DELIVERY_RECEIPTS_SCHEMA)
    promised = R.promises(replies_df(spark, [
        (1, T0 + 7 * DAY, "b", 1, 1, "5/3/2026"), (2, T0 + 2 * DAY, "b", 1, 1, "6/3/2026"),
        (3, T0 + 7 * DAY + dt.timedelta(seconds=1), "d", 1, 1, "5/3/2026"),
        (4, T0 + DAY, None, 1, 1, "5/3/2026")]), lines_df(spark, [line(1)]))
    got = R.supplier_response_rate(receipts, promised).orderBy("supplier_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 0.5), (2, 1, 0, 0.0)]


def test_outlook_of_an_order(spark):
    lines = lines_df(spark, [line(1), line(2), line(3), line(4, order_ref="PED-2"), line(5, order_ref=None)])
    promised = R.promises(replies_df(spark, [
        (1, T0, None, 1, 1, "1/9/2026"), (2, T0 + DAY, None, 1, 1, "1/2/2026"),
        (3, T0, None, 2, 1, "10/1/2026"), (4, T0, None, 4, 1, "1/1/2026")]), lines)
    closed = closings_df(spark, [(3, 1, None, T0 + 2 * DAY)])
    got = R.order_delivery_outlook(lines, closed, promised).orderBy("order_ref").collect()
    assert [tuple(r) for r in got] == [
        ("PED-1", 2, 0, dt.date(2026, 1, 10), dt.date(2026, 2, 1)), ("PED-2", 1, 1, None, None)]


def test_line_history_drops_copies_and_extractions_at_a_closing(spark):
    def day(n):
        return None if n is None else T0 + n * DAY

    seen = [(1, 0, "5"), (1, 0, "5"), (1, 1, "5"), (1, 2, "3"), (1, 3, "3"), (1, 4, "3"), (2, 0, "5"),
            (2, None, "4"), (2, None, "4"), (None, 0, "5"), (None, 0, "5")]
    lines = [line(7, n, extracted_at=day(d), qty_open=q, days_late=i) for i, (n, d, q) in enumerate(seen)]
    closed = [(7, n, None, day(d)) for n, d in ((1, 3), (1, 3), (1, 6), (3, 0), (None, 0), (2, None))]
    history = A.order_line_history(lines_df(spark, lines), closings_df(spark, closed))
    got = {(r.po_line, r.valid_from, int(r.qty_open)): r.valid_to for r in history.collect()}
    assert history.count() == len(got)
    assert got.pop((2, None, 4)) in (None, day(0))  # a closing and an extraction without a time: any order
    assert got.pop((None, day(0), 5)) in (None, day(0))
    assert got == {(1, day(0), 5): day(2), (1, day(2), 3): day(3), (1, day(4), 3): day(6),
                   (2, day(0), 5): None}


def test_line_history_shuffles_each_extraction_once(spark):
    history = A.order_line_history(lines_df(spark, [line(1)]), closings_df(spark))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
