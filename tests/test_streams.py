"""Streaming jobs over files that arrive one by one, with a restart in the middle."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from tardio.streaming import receipt_streams, reply_streams
from conftest import assert_same_rows, data_root


def _stage(src, folder, name, parts, in_order_of=None):
    """Split table ``name`` into ``parts`` single Parquet files in a holding folder.

    Rows go to parts at random (fixed seed), or in consecutive runs of ``in_order_of``
    when given; the files are then moved into the stream's folder one at a time, as
    new extraction or receipt files would arrive.
    """
    import numpy as np
    import pyarrow.parquet as pq
    hold = f"{folder}/hold"
    os.makedirs(hold)
    table = pq.read_table(f"{src}/{name}.parquet")
    if in_order_of:
        table = table.sort_by(in_order_of)
        part = np.arange(table.num_rows) * parts // max(table.num_rows, 1)
    else:
        part = np.random.default_rng(7).integers(0, parts, table.num_rows)
    for i in range(parts):
        pq.write_table(table.filter(part == i), f"{hold}/{name}-{i:02d}.parquet")
    return hold


def _arrive(hold, folder, name, i):
    os.rename(f"{hold}/{name}-{i:02d}.parquet", f"{folder}/{name}-{i:02d}.parquet")


def test_receipt_streams_match_their_statements_after_restarts(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for name in ("backorder_lines", "supplier_master", "buyer_accounts", "mail_domains",
                 "send_history"):
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(
            f"{inbox}/{name}.parquet")
    # Receipts are logged in order, so their files arrive in logged_at order.
    hold = _stage(src, scratch, "delivery_receipts", 3, in_order_of="logged_at")
    works = {n: f"{scratch}/{n}" for n in ("status", "hourly", "history")}
    for i in (0, 1, 2):
        _arrive(hold, inbox, "delivery_receipts", i)
        status = receipt_streams.stream_delivery_status(spark, inbox, works["status"])
        hourly = receipt_streams.stream_delivery_outcomes_hourly(spark, inbox, works["hourly"])
        history = receipt_streams.stream_send_history_append(spark, inbox, works["history"])
    # The statements read the whole receipt table; give them the original file.
    os.makedirs(f"{scratch}/sql")
    for name in ("backorder_lines", "supplier_master", "buyer_accounts", "mail_domains",
                 "send_history", "delivery_receipts"):
        os.symlink(f"{src}/{name}.parquet", f"{scratch}/sql/{name}.parquet")
    assert_same_rows(status, f"{scratch}/sql", receipt_streams.STREAM_DELIVERY_STATUS_SQL)
    assert_same_rows(hourly, f"{scratch}/sql",
                     receipt_streams.STREAM_DELIVERY_OUTCOMES_HOURLY_SQL)
    assert_same_rows(history, f"{scratch}/sql",
                     receipt_streams.STREAM_SEND_HISTORY_APPEND_SQL)


def test_history_does_not_depend_on_the_order_of_receipts(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for name in ("backorder_lines", "supplier_master", "buyer_accounts", "mail_domains"):
        os.symlink(f"{src}/{name}.parquet", f"{inbox}/{name}.parquet")
    hold = _stage(src, scratch, "delivery_receipts", 3)
    for i in (2, 0, 1):
        _arrive(hold, inbox, "delivery_receipts", i)
        got = receipt_streams.stream_send_history_append(spark, inbox, f"{scratch}/work")
    assert_same_rows(got, src, receipt_streams.STREAM_SEND_HISTORY_APPEND_SQL)


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    src = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/New_York"):  # half-hour offset; clock change in March
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(receipt_streams.stream_delivery_outcomes_hourly(spark, src), src,
                             receipt_streams.STREAM_DELIVERY_OUTCOMES_HOURLY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_promised_dates_stream_in_any_order(spark, scratch):
    src = os.path.join(data_root(), "odd")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    os.symlink(f"{src}/backorder_lines.parquet", f"{inbox}/backorder_lines.parquet")
    hold = _stage(src, scratch, "supplier_replies", 4)
    for i in (3, 0, 2, 1):
        _arrive(hold, inbox, "supplier_replies", i)
        got = reply_streams.stream_promised_dates(spark, inbox, f"{scratch}/work")
    assert_same_rows(got, src, reply_streams.STREAM_PROMISED_DATES_SQL)


def test_broken_promises_in_any_order(spark, scratch):
    src = os.path.join(data_root(), "odd")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    os.symlink(f"{src}/backorder_lines.parquet", f"{inbox}/backorder_lines.parquet")
    os.makedirs(f"{scratch}/b")
    replies = _stage(src, scratch, "supplier_replies", 2)
    closings = _stage(src, f"{scratch}/b", "line_closings", 2)
    for i in (1, 0):
        _arrive(replies, inbox, "supplier_replies", i)
        _arrive(closings, inbox, "line_closings", i)
        got = reply_streams.stream_broken_promises(spark, inbox, f"{scratch}/work")
    assert got.count() > 0
    assert_same_rows(got, src, reply_streams.STREAM_BROKEN_PROMISES_SQL)
