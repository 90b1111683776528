"""Operators over the send history: what was sent, when, and what changed since.

The history has no ids for supplier, branch or buyer, only display names and the
addresses; purchase-order lines are identified by (po_number, po_line), addresses are
compared lower-cased with surrounding white space removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardio.functions.text import name_key, norm_text
from tardio.operators.lines import is_overdue
from tardio.schemas import HISTORY_COLUMNS, LINE_KEY, REPORT_FIELDS

# Reruns closer than this many minutes count as repeated sends of one report.
RERUN_WINDOW_MINUTES = 120


def _keyed(history: DataFrame) -> DataFrame:
    return history.where(F.col("po_number").isNotNull() & F.col("po_line").isNotNull())


def week_start(ts) -> F.Column:
    """The Monday on or before the date of ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def delivered_messages(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Messages with a delivered receipt for their group and address, and its send time.

    Receipts are reduced to one row per (group, normalised address) before the join,
    keeping the earliest delivered ``sent_at``.
    """
    ok = (receipts.where(F.col("delivered") == F.lit(True))
          .groupBy("supplier_id", "branch_id", "buyer_id", "warehouse_id",
                   norm_text(F.col("mail_to")).alias("_to"))
          .agg(F.min("sent_at").alias("sent_at")))
    m = messages.withColumn("_to", norm_text(F.col("mail_to")))
    return m.join(ok, ["supplier_id", "branch_id", "buyer_id", "warehouse_id", "_to"],
                  "inner").drop("_to")


def stamp_history(report_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """History rows of delivered report lines: 13 report columns plus the audit columns.

    ``report_lines`` holds the message columns (``sent_at``, ``mail_to``, ``mail_from``
    and the four display names) joined with the 13 report columns; ``keep`` names extra
    columns carried after the history columns.
    """
    return report_lines.select(
        *REPORT_FIELDS, "sent_at", F.col("mail_to").alias("email_to"),
        F.col("mail_from").alias("buyer_email"), "buyer_name", "branch_name",
        "supplier_name", "warehouse_name", *keep).select(*HISTORY_COLUMNS, *keep)


def new_overdue_since_last_send(current_overdue: DataFrame, history: DataFrame) -> DataFrame:
    sent = _keyed(history).select(*LINE_KEY).distinct()
    return (current_overdue.join(sent, LINE_KEY, "left_anti")
            .select("po_number", "po_line", "supplier_id", "branch_id", "buyer_id",
                    "warehouse_id", "qty_open", "days_late", "ship_date"))


def line_send_timeline(history: DataFrame) -> DataFrame:
    return _keyed(history).groupBy(*LINE_KEY).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count_distinct("sent_at").alias("sends"),
        F.count_distinct(F.to_date("sent_at")).alias("send_days"),
        F.count_distinct(norm_text(F.col("email_to"))).alias("recipients"))


def repeat_reminders(current_overdue: DataFrame, history: DataFrame,
                     min_days: int = 3) -> DataFrame:
    per_line = _keyed(history).groupBy(*LINE_KEY).agg(
        F.count_distinct(F.to_date("sent_at")).alias("send_days"),
        F.min("sent_at").alias("first_sent_at"))
    return (current_overdue.join(per_line.where(F.col("send_days") >= min_days), LINE_KEY)
            .select("po_number", "po_line", "supplier_id", "buyer_id", "days_late",
                    "qty_open", "send_days", "first_sent_at"))


def resolved_since_last_send(current: DataFrame, history: DataFrame) -> DataFrame:
    """Lines once reported that are no longer overdue, and why."""
    last = _keyed(history).groupBy(*LINE_KEY).agg(F.max("sent_at").alias("last_sent_at"))
    cur = current.select(*LINE_KEY, "qty_open", "days_late", "extracted_at",
                         F.lit(True).alias("_present"))
    status = (F.when(F.col("_present").isNull(), "missing")
              .when(F.col("qty_open") <= 0, "received")
              .when(F.col("days_late") <= 0, "not_late")
              .otherwise("unknown"))
    return (last.join(cur, LINE_KEY, "left")
            .where(F.col("_present").isNull() | ~is_overdue())
            .select(*LINE_KEY, status.alias("status"), "last_sent_at", "qty_open",
                    "extracted_at"))


def history_rerun_detection(history: DataFrame,
                            window_minutes: int = RERUN_WINDOW_MINUTES) -> DataFrame:
    """Sends of one line to one address that follow the previous send within the window."""
    sends = (_keyed(history).withColumn("email_to", norm_text(F.col("email_to")))
             .where(F.col("email_to").isNotNull())
             .select(*LINE_KEY, "email_to", "sent_at").distinct())
    w = Window.partitionBy(*LINE_KEY, "email_to").orderBy("sent_at")
    gap_us = F.timestamp_diff("MICROSECOND", F.col("previous_sent_at"), F.col("sent_at"))
    return (sends.withColumn("previous_sent_at", F.lag("sent_at").over(w))
            .where(F.col("previous_sent_at").isNotNull()
                   & (gap_us <= F.lit(window_minutes * 60 * 1_000_000)))
            .withColumn("gap_minutes", F.floor(gap_us / F.lit(60_000_000)).cast("bigint"))
            .select(*LINE_KEY, "email_to", "sent_at", "previous_sent_at", "gap_minutes"))


def weekly_send_summary(history: DataFrame) -> DataFrame:
    """Messages, lines, recipients and rows per week of sending.

    A message is a distinct (recipient, sender, send time), NULLs equal; it is counted
    by first grouping to one row per message and week, which keeps NULL addresses as
    their own message where ``count(DISTINCT ...)`` would drop them.
    """
    h = history.withColumns({"week": week_start(F.col("sent_at")),
                             "_to": norm_text(F.col("email_to")),
                             "_from": norm_text(F.col("buyer_email"))})
    messages = (h.select("week", "_to", "_from", "sent_at").distinct()
                .groupBy("week").agg(F.count("*").alias("messages")))
    per_week = h.groupBy("week").agg(
        F.count_distinct("po_number", "po_line").alias("lines"),
        F.count_distinct("_to").alias("recipients"),
        F.count("*").alias("rows"))
    return messages.join(per_week, "week").select("week", "messages", "lines", "recipients",
                                                  "rows")


def supplier_send_activity(history: DataFrame) -> DataFrame:
    """Sends, lines and last send per supplier name, spelling variants merged.

    The name key is computed once per distinct spelling rather than once per history row.
    """
    names = history.select("supplier_name").distinct().where(
        F.col("supplier_name").isNotNull())
    keys = names.withColumn("name_key", name_key(F.col("supplier_name")))
    return (history.join(keys, "supplier_name", "left")
            .groupBy("name_key").agg(
                F.count_distinct("sent_at").alias("sends"),
                F.count_distinct("po_number", "po_line").alias("lines"),
                F.max("sent_at").alias("last_sent_at")))


def history_reconciliation(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """History rows recorded for each delivered receipt (by send time and addresses)."""
    counted = (history.groupBy("sent_at", norm_text(F.col("email_to")).alias("_to"),
                               norm_text(F.col("buyer_email")).alias("_from"))
               .agg(F.count("*").alias("history_rows")))
    r = (receipts.where(F.col("delivered") == F.lit(True))
         .select("receipt_id", "sent_at", "mail_to",
                 norm_text(F.col("mail_to")).alias("_to"),
                 norm_text(F.col("mail_from")).alias("_from")))
    return (r.join(counted, ["sent_at", "_to", "_from"], "left")
            .select("receipt_id", "sent_at", "mail_to",
                    F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
                    .alias("history_rows"))
            .withColumn("missing", F.col("history_rows") == 0))
