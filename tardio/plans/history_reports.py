"""Jobs over the send history: recording deliveries, deduplication and follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.operators import history as H
from tardio.operators.lines import current_lines, current_overdue_lines
from tardio.plans.mailing import plan_from_folder
from tardio.plans.outbox import MailingPlan
from tardio.plans.sql_parts import CURRENT_OVERDUE_CTE, OUTBOX_CTE, norm_sql
from tardio.schemas import HISTORY_COLUMNS, REPORT_FIELDS
from tardio.sources import sinks
from tardio.sources.tables import (
    scan_backorder_lines,
    scan_delivery_receipts,
    scan_send_history,
)

_HISTORY_SQL = ", ".join(HISTORY_COLUMNS)


def delivered_history_rows(plan: MailingPlan, receipts: DataFrame) -> DataFrame:
    """History rows for every delivered outbox message and each of its report lines."""
    messages = plan.messages.select(
        "dispatch_id", *plan.key, "warehouse_id", "buyer_name", "branch_name",
        "supplier_name", "warehouse_name", F.col("email").alias("mail_to"),
        F.col("buyer_email").alias("mail_from"))
    delivered = H.delivered_messages(messages, receipts)
    return H.stamp_history(plan.report_lines(delivered))


RECORD_SEND_HISTORY_SQL = f"""
WITH {OUTBOX_CTE},
ok AS (SELECT supplier_id, branch_id, buyer_id, warehouse_id, {norm_sql('mail_to')} AS _to,
              min(sent_at) AS sent_at
       FROM delivery_receipts WHERE delivered GROUP BY ALL),
sent AS (SELECT m.*, ok.sent_at FROM outbox m JOIN ok
           ON m.supplier_id = ok.supplier_id AND m.branch_id = ok.branch_id
          AND m.buyer_id = ok.buyer_id AND m.warehouse_id = ok.warehouse_id
          AND {norm_sql('m.mail_to')} = ok._to)
SELECT {', '.join('o.' + c for c in REPORT_FIELDS)}, s.sent_at, s.mail_to AS email_to,
       s.mail_from AS buyer_email, s.buyer_name, s.branch_name, s.supplier_name,
       s.warehouse_name
FROM sent s JOIN overdue o ON s.supplier_id = o.supplier_id
 AND s.branch_id = o.branch_id AND s.buyer_id = o.buyer_id"""


def record_send_history(spark: SparkSession, folder: str, history_path: str | None = None,
                        dry_run: bool = False) -> DataFrame:
    """Append the lines of delivered messages to a send history and return them.

    Appends to ``history_path`` (a fresh folder of the checkpoint directory when not
    given) and returns just the rows that this run appended, so their count is the number
    appended; a dry run appends nothing and returns the rows it would have appended.
    """
    rows = delivered_history_rows(plan_from_folder(spark, folder),
                                  scan_delivery_receipts(spark, folder))
    if dry_run:
        return rows
    own = sinks.write_table(rows, f"{sinks.workspace(spark, 'send-history')}/appended")
    if history_path:
        sinks.append_send_history(own, history_path, dry_run=False)
    return own.select(*HISTORY_COLUMNS)


SEND_HISTORY_DEDUP_SQL = f"SELECT DISTINCT {_HISTORY_SQL} FROM send_history"


def send_history_dedup(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """The send history without exact repeated rows, published as a new table version."""
    deduped = scan_send_history(spark, folder).distinct()
    root = table_root or sinks.workspace(spark, "send-history-dedup")
    return sinks.replace_table(deduped, root)


NEW_OVERDUE_SINCE_LAST_SEND_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT po_number, po_line, supplier_id, branch_id, buyer_id, warehouse_id, qty_open,
       days_late, ship_date
FROM overdue o
WHERE NOT EXISTS (SELECT 1 FROM send_history h
                  WHERE h.po_number = o.po_number AND h.po_line = o.po_line)"""


def new_overdue_since_last_send(spark: SparkSession, folder: str) -> DataFrame:
    """Current overdue lines that no report has carried yet."""
    return H.new_overdue_since_last_send(
        current_overdue_lines(scan_backorder_lines(spark, folder)),
        scan_send_history(spark, folder))


LINE_SEND_TIMELINE_SQL = f"""
SELECT po_number, po_line, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(DISTINCT sent_at) AS sends, count(DISTINCT CAST(sent_at AS DATE)) AS send_days,
       count(DISTINCT {norm_sql('email_to')}) AS recipients
FROM send_history WHERE po_number IS NOT NULL AND po_line IS NOT NULL
GROUP BY po_number, po_line"""


def line_send_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """First and last send, sends, send days and recipients of each history line."""
    return H.line_send_timeline(scan_send_history(spark, folder))


REPEAT_REMINDERS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE},
per_line AS (SELECT po_number, po_line, count(DISTINCT CAST(sent_at AS DATE)) AS send_days,
                    min(sent_at) AS first_sent_at
             FROM send_history GROUP BY po_number, po_line)
SELECT o.po_number, o.po_line, o.supplier_id, o.buyer_id, o.days_late, o.qty_open,
       p.send_days, p.first_sent_at
FROM overdue o JOIN per_line p ON o.po_number = p.po_number AND o.po_line = p.po_line
WHERE p.send_days >= 3"""


def repeat_reminders(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Current overdue lines already reminded on at least ``min_days`` days."""
    return H.repeat_reminders(current_overdue_lines(scan_backorder_lines(spark, folder)),
                              scan_send_history(spark, folder), min_days)


RESOLVED_SINCE_LAST_SEND_SQL = """
WITH current_lines AS (
    SELECT * FROM backorder_lines
    QUALIFY row_number() OVER (PARTITION BY po_number, po_line
                               ORDER BY extracted_at DESC) = 1),
last AS (SELECT po_number, po_line, max(sent_at) AS last_sent_at FROM send_history
         WHERE po_number IS NOT NULL AND po_line IS NOT NULL GROUP BY po_number, po_line)
SELECT l.po_number, l.po_line,
       CASE WHEN c.po_number IS NULL THEN 'missing'
            WHEN c.qty_open <= 0 THEN 'received'
            WHEN c.days_late <= 0 THEN 'not_late'
            ELSE 'unknown' END AS status,
       l.last_sent_at, c.qty_open, c.extracted_at
FROM last l LEFT JOIN current_lines c ON l.po_number = c.po_number AND l.po_line = c.po_line
WHERE c.po_number IS NULL OR NOT coalesce(c.qty_open > 0 AND c.days_late > 0, false)"""


def resolved_since_last_send(spark: SparkSession, folder: str) -> DataFrame:
    """Lines once reported overdue that no longer are, with the reason."""
    return H.resolved_since_last_send(current_lines(scan_backorder_lines(spark, folder)),
                                      scan_send_history(spark, folder))


HISTORY_RERUN_DETECTION_SQL = f"""
WITH s AS (SELECT DISTINCT po_number, po_line, {norm_sql('email_to')} AS email_to, sent_at
           FROM send_history
           WHERE po_number IS NOT NULL AND po_line IS NOT NULL AND email_to IS NOT NULL),
g AS (SELECT *, lag(sent_at) OVER (PARTITION BY po_number, po_line, email_to
                                   ORDER BY sent_at) AS previous_sent_at FROM s)
SELECT po_number, po_line, email_to, sent_at, previous_sent_at,
       CAST(floor(epoch_us(sent_at - previous_sent_at) / 60000000) AS BIGINT) AS gap_minutes
FROM g
WHERE previous_sent_at IS NOT NULL AND sent_at - previous_sent_at <= INTERVAL 120 MINUTE"""


def history_rerun_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sent again to the same address within two hours: the trace of reruns."""
    return H.history_rerun_detection(scan_send_history(spark, folder))


WEEKLY_SEND_SUMMARY_SQL = f"""
WITH h AS (SELECT *, CAST(date_trunc('week', sent_at) AS DATE) AS week,
                  {norm_sql('email_to')} AS _to, {norm_sql('buyer_email')} AS _from
           FROM send_history),
m AS (SELECT week, count(*) AS messages
      FROM (SELECT DISTINCT week, _to, _from, sent_at FROM h) GROUP BY week)
SELECT h.week, any_value(m.messages) AS messages,
       count(DISTINCT (po_number, po_line)) FILTER (WHERE po_number IS NOT NULL
                                                    AND po_line IS NOT NULL) AS lines,
       count(DISTINCT _to) AS recipients, count(*) AS rows
FROM h JOIN m ON h.week = m.week GROUP BY h.week"""


def weekly_send_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, lines, recipients and rows of the send history per week."""
    return H.weekly_send_summary(scan_send_history(spark, folder))


SUPPLIER_SEND_ACTIVITY_SQL = """
WITH h AS (SELECT *, trim(regexp_replace(lower(strip_accents(supplier_name)), '\\s+', ' ',
                                          'g')) AS name_key
           FROM send_history)
SELECT name_key, count(DISTINCT sent_at) AS sends,
       count(DISTINCT (po_number, po_line)) FILTER (WHERE po_number IS NOT NULL
                                                    AND po_line IS NOT NULL) AS lines,
       max(sent_at) AS last_sent_at
FROM h GROUP BY name_key"""


def supplier_send_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sends, lines and last send per supplier name, spelling variants merged."""
    return H.supplier_send_activity(scan_send_history(spark, folder))


HISTORY_RECONCILIATION_SQL = f"""
WITH c AS (SELECT sent_at, {norm_sql('email_to')} AS _to, {norm_sql('buyer_email')} AS _from,
                  count(*) AS n
           FROM send_history GROUP BY ALL)
SELECT r.receipt_id, r.sent_at, r.mail_to, coalesce(c.n, 0) AS history_rows,
       coalesce(c.n, 0) = 0 AS missing
FROM delivery_receipts r LEFT JOIN c ON r.sent_at = c.sent_at
 AND {norm_sql('r.mail_to')} = c._to AND {norm_sql('r.mail_from')} = c._from
WHERE r.delivered"""


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For each delivered receipt, how many history lines record that send."""
    return H.history_reconciliation(scan_delivery_receipts(spark, folder),
                                    scan_send_history(spark, folder))
