"""Jobs over supplier replies: promised dates, arrivals, answers and follow-up lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tardio.operators import forecast
from tardio.operators import replies as R
from tardio.plans.sql_parts import CURRENT_OVERDUE_CTE
from tardio.schemas import HISTORY_COLUMNS
from tardio.sources import ingest, sinks
from tardio.sources.tables import (
    scan_backorder_lines,
    scan_delivery_receipts,
    scan_line_closings,
    scan_send_history,
    scan_supplier_replies,
)

FORECAST_FROM = dt.datetime(2026, 4, 9)

PROMISES_CTE = r"""
typed AS (
    SELECT DISTINCT *, trim(new_commit_date, ' ') AS typed_text,
           CASE WHEN regexp_matches(typed_text, '^\d{1,2}/\d{1,2}/\d{4}$')
                THEN TRY_CAST(string_split(typed_text, '/')[3] || '-' || string_split(typed_text, '/')[2]
                              || '-' || string_split(typed_text, '/')[1] AS DATE)
                WHEN regexp_matches(typed_text, '^\d{4}-\d{2}-\d{2}$')
                THEN TRY_CAST(typed_text AS DATE) END AS promised_date
    FROM supplier_replies
),
promises AS (
    SELECT reply_id, receipt_id, received_at, po_number, po_line, promised_date
    FROM typed WHERE promised_date IS NOT NULL
     AND (po_number, po_line) IN (SELECT (po_number, po_line) FROM backorder_lines)
)"""
_LAST_PROMISES_CTE = """
last_promises AS (
    SELECT * FROM promises
    QUALIFY row_number() OVER (PARTITION BY po_number, po_line
                               ORDER BY received_at DESC, reply_id DESC) = 1
),
today AS (
    SELECT CAST(max(t) AS DATE) AS as_of
    FROM (SELECT max(extracted_at) AS t FROM backorder_lines
          UNION ALL SELECT max(extracted_at) FROM line_closings)
)"""


def promises_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return R.promises(scan_supplier_replies(spark, folder), scan_backorder_lines(spark, folder))


INGEST_SUPPLIER_REPLIES_SQL = f"WITH {PROMISES_CTE} SELECT * FROM promises"


def ingest_supplier_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Store the returned report files by outcome and return the accepted promises."""
    stored = ingest.ingest_supplier_replies(
        scan_supplier_replies(spark, folder), scan_backorder_lines(spark, folder),
        sinks.workspace(spark, "replies"))
    return stored["accepted"].select(*R.PROMISE_COLUMNS)


PROMISED_DATES_VS_ARRIVALS_SQL = f"""
WITH {PROMISES_CTE}
SELECT reply_id, po_number, po_line,
       (SELECT arg_max(supplier_id, extracted_at) FROM backorder_lines b
        WHERE b.po_number = p.po_number AND b.po_line = p.po_line) AS supplier_id,
       promised_date, a.arrived_at,
       date_diff('day', promised_date, CAST(a.arrived_at AS DATE)) AS days_after_promise
FROM promises p LEFT JOIN (
    SELECT po_number, po_line, min(extracted_at) AS arrived_at
    FROM (SELECT po_number, po_line, extracted_at FROM line_closings
          UNION ALL
          SELECT po_number, po_line, extracted_at FROM backorder_lines WHERE qty_open <= 0)
    GROUP BY ALL) a USING (po_number, po_line)"""


def promised_dates_vs_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How early or late the goods came, for every date a supplier promised."""
    return R.promised_dates_vs_arrivals(
        promises_from_folder(spark, folder), scan_backorder_lines(spark, folder),
        scan_line_closings(spark, folder))


SUPPLIER_RESPONSE_RATE_SQL = f"""
WITH {PROMISES_CTE}
SELECT supplier_id, count(DISTINCT report) AS reports,
       count(DISTINCT report) FILTER (answered) AS answered,
       count(DISTINCT report) FILTER (answered) / count(DISTINCT report) AS response_rate
FROM (SELECT supplier_id, (branch_id, buyer_id, CAST(sent_at AS DATE)) AS report,
             EXISTS (SELECT 1 FROM promises p WHERE p.receipt_id = r.receipt_id
                     AND p.received_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 7 DAY) AS answered
      FROM delivery_receipts r WHERE delivered)
GROUP BY supplier_id"""


def supplier_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Which suppliers answer the reports they get with new dates within a week."""
    return R.supplier_response_rate(scan_delivery_receipts(spark, folder),
                                    promises_from_folder(spark, folder))


COMMITMENT_FOLLOW_UP_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}, {PROMISES_CTE}, {_LAST_PROMISES_CTE}
SELECT o.po_number, o.po_line, o.supplier_id, o.buyer_id, o.qty_open,
       (SELECT max(sent_at) FROM send_history h
        WHERE h.po_number = o.po_number AND h.po_line = o.po_line) AS last_sent_at,
       p.promised_date,
       (SELECT count(DISTINCT promised_date) FROM promises a
        WHERE a.po_number = o.po_number AND a.po_line = o.po_line) AS dates_given,
       CASE WHEN p.promised_date IS NULL THEN 'unanswered'
            WHEN p.promised_date < (SELECT as_of FROM today) THEN 'broken'
            ELSE 'promised' END AS status
FROM overdue o LEFT JOIN last_promises p USING (po_number, po_line)
WHERE (o.po_number, o.po_line) IN (SELECT (po_number, po_line) FROM send_history)
  AND (o.po_number, o.po_line) NOT IN (SELECT (po_number, po_line) FROM line_closings)"""


def commitment_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """The buyers' work list after a mailing: lines without an answer or with a broken date."""
    return R.commitment_follow_up(
        scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
        promises_from_folder(spark, folder), scan_send_history(spark, folder))


ORDER_DELIVERY_OUTLOOK_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}, {PROMISES_CTE}, {_LAST_PROMISES_CTE},
expected AS (
    SELECT order_ref, coalesce(promised_date, ship_date) AS due,
           CASE WHEN due >= (SELECT as_of FROM today) THEN due END AS arrival
    FROM current_lines LEFT JOIN last_promises USING (po_number, po_line)
    WHERE qty_open > 0 AND order_ref IS NOT NULL
      AND (po_number, po_line) NOT IN (SELECT (po_number, po_line) FROM line_closings)
)
SELECT order_ref, count(*) AS open_lines, count(*) - count(arrival) AS unknown_lines,
       min(arrival) AS next_arrival,
       CASE WHEN count(*) = count(arrival) THEN max(arrival) END AS complete_by
FROM expected GROUP BY order_ref"""


def order_delivery_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """What to tell end customers: the lines of their order still to come, and when."""
    return R.order_delivery_outlook(
        scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
        promises_from_folder(spark, folder))


BACKFILL_HISTORY_IDS_SQL = f"""
SELECT {', '.join(f'h.{c}' for c in HISTORY_COLUMNS)},
       l.supplier_id, l.branch_id, l.buyer_id, l.warehouse_id
FROM (SELECT *, row_number() OVER () AS n FROM send_history) h
LEFT JOIN backorder_lines l USING (po_number, po_line)
QUALIFY row_number() OVER (
    PARTITION BY n ORDER BY l.extracted_at <= sent_at DESC,
    CASE WHEN l.extracted_at <= sent_at THEN l.extracted_at END DESC, l.extracted_at) = 1"""


def backfill_history_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A new history table that joins other tables by id instead of by display name."""
    return sinks.write_table(
        R.backfill_history_ids(scan_send_history(spark, folder), scan_backorder_lines(spark, folder)),
        sinks.workspace(spark, "history-with-ids"))


def arrival_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Which open lines buyers can expect within two weeks."""
    return forecast.arrival_forecast(
        scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
        promises_from_folder(spark, folder), as_of)
