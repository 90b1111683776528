"""Jobs over the life of purchase-order lines: history, suppliers' records, mailing effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardio.operators import arrivals as A
from tardio.plans.reply_reports import PROMISES_CTE, promises_from_folder
from tardio.plans.sql_parts import CURRENT_OVERDUE_CTE
from tardio.sources import sinks
from tardio.sources.tables import scan_backorder_lines, scan_line_closings, scan_send_history

ARRIVALS_CTE = """
arrivals AS (
    SELECT po_number, po_line, min(extracted_at) AS arrived_at
    FROM (SELECT po_number, po_line, extracted_at FROM line_closings
          UNION ALL
          SELECT po_number, po_line, extracted_at FROM backorder_lines WHERE qty_open <= 0)
    GROUP BY ALL
),
today AS (
    SELECT CAST(max(t) AS DATE) AS as_of
    FROM (SELECT max(extracted_at) AS t FROM backorder_lines
          UNION ALL SELECT max(extracted_at) FROM line_closings)
)"""
_STATE_SQL = ", ".join(A.STATE_COLUMNS)

ORDER_LINE_HISTORY_SQL = f"""
WITH events AS (
    SELECT po_number, po_line, extracted_at, NULL AS state FROM line_closings
    UNION
    SELECT po_number, po_line, extracted_at, {{{', '.join(f"'{c}': {c}" for c in A.STATE_COLUMNS)}}}
    FROM backorder_lines
    WHERE (po_number, po_line, extracted_at) NOT IN
          (SELECT (po_number, po_line, extracted_at) FROM line_closings)
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER line AS n
    FROM (SELECT *, state IS NULL OR state IS DISTINCT FROM lag(state) OVER line AS fresh FROM events
          WINDOW line AS (PARTITION BY po_number, po_line ORDER BY extracted_at))
    WINDOW line AS (PARTITION BY po_number, po_line ORDER BY extracted_at)
),
states AS (
    SELECT po_number, po_line, n, min(extracted_at) AS valid_from, first(state) AS s
    FROM numbered GROUP BY ALL
)
SELECT po_number, po_line, valid_from,
       (SELECT min(valid_from) FROM states b WHERE b.po_number = a.po_number
        AND b.po_line = a.po_line AND b.n > a.n) AS valid_to,
       {', '.join(f's.{c} AS {c}' for c in A.STATE_COLUMNS)}
FROM (SELECT DISTINCT ON (po_number, po_line, n) * FROM states) a WHERE s IS NOT NULL"""


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """A table of all line states, to look up the backlog of any past moment."""
    return sinks.write_table(
        A.order_line_history(scan_backorder_lines(spark, folder), scan_line_closings(spark, folder)),
        sinks.workspace(spark, "line-history"))


SUPPLIER_SCORECARD_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}, {PROMISES_CTE}, {ARRIVALS_CTE},
due AS (
    SELECT supplier_id, date_diff('day', ship_date, CAST(arrived_at AS DATE)) AS days
    FROM current_lines LEFT JOIN arrivals USING (po_number, po_line)
    WHERE ship_date < (SELECT as_of FROM today)
),
kept AS (
    SELECT c.supplier_id, count(*) AS promises_due,
           count(*) FILTER (CAST(arrived_at AS DATE) <= promised_date) AS promises_kept
    FROM promises JOIN current_lines c USING (po_number, po_line)
    LEFT JOIN arrivals USING (po_number, po_line)
    WHERE promised_date < (SELECT as_of FROM today) GROUP BY c.supplier_id
)
SELECT supplier_id, count(*) AS due_lines, count(*) FILTER (days <= 0) AS on_time,
       count(*) FILTER (days > 0) AS late, count(*) FILTER (days IS NULL) AS missing,
       avg(days) FILTER (days > 0) AS avg_days_late,
       coalesce(any_value(promises_due), 0) AS promises_due,
       coalesce(any_value(promises_kept), 0) AS promises_kept
FROM due LEFT JOIN kept USING (supplier_id) GROUP BY supplier_id"""


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """How reliable every supplier has been, for the next negotiation."""
    return A.supplier_scorecard(scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
                                promises_from_folder(spark, folder))


REMINDER_EFFECT_SQL = f"""
WITH {ARRIVALS_CTE},
days AS (
    SELECT DISTINCT CAST(sent_at AS DATE) AS d FROM send_history
    WHERE CAST(sent_at AS DATE) + 14 <= (SELECT as_of FROM today)
),
known AS (
    SELECT d, b.* FROM days JOIN backorder_lines b ON b.extracted_at < d
    QUALIFY row_number() OVER (PARTITION BY d, po_number, po_line ORDER BY extracted_at DESC) = 1
),
cases AS (
    SELECT d - ship_date AS late,
           (po_number, po_line, d) IN (SELECT (po_number, po_line, CAST(sent_at AS DATE))
                                       FROM send_history) AS reminded,
           coalesce(arrived_at < d + 14, false) AS arrived
    FROM known LEFT JOIN arrivals USING (po_number, po_line)
    WHERE qty_open > 0 AND ship_date < d AND (arrived_at IS NULL OR arrived_at >= d)
)
SELECT CASE WHEN late <= 7 THEN '001-007' WHEN late <= 30 THEN '008-030'
            WHEN late <= 90 THEN '031-090' ELSE '091+' END AS bucket, reminded,
       count(*) AS cases, count(*) FILTER (arrived) AS arrived,
       count(*) FILTER (arrived) / count(*) AS arrival_share
FROM cases GROUP BY ALL"""


def reminder_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether reported lines arrive sooner than overdue lines that no report carried."""
    return A.reminder_effect(scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
                             scan_send_history(spark, folder))


ALTERNATIVE_SUPPLIERS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}, {ARRIVALS_CTE},
late AS (
    SELECT * FROM overdue
    WHERE (po_number, po_line) NOT IN (SELECT (po_number, po_line) FROM line_closings)
)
SELECT item, supplier_id, count(*) AS deliveries,
       avg(CAST(arrived_at AS DATE) - created_date) AS avg_days, max(arrived_at) AS last_arrived_at,
       arg_max_null(cost, (arrived_at, po_number, po_line)) AS last_cost
FROM current_lines JOIN arrivals USING (po_number, po_line)
WHERE (po_number, po_line) NOT IN (SELECT (po_number, po_line) FROM late)
  AND item IN (SELECT item FROM late WHERE item IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM late l WHERE l.item = current_lines.item
                  AND l.supplier_id = current_lines.supplier_id)
GROUP BY item, supplier_id"""


def alternative_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Where else buyers can order what is overdue, how fast it came and at what cost."""
    return A.alternative_suppliers(scan_backorder_lines(spark, folder),
                                   scan_line_closings(spark, folder))
