"""Jobs over backorder lines: overdue filters, ordering, audits and aggregate reports.

Each job takes a session and the folder holding the input tables. Where the result can
be stated in SQL, a DuckDB statement over the same tables sits beside the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tardio.operators import analytics as A
from tardio.operators import lines as L
from tardio.plans.sql_parts import CURRENT_OVERDUE_CTE
from tardio.schemas import LINE_COLUMNS
from tardio.sources.tables import (
    scan_backorder_lines,
    scan_buyer_accounts,
    scan_supplier_master,
)

# Suppliers of the historic two-supplier trial run.
TRIAL_SUPPLIERS = (95, 21)

_ALL_LINE_COLUMNS = ", ".join(LINE_COLUMNS)


def _overdue(spark: SparkSession, folder: str) -> DataFrame:
    return L.current_overdue_lines(scan_backorder_lines(spark, folder))


OVERDUE_LINES_SQL = f"""
SELECT {_ALL_LINE_COLUMNS} FROM backorder_lines WHERE qty_open > 0 AND days_late > 0"""


def overdue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted row that is open and late; repeated rows all stay."""
    return L.filter_overdue(scan_backorder_lines(spark, folder))


FILTER_SUPPLIERS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT {_ALL_LINE_COLUMNS} FROM overdue WHERE supplier_id IN (95, 21)"""


def filter_suppliers(spark: SparkSession, folder: str,
                     ids: Iterable[int] = TRIAL_SUPPLIERS) -> DataFrame:
    """Current overdue lines of the listed suppliers (by default the trial pair)."""
    return L.filter_suppliers(_overdue(spark, folder), ids)


SORT_BACKORDER_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT {_ALL_LINE_COLUMNS},
       row_number() OVER (ORDER BY supplier_name NULLS FIRST, created_date NULLS FIRST,
                          po_number NULLS FIRST, po_line NULLS FIRST,
                          item NULLS FIRST) AS line_rank
FROM overdue"""


def sort_backorder(spark: SparkSession, folder: str) -> DataFrame:
    """Current overdue lines with their 1-based position in report order."""
    return L.sort_backorder(scan_backorder_lines(spark, folder))


DUPLICATE_EXTRACTION_ROWS_SQL = f"""
SELECT po_number, po_line, extracted_at, count(*) AS copies
FROM backorder_lines GROUP BY {_ALL_LINE_COLUMNS} HAVING count(*) > 1"""


def duplicate_extraction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated extraction rows and how often each occurs."""
    return L.duplicate_extraction_rows(scan_backorder_lines(spark, folder))


REEXTRACTED_LINES_SQL = """
WITH t AS (SELECT DISTINCT po_number, po_line, extracted_at, qty_received
           FROM backorder_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY po_number, po_line ORDER BY extracted_at)
                AS up,
             row_number() OVER (PARTITION BY po_number, po_line ORDER BY extracted_at DESC)
                AS down
      FROM t)
SELECT po_number, po_line, count(*) AS extractions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       max(CASE WHEN up = 1 THEN qty_received END) AS first_received,
       max(CASE WHEN down = 1 THEN qty_received END) AS last_received
FROM r GROUP BY po_number, po_line HAVING count(*) >= 2"""


def reextracted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines extracted at several times, with received quantity first and last."""
    return L.reextracted_lines(scan_backorder_lines(spark, folder))


QUANTITY_INCONSISTENCIES_SQL = """
SELECT DISTINCT po_number, po_line, extracted_at, issue, qty_open, expected_open
FROM (SELECT *,
             CASE WHEN qty_open IS NULL THEN 'missing'
                  WHEN qty_open < 0 THEN 'negative'
                  WHEN qty IS NOT NULL AND qty_received IS NOT NULL
                       AND qty_open <> qty - qty_received THEN 'mismatch' END AS issue,
             CAST(qty - qty_received AS DECIMAL(18,2)) AS expected_open
      FROM backorder_lines)
WHERE issue IS NOT NULL"""


def quantity_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose open quantity is missing, negative or disagrees with the difference."""
    return L.quantity_inconsistencies(scan_backorder_lines(spark, folder))


SUPPLIER_NAME_VARIANTS_SQL = """
WITH c AS (SELECT supplier_id, supplier_name, count(*) AS rows FROM backorder_lines
           WHERE supplier_name IS NOT NULL GROUP BY supplier_id, supplier_name)
SELECT supplier_id, supplier_name, rows,
       count(*) OVER (PARTITION BY supplier_id) AS variants
FROM c QUALIFY count(*) OVER (PARTITION BY supplier_id) >= 2"""


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers whose rows spell their name more than one way, rows per spelling."""
    return L.supplier_name_variants(scan_backorder_lines(spark, folder))


CANONICAL_SUPPLIER_NAMES_SQL = """
WITH c AS (SELECT supplier_id, supplier_name, count(*) AS rows FROM backorder_lines
           WHERE supplier_name IS NOT NULL GROUP BY supplier_id, supplier_name)
SELECT supplier_id, supplier_name, rows, variants
FROM (SELECT *, count(*) OVER (PARTITION BY supplier_id) AS variants,
             row_number() OVER (PARTITION BY supplier_id
                                ORDER BY rows DESC, supplier_name) AS rn
      FROM c)
WHERE rn = 1"""


def canonical_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    """The most used spelling of each supplier's name."""
    return L.canonical_supplier_names(scan_backorder_lines(spark, folder))


# ---- aggregate reports --------------------------------------------------------------

_VALUE = "CAST(coalesce(sum(qty_open * cost), 0) AS DECIMAL(38,4)) AS open_value"

BACKORDER_AGING_BY_SUPPLIER_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT supplier_id, count(*) AS lines, CAST(sum(qty_open) AS DECIMAL(38,2)) AS open_qty,
       {_VALUE}, max(days_late) AS max_days_late, min(created_date) AS oldest_created_date
FROM overdue GROUP BY supplier_id"""


def backorder_aging_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: overdue lines, open quantity and value, worst lateness, oldest line."""
    return A.backorder_aging_by_supplier(_overdue(spark, folder))


AGING_BUCKETS_BY_BRANCH_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT branch_id,
       CASE WHEN days_late <= 7 THEN '001-007' WHEN days_late <= 30 THEN '008-030'
            WHEN days_late <= 90 THEN '031-090' ELSE '091+' END AS bucket,
       count(*) AS lines, {_VALUE}
FROM overdue GROUP BY ALL"""


def aging_buckets_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue lines and open value per branch and lateness bucket."""
    return A.aging_buckets_by_branch(_overdue(spark, folder))


OPEN_VALUE_BY_WAREHOUSE_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT branch_id, warehouse_id, count(*) AS lines, {_VALUE},
       count(DISTINCT item) AS items, count(DISTINCT supplier_id) AS suppliers
FROM overdue GROUP BY branch_id, warehouse_id"""


def open_value_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Open overdue quantity and value per branch and warehouse."""
    return A.open_value_by_warehouse(_overdue(spark, folder))


OLDEST_OPEN_LINES_PER_SUPPLIER_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT supplier_id, CAST(rank AS INTEGER) AS rank, po_number, po_line, days_late,
       qty_open, item
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id
                                   ORDER BY days_late DESC, po_number, po_line) AS rank
      FROM overdue)
WHERE rank <= 3"""


def oldest_open_lines_per_supplier(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` latest-running overdue lines of each supplier."""
    return A.oldest_open_lines_per_supplier(_overdue(spark, folder), n)


TOP_SUPPLIERS_BY_OPEN_VALUE_SQL = f"""
WITH {CURRENT_OVERDUE_CTE},
aging AS (SELECT supplier_id, count(*) AS lines, {_VALUE} FROM overdue
          WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
SELECT CAST(row_number() OVER (ORDER BY open_value DESC, supplier_id) AS INTEGER) AS rank,
       supplier_id, open_value, lines
FROM aging ORDER BY open_value DESC, supplier_id LIMIT 20"""


def top_suppliers_by_open_value(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` suppliers with the largest open overdue value."""
    return A.top_suppliers_by_open_value(_overdue(spark, folder), n)


def approx_distinct_items_per_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct overdue items per supplier (HyperLogLog++, ~1% error)."""
    return A.approx_distinct_items_per_supplier(_overdue(spark, folder))


def approx_days_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lateness per supplier."""
    return A.approx_days_late_quantiles(_overdue(spark, folder))


APPROX_HEAVY_SUPPLIERS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE},
per AS (SELECT supplier_id, count(*) AS n FROM overdue GROUP BY supplier_id)
SELECT supplier_id, n / (SELECT sum(n) FROM per) AS share_estimate
FROM per WHERE n / (SELECT sum(n) FROM per) >= 0.01"""


def approx_heavy_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers holding at least one percent of current overdue lines, with their share."""
    return A.heavy_suppliers(_overdue(spark, folder))


SUPPLIERS_WITHOUT_MASTER_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT supplier_id, min(supplier_name) AS supplier_name, count(*) AS lines
FROM overdue o
WHERE NOT EXISTS (SELECT 1 FROM supplier_master m WHERE m.supplier_id = o.supplier_id)
GROUP BY supplier_id"""


def suppliers_without_master(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers with overdue lines but no supplier master row."""
    return A.suppliers_without_master(_overdue(spark, folder),
                                      scan_supplier_master(spark, folder))


BUYERS_WITHOUT_ACCOUNT_SQL = f"""
WITH {CURRENT_OVERDUE_CTE},
named AS (SELECT buyer_id FROM overdue WHERE buyer_id IS NOT NULL
          UNION SELECT assigned_buyer_id FROM supplier_master
          WHERE assigned_buyer_id IS NOT NULL),
lines AS (SELECT buyer_id, count(*) AS lines FROM overdue GROUP BY buyer_id),
judged AS (
    SELECT n.buyer_id,
           CASE WHEN b.buyer_id IS NULL THEN 'no_account'
                WHEN b.buyer_email IS NULL OR b.buyer_email = '' THEN 'no_sender'
                WHEN b.credential_ref IS NULL OR b.credential_ref = '' THEN 'no_credential'
           END AS problem,
           coalesce(l.lines, 0) AS lines
    FROM named n LEFT JOIN buyer_accounts b ON n.buyer_id = b.buyer_id
    LEFT JOIN lines l ON n.buyer_id = l.buyer_id)
SELECT * FROM judged WHERE problem IS NOT NULL"""


def buyers_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers named on overdue lines or the master who cannot send, and why."""
    return A.buyers_without_account(_overdue(spark, folder), scan_supplier_master(spark, folder),
                                    scan_buyer_accounts(spark, folder))


INGEST_BACKORDER_LINES_SQL = f"""
SELECT {_ALL_LINE_COLUMNS} FROM backorder_lines
WHERE po_number IS NOT NULL AND po_line IS NOT NULL AND supplier_id IS NOT NULL
  AND branch_id IS NOT NULL AND warehouse_id IS NOT NULL AND extracted_at IS NOT NULL"""


def ingest_backorder_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate the raw extraction against its declared schema and store it typed.

    Rows with a missing key column or a value that does not fit its type go to the
    quarantine part of the stored table; the valid rows are returned as read back.
    """
    from tardio.sources import sinks
    from tardio.sources.ingest import ingest_backorder_lines as ingest
    from tardio.sources.tables import table_path
    raw = spark.read.parquet(table_path(folder, "backorder_lines"))
    valid, _ = ingest(raw, root or sinks.workspace(spark, "ingest"))
    return valid


BACKLOG_TREND_BY_EXTRACTION_SQL = """
WITH days AS (SELECT DISTINCT CAST(extracted_at AS DATE) AS day FROM backorder_lines),
known AS (
    SELECT d.day, l.*
    FROM days d JOIN backorder_lines l ON CAST(l.extracted_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, l.po_number, l.po_line
                               ORDER BY l.extracted_at DESC) = 1)
SELECT d.day,
       count(k.po_number) FILTER (WHERE k.qty_open > 0 AND k.days_late > 0) AS overdue_lines,
       CAST(coalesce(sum(coalesce(k.qty_open * k.cost, 0))
                     FILTER (WHERE k.qty_open > 0 AND k.days_late > 0), 0)
            AS DECIMAL(38,4)) AS open_value
FROM days d LEFT JOIN known k ON d.day = k.day
GROUP BY d.day"""


def backlog_trend_by_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue lines and open value known at the end of each extraction day."""
    return A.backlog_trend(scan_backorder_lines(spark, folder))
