"""Streams over supplier replies: promised arrival dates, and alerts when they are broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.operators.replies import broken_promises, latest_promises, promises
from tardio.plans.arrival_reports import ARRIVALS_CTE
from tardio.plans.reply_reports import PROMISES_CTE
from tardio.schemas import LINE_KEY
from tardio.sources import sinks
from tardio.sources import state_tables as S
from tardio.sources.tables import scan_backorder_lines
from tardio.streaming.runner import run_to_completion, stream_table

STREAM_PROMISED_DATES_SQL = f"""
WITH {PROMISES_CTE}
SELECT po_number, po_line, promised_date, received_at, reply_id FROM promises
QUALIFY row_number() OVER (PARTITION BY po_number, po_line
                           ORDER BY received_at DESC, reply_id DESC) = 1"""

STREAM_BROKEN_PROMISES_SQL = f"""
WITH {PROMISES_CTE}, {ARRIVALS_CTE},
counted AS (SELECT * FROM promises WHERE CAST(received_at AS DATE) <= promised_date),
newest AS (
    SELECT po_number, po_line, arg_max(supplier_id, extracted_at) AS supplier_id,
           arg_max_null(buyer_id, extracted_at) AS buyer_id
    FROM backorder_lines GROUP BY ALL
)
SELECT po_number, po_line, promised_date, reply_id, supplier_id, buyer_id
FROM counted p JOIN newest USING (po_number, po_line) LEFT JOIN arrivals USING (po_number, po_line)
WHERE promised_date < (SELECT CAST(max(extracted_at) AS DATE) FROM line_closings)
  AND (arrived_at IS NULL OR CAST(arrived_at AS DATE) > promised_date)
  AND NOT EXISTS (SELECT 1 FROM counted q WHERE q.po_number = p.po_number AND q.po_line = p.po_line
                  AND (q.received_at, q.reply_id) > (p.received_at, p.reply_id)
                  AND CAST(q.received_at AS DATE) <= p.promised_date)"""


def stream_promised_dates(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Keep each line's latest promised date up to date as report files come back.

    Replies are checked against the fixed table of backorder lines. A blank or unreadable
    date leaves the earlier promise in force, and so does an older reply that arrives late.
    """
    work = work or sinks.workspace(spark, "stream-promises")
    root = f"{work}/table"
    known = S.write_once(spark, f"{work}/known-lines", lambda: scan_backorder_lines(
        spark, folder).select(*LINE_KEY).distinct())
    run_to_completion(
        stream_table(spark, folder, "supplier_replies"), f"{work}/checkpoint",
        lambda df, epoch: S.append_part(latest_promises(promises(df, known)), root, epoch))
    schema = "po_number long, po_line long, promised_date date, received_at timestamp_ntz, reply_id long"
    S.compact(spark, root, schema, latest_promises, S.MANY_PARTS)
    return latest_promises(S.read_parts(spark, root, schema)).select(
        *LINE_KEY, "promised_date", "received_at", "reply_id")


def _closed_lines(closings: DataFrame) -> DataFrame:
    """When each line was first and last seen closed."""
    return closings.groupBy(*LINE_KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def stream_broken_promises(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Alert when a promised date has passed without the goods, as replies and closings arrive.

    Both streams only add what they bring to a table of their own. The alerts in force are
    resolved from these whenever they are read, so they appear once the closings reach the next
    day, and rows that arrive late, repeatedly or in another order give the same alerts.
    """
    work = work or sinks.workspace(spark, "stream-broken-promises")
    replies_root, closings_root = f"{work}/promises", f"{work}/closings"
    lines = scan_backorder_lines(spark, folder)
    newest = F.max(F.struct("extracted_at", "supplier_id", "buyer_id")).alias("newest")
    arrived = F.min(F.when(F.col("qty_open") <= 0, F.col("extracted_at"))).alias("arrived_before")
    known = S.write_once(spark, f"{work}/known-lines", lambda: lines.groupBy(*LINE_KEY).agg(
        newest, arrived).select(*LINE_KEY, "newest.supplier_id", "newest.buyer_id", "arrived_before"))
    run_to_completion(
        stream_table(spark, folder, "supplier_replies"), f"{work}/replies-checkpoint",
        lambda df, epoch: S.append_part(promises(df, known), replies_root, epoch))
    run_to_completion(
        stream_table(spark, folder, "line_closings"), f"{work}/closings-checkpoint",
        lambda df, epoch: S.append_part(_closed_lines(df.withColumns(
            {"first": F.col("extracted_at"), "last": F.col("extracted_at")})), closings_root, epoch))
    promise_schema = ("reply_id long, receipt_id string, received_at timestamp_ntz, po_number long, "
                      "po_line long, promised_date date")
    closing_schema = "po_number long, po_line long, first timestamp_ntz, last timestamp_ntz"
    S.compact(spark, replies_root, promise_schema, DataFrame.distinct, S.MANY_PARTS)
    S.compact(spark, closings_root, closing_schema, _closed_lines, S.MANY_PARTS)
    closed = _closed_lines(S.read_parts(spark, closings_root, closing_schema))
    reached = closed.agg(F.to_date(F.max("last"))).first()[0]
    arrivals = known.join(closed, LINE_KEY, "left").select(
        *LINE_KEY, F.least("arrived_before", "first").alias("arrived_at"))
    found = broken_promises(S.read_parts(spark, replies_root, promise_schema).distinct(), arrivals)
    return (found.where(F.col("promised_date") < F.lit(reached)).join(known, LINE_KEY)
            .select(*LINE_KEY, "promised_date", "reply_id", "supplier_id", "buyer_id"))
