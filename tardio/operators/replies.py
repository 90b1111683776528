"""Operators over what suppliers answer: promised arrival dates, and whether they are kept.

Suppliers return report files with a date typed into the reply column. A *promise* is a row
of such a file with a readable date for a known purchase-order line; a line may be promised
again in a later file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardio.operators.lines import current_lines, current_overdue_lines
from tardio.schemas import HISTORY_COLUMNS, LINE_KEY

STATUS = "ingest_status"
PROMISE_COLUMNS = ["reply_id", "receipt_id", "received_at", "po_number", "po_line", "promised_date"]
ANSWER_DAYS = 7
LINE_IDS = ["supplier_id", "branch_id", "buyer_id", "warehouse_id"]


def typed_date(text: Column) -> Column:
    """The calendar date in ``text``, written d/m/yyyy or yyyy-mm-dd; NULL if it is none."""
    slashes = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    day, month, year = (F.regexp_extract(text, slashes, i) for i in (1, 2, 3))
    iso = F.when(text.rlike(slashes), F.concat_ws("-", year, F.lpad(month, 2, "0"),
                                                  F.lpad(day, 2, "0"))).otherwise(text)
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso.try_cast("date"))


def read_replies(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct reply row with its ``promised_date``, outcome and ``reject_reason``.

    The outcome is ``accepted``, ``blank`` (no date typed) or ``quarantine``: the date is
    unreadable, or the line is not among ``lines``.
    """
    known = lines.select(*LINE_KEY, F.lit(True).alias("_known")).distinct()
    text = F.trim("new_commit_date")
    blank = F.coalesce(text, F.lit("")) == ""
    reason = (F.when(blank, None).when(F.col("promised_date").isNull(), "unreadable_date")
              .when(F.col("_known").isNull(), "unknown_line"))
    return (replies.distinct().withColumn("promised_date", typed_date(text))
            .join(known, LINE_KEY, "left").withColumn("reject_reason", reason)
            .withColumn(STATUS, F.when(blank, "blank").when(F.col("reject_reason").isNull(), "accepted")
                        .otherwise("quarantine"))
            .select(*PROMISE_COLUMNS, "new_commit_date", "reject_reason", STATUS))


def promises(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted promises, one row per reply file and line."""
    return read_replies(replies, lines).where(F.col(STATUS) == "accepted").select(*PROMISE_COLUMNS)


def latest_promises(promised: DataFrame) -> DataFrame:
    """Each line's promise from the last file received (ties: the greatest ``reply_id``)."""
    last = F.max(F.struct("received_at", "reply_id", "promised_date")).alias("last")
    return promised.groupBy(*LINE_KEY).agg(last).select(
        *LINE_KEY, "last.promised_date", "last.received_at", "last.reply_id")


def first_arrivals(lines: DataFrame, closings: DataFrame) -> DataFrame:
    """When each line was first seen fully received, in an extraction or a closing."""
    seen = (closings.select(*LINE_KEY, "extracted_at")
            .unionByName(lines.where("qty_open <= 0").select(*LINE_KEY, "extracted_at")))
    return seen.groupBy(*LINE_KEY).agg(F.min("extracted_at").alias("arrived_at"))


def last_extraction_date(lines: DataFrame, closings: DataFrame) -> dt.date | None:
    """Calendar date up to which extractions tell what has arrived."""
    latest = [t.agg(F.max("extracted_at").alias("t")) for t in (lines, closings)]
    return latest[0].unionByName(latest[1]).agg(F.to_date(F.max("t"))).first()[0]


def promised_dates_vs_arrivals(promised: DataFrame, lines: DataFrame, closings: DataFrame) -> DataFrame:
    """Every promise beside the line's first arrival, and the days between them."""
    supplier = lines.groupBy(*LINE_KEY).agg(F.max_by("supplier_id", "extracted_at").alias("supplier_id"))
    return (promised.join(supplier, LINE_KEY).join(first_arrivals(lines, closings), LINE_KEY, "left")
            .select("reply_id", *LINE_KEY, "supplier_id", "promised_date", "arrived_at",
                    F.date_diff(F.to_date("arrived_at"), "promised_date").cast("bigint")
                    .alias("days_after_promise")))


def supplier_response_rate(receipts: DataFrame, promised: DataFrame,
                           days: int = ANSWER_DAYS) -> DataFrame:
    """Per supplier, the share of delivered reports answered with dates within ``days``.

    A report is what one supplier got from one buyer and branch on one day, in however many
    copies; an answer to any copy counts.
    """
    answers = promised.where("receipt_id IS NOT NULL").select("receipt_id", "received_at").distinct()
    in_time = F.col("received_at").between(
        F.col("sent_at"), F.col("sent_at") + F.make_dt_interval(F.lit(days)))
    reports = (receipts.where("delivered").join(answers, "receipt_id", "left")
               .groupBy("supplier_id", "branch_id", "buyer_id", F.to_date("sent_at").alias("day"))
               .agg(F.max(F.coalesce(in_time, F.lit(False))).alias("answered")))
    return (reports.groupBy("supplier_id")
            .agg(F.count("*").alias("reports"), F.count_if("answered").alias("answered"))
            .withColumn("response_rate", F.col("answered") / F.col("reports")))


def commitment_follow_up(lines: DataFrame, closings: DataFrame, promised: DataFrame,
                         history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Reported lines still overdue, and what their supplier promised.

    ``status`` is ``unanswered``, ``broken`` if the last promised date is before ``as_of``
    (by default the last extraction's), else ``promised``.
    """
    as_of = as_of or last_extraction_date(lines, closings)
    sent = history.groupBy(*LINE_KEY).agg(F.max("sent_at").alias("last_sent_at"))
    dates = promised.groupBy(*LINE_KEY).agg(F.count_distinct("promised_date").alias("dates_given"))
    answered = latest_promises(promised).select(*LINE_KEY, "promised_date").join(dates, LINE_KEY)
    status = (F.when(F.col("promised_date").isNull(), "unanswered")
              .when(F.col("promised_date") < F.lit(as_of), "broken").otherwise("promised"))
    return (current_overdue_lines(lines).join(closings, LINE_KEY, "left_anti").join(sent, LINE_KEY)
            .join(answered, LINE_KEY, "left")
            .select(*LINE_KEY, "supplier_id", "buyer_id", "qty_open", "last_sent_at", "promised_date",
                    F.coalesce("dates_given", F.lit(0)).alias("dates_given"), status.alias("status")))


def order_delivery_outlook(lines: DataFrame, closings: DataFrame, promised: DataFrame,
                           as_of: dt.date | None = None) -> DataFrame:
    """Per customer order, the purchased lines still to come and when they are expected.

    A line is expected on its last promised date or, without one, its ship date; a date
    before ``as_of`` has passed and says nothing.
    """
    as_of = as_of or last_extraction_date(lines, closings)
    latest = latest_promises(promised).select(*LINE_KEY, "promised_date")
    due = F.coalesce("promised_date", "ship_date")
    expected = F.when(due >= F.lit(as_of), due)
    unknown = F.count_if(F.col("expected").isNull())
    return (current_lines(lines).where("qty_open > 0 AND order_ref IS NOT NULL")
            .join(closings, LINE_KEY, "left_anti").join(latest, LINE_KEY, "left")
            .select("order_ref", expected.alias("expected")).groupBy("order_ref")
            .agg(F.count("*").alias("open_lines"), unknown.alias("unknown_lines"),
                 F.min("expected").alias("next_arrival"),
                 F.when(unknown == 0, F.max("expected")).alias("complete_by")))


def backfill_history_ids(history: DataFrame, lines: DataFrame) -> DataFrame:
    """History rows with the ids of supplier, branch, buyer and warehouse at their send.

    They come from the line's latest extraction up to ``sent_at``, or its first one if all
    are later. Each extraction holds until the next, and the first also before, so every
    history row meets exactly one.
    """
    versions = lines.select(*LINE_KEY, "extracted_at", *LINE_IDS).dropDuplicates([*LINE_KEY, "extracted_at"])
    by_time = Window.partitionBy(*LINE_KEY).orderBy("extracted_at")
    held = versions.select(
        *[F.col(c).alias(f"_{c}") for c in LINE_KEY], *LINE_IDS,
        F.when(F.lag("extracted_at").over(by_time).isNotNull(), F.col("extracted_at")).alias("_from"),
        F.lead("extracted_at").over(by_time).alias("_to"))
    same = ((F.col("po_number") == F.col("_po_number")) & (F.col("po_line") == F.col("_po_line"))
            & (F.col("_from").isNull() | (F.col("sent_at") >= F.col("_from")))
            & (F.col("_to").isNull() | (F.col("sent_at") < F.col("_to"))))
    return history.join(held, same, "left").select(*HISTORY_COLUMNS, *LINE_IDS)


def broken_promises(promised: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Promises in force at the end of their day without the goods having come.

    ``arrivals`` has the line key and ``arrived_at``. A promise received after its own date
    counts for nothing; a later one replaces it if it came by the end of that date.
    """
    by_receipt = Window.partitionBy(*LINE_KEY).orderBy("received_at", "reply_id")
    return (promised.where("to_date(received_at) <= promised_date")
            .withColumn("_next", F.to_date(F.lead("received_at").over(by_receipt)))
            .where("_next IS NULL OR _next > promised_date").drop("_next")
            .join(arrivals, LINE_KEY, "left")
            .where("arrived_at IS NULL OR to_date(arrived_at) > promised_date").drop("arrived_at"))
