"""Operators over the life of purchase-order lines: their states, arrivals and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardio.operators.analytics import lateness_bucket
from tardio.operators.lines import current_lines, is_overdue
from tardio.operators.replies import (
    first_arrivals,
    last_extraction_date,
    promised_dates_vs_arrivals,
)
from tardio.schemas import LINE_COLUMNS, LINE_KEY

STATE_COLUMNS = [c for c in LINE_COLUMNS if c not in (*LINE_KEY, "extracted_at", "days_late")]
EFFECT_DAYS = 14


def order_line_history(lines: DataFrame, closings: DataFrame) -> DataFrame:
    """Every state of each line with the time it held, ``valid_from`` to ``valid_to``.

    Extractions that differ only in their time and ``days_late`` are one state. It holds until
    the next state or closing; a closing ends a state and starts none.

    All events of a line meet in one shuffle, ordered by time. The first event of a moment
    counts: copies of it are dropped, and so is an extraction at the time of a closing.
    """
    time = [*LINE_KEY, "extracted_at"]
    events = (lines.select(*time, F.lit(False).alias("closing"), F.struct(*STATE_COLUMNS).alias("state"))
              .unionByName(closings.select(*time, F.lit(True).alias("closing")), allowMissingColumns=True))
    by_time = Window.partitionBy(*LINE_KEY).orderBy("extracted_at")
    closings_first = by_time.orderBy("extracted_at", F.desc("closing"))
    # Where a part of the key or the time is NULL, a closing matches no extraction.
    known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in time))
    same_time, same_kind = [F.col(c).eqNullSafe(F.lag(c).over(closings_first))
                            for c in ("extracted_at", "closing")]
    changed = F.col("closing") | ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    return (events.withColumn("repeated", same_time & (same_kind | known)).where("NOT repeated")
            .withColumn("changed", changed).where("changed")
            .withColumn("valid_to", F.lead("extracted_at").over(by_time)).where("NOT closing")
            .select(*LINE_KEY, F.col("extracted_at").alias("valid_from"), "valid_to", "state.*"))


def supplier_scorecard(lines: DataFrame, closings: DataFrame, promised: DataFrame) -> DataFrame:
    """Per supplier, lines due that came on time, late or not yet, and promised dates kept."""
    as_of = F.lit(last_extraction_date(lines, closings))
    days = F.date_diff(F.to_date("arrived_at"), "ship_date")
    due = (current_lines(lines).where(F.col("ship_date") < as_of)
           .join(first_arrivals(lines, closings), LINE_KEY, "left")
           .groupBy("supplier_id").agg(
               F.count("*").alias("due_lines"), F.count_if(days <= 0).alias("on_time"),
               F.count_if(days > 0).alias("late"), F.count_if(days.isNull()).alias("missing"),
               F.avg(F.when(days > 0, days)).alias("avg_days_late")))
    kept = (promised_dates_vs_arrivals(promised, lines, closings)
            .where(F.col("promised_date") < as_of).groupBy("supplier_id")
            .agg(F.count("*").alias("promises_due"),
                 F.count_if(F.col("days_after_promise") <= 0).alias("promises_kept")))
    return due.join(kept, "supplier_id", "left").fillna(0, ["promises_due", "promises_kept"])


def reminder_effect(lines: DataFrame, closings: DataFrame, history: DataFrame,
                    days: int = EFFECT_DAYS) -> DataFrame:
    """Of the lines overdue on a mailing day, the share that arrived within ``days``.

    Lines that a report of the day carried are compared with the others, by how late they
    were. The mailing days, at most one a calendar day, are a short list in every task.
    """
    sent = history.select(*LINE_KEY, F.to_date("sent_at").alias("day")).distinct()
    known = F.lit(last_extraction_date(lines, closings))
    mailing_days = [r.day for r in sent.select("day").distinct()
                    .where(F.date_add("day", days) <= known).collect()]
    by_time = Window.partitionBy(*LINE_KEY).orderBy("extracted_at")
    times = lines.select(*LINE_KEY, "extracted_at", "qty_open", "ship_date").dropDuplicates(
        [*LINE_KEY, "extracted_at"])
    start, end = F.to_date("extracted_at"), F.to_date("next")
    # An extraction on the day itself comes after its midnight, when the case is decided.
    held = F.filter(F.array(*map(F.lit, mailing_days)).cast("array<date>"), lambda d: (
        (start < d) & (end.isNull() | (end >= d)) & (F.col("ship_date") < d)))
    cases = (times.withColumn("next", F.lead("extracted_at").over(by_time)).where("qty_open > 0")
             .select(*LINE_KEY, "ship_date", F.explode(held).alias("day"))
             .join(first_arrivals(lines, closings), LINE_KEY, "left")
             .where("arrived_at IS NULL OR to_date(arrived_at) >= day")
             .join(sent.withColumn("reminded", F.lit(True)), [*LINE_KEY, "day"], "left"))
    arrived = F.to_date("arrived_at") < F.date_add("day", days)
    return (cases.groupBy(lateness_bucket(F.date_diff("day", "ship_date")).alias("bucket"),
                          F.coalesce("reminded", F.lit(False)).alias("reminded"))
            .agg(F.count("*").alias("cases"), F.count_if(arrived).alias("arrived"))
            .withColumn("arrival_share", F.col("arrived") / F.col("cases")))


def alternative_suppliers(lines: DataFrame, closings: DataFrame) -> DataFrame:
    """For every overdue item, suppliers that have delivered it and are not late with it."""
    closed = closings.select(*LINE_KEY, F.lit(True).alias("closed")).distinct()
    known = (current_lines(lines).where("item IS NOT NULL").join(closed, LINE_KEY, "left")
             .join(first_arrivals(lines, closings), LINE_KEY, "left")
             .withColumn("late", is_overdue() & F.col("closed").isNull()))
    delivered = ~F.col("late") & F.col("arrived_at").isNotNull()
    last = F.when(delivered, F.struct("arrived_at", *LINE_KEY))
    days = F.date_diff(F.to_date("arrived_at"), "created_date")
    per_supplier = known.groupBy("item", "supplier_id").agg(
        F.max("late").alias("late"), F.count_if(delivered).alias("deliveries"),
        F.avg(F.when(delivered, days)).alias("avg_days"),
        F.max(F.when(delivered, F.col("arrived_at"))).alias("last_arrived_at"),
        F.max_by("cost", last).alias("last_cost"))
    return (per_supplier.where("NOT late AND deliveries > 0")
            .join(per_supplier.where("late").select("item"), "item", "left_semi").drop("late"))
