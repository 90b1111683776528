"""Streams over the delivery log: delivery state, hourly outcomes, history appends."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardio.functions.text import norm_text
from tardio.operators.history import delivered_messages, stamp_history
from tardio.operators.reports import join_report_lines, report_line_rows
from tardio.plans.history_reports import RECORD_SEND_HISTORY_SQL
from tardio.plans.mailing import plan_from_folder
from tardio.plans.sql_parts import norm_sql
from tardio.schemas import HISTORY_COLUMNS, REPORT_KEY, SEND_HISTORY_SCHEMA, TABLE_SCHEMAS
from tardio.sources import sinks
from tardio.sources import state_tables as S
from tardio.streaming.runner import run_to_completion, stream_table

STATUS_KEY = ["supplier_id", "branch_id", "buyer_id", "warehouse_id", "mail_to"]

# Receipts are logged up to three days after sending; the watermark allows that delay
# plus a margin, so late receipts still count in their send hour.
RECEIPT_DELAY = "3 days 6 hours"

HOURLY_SCHEMA = ("hour_start timestamp_ntz, attempts long, delivered long, bounced long, "
                 "deferred long")


STREAM_DELIVERY_STATUS_SQL = f"""
SELECT supplier_id, branch_id, buyer_id, warehouse_id, {norm_sql('mail_to')} AS mail_to,
       CASE WHEN bool_or(coalesce(delivered, false)) THEN 'delivered'
            WHEN arg_max_null(delivered, (logged_at,
                 CASE WHEN delivered = false THEN 1 ELSE 0 END)) = false THEN 'bounced'
            ELSE 'deferred' END AS status,
       count(DISTINCT sent_at) AS attempts, max(logged_at) AS last_logged_at
FROM delivery_receipts GROUP BY ALL"""

STREAM_DELIVERY_OUTCOMES_HOURLY_SQL = """
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE NOT delivered) AS bounced,
       count(*) FILTER (WHERE delivered IS NULL) AS deferred
FROM delivery_receipts GROUP BY ALL"""

EARLIEST_SEND = S.keep_extreme(["dispatch_id"], "sent_at", latest=False)

STREAM_SEND_HISTORY_APPEND_SQL = RECORD_SEND_HISTORY_SQL


def _status_summary(receipts: DataFrame) -> DataFrame:
    """One row per key and send time, so no key's state grows into one large value."""
    d = F.col("delivered")
    return (receipts.withColumn("mail_to", norm_text(F.col("mail_to")))
            .groupBy(*STATUS_KEY, "sent_at")
            .agg(F.coalesce(F.max(d == F.lit(True)), F.lit(False)).alias("any_delivered"),
                 F.max(F.struct(F.col("logged_at"),
                                F.when(d == F.lit(False), 1).otherwise(0).alias("bounce_first"),
                                d.alias("delivered"))).alias("latest"),
                 F.max("logged_at").alias("last_logged_at")))


def merge_status(df: DataFrame) -> DataFrame:
    """Combine the summaries of each key: or, latest, number of send times and maximum."""
    return (df.groupBy(*STATUS_KEY)
            .agg(F.max("any_delivered").alias("any_delivered"),
                 F.max("latest").alias("latest"),
                 F.count_distinct("sent_at").alias("attempts"),
                 F.max("last_logged_at").alias("last_logged_at")))


def stream_delivery_status(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Latest delivery state per report group and address, from the receipt stream."""
    work = work or sinks.workspace(spark, "stream-delivery-status")
    root = f"{work}/table"
    run_to_completion(
        stream_table(spark, folder, "delivery_receipts"), f"{work}/checkpoint",
        lambda df, epoch: S.append_part(_status_summary(df), root, epoch))
    schema = _status_summary(spark.createDataFrame([], TABLE_SCHEMAS["delivery_receipts"])).schema
    status = (F.when(F.col("any_delivered"), F.lit("delivered"))
              .when(F.col("latest.delivered") == F.lit(False), F.lit("bounced"))
              .otherwise(F.lit("deferred")))
    return merge_status(S.read_parts(spark, root, schema)).select(
        *STATUS_KEY, status.alias("status"), "attempts", "last_logged_at")


LATEST_TOTALS = S.keep_extreme(["hour_start"], "_epoch")


def hourly_outcomes(receipts: DataFrame, delay: str = RECEIPT_DELAY) -> DataFrame:
    """Streaming aggregate: attempts by outcome per hour of ``sent_at``.

    Watermarks need an instant, so ``sent_at`` is read as UTC, and the hour is turned back
    into a wall-clock time the same way. The session's time zone plays no part.
    """
    d = F.col("delivered")
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' "
                   "+ make_dt_interval(0, 0, 0, unix_seconds(w.start))")
    return (receipts.withColumn("_event", F.concat(F.col("sent_at").cast("string"), F.lit("+00:00"))
                                .cast("timestamp"))
            .withWatermark("_event", delay)
            .groupBy(F.window("_event", "1 hour").alias("w"))
            .agg(F.count("*").alias("attempts"), F.count(F.when(d, 1)).alias("delivered"),
                 F.count(F.when(~d, 1)).alias("bounced"),
                 F.count(F.when(d.isNull(), 1)).alias("deferred"))
            .select(start.alias("hour_start"), "attempts", "delivered", "bounced", "deferred"))


def stream_delivery_outcomes_hourly(spark: SparkSession, folder: str,
                                    work: str | None = None) -> DataFrame:
    """Hourly delivered, bounced and deferred counts by send time.

    The windowed aggregate runs in update mode: each micro-batch emits the new totals
    of the hours it changed, and the sink replaces those hours (the latest epoch wins).
    """
    work = work or sinks.workspace(spark, "stream-hourly")
    root = f"{work}/table"

    def replace(df: DataFrame, epoch: int) -> None:
        S.append_part(df.withColumn("_epoch", F.lit(int(epoch)).cast("bigint")), root, epoch)

    run_to_completion(hourly_outcomes(stream_table(spark, folder, "delivery_receipts")),
                      f"{work}/checkpoint", replace, output_mode="update")
    S.compact(spark, root, HOURLY_SCHEMA + ", _epoch long", LATEST_TOTALS, S.MANY_PARTS)
    versions = S.read_parts(spark, root, HOURLY_SCHEMA + ", _epoch long")
    return LATEST_TOTALS(versions).drop("_epoch")


def _planned_once(spark: SparkSession, folder: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Messages and report lines as planned on the first run. A restarted run reads them
    back, so every epoch of one stream sees the same messages."""
    plan = cache(lambda: plan_from_folder(spark, folder))
    messages = S.write_once(spark, f"{work}/messages", lambda: plan().messages.select(
        "dispatch_id", *plan().key, "warehouse_id", "buyer_name", "branch_name", "supplier_name",
        "warehouse_name", F.col("email").alias("mail_to"), F.col("buyer_email").alias("mail_from")))
    return messages, S.write_once(spark, f"{work}/lines", lambda: report_line_rows(
        plan().overdue, plan().key))


def stream_send_history_append(spark: SparkSession, folder: str,
                               work: str | None = None) -> DataFrame:
    """Append each delivered message's report lines once, as receipts confirm it.

    The outbox messages and their report lines are planned once from the batch tables and
    written next to the checkpoint (a restart reuses them). Every micro-batch of receipts
    appends the lines of messages delivered for the first time, and, in a small table of its
    own, the send time of every message it delivers. A message was sent at the earliest of
    these times, so receipts may arrive in any order.
    """
    work = work or sinks.workspace(spark, "stream-history")
    messages, lines = _planned_once(spark, folder, work)
    sink, times_root = f"{work}/history", f"{work}/sent"
    schema = T.StructType([*SEND_HISTORY_SCHEMA.fields, T.StructField("dispatch_id", T.StringType())])
    times_schema = "dispatch_id string, sent_at timestamp_ntz"

    def append(batch: DataFrame, epoch: int) -> None:
        delivered = delivered_messages(messages, batch)
        earlier = S.read_parts(spark, times_root, times_schema, before_epoch=epoch)
        fresh = delivered.join(earlier.select("dispatch_id").distinct(), "dispatch_id", "left_anti")
        S.append_part(stamp_history(join_report_lines(fresh, lines, REPORT_KEY),
                                    keep=("dispatch_id",)), sink, epoch)
        S.append_part(delivered.select("dispatch_id", "sent_at"), times_root, epoch)

    run_to_completion(stream_table(spark, folder, "delivery_receipts"), f"{work}/checkpoint",
                      append)
    S.compact(spark, times_root, times_schema, EARLIEST_SEND, S.MANY_PARTS)
    sent = EARLIEST_SEND(S.read_parts(spark, times_root, times_schema))
    return (S.read_parts(spark, sink, schema).drop("sent_at").join(sent, "dispatch_id")
            .select(*HISTORY_COLUMNS))
