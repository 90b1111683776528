"""Operators over the mail system's delivery log.

A receipt is one logged delivery attempt: ``delivered`` is true, false (bounced) or
NULL (deferred, a later attempt follows). Receipts match a message by its group ids
and its recipient address compared lower-cased without surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.functions.text import norm_text, trim_space
from tardio.operators.history import week_start

MATCH_KEY = ["supplier_id", "branch_id", "buyer_id", "warehouse_id", "_to"]


def recipient_domain(mail_to) -> F.Column:
    """Text after the last '@', lower-cased and trimmed; NULL for NULL."""
    return F.lower(trim_space(F.substring_index(mail_to, "@", -1)))


def delivery_outcomes_by_domain(receipts: DataFrame) -> DataFrame:
    d = F.col("delivered")
    return (receipts.groupBy(recipient_domain(F.col("mail_to")).alias("domain"))
            .agg(F.count("*").alias("attempts"),
                 F.count(F.when(d, 1)).alias("delivered"),
                 F.count(F.when(~d, 1)).alias("bounced"),
                 F.count(F.when(d.isNull(), 1)).alias("deferred"))
            .withColumn("bounce_rate", (F.col("bounced") / F.col("attempts")).cast("double")))


def bounce_reasons_summary(receipts: DataFrame) -> DataFrame:
    return (receipts.where(F.col("delivered") == F.lit(False))
            .groupBy(week_start(F.col("sent_at")).alias("week"), "bounce_reason")
            .agg(F.count("*").alias("bounces"),
                 F.count_distinct(norm_text(F.col("mail_to"))).alias("recipients")))


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Attempts logged two or more times under different receipt ids."""
    return (receipts.withColumn("mail_to", norm_text(F.col("mail_to")))
            .groupBy("supplier_id", "branch_id", "buyer_id", "warehouse_id", "mail_to",
                     "sent_at", "delivered")
            .agg(F.count("*").alias("copies"), F.min("receipt_id").alias("first_receipt_id"))
            .where(F.col("copies") >= 2))


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """One row per (group, normalised address) summarising its receipts.

    ``any_delivered``; ``last_delivered`` is ``delivered`` of the latest-logged receipt,
    a bounce winning a tie; ``first_sent_at``; ``receipts``; ``attempts`` (distinct
    send times). Computed with partial aggregation before any join to messages.
    """
    d = F.col("delivered")
    latest = F.max(F.struct(F.col("logged_at"),
                            F.when(d == F.lit(False), 1).otherwise(0).alias("bounce_first"),
                            d.alias("delivered")))
    return (receipts.withColumn("_to", norm_text(F.col("mail_to")))
            .groupBy(*MATCH_KEY)
            .agg(F.coalesce(F.max(d == F.lit(True)), F.lit(False)).alias("any_delivered"),
                 latest.alias("_latest"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.count("*").alias("receipts"),
                 F.count_distinct("sent_at").alias("attempts"))
            .withColumn("last_delivered", F.col("_latest.delivered")).drop("_latest"))


def _with_receipts(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    m = messages.withColumn("_to", norm_text(F.col("mail_to")))
    return m.join(receipt_summary(receipts), MATCH_KEY, "left").drop("_to")


def _last_status(none_label: str = "none") -> F.Column:
    return (F.when(F.col("receipts").isNull(), F.lit(none_label))
            .when(F.col("last_delivered") == F.lit(False), F.lit("bounced"))
            .otherwise(F.lit("deferred")))


def message_delivery_outcome(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    joined = _with_receipts(messages, receipts)
    status = F.when(F.col("any_delivered"), F.lit("delivered")).otherwise(_last_status())
    return joined.select("dispatch_id", status.alias("status"), "first_sent_at",
                         F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint")
                         .alias("receipts"))


def resume_unsent_messages(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    joined = _with_receipts(messages, receipts)
    return (joined.where(~F.coalesce(F.col("any_delivered"), F.lit(False)))
            .select("dispatch_id", "supplier_id", "branch_id", "buyer_id", "warehouse_id",
                    "mail_to", _last_status().alias("last_status"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def dead_addresses(receipts: DataFrame) -> DataFrame:
    """Addresses whose last settled delivery attempt, to whatever supplier, bounced."""
    last = F.max(F.struct("sent_at", (~F.col("delivered")).alias("bounced"))).alias("last")
    return (receipts.where("delivered IS NOT NULL").groupBy(norm_text(F.col("mail_to")).alias("address"))
            .agg(last).where("last.bounced").select("address"))


def other_addresses(messages: DataFrame, receipts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Bounced ``messages`` with another address of their supplier (``new_to``, NULL if none).

    ``addresses`` lists the usable ones by place; the message's own and dead ones are out.
    """
    bounced = (message_delivery_outcome(messages, receipts).where("status = 'bounced'")
               .select("dispatch_id"))
    usable = addresses.join(dead_addresses(receipts), "address", "left_anti").distinct()
    own = norm_text(F.col("clean_email"))
    choice = (messages.join(bounced, "dispatch_id", "left_semi")
              .select("dispatch_id", "supplier_id", own.alias("own")).join(usable, "supplier_id")
              .where("address <> own").groupBy("dispatch_id")
              .agg(F.min(F.struct("place", "address")).alias("best"))
              .select("dispatch_id", F.col("best.address").alias("new_to")))
    return messages.join(bounced, "dispatch_id").join(choice, "dispatch_id", "left")
