"""Jobs over delivery receipts: outcomes, bounces, duplicates, resumption and risk."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.operators import receipts as R
from tardio.operators.contacts import valid_addresses
from tardio.operators.risk import bounce_risk_scores as _bounce_risk_scores
from tardio.plans.mailing import BUILD_OUTBOX_SQL, plan_from_folder
from tardio.plans.sql_parts import OUTBOX_CTE, clean_sql, norm_sql, valid_sql
from tardio.sources import sinks
from tardio.sources.tables import (
    scan_delivery_receipts,
    scan_mail_domains,
    scan_supplier_master,
)

_DOMAIN_SQL = "lower(regexp_replace(string_split(mail_to, '@')[-1], '^\\s+|\\s+$', '', 'g'))"

DELIVERY_OUTCOMES_BY_DOMAIN_SQL = f"""
SELECT {_DOMAIN_SQL} AS domain, count(*) AS attempts,
       count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE NOT delivered) AS bounced,
       count(*) FILTER (WHERE delivered IS NULL) AS deferred,
       CAST(count(*) FILTER (WHERE NOT delivered) AS DOUBLE) / count(*) AS bounce_rate
FROM delivery_receipts GROUP BY ALL"""


def delivery_outcomes_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, bounced and deferred attempts per recipient domain."""
    return R.delivery_outcomes_by_domain(scan_delivery_receipts(spark, folder))


BOUNCE_REASONS_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('week', sent_at) AS DATE) AS week, bounce_reason,
       count(*) AS bounces, count(DISTINCT {norm_sql('mail_to')}) AS recipients
FROM delivery_receipts WHERE NOT delivered GROUP BY ALL"""


def bounce_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bounced attempts per bounce reason and week."""
    return R.bounce_reasons_summary(scan_delivery_receipts(spark, folder))


DUPLICATE_RECEIPTS_SQL = f"""
SELECT supplier_id, branch_id, buyer_id, warehouse_id, {norm_sql('mail_to')} AS mail_to,
       sent_at, delivered, count(*) AS copies, min(receipt_id) AS first_receipt_id
FROM delivery_receipts GROUP BY ALL HAVING count(*) >= 2"""


def duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery attempts logged twice under different receipt ids."""
    return R.duplicate_receipts(scan_delivery_receipts(spark, folder))


_MATCHED_CTE = f""",
summary AS (
    SELECT supplier_id, branch_id, buyer_id, warehouse_id, {norm_sql('mail_to')} AS _to,
           bool_or(coalesce(delivered, false)) AS any_delivered,
           arg_max_null(delivered, (logged_at, CASE WHEN delivered = false THEN 1 ELSE 0 END))
               AS last_delivered,
           min(sent_at) AS first_sent_at, count(*) AS receipts,
           count(DISTINCT sent_at) AS attempts
    FROM delivery_receipts GROUP BY ALL),
matched AS (
    SELECT o.*, s.any_delivered, s.last_delivered, s.first_sent_at, s.receipts, s.attempts
    FROM outbox o LEFT JOIN summary s
      ON o.supplier_id = s.supplier_id AND o.branch_id = s.branch_id
     AND o.buyer_id = s.buyer_id AND o.warehouse_id = s.warehouse_id
     AND {norm_sql('o.mail_to')} = s._to)"""

_LAST_STATUS_SQL = """CASE WHEN receipts IS NULL THEN 'none'
            WHEN last_delivered = false THEN 'bounced' ELSE 'deferred' END"""

MESSAGE_DELIVERY_OUTCOME_SQL = f"""
WITH {OUTBOX_CTE}{_MATCHED_CTE}
SELECT dispatch_id,
       CASE WHEN any_delivered THEN 'delivered' ELSE {_LAST_STATUS_SQL} END AS status,
       first_sent_at, coalesce(receipts, 0) AS receipts
FROM matched"""


def message_delivery_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Final delivery state of every outbox message."""
    plan = plan_from_folder(spark, folder)
    messages = plan.messages.select("dispatch_id", "supplier_id", "branch_id", "buyer_id",
                                    "warehouse_id", F.col("email").alias("mail_to"))
    return R.message_delivery_outcome(messages, scan_delivery_receipts(spark, folder))


RESUME_UNSENT_MESSAGES_SQL = f"""
WITH {OUTBOX_CTE}{_MATCHED_CTE}
SELECT dispatch_id, supplier_id, branch_id, buyer_id, warehouse_id, mail_to,
       {_LAST_STATUS_SQL} AS last_status, coalesce(attempts, 0) AS attempts
FROM matched WHERE NOT coalesce(any_delivered, false)"""


def resume_unsent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox messages not yet delivered, for a rerun to send only those."""
    plan = plan_from_folder(spark, folder)
    messages = plan.messages.select("dispatch_id", "supplier_id", "branch_id", "buyer_id",
                                    "warehouse_id", F.col("email").alias("mail_to"))
    return R.resume_unsent_messages(messages, scan_delivery_receipts(spark, folder))


def bounce_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce probability of each recipient address, learned from earlier receipts."""
    return _bounce_risk_scores(scan_delivery_receipts(spark, folder))


RESEND_BOUNCED_MESSAGES_SQL = f"""
WITH outbox_rows AS ({BUILD_OUTBOX_SQL}),
outcome AS ({MESSAGE_DELIVERY_OUTCOME_SQL}),
bounced AS (
    SELECT *, {clean_sql('mail_to', 'own')} FROM outbox_rows
    WHERE dispatch_id IN (SELECT dispatch_id FROM outcome WHERE status = 'bounced')
),
dead AS (
    SELECT {norm_sql('mail_to')} AS address FROM delivery_receipts WHERE delivered IS NOT NULL
    GROUP BY address HAVING NOT arg_max(delivered, (sent_at, NOT delivered))
),
raw AS (
    SELECT supplier_id, 1 AS place, email1 AS email FROM supplier_master
    UNION ALL SELECT supplier_id, 2, email2 FROM supplier_master
    UNION ALL SELECT supplier_id, 3, email3 FROM supplier_master
),
usable AS (
    SELECT supplier_id, place, lower(clean_email) AS address
    FROM (SELECT supplier_id, place, {clean_sql('email', 'email')} FROM raw)
    WHERE {valid_sql('clean_email')} AND lower(clean_email) NOT IN (SELECT address FROM dead)
)
SELECT b.dispatch_id, b.supplier_id, b.branch_id, b.buyer_id, b.warehouse_id,
       b.mail_to AS bounced_to, b.mail_from, u.address AS mail_to, b.mail_cc, b.subject, b.html_body,
       b.file_name
FROM bounced b JOIN usable u ON b.supplier_id = u.supplier_id AND u.address <> lower(b.clean_own)
QUALIFY row_number() OVER (PARTITION BY b.dispatch_id ORDER BY u.place, u.address) = 1"""


def resend_bounced_messages(spark: SparkSession, folder: str, unsent_path: str | None = None) -> DataFrame:
    """Bounced messages again, each to another address of its supplier.

    Those without another usable address are written to ``unsent_path`` (by default a fresh
    folder), for staff to ask the supplier. Only the reports that are sent again are rendered.
    """
    plan = plan_from_folder(spark, folder)
    messages = sinks.write_table(
        plan.messages.drop("credential_ref").withColumn("mail_to", F.col("email")),
        sinks.workspace(spark, "messages"))
    addresses = valid_addresses(scan_supplier_master(spark, folder), scan_mail_domains(spark, folder))
    chosen = sinks.write_table(
        R.other_addresses(messages, scan_delivery_receipts(spark, folder), addresses),
        sinks.workspace(spark, "bounced"))
    sinks.write_table(chosen.where("new_to IS NULL").select(
        "dispatch_id", "supplier_id", "supplier_name", "buyer_id", F.col("mail_to").alias("bounced_to")),
        unsent_path or sinks.workspace(spark, "without-address"))
    again = chosen.where("new_to IS NOT NULL").drop("mail_to")
    lines = plan.overdue.join(again.select(*plan.key), plan.key, "left_semi")
    return replace(plan, overdue=lines, messages=again).outbox("new_to").select(
        "dispatch_id", "supplier_id", "branch_id", "buyer_id", "warehouse_id",
        F.col("mail_to").alias("bounced_to"), "mail_from", F.col("new_to").alias("mail_to"), "mail_cc",
        "subject", "html_body", "file_name")
