"""Dispatch rows: which group gets a report, at which supplier address, from which buyer.

A dispatch row is one intended message: a group of overdue lines (supplier, buyer,
branch, warehouse) joined with one supplier contact and the sending buyer's account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.functions.emails import clean_email
from tardio.functions.text import tuple_id
from tardio.operators.analytics import VALUE_TYPE, open_value
from tardio.operators.contacts import validate_emails
from tardio.schemas import DISPATCH_COLUMNS, GROUP, REPORT_KEY, REPORT_KEY_PER_WAREHOUSE


def dispatch_groups(overdue: DataFrame) -> DataFrame:
    """Distinct group tuples among overdue lines; NULLs compare equal."""
    return overdue.select(*GROUP).distinct()


def attach_contacts(groups: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every contact of each group's supplier; groups without one keep NULL addresses."""
    c = contacts.select(F.col("supplier_id").alias("_sid"), "email", "email_cc")
    return (groups.join(c, groups["supplier_id"] == c["_sid"], "left").drop("_sid"))


def attach_buyers(dispatch: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sender account of the line's buyer (not the supplier's assigned buyer).

    Which side is broadcast is left to Spark, which knows the sizes at run time.
    """
    b = buyers.select(F.col("buyer_id").alias("_bid"), "buyer_email", "credential_ref")
    return (dispatch.join(b, dispatch["buyer_id"] == b["_bid"], "left")
            .select(*DISPATCH_COLUMNS))


def dispatch_list(overdue: DataFrame, contacts: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per group and contact, with the sender account; rows may repeat."""
    return attach_buyers(attach_contacts(dispatch_groups(overdue), contacts), buyers)


def with_dispatch_id(dispatch: DataFrame) -> DataFrame:
    """Add ``dispatch_id``: MD5 of the group and the raw To and CC, one per message."""
    return dispatch.withColumn(
        "dispatch_id", tuple_id(*[F.col(c) for c in GROUP + ["email", "email_cc"]]))


def clean_dispatch(dispatch: DataFrame, require_cc: bool = True) -> DataFrame:
    """Add cleaned To and CC; drop rows whose To (and, by default, CC) does not parse."""
    out = dispatch.withColumns({"clean_email": clean_email(F.col("email")),
                                "clean_cc": clean_email(F.col("email_cc"))})
    keep = F.col("clean_email").isNotNull()
    if require_cc:
        keep = keep & F.col("clean_cc").isNotNull()
    return out.where(keep)


def apply_recipient_policy(dispatch: DataFrame, domains: DataFrame,
                           keep_cc: str = "invalid", require_cc: bool = True) -> DataFrame:
    """Keep rows with a parseable CC and a deliverable To, then mask the cleaned CC.

    ``keep_cc="invalid"`` reproduces the historic behaviour: a valid cleaned CC is set
    to NULL and an invalid one is kept. ``keep_cc="valid"`` keeps only valid CCs.
    Adds ``email_valid`` and ``cc_valid``.
    """
    if keep_cc not in ("invalid", "valid"):
        raise ValueError("keep_cc must be 'invalid' or 'valid'")
    checked = validate_emails(clean_dispatch(dispatch, require_cc), domains,
                              {"clean_email": "email_valid", "clean_cc": "cc_valid"})
    kept = checked.where(F.col("email_valid"))
    masked = ~F.col("cc_valid") if keep_cc == "invalid" else F.col("cc_valid")
    return kept.withColumn("clean_cc", F.when(masked, F.col("clean_cc")))


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def sender_status(dispatch: DataFrame) -> DataFrame:
    """Add ``status``: no_sender, no_credential or ready. White space is a value."""
    status = (F.when(_blank("buyer_email"), F.lit("no_sender"))
              .when(_blank("credential_ref"), F.lit("no_credential"))
              .otherwise(F.lit("ready")))
    return dispatch.withColumn("status", status)


def report_key(per_warehouse: bool = False) -> list[str]:
    return REPORT_KEY_PER_WAREHOUSE if per_warehouse else REPORT_KEY


def skip_empty_reports(dispatch: DataFrame, per_warehouse: bool = False) -> DataFrame:
    """Drop dispatch rows whose report has no line.

    Dispatch groups come from the overdue lines themselves, so every report has one unless a
    part of its key is NULL, which matches no line.
    """
    return dispatch.dropna(subset=report_key(per_warehouse))


# Where a dispatch row stops on its way to the outbox, by stage number: 0 its supplier
# has no contact row, 1 its To (or required CC) does not parse, 2 its To is not
# deliverable, 3 its sender has no address or no credential; 4 means it is sent.
STOP_REASONS = {0: "no_contact", 1: "unparseable_address", 2: "undeliverable_address"}
SENT_STAGE = 4


def dispatch_stages(dispatch: DataFrame, contacts: DataFrame, domains: DataFrame,
                    require_cc: bool = True) -> DataFrame:
    """Add ``stage`` (0-4) and ``reason`` to every dispatch row, with the same tests the
    mailing run applies; at stage 3 the reason is the sender status."""
    known = (contacts.select(F.col("supplier_id").alias("_cid")).distinct()
             .withColumn("_contact", F.lit(True)))
    rows = (dispatch.join(known, dispatch["supplier_id"] == known["_cid"], "left")
            .withColumns({"clean_email": clean_email(F.col("email")),
                          "clean_cc": clean_email(F.col("email_cc"))}))
    rows = sender_status(validate_emails(rows, domains, {"clean_email": "email_valid"}))
    parsed = F.col("clean_email").isNotNull()
    if require_cc:
        parsed = parsed & F.col("clean_cc").isNotNull()
    stage = (F.when(F.col("_contact").isNull(), F.lit(0)).when(~parsed, F.lit(1))
             .when(~F.col("email_valid"), F.lit(2)).when(F.col("status") != "ready", F.lit(3))
             .otherwise(F.lit(SENT_STAGE)))
    reason = F.when(stage == 3, F.col("status"))
    for number, text in STOP_REASONS.items():
        reason = reason.when(stage == number, F.lit(text))
    return rows.withColumns({"stage": stage, "reason": reason}).drop("_cid", "_contact")


def unreported_backlog(overdue: DataFrame, dispatch: DataFrame, contacts: DataFrame,
                       domains: DataFrame, key: list[str] = REPORT_KEY,
                       require_cc: bool = True) -> DataFrame:
    """Overdue lines that no outbox message carries, per report key, with the reason.

    The reason is where the furthest dispatch row of the key stops (``dispatch_stages``);
    a key with a NULL part is ``missing_key``, as such lines match no message. Lines are
    totalled per key with map-side partial aggregation, so a hot supplier is reduced
    before the shuffle; only per-key rows meet the (small) per-key stage table.
    """
    totals = overdue.groupBy(*key).agg(
        F.count("*").alias("lines"),
        F.sum("qty_open").cast("decimal(38,2)").alias("open_qty"),
        F.coalesce(F.sum(open_value()), F.lit(0)).cast(VALUE_TYPE).alias("open_value"),
        F.max("days_late").alias("max_days_late"))
    furthest = (dispatch_stages(dispatch, contacts, domains, require_cc)
                .groupBy(*key).agg(F.max(F.struct("stage", "reason")).alias("_best")))
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (totals.join(furthest, key, "left")
            .where(missing | (F.col("_best.stage") < SENT_STAGE))
            .select(*key,
                    F.when(missing, F.lit("missing_key")).otherwise(F.col("_best.reason"))
                    .alias("reason"),
                    "lines", "open_qty", "open_value", "max_days_late"))
