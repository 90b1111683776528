"""The mailing job as one lazy plan: overdue lines to an outbox of ready messages.

``plan_mailing`` wires the operators together and returns every intermediate table of
a run, so reports, audits and sinks share one definition of each stage:

    overdue     current lines, open and late (optionally restricted to suppliers)
    dispatch    groups x supplier contacts x sender account, with dispatch_id
    validated   dispatch rows whose addresses parse and whose To is deliverable
    statused    validated rows, one per dispatch_id, with the sender status
    messages    ready rows with at least one line in their report: the outbox rows
    outbox      messages with sender, recipients, subject, file name and HTML body
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.functions.text import report_file_name
from tardio.operators.contacts import contactable_suppliers
from tardio.operators.dispatch import (
    apply_recipient_policy,
    dispatch_list,
    report_key,
    sender_status,
    skip_empty_reports,
    with_dispatch_id,
)
from tardio.operators.lines import current_overdue_lines, filter_suppliers
from tardio.operators.reports import (
    join_report_lines,
    message_envelopes,
    message_html,
    report_line_rows,
    report_table_html,
)
from tardio.schemas import GROUP, OUTBOX_COLUMNS, REPORT_FIELDS
from tardio.sources.sinks import workspace, write_table


@dataclass
class MailingPlan:
    overdue: DataFrame
    dispatch: DataFrame
    validated: DataFrame
    statused: DataFrame
    messages: DataFrame
    key: list[str]
    addresses: str

    def outbox(self, *keep: str) -> DataFrame:
        """One row per message with envelope, file name and HTML body.

        ``keep`` names further columns of the messages that are carried along.
        """
        tables = report_table_html(self.overdue, self.key)
        return (message_envelopes(self.messages, self.addresses)
                .join(tables, self.key, "inner")
                .select("dispatch_id", *GROUP, "mail_from", "mail_to", "mail_cc", "subject",
                        message_html(F.col("branch_name"), F.col("report_table"))
                        .alias("html_body"),
                        report_file_name(F.col("supplier_name"), F.col("branch_name"))
                        .alias("file_name"), *keep)
                .select(*OUTBOX_COLUMNS, *keep))

    def report_lines(self, messages: DataFrame | None = None) -> DataFrame:
        """Every (message, line) of the run: message columns plus the 13 report columns."""
        m = self.messages if messages is None else messages
        return join_report_lines(m, report_line_rows(self.overdue, self.key), self.key)


def plan_mailing(lines: DataFrame, master: DataFrame, buyers: DataFrame,
                 domains: DataFrame, *, contacts: DataFrame | None = None,
                 suppliers: Iterable[int] | None = None, keep_cc: str = "invalid",
                 require_cc: bool = True, per_warehouse: bool = False,
                 addresses: str = "raw", materialize: bool = True) -> MailingPlan:
    """Build every stage of a mailing run over the given input tables.

    Options switch off historic defects one by one: ``require_cc=False`` keeps
    messages whose CC is missing, ``keep_cc="valid"`` copies only valid CCs,
    ``per_warehouse=True`` splits reports by warehouse, and ``addresses="clean"``
    sends to the cleaned addresses (which implies ``keep_cc="valid"``).

    The current overdue lines feed three branches (groups, the non-empty check and the
    report bodies), each needing other columns, so Spark would run the latest-extraction
    shuffle once per branch. With ``materialize`` (the default) they are computed once
    and written as a Parquet table under the session's checkpoint folder, and every
    branch reads that table, pruned to its own columns.
    """
    if addresses not in ("raw", "clean"):
        raise ValueError("addresses must be 'raw' or 'clean'")
    if addresses == "clean":
        keep_cc = "valid"
    overdue = current_overdue_lines(lines)
    if suppliers is not None:
        overdue = filter_suppliers(overdue, suppliers)
    if materialize:
        overdue = materialize_lines(overdue)
    if contacts is None:
        contacts = contactable_suppliers(master)
    dispatch = with_dispatch_id(dispatch_list(overdue, contacts, buyers))
    validated = apply_recipient_policy(dispatch, domains, keep_cc=keep_cc,
                                       require_cc=require_cc)
    # Rows sharing a dispatch_id are identical, so a hash distinct keeps one of each.
    statused = sender_status(validated.distinct())
    key = report_key(per_warehouse)
    ready = statused.where(F.col("status") == "ready")
    messages = skip_empty_reports(ready, per_warehouse)
    return MailingPlan(overdue, dispatch, validated, statused, messages, key, addresses)


REPORT_FILE_COLUMNS = ["dispatch_id", "file_name", *REPORT_FIELDS]


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Compute ``lines`` once and cut its lineage: write them as a Parquet table in a
    fresh folder of the session's checkpoint directory (shared storage on a cluster)
    and read it back.

    Unlike an RDD checkpoint, which stores whole serialized rows, the table is columnar
    and compressed: each reader scans only its columns and pushes its filters into the
    scan, and the planner sees the real size of the table when choosing joins.
    """
    return write_table(lines, workspace(lines.sparkSession, "current-overdue"))
