"""Jobs of the mailing run: dispatch list, outbox and its variants, reports and files.

Every job plans the run with ``plan_mailing`` over the whole input tables and returns
one of its stages or a report over them. The outbox and the report files are also
written, under a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardio.functions.text import report_file_name
from tardio.operators import lines as L
from tardio.operators.contacts import contactable_suppliers, override_recipients
from tardio.operators.dispatch import dispatch_groups as _dispatch_groups
from tardio.operators.dispatch import dispatch_stages
from tardio.operators.dispatch import unreported_backlog as _unreported_backlog
from tardio.operators.reports import (
    BODY_CLOSING,
    LETTER_OPENING,
    PART_LINES,
    SUBJECT_PREFIX,
    TABLE_CLOSING,
    TABLE_OPENING,
    message_html_part,
    report_html_parts,
    report_totals,
)
from tardio.operators.reports import report_column_widths as _report_column_widths
from tardio.plans.outbox import MailingPlan, plan_mailing
from tardio.plans.sql_parts import (
    CONTACTS_CTE,
    CURRENT_OVERDUE_CTE,
    DISPATCH_CTE,
    OUTBOX_CTE,
    VALIDATED_CTE,
    file_name_sql,
    mailing_cte,
    valid_sql,
)
from tardio.schemas import DISPATCH_COLUMNS, GROUP, REPORT_COLUMNS, REPORT_FIELDS, REPORT_KEY
from tardio.sources import sinks
from tardio.sources.tables import (
    scan_backorder_lines,
    scan_buyer_accounts,
    scan_mail_domains,
    scan_supplier_master,
)


def plan_from_folder(spark: SparkSession, folder: str, **options) -> MailingPlan:
    """Plan a mailing run over the input tables in ``folder``."""
    return plan_mailing(scan_backorder_lines(spark, folder), scan_supplier_master(spark, folder),
                        scan_buyer_accounts(spark, folder), scan_mail_domains(spark, folder),
                        **options)


_GROUP_SQL = ", ".join(GROUP)
_DISPATCH_SQL = ", ".join(DISPATCH_COLUMNS)

DISPATCH_GROUPS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT DISTINCT {_GROUP_SQL} FROM overdue"""


def dispatch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct supplier, buyer, branch and warehouse groups with current overdue lines."""
    return _dispatch_groups(L.current_overdue_lines(scan_backorder_lines(spark, folder)))


DISPATCH_LIST_SQL = f"""
WITH {DISPATCH_CTE}
SELECT {_DISPATCH_SQL} FROM dispatch"""


def dispatch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Which groups have overdue lines, at what supplier address, from which sender."""
    return plan_from_folder(spark, folder).dispatch.select(*DISPATCH_COLUMNS)


APPLY_RECIPIENT_POLICY_SQL = f"""
WITH {VALIDATED_CTE}
SELECT {_DISPATCH_SQL}, clean_email, clean_cc FROM policy"""


def apply_recipient_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch rows with parseable addresses and a deliverable To, CC masked."""
    return plan_from_folder(spark, folder).validated.select(*DISPATCH_COLUMNS, "clean_email",
                                                            "clean_cc")


SENDER_STATUS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT dispatch_id, supplier_id, branch_id, buyer_id, warehouse_id, status FROM statused"""


def sender_status(spark: SparkSession, folder: str) -> DataFrame:
    """Why each validated message will or will not be sent."""
    return plan_from_folder(spark, folder).statused.select(
        "dispatch_id", "supplier_id", "branch_id", "buyer_id", "warehouse_id", "status")


# ---- outbox -------------------------------------------------------------------------

def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _esc_sql(x: str) -> str:
    return f"replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


_ROW_HTML_SQL = "'<tr>' || " + " || ".join(
    f"'<td>' || {_esc_sql(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}{chr(39)})')} || '</td>'"
    for c in REPORT_FIELDS) + " || '</tr>'"


def _html_cte(key_sql: str) -> str:
    return f"""
report_tables AS (
    SELECT {key_sql},
           {_q(TABLE_OPENING)}
           || string_agg({_ROW_HTML_SQL}, '' ORDER BY supplier_name NULLS FIRST,
                         created_date NULLS FIRST, po_number NULLS FIRST,
                         po_line NULLS FIRST, item NULLS FIRST)
           || {_q(TABLE_CLOSING)} AS report_table
    FROM overdue GROUP BY {key_sql}
)"""


_HTML_BODY_SQL = (f"'<html><body>' || {_q(LETTER_OPENING)} || {_q('<h2>' + SUBJECT_PREFIX)}"
                  f" || {_esc_sql('coalesce(o.branch_name, ' + chr(39) * 2 + ')')} || '</h2>'"
                  f" || t.report_table || {_q(BODY_CLOSING)}")

BUILD_OUTBOX_SQL = f"""
WITH {OUTBOX_CTE}, {_html_cte('supplier_id, branch_id, buyer_id')}
SELECT o.dispatch_id, o.supplier_id, o.supplier_name, o.buyer_id, o.buyer_name,
       o.branch_id, o.branch_name, o.warehouse_id, o.warehouse_name, o.mail_from,
       o.mail_to, o.mail_cc, o.subject, {_HTML_BODY_SQL} AS html_body, o.file_name
FROM outbox o JOIN report_tables t
  ON o.supplier_id = t.supplier_id AND o.branch_id = t.branch_id
 AND o.buyer_id = t.buyer_id"""


def outbox(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The outbox rows, planned but not written."""
    return plan_from_folder(spark, folder, **options).outbox()


def build_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: one ready-to-send message per contact and group, written as a
    table and read back."""
    return sinks.write_messages(outbox(spark, folder), sinks.workspace(spark, "outbox"))


#: Suppliers of a trial run, the one that gets A as To, and the test recipients A and B.
TRIAL_SUPPLIERS, TRIAL_SPECIAL = (7001, 7002), 7001
TRIAL_A, TRIAL_B = "prueba.uno@aceros-delta.example", "prueba.dos@tornimex.example"

TRIAL_RUN_OUTBOX_SQL = BUILD_OUTBOX_SQL.replace(CONTACTS_CTE, f"""
contacts AS (
    SELECT DISTINCT supplier_id,
           CASE supplier_id WHEN {TRIAL_SPECIAL} THEN '{TRIAL_A}' ELSE '{TRIAL_B}' END AS email,
           CASE supplier_id WHEN {TRIAL_SPECIAL} THEN '{TRIAL_B}' ELSE '{TRIAL_A}' END AS email_cc
    FROM supplier_master WHERE supplier_id IN {TRIAL_SUPPLIERS}
)""")


def trial_run_outbox(spark: SparkSession, folder: str, ids: Iterable[int] = TRIAL_SUPPLIERS,
                     special: int = TRIAL_SPECIAL, address_a: str = TRIAL_A,
                     address_b: str = TRIAL_B) -> DataFrame:
    """The whole mailing job for a few suppliers, addressed to fixed test recipients.

    Everything but the recipients is as in the real run, so a trial shows what would be sent.
    """
    ids = list(ids)
    master = scan_supplier_master(spark, folder)
    contacts = override_recipients(master, ids, special, address_a, address_b, 0).select(
        "supplier_id", "email", "email_cc").distinct()
    return sinks.spread_messages(outbox(spark, folder, contacts=contacts, suppliers=ids))


OUTBOX_CLEAN_ADDRESSES_SQL = f"""
WITH {mailing_cte(keep_cc='valid')}
SELECT dispatch_id, buyer_email AS mail_from, clean_email AS mail_to,
       buyer_email || coalesce(',' || clean_cc, '') AS mail_cc
FROM messages"""


def outbox_clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox variant sending to cleaned addresses, copying only a valid CC."""
    return outbox(spark, folder, addresses="clean").select("dispatch_id", "mail_from",
                                                           "mail_to", "mail_cc")


OUTBOX_TO_ONLY_SQL = f"""
WITH {mailing_cte(require_cc=False)}
SELECT dispatch_id, supplier_id, branch_id, buyer_id, warehouse_id, email AS mail_to,
       buyer_email || coalesce(',' || nullif(email_cc, ''), '') AS mail_cc
FROM messages"""


def outbox_to_only(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox variant that keeps messages whose CC is missing or unparseable."""
    return outbox(spark, folder, require_cc=False).select(
        "dispatch_id", "supplier_id", "branch_id", "buyer_id", "warehouse_id", "mail_to",
        "mail_cc")


RENDER_REPORT_HTML_SQL = f"""
WITH {OUTBOX_CTE},
runs AS (
    SELECT *, (row_number() OVER (ORDER BY supplier_id NULLS FIRST, branch_id NULLS FIRST,
                   buyer_id NULLS FIRST, supplier_name NULLS FIRST, created_date NULLS FIRST,
                   po_number NULLS FIRST, po_line NULLS FIRST, item NULLS FIRST) - 1)
              // {PART_LINES} AS run
    FROM overdue
),
parts AS (
    SELECT supplier_id, branch_id, buyer_id, run,
           string_agg({_ROW_HTML_SQL}, '' ORDER BY supplier_name NULLS FIRST,
                      created_date NULLS FIRST, po_number NULLS FIRST, po_line NULLS FIRST,
                      item NULLS FIRST) AS rows_html,
           min(run) OVER report AS first_run, max(run) OVER report AS last_run
    FROM runs GROUP BY supplier_id, branch_id, buyer_id, run
    WINDOW report AS (PARTITION BY supplier_id, branch_id, buyer_id)
)
SELECT o.dispatch_id, run - first_run + 1 AS part, run = last_run AS last,
       CASE WHEN run = first_run THEN '<html><body>' || {_q(LETTER_OPENING)}
                 || {_q('<h2>' + SUBJECT_PREFIX)} || {_esc_sql('coalesce(o.branch_name, ' + chr(39) * 2 + ')')}
                 || '</h2>' || {_q(TABLE_OPENING)} ELSE '' END
       || rows_html
       || CASE WHEN run = last_run THEN {_q(TABLE_CLOSING + BODY_CLOSING)} ELSE '' END AS html
FROM outbox o JOIN parts p ON o.supplier_id = p.supplier_id AND o.branch_id = p.branch_id
 AND o.buyer_id = p.buyer_id"""


def render_report_html(spark: SparkSession, folder: str) -> DataFrame:
    """The HTML body of every outbox message in ordered parts of bounded size.

    The parts of a message, joined by ``part``, are its letter, branch heading, report table
    and footer. A sender streams them, so a report of any length can be mailed.
    """
    plan = plan_from_folder(spark, folder)
    parts = report_html_parts(plan.overdue, plan.key)
    return (plan.messages.select("dispatch_id", "branch_name", *plan.key).join(parts, plan.key)
            .select("dispatch_id", "part", "last",
                    message_html_part(F.col("branch_name")).alias("html")))


REPORT_FILE_NAMES_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
SELECT supplier_name, branch_name, {file_name_sql('supplier_name', 'branch_name')} AS file_name
FROM (SELECT DISTINCT supplier_name, branch_name FROM overdue)"""


def report_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """The report file name of each distinct supplier and branch name pair."""
    overdue = L.current_overdue_lines(scan_backorder_lines(spark, folder))
    return (overdue.select("supplier_name", "branch_name").distinct()
            .withColumn("file_name", report_file_name(F.col("supplier_name"),
                                                      F.col("branch_name"))))


def _width_sql() -> str:
    numeric = {"po_number", "po_line", "qty", "qty_received", "qty_open", "days_late"}
    parts = []
    for c, label in REPORT_COLUMNS:
        text = f"coalesce(CAST({c} AS VARCHAR), '')"
        length = (f"CASE WHEN {c} = 0 THEN 0 ELSE length({text}) END" if c in numeric
                  else f"length({text})")
        parts.append(f"SELECT supplier_id, branch_id, buyer_id, {_q(label)} AS label, "
                     f"CAST(greatest(max({length}), {len(label)}) + 4 AS INTEGER) AS width "
                     f"FROM overdue GROUP BY supplier_id, branch_id, buyer_id")
    parts.append("SELECT DISTINCT supplier_id, branch_id, buyer_id, "
                 "'NUEVA FECHA COMPROMISO' AS label, CAST(26 AS INTEGER) AS width FROM overdue")
    return "\nUNION ALL ".join(parts)


REPORT_COLUMN_WIDTHS_SQL = f"""
WITH {CURRENT_OVERDUE_CTE}
{_width_sql()}"""


def report_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Display width of each of the 14 file columns of each report."""
    return _report_column_widths(
        L.current_overdue_lines(scan_backorder_lines(spark, folder)), REPORT_KEY)


_COUNTS_CTE = """
totals AS (SELECT supplier_id, branch_id, buyer_id, count(*) AS lines,
                  CAST(sum(qty_open) AS DECIMAL(38,2)) AS open_qty,
                  max(days_late) AS max_days_late
           FROM overdue GROUP BY supplier_id, branch_id, buyer_id),
counts AS (SELECT m.dispatch_id, m.supplier_id, m.branch_id, m.buyer_id, m.warehouse_id,
                  t.lines, t.open_qty, t.max_days_late
           FROM messages m JOIN totals t ON m.supplier_id = t.supplier_id
            AND m.branch_id = t.branch_id AND m.buyer_id = t.buyer_id)"""

REPORT_LINE_COUNTS_SQL = f"""
WITH {VALIDATED_CTE}, {_COUNTS_CTE}
SELECT * FROM counts"""


def report_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, open quantity and worst lateness of each outbox message's report."""
    plan = plan_from_folder(spark, folder)
    totals = report_totals(plan.overdue, plan.key)
    return (plan.messages.select("dispatch_id", "supplier_id", "branch_id", "buyer_id",
                                 "warehouse_id")
            .join(totals, plan.key, "inner")
            .select("dispatch_id", "supplier_id", "branch_id", "buyer_id", "warehouse_id",
                    "lines", "open_qty", "max_days_late"))


LARGEST_REPORTS_SQL = f"""
WITH {VALIDATED_CTE}, {_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY lines DESC, dispatch_id) AS INTEGER) AS rank,
       dispatch_id, supplier_id, branch_id, buyer_id, lines
FROM counts ORDER BY lines DESC, dispatch_id LIMIT 20"""


def largest_reports(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` messages with the most report lines (a top-k report)."""
    order = [F.col("lines").desc(), F.col("dispatch_id").asc()]
    top = report_line_counts(spark, folder).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "dispatch_id", "supplier_id", "branch_id", "buyer_id", "lines")


REPORT_LINES_PER_WAREHOUSE_SQL = f"""
WITH {VALIDATED_CTE}
SELECT m.dispatch_id, {', '.join('o.' + c for c in REPORT_FIELDS)}
FROM messages m JOIN overdue o ON m.supplier_id = o.supplier_id
 AND m.branch_id = o.branch_id AND m.buyer_id = o.buyer_id
 AND m.warehouse_id = o.warehouse_id"""


def report_lines_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of each message when reports are split by warehouse."""
    plan = plan_from_folder(spark, folder)
    split = MailingPlan(plan.overdue, plan.dispatch, plan.validated, plan.statused,
                        plan.messages, REPORT_KEY + ["warehouse_id"], plan.addresses)
    return split.report_lines(plan.messages.select("dispatch_id", *split.key)) \
        .select("dispatch_id", *REPORT_FIELDS)


PREVIEW_DISPATCH_SQL = f"""
WITH {OUTBOX_CTE}
SELECT dispatch_id, supplier_name, branch_name, buyer_name, mail_from, mail_to, mail_cc
FROM outbox ORDER BY supplier_name NULLS FIRST, dispatch_id LIMIT 1"""


def preview_dispatch(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The first ``n`` messages by supplier name and id, with no credential column."""
    plan = plan_from_folder(spark, folder)
    m = plan.messages.select(
        "dispatch_id", "supplier_name", "branch_name", "buyer_name",
        F.col("buyer_email").alias("mail_from"), F.col("email").alias("mail_to"),
        F.concat(F.col("buyer_email"),
                 F.coalesce(F.concat(F.lit(","), F.nullif(F.col("email_cc"), F.lit(""))),
                            F.lit(""))).alias("mail_cc"))
    return m.orderBy(F.col("supplier_name").asc_nulls_first(), F.col("dispatch_id")).limit(n)


REPORT_FILENAME_COLLISIONS_SQL = f"""
WITH {OUTBOX_CTE}
SELECT file_name, count(DISTINCT dispatch_id) AS messages,
       count(DISTINCT supplier_id) AS suppliers
FROM outbox GROUP BY file_name HAVING count(DISTINCT dispatch_id) >= 2"""


def report_filename_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """File names shared by several messages, which would overwrite each other."""
    plan = plan_from_folder(spark, folder)
    named = plan.messages.select(
        "dispatch_id", "supplier_id",
        report_file_name(F.col("supplier_name"), F.col("branch_name")).alias("file_name"))
    return (named.groupBy("file_name")
            .agg(F.count_distinct("dispatch_id").alias("messages"),
                 F.count_distinct("supplier_id").alias("suppliers"))
            .where(F.col("messages") >= 2))


EXPORT_REPORT_FILES_SQL = f"""
WITH {OUTBOX_CTE}
SELECT m.dispatch_id, m.file_name, {', '.join('o.' + c for c in REPORT_FIELDS)},
       '' AS new_commit_date
FROM outbox m JOIN overdue o ON m.supplier_id = o.supplier_id
 AND m.branch_id = o.branch_id AND m.buyer_id = o.buyer_id"""


def export_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV report per message and return the rows the files read back.

    The messages of a report carry the same lines. These are written for the first message
    only, and the others get copies of its file, if tasks can reach the store themselves.
    """
    plan = plan_from_folder(spark, folder)
    named = sinks.write_table(plan.messages.select(
        "dispatch_id", *plan.key,
        report_file_name(F.col("supplier_name"), F.col("branch_name")).alias("file_name")),
        sinks.workspace(spark, "messages"))
    path = sinks.workspace(spark, "reports")
    written, copies = named, None
    if sinks.mounted_folder(spark, path):
        first = F.min("dispatch_id").over(Window.partitionBy(*plan.key))
        shared = sinks.write_table(named.select("dispatch_id", *plan.key, first.alias("copy_of")),
                                   sinks.workspace(spark, "shared-reports"))
        written, copies = shared.where("dispatch_id = copy_of"), shared.where("dispatch_id <> copy_of")
    sinks.export_reports(plan.report_lines(written.select("dispatch_id", *plan.key)), path, copies)
    return sinks.read_message_reports(named.select("dispatch_id", "file_name"), path).select(
        "dispatch_id", "file_name", *REPORT_FIELDS, "new_commit_date")


BUYER_WORKLOAD_SQL = f"""
WITH {VALIDATED_CTE}, {_COUNTS_CTE}
SELECT buyer_id, count(dispatch_id) AS messages, count(DISTINCT supplier_id) AS suppliers,
       CAST(sum(lines) AS BIGINT) AS report_lines
FROM counts GROUP BY buyer_id"""


def buyer_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, suppliers and report lines per sending buyer."""
    plan = plan_from_folder(spark, folder)
    totals = report_totals(plan.overdue, plan.key).select(*plan.key, "lines")
    return (plan.messages.select("dispatch_id", *plan.key).join(totals, plan.key, "inner")
            .groupBy("buyer_id")
            .agg(F.count("dispatch_id").alias("messages"),
                 F.count_distinct("supplier_id").alias("suppliers"),
                 F.sum("lines").cast("bigint").alias("report_lines")))


MAILING_RUN_SUMMARY_SQL = f"""
WITH {VALIDATED_CTE}, {_COUNTS_CTE}
SELECT 'overdue_lines' AS stage, count(*) AS rows FROM overdue
UNION ALL SELECT 'groups', count(*) FROM groups
UNION ALL SELECT 'dispatch_rows', count(*) FROM dispatch
UNION ALL SELECT 'parsed', count(*) FROM cleaned
          WHERE clean_email IS NOT NULL AND clean_cc IS NOT NULL
UNION ALL SELECT 'valid_to', count(*) FROM policy
UNION ALL SELECT 'no_sender', count(*) FROM statused WHERE status = 'no_sender'
UNION ALL SELECT 'no_credential', count(*) FROM statused WHERE status = 'no_credential'
UNION ALL SELECT 'ready', count(*) FROM statused WHERE status = 'ready'
UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'report_lines', CAST(coalesce(sum(lines), 0) AS BIGINT) FROM counts"""


def mailing_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept at each stage of a mailing run, from overdue lines to report lines.

    Three aggregates count everything: over the lines, over the dispatch rows marked with the
    stage they reach, and over the messages with the size of their reports.
    """
    plan = plan_from_folder(spark, folder)
    contacts = contactable_suppliers(scan_supplier_master(spark, folder))
    rows = dispatch_stages(plan.dispatch, contacts, scan_mail_domains(spark, folder))
    totals = report_totals(plan.overdue, plan.key).select(*plan.key, "lines")

    def messages(status: str) -> Column:  # repeated rows are one message
        return F.count_distinct(F.when((F.col("stage") >= 3) & (F.col("status") == status),
                                       F.col("dispatch_id")))

    def counted(df: DataFrame, **counts: Column) -> DataFrame:
        return df.agg(*[c.alias(name) for name, c in counts.items()]).select(F.explode(F.array(
            *[F.struct(F.lit(name).alias("stage"), F.coalesce(name, F.lit(0)).cast("bigint").alias("rows"))
              for name in counts])).alias("s")).select("s.*")

    return (counted(plan.overdue, overdue_lines=F.count("*"), groups=F.count_distinct(F.struct(*GROUP)))
            .unionByName(counted(
                rows, dispatch_rows=F.count("*"), parsed=F.count_if(F.col("stage") >= 2),
                valid_to=F.count_if(F.col("stage") >= 3), no_sender=messages("no_sender"),
                no_credential=messages("no_credential"), ready=messages("ready")))
            .unionByName(counted(plan.messages.select(*plan.key).join(totals, plan.key),
                                 messages=F.count("*"), report_lines=F.sum("lines"))))


_KEY_NULL_SQL = "t.supplier_id IS NULL OR t.branch_id IS NULL OR t.buyer_id IS NULL"

UNREPORTED_BACKLOG_SQL = f"""
WITH {VALIDATED_CTE},
staged AS (
    SELECT supplier_id, branch_id, buyer_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM contacts c WHERE c.supplier_id = d.supplier_id)
                THEN 0
                WHEN clean_email IS NULL OR clean_cc IS NULL THEN 1
                WHEN NOT {valid_sql('clean_email')} THEN 2
                WHEN buyer_email IS NULL OR buyer_email = '' THEN 3
                WHEN credential_ref IS NULL OR credential_ref = '' THEN 3
                ELSE 4 END AS stage,
           CASE WHEN buyer_email IS NULL OR buyer_email = '' THEN 'no_sender'
                ELSE 'no_credential' END AS sender_reason
    FROM cleaned d
),
furthest AS (
    SELECT supplier_id, branch_id, buyer_id, stage,
           CASE stage WHEN 0 THEN 'no_contact' WHEN 1 THEN 'unparseable_address'
                      WHEN 2 THEN 'undeliverable_address' WHEN 3 THEN sender_reason
           END AS reason
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY supplier_id, branch_id, buyer_id
                               ORDER BY stage DESC, reason DESC) = 1
),
totals AS (
    SELECT supplier_id, branch_id, buyer_id, count(*) AS lines,
           CAST(sum(qty_open) AS DECIMAL(38,2)) AS open_qty,
           CAST(coalesce(sum(qty_open * cost), 0) AS DECIMAL(38,4)) AS open_value,
           max(days_late) AS max_days_late
    FROM overdue GROUP BY supplier_id, branch_id, buyer_id
)
SELECT t.supplier_id, t.branch_id, t.buyer_id,
       CASE WHEN {_KEY_NULL_SQL} THEN 'missing_key' ELSE f.reason END AS reason,
       t.lines, t.open_qty, t.open_value, t.max_days_late
FROM totals t LEFT JOIN furthest f ON t.supplier_id = f.supplier_id
 AND t.branch_id = f.branch_id AND t.buyer_id = f.buyer_id
WHERE {_KEY_NULL_SQL} OR f.stage < 4"""


def unreported_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue backlog that no outbox message carries, per report, and why it stops.

    A follow-up list for buyers: suppliers without a contact, with addresses that do
    not parse or cannot receive mail, or sending buyers without an account, together
    with how many overdue lines and how much open value each gap leaves unreported.
    """
    plan = plan_from_folder(spark, folder)
    contacts = contactable_suppliers(scan_supplier_master(spark, folder))
    return _unreported_backlog(plan.overdue, plan.dispatch, contacts,
                               scan_mail_domains(spark, folder), plan.key)
