"""Report contents: which lines each message carries, their text, widths and HTML.

A report holds every current overdue line of one (supplier, branch, buyer). Several
messages can share a report (two warehouses of one group, or two contacts of one
supplier), so report-level results are computed once per report key and joined to the
messages afterwards; the large line table is never fanned out per contact before it is
aggregated.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardio.functions.text import html_escape
from tardio.operators.ordering import global_rank
from tardio.schemas import LINE_ORDER, REPLY_COLUMN, REPORT_COLUMNS, REPORT_FIELDS

NUMERIC_REPORT_FIELDS = {"po_number", "po_line", "qty", "qty_received", "qty_open",
                         "days_late"}

# Fixed letter text around the report table (Spanish, as sent to suppliers).
LETTER_OPENING = (
    "<p>Estimado proveedor:</p>"
    "<p>Le compartimos las partidas de nuestras órdenes de compra que siguen pendientes "
    "de entrega y cuya fecha de embarque ya pasó. Le pedimos indicar en el archivo "
    "adjunto una nueva fecha compromiso para cada partida.</p>"
    "<p>Gracias por su apoyo.</p>"
)
LETTER_FOOTER = (
    "<p><small>Mensaje generado automáticamente a partir del reporte de backorder."
    "</small></p>"
)
SUBJECT_PREFIX = "Reporte de Backorder - "


def cell_text(name: str) -> Column:
    """A report cell as displayed: ISO dates, two-decimal amounts, NULL as ''."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def report_line_rows(lines: DataFrame, key: list[str]) -> DataFrame:
    """Lines projected for joining to messages: the key, the 13 report columns and the
    line's own supplier name (``line_supplier_name``), which orders rows in a file."""
    return lines.select(*key, *[c for c in REPORT_FIELDS if c not in key],
                        F.col("supplier_name").alias("line_supplier_name"))


def join_report_lines(messages: DataFrame, lines: DataFrame, key: list[str]) -> DataFrame:
    """Every line of each message's report key; NULL keys match nothing.

    ``lines`` comes from ``report_line_rows``. This is the one place where lines meet
    messages row by row: an equi-join on the report key. With adaptive execution a hot
    supplier's partition of lines is split and the matching messages replicated (skew
    join), so no task has to hold a hot supplier's lines.
    """
    return messages.join(lines, key, "inner")


# ---- widths -------------------------------------------------------------------------

def _display_length(name: str) -> Column:
    text = cell_text(name)
    zero = F.col(name) == 0 if name in NUMERIC_REPORT_FIELDS else F.lit(False)
    return F.when(F.coalesce(zero, F.lit(False)), F.lit(0)).otherwise(F.char_length(text))


def report_column_widths(lines: DataFrame, key: list[str], pad: int = 4) -> DataFrame:
    """Display width of each report column: longest text, header included, plus ``pad``.

    One aggregate per report computes the 13 maxima together (with map-side partial
    aggregation, so a hot report is pre-reduced before the shuffle); only the small
    per-report result is unpivoted into one row per label.
    """
    per_report = lines.groupBy(*key).agg(
        *[F.max(_display_length(c)).alias(f"_w{i}") for i, c in enumerate(REPORT_FIELDS)])
    labels = [label for _, label in REPORT_COLUMNS] + [REPLY_COLUMN[1]]
    pairs = [F.struct(F.lit(label).alias("label"),
                      F.coalesce(F.col(f"_w{i}"), F.lit(0)).alias("longest"))
             for i, label in enumerate(labels[:-1])]
    pairs.append(F.struct(F.lit(labels[-1]).alias("label"), F.lit(0).alias("longest")))
    return (per_report.select(*key, F.explode(F.array(*pairs)).alias("p"))
            .select(*key, F.col("p.label").alias("label"),
                    (F.greatest(F.col("p.longest"), F.char_length(F.col("p.label")))
                     + F.lit(pad)).cast("int").alias("width")))


# ---- HTML ---------------------------------------------------------------------------

def _row_html() -> Column:
    cells = [F.concat(F.lit("<td>"), html_escape(cell_text(c)), F.lit("</td>"))
             for c in REPORT_FIELDS]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def _header_html() -> str:
    def esc(s: str) -> str:
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return "<tr>" + "".join(f"<th>{esc(label)}</th>" for _, label in REPORT_COLUMNS) + "</tr>"


TABLE_OPENING = f'<table border="1"><thead>{_header_html()}</thead><tbody>'
TABLE_CLOSING = "</tbody></table>"
BODY_CLOSING = LETTER_FOOTER + "</body></html>"
PART_LINES = 1000


def report_table_html(lines: DataFrame, key: list[str]) -> DataFrame:
    """One escaped HTML table per report key, rows in report line order.

    Built in two aggregation levels: rows are first concatenated per report, supplier
    name and creation date (ordered by order number, line and item), then those chunks
    per report (ordered by supplier name and date, NULLs first). The line order is the
    concatenation of the two, and the per-report step only handles one pre-built chunk
    per day instead of every line.
    """
    rows = lines.select(*key, "supplier_name", "created_date", "po_number", "po_line",
                        "item", _row_html().alias("_tr"))
    chunks = rows.groupBy(*key, "supplier_name", "created_date").agg(F.expr(
        "listagg(_tr, '') WITHIN GROUP (ORDER BY po_number NULLS FIRST, "
        "po_line NULLS FIRST, item NULLS FIRST)").alias("_chunk"))
    body = F.expr("listagg(_chunk, '') WITHIN GROUP (ORDER BY supplier_name NULLS FIRST, "
                  "created_date NULLS FIRST)")
    return chunks.groupBy(*key).agg(
        F.concat(F.lit(TABLE_OPENING), body, F.lit(TABLE_CLOSING)).alias("report_table"))


def report_html_parts(lines: DataFrame, key: list[str], part_lines: int = PART_LINES) -> DataFrame:
    """The table rows of every report in parts of at most ``part_lines`` lines.

    Columns: the key, ``part`` (from 1), ``last`` and ``rows_html``. All lines are ranked once
    by report and line order, and every run of ``part_lines`` ranks that lies in one report is
    a part. So a report of any size is written by many tasks, each holding one part at a time.
    """
    order = [*key, *[c for c in LINE_ORDER if c not in key]]
    cells = [c for c in REPORT_FIELDS if c not in order]  # ranked as values, shorter than HTML
    ranked = global_rank(lines.select(*order, *cells),
                         [F.col(c).asc_nulls_first() for c in order], "_rank").select(
        *key, "_rank", _row_html().alias("_tr"))
    run = F.floor((F.col("_rank") - 1) / part_lines).cast("bigint")
    parts = ranked.groupBy(*key, run.alias("_run")).agg(
        F.expr("listagg(_tr, '') WITHIN GROUP (ORDER BY _rank)").alias("rows_html"))
    ends = (parts.groupBy(*[F.col(c).alias(f"_k_{c}") for c in key])
            .agg(F.min("_run").alias("_first"), F.max("_run").alias("_last")))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in key])
    return parts.join(ends, same).select(
        *key, (F.col("_run") - F.col("_first") + 1).alias("part"),
        (F.col("_run") == F.col("_last")).alias("last"), "rows_html")


def message_html_part(branch_name: Column) -> Column:
    """A part of a message body; all parts of a message in order are its ``message_html``."""
    opening = F.concat(_opening_html(branch_name), F.lit(TABLE_OPENING))
    return F.concat(F.when(F.col("part") == 1, opening).otherwise(""), F.col("rows_html"),
                    F.when(F.col("last"), F.lit(TABLE_CLOSING + BODY_CLOSING)).otherwise(""))


def _opening_html(branch_name: Column) -> Column:
    return F.concat(F.lit("<html><body>" + LETTER_OPENING + "<h2>" + SUBJECT_PREFIX),
                    html_escape(branch_name), F.lit("</h2>"))


def message_html(branch_name: Column, report_table: Column) -> Column:
    """Full message body: letter, branch heading, report table, footer."""
    return F.concat(_opening_html(branch_name), report_table, F.lit(BODY_CLOSING))


# ---- per-message sizes --------------------------------------------------------------

def message_envelopes(messages: DataFrame, addresses: str = "raw") -> DataFrame:
    """Add ``mail_from``, ``mail_to``, ``mail_cc`` and ``subject`` to dispatch rows.

    The buyer sends; the supplier receives. Cc is the buyer, followed by ``,`` and the
    supplier's CC when that is non-empty. ``addresses="raw"`` sends to the addresses as
    typed in the supplier master (the historic behaviour); ``"clean"`` sends to the
    cleaned ones.
    """
    if addresses == "clean":
        mail_to, cc = F.col("clean_email"), F.col("clean_cc")
    else:
        mail_to, cc = F.col("email"), F.nullif(F.col("email_cc"), F.lit(""))
    return messages.select(
        "*",
        F.col("buyer_email").alias("mail_from"),
        mail_to.alias("mail_to"),
        F.concat(F.col("buyer_email"), F.coalesce(F.concat(F.lit(","), cc), F.lit("")))
        .alias("mail_cc"),
        F.concat(F.lit(SUBJECT_PREFIX), F.col("supplier_name")).alias("subject"))


def report_totals(lines: DataFrame, key: list[str]) -> DataFrame:
    """Lines, open quantity and worst lateness per report key (partial aggregation)."""
    return lines.groupBy(*key).agg(
        F.count("*").alias("lines"),
        F.sum("qty_open").cast("decimal(38,2)").alias("open_qty"),
        F.max("days_late").alias("max_days_late"))
