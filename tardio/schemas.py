"""Declared schemas, column groups and report labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

_STRING, _LONG, _DATE, _BOOL = T.StringType(), T.LongType(), T.DateType(), T.BooleanType()
_AMOUNT = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE_SCHEMA = _schema(
    ("edp", _STRING), ("po_number", _LONG), ("po_line", _LONG), ("created_date", _DATE),
    ("item", _STRING), ("description", _STRING), ("qty", _AMOUNT), ("qty_received", _AMOUNT),
    ("qty_open", _AMOUNT), ("unit", _STRING), ("cost", _AMOUNT), ("ship_date", _DATE),
    ("days_late", _LONG), ("branch_name", _STRING), ("warehouse_name", _STRING),
    ("buyer_name", _STRING), ("supplier_name", _STRING), ("supplier_id", _LONG),
    ("buyer_id", _LONG), ("branch_id", _LONG), ("warehouse_id", _LONG),
    ("order_ref", _STRING), ("extracted_at", _TS))
SUPPLIER_MASTER_SCHEMA = _schema(
    ("supplier_id", _LONG), ("contact_name", _STRING), ("email1", _STRING),
    ("email2", _STRING), ("email3", _STRING), ("assigned_buyer_id", _LONG))
BUYER_ACCOUNTS_SCHEMA = _schema(
    ("buyer_id", _LONG), ("buyer_email", _STRING), ("credential_ref", _STRING))
MAIL_DOMAINS_SCHEMA = _schema(("mail_domain", _STRING), ("accepts_mail", _BOOL))
SEND_HISTORY_SCHEMA = _schema(
    ("created_date", _DATE), ("po_number", _LONG), ("order_ref", _STRING), ("item", _STRING),
    ("description", _STRING), ("edp", _STRING), ("po_line", _LONG), ("qty", _AMOUNT),
    ("qty_received", _AMOUNT), ("qty_open", _AMOUNT), ("unit", _STRING),
    ("ship_date", _DATE), ("days_late", _LONG), ("sent_at", _TS), ("email_to", _STRING),
    ("buyer_email", _STRING), ("buyer_name", _STRING), ("branch_name", _STRING),
    ("supplier_name", _STRING), ("warehouse_name", _STRING))
DELIVERY_RECEIPTS_SCHEMA = _schema(
    ("receipt_id", _STRING), ("supplier_id", _LONG), ("branch_id", _LONG),
    ("buyer_id", _LONG), ("warehouse_id", _LONG), ("mail_to", _STRING),
    ("mail_from", _STRING), ("sent_at", _TS), ("logged_at", _TS), ("delivered", _BOOL),
    ("bounce_reason", _STRING))
LINE_CLOSINGS_SCHEMA = _schema(
    ("po_number", _LONG), ("po_line", _LONG), ("qty_received", _AMOUNT), ("extracted_at", _TS))
SUPPLIER_REPLIES_SCHEMA = _schema(
    ("reply_id", _LONG), ("received_at", _TS), ("receipt_id", _STRING), ("po_number", _LONG),
    ("po_line", _LONG), ("new_commit_date", _STRING))

TABLE_SCHEMAS = {
    "backorder_lines": LINE_SCHEMA,
    "supplier_master": SUPPLIER_MASTER_SCHEMA,
    "buyer_accounts": BUYER_ACCOUNTS_SCHEMA,
    "mail_domains": MAIL_DOMAINS_SCHEMA,
    "send_history": SEND_HISTORY_SCHEMA,
    "delivery_receipts": DELIVERY_RECEIPTS_SCHEMA,
    "line_closings": LINE_CLOSINGS_SCHEMA,
    "supplier_replies": SUPPLIER_REPLIES_SCHEMA,
}

LINE_COLUMNS = LINE_SCHEMA.fieldNames()
HISTORY_COLUMNS = SEND_HISTORY_SCHEMA.fieldNames()

# A purchase-order line is identified by its order number and line number.
LINE_KEY = ["po_number", "po_line"]

# One dispatch group: ids and display names of supplier, buyer, branch and warehouse.
GROUP = [
    "supplier_id", "supplier_name", "buyer_id", "buyer_name",
    "branch_id", "branch_name", "warehouse_id", "warehouse_name",
]

# The lines of one report are those sharing supplier, branch and buyer.
REPORT_KEY = ["supplier_id", "branch_id", "buyer_id"]
REPORT_KEY_PER_WAREHOUSE = REPORT_KEY + ["warehouse_id"]

# Total order of lines inside a report: supplier name, then oldest first.
LINE_ORDER = ["supplier_name", "created_date", "po_number", "po_line", "item"]

# The 13 report columns, in report order, with their display labels (Spanish, as the
# recipients read them; the thirteenth label keeps its historic missing space).
REPORT_COLUMNS = [
    ("created_date", "FECHA ALTA"),
    ("po_number", "ORDEN DE COMPRA"),
    ("order_ref", "PEDIDO"),
    ("item", "ARTICULO"),
    ("description", "DESCRIPCIÓN"),
    ("edp", "EDP"),
    ("po_line", "PARTIDA"),
    ("qty", "CANTIDAD"),
    ("qty_received", "CANTIDAD RECIBIDA"),
    ("qty_open", "BACKORDER"),
    ("unit", "UNIDAD"),
    ("ship_date", "FECHA DE EMBARQUE"),
    ("days_late", "DIAS DE RETRASOEMBARQUE"),
]
REPORT_FIELDS = [c for c, _ in REPORT_COLUMNS]

# The reply column appended to report files, left blank for the supplier to fill in.
REPLY_COLUMN = ("new_commit_date", "NUEVA FECHA COMPROMISO")

# Columns of one dispatch row: the group, the sender account and the supplier contact.
DISPATCH_COLUMNS = GROUP + ["buyer_email", "email", "email_cc", "credential_ref"]

# Columns of one outbox message.
OUTBOX_COLUMNS = [
    "dispatch_id", *GROUP, "mail_from", "mail_to", "mail_cc", "subject", "html_body",
    "file_name",
]
