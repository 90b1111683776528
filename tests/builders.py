"""Small input tables built row by row for scenario tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tardio.schemas import (
    BUYER_ACCOUNTS_SCHEMA,
    DELIVERY_RECEIPTS_SCHEMA,
    LINE_SCHEMA,
    MAIL_DOMAINS_SCHEMA,
    SUPPLIER_MASTER_SCHEMA,
)

T0 = dt.datetime(2026, 1, 5, 6, 0, 0)


def line(po_number, po_line=1, *, supplier_id=1, buyer_id=7, branch_id=1, warehouse_id=1,
         qty_open="5.00", days_late=10, extracted_at=T0, supplier_name="Proveedor Uno",
         branch_name="Centro", buyer_name="Compras 7", warehouse_name="Almacén 1",
         description="Tornillo", item="A1", created_date=dt.date(2025, 6, 1), cost="2.00",
         order_ref="PED-1"):
    qty = Decimal("10.00")
    q_open = None if qty_open is None else Decimal(qty_open)
    return {
        "edp": "EDP-" + item, "po_number": po_number, "po_line": po_line,
        "created_date": created_date, "item": item, "description": description,
        "qty": qty, "qty_received": None if q_open is None else qty - q_open,
        "qty_open": q_open, "unit": "PZA", "cost": None if cost is None else Decimal(cost),
        "ship_date": dt.date(2025, 7, 1), "days_late": days_late, "branch_name": branch_name,
        "warehouse_name": warehouse_name, "buyer_name": buyer_name,
        "supplier_name": supplier_name, "supplier_id": supplier_id, "buyer_id": buyer_id,
        "branch_id": branch_id, "warehouse_id": warehouse_id, "order_ref": order_ref,
        "extracted_at": extracted_at,
    }


def lines_df(spark, rows):
    names = LINE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LINE_SCHEMA)


def master_df(spark, rows):
    """Rows of (supplier_id, contact_name, email1, email2, email3, assigned_buyer_id)."""
    return spark.createDataFrame(rows, SUPPLIER_MASTER_SCHEMA)


def buyers_df(spark, rows=None):
    rows = rows if rows is not None else [(7, "compras7@example.com", "ref-7")]
    return spark.createDataFrame(rows, BUYER_ACCOUNTS_SCHEMA)


def domains_df(spark):
    return spark.createDataFrame([("example.com", True), ("example.org", True),
                                  ("nomail.example.net", False)], MAIL_DOMAINS_SCHEMA)


def receipts_df(spark, rows):
    """Rows of DELIVERY_RECEIPTS_SCHEMA tuples."""
    return spark.createDataFrame(rows, DELIVERY_RECEIPTS_SCHEMA)


def write_folder(spark, folder, **tables):
    """Write each given DataFrame as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
