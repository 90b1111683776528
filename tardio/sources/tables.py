"""Readers for the input tables.

Each table is read from ``<folder>/<name>.parquet`` and projected onto its declared
schema, so later steps see stable names and types whatever the writer produced. The
casts are no-ops when the file already carries the declared types, which keeps filter
pushdown and column pruning intact at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tardio.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, cast to their declared types.

    A missing column is an error: taken as NULL, it would silently empty later results.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[df[f.name] if df.schema[f.name].dataType == f.dataType
                       else df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``folder`` with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), TABLE_SCHEMAS[name])


def scan_backorder_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backorder_lines")


def scan_supplier_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "supplier_master")


def scan_buyer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buyer_accounts")


def scan_mail_domains(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_domains")


def scan_send_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "send_history")


def scan_delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_receipts")


def scan_line_closings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_closings")


def scan_supplier_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "supplier_replies")
