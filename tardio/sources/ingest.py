"""Typed ingestion of the raw backorder extraction, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardio.operators.replies import STATUS, read_replies
from tardio.schemas import LINE_SCHEMA
from tardio.sources.sinks import path_exists

# Columns a backorder row cannot do without: the line key, its place and extraction time.
REQUIRED_LINE_COLUMNS = ["po_number", "po_line", "supplier_id", "branch_id", "warehouse_id",
                         "extracted_at"]


def _fits(raw: DataFrame, name: str, target: T.DataType) -> F.Column:
    """True when the raw value is NULL or converts to ``target`` without loss."""
    if name not in raw.columns:
        return F.lit(True)
    src = raw[name]
    if raw.schema[name].dataType == target:
        return F.lit(True)
    converted = src.try_cast(target)
    ok = src.isNull() | converted.isNotNull()
    if isinstance(target, T.DecimalType):
        ok = ok & (src.isNull() | (src.try_cast(T.DecimalType(38, 10)) == converted))
    elif not isinstance(raw.schema[name].dataType, T.StringType):  # 7.5 must not become 7
        ok = ok & (src.isNull() | (converted.try_cast(raw.schema[name].dataType) == src))
    return ok


def validate_rows(raw: DataFrame, schema: T.StructType = LINE_SCHEMA,
                  required: list[str] = REQUIRED_LINE_COLUMNS) -> DataFrame:
    """Typed columns of ``schema`` plus ``reject_reason`` (NULL for a valid row) and
    ``raw_row`` (the original values as JSON, kept for rejected rows only)."""
    checks = []
    for f in schema.fields:
        if f.name in required:
            present = raw[f.name].isNotNull() if f.name in raw.columns else F.lit(False)
            checks.append(F.when(~present, F.lit(f"missing {f.name}")))
        checks.append(F.when(~_fits(raw, f.name, f.dataType), F.lit(f"bad {f.name}")))
    reason = F.coalesce(*checks)
    typed = [(raw[f.name].try_cast(f.dataType) if f.name in raw.columns
              else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    raw_json = F.to_json(F.struct(*[raw[c] for c in raw.columns]))
    return raw.select(*typed, reason.alias("reject_reason"),
                      F.when(reason.isNotNull(), raw_json).alias("raw_row"))


def ingest_backorder_lines(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``raw`` and store it under ``root`` in one pass.

    Valid rows land in ``root/ingest_status=valid`` with the declared types, rejected
    rows with their reason in ``root/ingest_status=quarantine``. Returns both tables as
    read back; their counts add up to the input count.
    """
    checked = validate_rows(raw).withColumn(
        STATUS, F.when(F.col("reject_reason").isNull(), "valid").otherwise("quarantine"))
    checked.write.mode("errorifexists").partitionBy(STATUS).parquet(root)
    spark = raw.sparkSession
    names = LINE_SCHEMA.fieldNames()
    valid = _read_part(spark, root, "valid", checked.schema).select(*names)
    quarantine = _read_part(spark, root, "quarantine", checked.schema).select(
        *names, "reject_reason", "raw_row")
    return valid, quarantine


def ingest_supplier_replies(replies: DataFrame, lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Read the dates that suppliers typed and store every distinct row by its outcome.

    Returns the tables as read back: ``accepted`` promises, ``blank`` rows (no answer for
    that line) and the ``quarantine`` with its ``reject_reason``. Their counts add up to the
    distinct rows of ``replies``.
    """
    read = read_replies(replies, lines)
    read.write.mode("errorifexists").partitionBy(STATUS).parquet(root)
    return {status: _read_part(replies.sparkSession, root, status, read.schema)
            for status in ("accepted", "blank", "quarantine")}


def _read_part(spark: SparkSession, root: str, status: str, schema: T.StructType) -> DataFrame:
    path = f"{root}/{STATUS}={status}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    fields = [f for f in schema.fields if f.name != STATUS]
    return spark.createDataFrame([], T.StructType(fields))
