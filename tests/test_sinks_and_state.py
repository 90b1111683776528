"""Writers and keyed state tables: round trips, idempotence and order independence."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from builders import line, lines_df
from tardio.schemas import LINE_SCHEMA, REPORT_FIELDS
from tardio.sources import sinks
from tardio.sources.ingest import ingest_backorder_lines
from tardio.sources.tables import conform

from conftest import as_multiset


def _report_rows(spark):
    rows = [line(2, item="B", description="tab\there, \"quoted\"\nnew line"),
            line(1, item="A", description=""),
            line(3, item="C", description=None, supplier_name=None),
            line(4, item="D", supplier_id=2, order_ref=None)]
    df = lines_df(spark, rows)
    return (df.withColumn("dispatch_id", F.when(F.col("supplier_id") == 1, "m1").otherwise("m2"))
            .withColumnRenamed("supplier_name", "line_supplier_name")
            .withColumn("unit", F.lit("kg ")))


def test_report_files_read_back_exactly_one_file_each(spark, scratch):
    rows = _report_rows(spark)
    path = f"{scratch}/reports"
    sinks.export_reports(rows, path)
    for m in ("m1", "m2"):
        files = [f for f in os.listdir(f"{path}/dispatch_id={m}") if f.endswith(".csv")]
        assert len(files) == 1
    back = sinks.read_reports(spark, path)
    want = rows.select(*REPORT_FIELDS, F.lit("").alias("new_commit_date"), "dispatch_id")
    assert as_multiset(back.collect()) == as_multiset(want.collect())
    with open(f"{path}/dispatch_id=m1/" + [f for f in os.listdir(f"{path}/dispatch_id=m1")
                                            if f.endswith(".csv")][0], encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0].split(",")[-1] == "new_commit_date"
    # NULL supplier name sorts first, then by creation date, order number and line.
    order = [int(r.po_number) for r in spark.read.options(**sinks.CSV_READ_OPTIONS)
             .schema(sinks.REPORT_FILE_DDL.rsplit(", dispatch_id string", 1)[0])
             .csv(f"{path}/dispatch_id=m1").collect()]
    assert order == [3, 1, 2]


def test_many_reports_are_single_files_found_by_message(spark, scratch):
    # Cells made up for the test, to hold whatever could end a cell or a record too early.
    cells = ["a\rb", "a\r\nb\n", "\n", '"', '",\n"', "\\", " ", "", None, "ñ€"]
    rows = (lines_df(spark, [line(i, description=cells[i % 10]) for i in range(1, 201)])
            .withColumn("dispatch_id", F.concat(F.lit("m"), F.col("po_number") % 40))
            .withColumnRenamed("supplier_name", "line_supplier_name"))
    path = f"{scratch}/reports"
    sinks.export_reports(rows, path)
    folders = glob.glob(f"{path}/dispatch_id=*")
    assert len(folders) == 40
    assert all(os.listdir(f) == [sinks.REPORT_FILE] for f in folders)
    with pytest.raises(FileExistsError):
        sinks.export_reports(rows, path)
    messages = rows.select("dispatch_id", F.upper("dispatch_id").alias("file_name")).distinct()
    back = sinks.read_message_reports(messages, path)
    want = rows.select("dispatch_id", F.upper("dispatch_id"), *REPORT_FIELDS, F.lit(""))
    assert as_multiset(back.collect()) == as_multiset(want.collect())
    listed = sinks.read_reports(spark, path).select("dispatch_id", *REPORT_FIELDS)
    assert as_multiset(listed.collect()) == as_multiset(
        back.select("dispatch_id", *REPORT_FIELDS).collect())


def test_messages_can_share_a_report_file(spark, scratch):
    path = f"{scratch}/reports"
    copies = spark.createDataFrame([("m3", "m1"), ("m4", "m1"), ("m5", "m2")],
                                   "dispatch_id string, copy_of string")
    sinks.export_reports(_report_rows(spark), path, copies)
    found = {}
    for m in ("m1", "m2", "m3", "m4", "m5"):
        assert os.listdir(f"{path}/dispatch_id={m}") == [sinks.REPORT_FILE]
        with open(f"{path}/dispatch_id={m}/{sinks.REPORT_FILE}", "rb") as f:
            found[m] = f.read()
    assert found["m1"] == found["m3"] == found["m4"] != found["m2"] == found["m5"]


def test_replace_table_publishes_new_versions(spark, scratch):
    root = f"{scratch}/table"
    first = sinks.replace_table(spark.range(3), root)
    assert first.count() == 3
    second = sinks.replace_table(spark.range(5), root)
    assert second.count() == 5
    assert sinks.read_replaced_table(spark, root).count() == 5


def test_replaced_table_survives_a_stopped_attempt(spark, scratch):
    root = f"{scratch}/table"
    sinks.replace_table(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/data/stopped")  # written, but never committed
    assert sinks.read_replaced_table(spark, root).count() == 3
    assert sinks.replace_table(spark.range(5), root).count() == 5


def test_lossy_values_and_missing_columns_are_noticed(spark, scratch):
    raw = lines_df(spark, [line(1), line(2)]).withColumn(
        "buyer_id", F.when(F.col("po_number") == 1, 7.0).otherwise(7.5)).withColumn(
        "created_date", F.col("created_date").cast("timestamp"))
    valid, quarantine = ingest_backorder_lines(raw, f"{scratch}/ingest")
    assert [r.buyer_id for r in valid.collect()] == [7]
    assert [r.reject_reason for r in quarantine.collect()] == ["bad buyer_id"]
    with pytest.raises(ValueError, match="qty_open"):
        conform(raw.drop("qty_open"), LINE_SCHEMA)


def test_ingest_quarantines_rows_that_break_the_schema(spark, scratch):
    raw = spark.createDataFrame(
        [("1", "1", "2025-01-01", "1.50", "2026-01-05 06:00:00"),
         (None, "2", "2025-01-01", "1.50", "2026-01-05 06:00:00"),
         ("3", "x", "2025-01-01", "1.50", "2026-01-05 06:00:00"),
         ("4", "1", "not a date", "1.505", "2026-01-05 06:00:00")],
        "po_number string, po_line string, created_date string, qty string, extracted_at string")
    raw = (raw.withColumn("supplier_id", F.lit(1)).withColumn("branch_id", F.lit(1))
           .withColumn("warehouse_id", F.lit(1)))
    valid, quarantine = ingest_backorder_lines(raw, f"{scratch}/ingest")
    assert valid.count() + quarantine.count() == raw.count()
    assert [r.po_number for r in valid.collect()] == [1]
    reasons = sorted(r.reject_reason for r in quarantine.collect())
    assert reasons == ["bad created_date", "bad po_line", "missing po_number"]
    assert valid.schema["qty"].dataType.simpleString() == "decimal(18,2)"
