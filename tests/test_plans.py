"""Physical plans: pushdown, no Python in the main job, no Cartesian products, top-k limits."""

from __future__ import annotations

import os

from tardio.plans import line_reports, mailing

from conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outbox_has_no_python_udf_and_no_cartesian_product(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(mailing.outbox(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_overdue_filter_and_columns_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(line_reports.overdue_lines(spark, folder).select("po_number", "qty_open"))
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "GreaterThan(qty_open,0.00)" in scan and "GreaterThan(days_late,0)" in scan
    assert "ReadSchema: struct<po_number:bigint,qty_open:decimal(18,2),days_late:bigint>" in scan


def test_current_line_selection_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(line_reports.backorder_aging_by_supplier(spark, folder))
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "description" not in scan and "edp" not in scan


def test_lines_that_are_not_overdue_are_shuffled_without_their_texts(spark):
    folder = os.path.join(data_root(), "sf0.001")
    before_shuffle = _plan(mailing.L.current_overdue_lines(
        mailing.scan_backorder_lines(spark, folder))).split("Exchange")[-1]
    assert "THEN description" in before_shuffle


def test_top_k_per_supplier_limits_before_the_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(line_reports.oldest_open_lines_per_supplier(spark, folder))
    assert "WindowGroupLimit" in plan


def test_aggregates_combine_map_side(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(line_reports.backorder_aging_by_supplier(spark, folder))
    assert "partial_sum" in plan and "partial_count" in plan
