"""The arrival forecast on lines that closed afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import as_multiset
from tardio.operators.forecast import HORIZON, arrival_forecast
from tardio.plans.reply_reports import FORECAST_FROM, promises_from_folder
from tardio.sources.tables import scan_backorder_lines, scan_line_closings


def _inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return (scan_backorder_lines(spark, folder), scan_line_closings(spark, folder),
            promises_from_folder(spark, folder))


def _auc(rows):
    """Share of pairs of an arrived and another line in which the arrived one scores higher."""
    counts = {}
    for r in rows:
        counts.setdefault(r.arrival_probability, [0, 0])[r.arrived] += 1
    below = pairs = 0
    for _, (other, arrived) in sorted(counts.items()):
        pairs += arrived * (below + other / 2)
        below += other
    return pairs / below / sum(r.arrived for r in rows)


def test_lines_that_arrived_scored_higher(spark, data_dir):
    lines, closings, promised = _inputs(spark, data_dir)
    later = closings.where(F.col("extracted_at").between(
        F.lit(FORECAST_FROM).cast("timestamp_ntz"), F.lit(FORECAST_FROM + HORIZON).cast("timestamp_ntz")))
    known = promised.where(F.col("received_at") < F.lit(FORECAST_FROM).cast("timestamp_ntz"))
    key = ["po_number", "po_line"]
    rows = (arrival_forecast(lines, closings, promised, FORECAST_FROM)
            .join(later.select(*key, F.lit(1).alias("arrived")).distinct(), key, "left")
            .join(known.select(*key, F.lit(1).alias("promised")).distinct(), key, "left")
            .fillna(0, ["arrived", "promised"]).collect())
    assert len(rows) > 5000 and all(0 <= r.arrival_probability <= 1 for r in rows)
    assert _auc(rows) >= 0.65 and _auc([r for r in rows if r.promised]) >= 0.8
    mean = sum(r.arrival_probability - r.arrived for r in rows) / len(rows)
    assert abs(mean) < 0.03


def test_nothing_that_comes_later_is_used(spark, data_dir):
    lines, closings, promised = _inputs(spark, data_dir)
    as_of = dt.datetime(2026, 3, 20)
    limit = F.lit(as_of).cast("timestamp_ntz")
    whole = arrival_forecast(lines, closings, promised, as_of)
    known = arrival_forecast(lines.where(F.col("extracted_at") < limit),
                             closings.where(F.col("extracted_at") < limit),
                             promised.where(F.col("received_at") < limit), as_of)
    assert as_multiset(whole.collect()) == as_multiset(known.collect())
