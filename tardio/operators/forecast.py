"""Which open lines will probably arrive soon, learned from what arrived after earlier days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardio.operators.lines import current_lines
from tardio.operators.replies import latest_promises
from tardio.schemas import LINE_KEY

HORIZON = dt.timedelta(days=14)
PAST_HORIZONS = 4  # how many earlier periods to learn from
#: Upper ends of the groups: days until the promised date, days since the last extraction.
PROMISE_ENDS = [-15, -8, -4, -1, 2, 5, 8, 11, 13, 17, 24]
SEEN_ENDS = list(range(6, 98, 7))
TRUST = 50  # lines that a group needs to count as much as the wider one


def _group(days: Column, ends: list[int]) -> Column:
    """Number of the group that ``days`` falls in; -1 for NULL."""
    return F.when(days.isNull(), -1).otherwise(
        reduce(lambda a, b: a + b, [(days > end).cast("int") for end in ends]))


def open_cases(lines: DataFrame, closings: DataFrame, promised: DataFrame,
               at: dt.datetime) -> DataFrame:
    """Lines open at the time ``at``, as known then, grouped by promised date and last extraction."""
    def before(df: DataFrame, column: str) -> DataFrame:
        return df.where(F.col(column) < F.lit(at).cast("timestamp_ntz"))

    today = F.lit(at.date())
    known = before(lines, "extracted_at").select(*LINE_KEY, "extracted_at", "qty_open")
    latest = latest_promises(before(promised, "received_at")).select(*LINE_KEY, "promised_date")
    until_promise = F.date_diff("promised_date", today)
    since_seen = F.date_diff(today, F.to_date("extracted_at"))
    return (current_lines(known).where("qty_open > 0")
            .join(before(closings, "extracted_at"), LINE_KEY, "left_anti")
            .join(latest, LINE_KEY, "left")
            .select(*LINE_KEY, _group(until_promise, PROMISE_ENDS).alias("promise"),
                    _group(since_seen, SEEN_ENDS).alias("seen")))


def arrival_forecast(lines: DataFrame, closings: DataFrame, promised: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Chance that each line open at ``as_of`` is closed within ``HORIZON``.

    The chance is the share of lines with a like promise and last extraction that were closed
    within as long after earlier days: a line the mart has not shown for long seldom comes. A
    group with few lines leans on all lines with a like promise. Nothing from ``as_of`` on is used.
    """
    past = []
    for k in range(1, PAST_HORIZONS + 1):
        at = as_of - k * HORIZON
        start, end = (F.lit(t).cast("timestamp_ntz") for t in (at, at + HORIZON))
        closed = (closings.where((F.col("extracted_at") >= start) & (F.col("extracted_at") < end))
                  .select(*LINE_KEY, F.lit(1).alias("closed")).distinct())
        past.append(open_cases(lines, closings, promised, at).join(closed, LINE_KEY, "left"))
    counted = reduce(DataFrame.unionByName, past).groupBy("promise", "seen").agg(
        F.count("*").alias("n"), F.count("closed").alias("closed"))
    wider = counted.groupBy("promise").agg((F.sum("closed") / F.sum("n")).alias("share"))
    chance = (F.coalesce("closed", F.lit(0)) + TRUST * F.coalesce("share", F.lit(0.0))) / (
        F.coalesce("n", F.lit(0)) + TRUST)
    return (open_cases(lines, closings, promised, as_of).join(counted, ["promise", "seen"], "left")
            .join(wider, "promise", "left")
            .select(*LINE_KEY, chance.alias("arrival_probability")))
