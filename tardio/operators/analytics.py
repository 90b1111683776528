"""Aggregate reports over current overdue lines: aging, value, top-k and sketches.

All of these are grouped aggregates with map-side partial aggregation, so a supplier
holding a large share of the lines is reduced inside each input task before anything
is shuffled; only one small partial row per task and group crosses the network.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,4)"


def open_value() -> F.Column:
    """Open quantity times unit cost, exact; NULL when the cost is unknown."""
    return F.col("qty_open") * F.col("cost")


def _sum_value():
    return F.coalesce(F.sum(open_value()), F.lit(0)).cast(VALUE_TYPE).alias("open_value")


def backorder_aging_by_supplier(overdue: DataFrame) -> DataFrame:
    return overdue.groupBy("supplier_id").agg(
        F.count("*").alias("lines"),
        F.sum("qty_open").cast("decimal(38,2)").alias("open_qty"),
        _sum_value(),
        F.max("days_late").alias("max_days_late"),
        F.min("created_date").alias("oldest_created_date"))


def lateness_bucket(days_late: F.Column) -> F.Column:
    """Lateness bucket label of a positive number of days."""
    return (F.when(days_late <= 7, "001-007").when(days_late <= 30, "008-030")
            .when(days_late <= 90, "031-090").otherwise("091+"))


def aging_buckets_by_branch(overdue: DataFrame) -> DataFrame:
    return (overdue.withColumn("bucket", lateness_bucket(F.col("days_late")))
            .groupBy("branch_id", "bucket").agg(F.count("*").alias("lines"), _sum_value()))


def open_value_by_warehouse(overdue: DataFrame) -> DataFrame:
    return overdue.groupBy("branch_id", "warehouse_id").agg(
        F.count("*").alias("lines"), _sum_value(),
        F.count_distinct("item").alias("items"),
        F.count_distinct("supplier_id").alias("suppliers"))


def oldest_open_lines_per_supplier(overdue: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` latest-running lines of each supplier (a per-group top-k).

    ``row_number() <= n`` lets Spark insert a window group limit on both sides of the
    shuffle, so each input task forwards at most ``n`` rows per supplier and a hot
    supplier never brings all its lines into one task.
    """
    w = Window.partitionBy("supplier_id").orderBy(
        F.col("days_late").desc(), F.col("po_number").asc(), F.col("po_line").asc())
    return (overdue.select("supplier_id", "po_number", "po_line", "days_late", "qty_open",
                           "item")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("supplier_id", "rank", "po_number", "po_line", "days_late", "qty_open",
                    "item"))


def top_suppliers_by_open_value(overdue: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` suppliers with the largest open value (a top-k report)."""
    aging = backorder_aging_by_supplier(overdue).where(F.col("supplier_id").isNotNull())
    order = [F.col("open_value").desc(), F.col("supplier_id").asc()]
    top = aging.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "supplier_id", "open_value", "lines")


def approx_distinct_items_per_supplier(overdue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct items per supplier (relative error ``rsd``).

    The sketch of a supplier grows with its items up to a fixed size, so very many suppliers
    with a few items each take little memory. Items are hashed first, as sketches skip ''.
    """
    registers = min(max(ceil(2 * log2(1.04 / rsd)), 4), 21)  # as a power of two
    item = F.when(F.col("item").isNotNull(), F.xxhash64("item"))
    return overdue.groupBy("supplier_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, registers)).cast("double")
        .alias("items_estimate"),
        F.count("*").alias("lines"))


def approx_days_late_quantiles(overdue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of lateness per supplier, from a quantile sketch.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per group, so the
    partial summaries are combined after the shuffle; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy)
    return (overdue.groupBy("supplier_id")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("supplier_id", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_suppliers(overdue: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Suppliers holding at least ``min_share`` of all current overdue lines.

    Counts per supplier are exact: a grouped count is combined map-side and its result
    has one row per supplier, so the total is a sum over that small table; the one-row
    total is broadcast back on a constant key (the shuffle of ``per`` is reused).
    """
    per = overdue.groupBy("supplier_id").agg(F.count("*").alias("_n"))
    total = per.agg(F.sum("_n").alias("_total")).withColumn("_k", F.lit(1))
    return (per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("supplier_id", (F.col("_n") / F.col("_total")).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))


def suppliers_without_master(overdue: DataFrame, master: DataFrame) -> DataFrame:
    """Suppliers of overdue lines that the master lacks.

    Lines are totalled first, so a supplier with very many of them is one row in the join.
    """
    per_supplier = overdue.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"), F.count("*").alias("lines"))
    return per_supplier.join(master.select("supplier_id").distinct(), "supplier_id", "left_anti")


def buyers_without_account(overdue: DataFrame, master: DataFrame,
                           buyers: DataFrame) -> DataFrame:
    """Buyers on overdue lines or the supplier master who cannot send, with their lines."""
    on_lines = overdue.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id") \
        .agg(F.count("*").alias("lines"))
    assigned = (master.where(F.col("assigned_buyer_id").isNotNull())
                .select(F.col("assigned_buyer_id").alias("buyer_id")).distinct())
    named = on_lines.join(assigned, "buyer_id", "full")
    accounts = buyers.select("buyer_id", "buyer_email", "credential_ref",
                             F.lit(True).alias("_has"))
    problem = (F.when(F.col("_has").isNull(), "no_account")
               .when(F.col("buyer_email").isNull() | (F.col("buyer_email") == ""), "no_sender")
               .when(F.col("credential_ref").isNull() | (F.col("credential_ref") == ""),
                     "no_credential"))
    return (named.join(accounts, "buyer_id", "left")
            .select("buyer_id", problem.alias("problem"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))
            .where(F.col("problem").isNotNull()))


def backlog_trend(lines: DataFrame) -> DataFrame:
    """Overdue lines and open value known at the end of each extraction day.

    A line's latest extraction up to a day is its state that day. Each extraction holds
    from its day until the day of the line's next extraction, so the trend is a running
    sum of start (+) and end (-) events per day: one shuffle on the line key to find
    each next extraction, a partially aggregated sum per day, and a running total over
    the calendar of extraction days (one row per day, bounded by the date span).
    """
    from tardio.operators.lines import is_overdue
    from tardio.schemas import LINE_KEY
    value = F.coalesce(open_value(), F.lit(0)).cast("decimal(38,4)")
    states = lines.select(*LINE_KEY, "extracted_at", is_overdue().alias("_overdue"),
                          value.alias("_value")).distinct()
    w = Window.partitionBy(*LINE_KEY).orderBy("extracted_at")
    spans = (states.withColumn("_next", F.lead("extracted_at").over(w))
             .select(F.to_date("extracted_at").alias("_from"),
                     F.to_date("_next").alias("_to"), "_overdue", "_value")
             .where(F.col("_overdue") & (F.col("_to").isNull() | (F.col("_to") > F.col("_from")))))
    starts = spans.select(F.col("_from").alias("day"), F.lit(1).alias("_d_lines"),
                          F.col("_value").alias("_d_value"))
    ends = spans.where(F.col("_to").isNotNull()).select(
        F.col("_to").alias("day"), F.lit(-1).alias("_d_lines"), (-F.col("_value")).alias("_d_value"))
    per_day = starts.unionByName(ends).groupBy("day").agg(
        F.sum("_d_lines").alias("_d_lines"), F.sum("_d_value").alias("_d_value"))
    calendar = lines.select(F.to_date("extracted_at").alias("day")).distinct()
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(per_day, "day", "left")
            .select("day",
                    F.coalesce(F.sum("_d_lines").over(running), F.lit(0)).cast("bigint")
                    .alias("overdue_lines"),
                    F.coalesce(F.sum("_d_value").over(running), F.lit(0))
                    .cast("decimal(38,4)").alias("open_value")))
