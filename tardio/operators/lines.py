"""Operators over backorder lines: current state, overdue filter, ordering and audits.

The mart emits a full extraction repeatedly, so one purchase-order line can appear
several times. ``current_lines`` keeps the latest extraction of each line; everything
that reports on open backorder starts from ``current_overdue_lines``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardio.operators.ordering import global_rank
from tardio.schemas import LINE_COLUMNS, LINE_KEY, LINE_ORDER


def overdue_predicate():
    """Open and late, as a filter: rows where either side is NULL are not kept.

    Written as plain comparisons so Spark can push it into the Parquet scan.
    """
    return (F.col("qty_open") > 0) & (F.col("days_late") > 0)


def is_overdue():
    """Open and late as a value that is never NULL (NULL, zero and negative fail),
    for use where the test is negated."""
    return F.coalesce(overdue_predicate(), F.lit(False))


def filter_overdue(lines: DataFrame) -> DataFrame:
    """Keep lines that are both open and late; repeated rows all stay."""
    return lines.where(overdue_predicate())


def current_lines(lines: DataFrame) -> DataFrame:
    """Latest extraction of each (po_number, po_line).

    Rows equal in key and ``extracted_at`` are exact copies, so the tie is harmless.
    Planned as a shuffle on the line key with a per-key top-1, which Spark also applies
    before the shuffle (window group limit), so repeated extractions are discarded
    map-side. Line keys are not skewed: a line has at most a handful of extractions.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("extracted_at").desc())
    return (lines.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_overdue_lines(lines: DataFrame) -> DataFrame:
    """Current lines that are open and late (the latest extraction decides).

    A row that is not overdue only shows that older extractions of its line are out of date,
    so nothing but its key and time goes through the shuffle.
    """
    others = [c for c in lines.columns if c not in (*LINE_KEY, "extracted_at")]
    slim = lines.withColumns({c: F.when(overdue_predicate(), F.col(c)) for c in others})
    return filter_overdue(current_lines(slim))


def filter_suppliers(lines: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Restrict to the listed supplier ids; an empty list keeps nothing."""
    ids = [int(i) for i in ids]
    if not ids:
        return lines.where(F.lit(False))
    return lines.where(F.col("supplier_id").isin(ids))


def with_line_rank(lines: DataFrame) -> DataFrame:
    """Add ``line_rank``: 1-based position in LINE_ORDER, NULLs first, code-point order."""
    order = [F.col(c).asc_nulls_first() for c in LINE_ORDER]
    return global_rank(lines, order, "line_rank")


def sort_backorder(lines: DataFrame) -> DataFrame:
    """Current overdue lines with their position in report order."""
    return with_line_rank(current_overdue_lines(lines)).select(*LINE_COLUMNS, "line_rank")


def duplicate_extraction_rows(lines: DataFrame) -> DataFrame:
    """Exact repeated rows of the extraction, identified by key and extraction time."""
    return (lines.groupBy(*LINE_COLUMNS).count().where(F.col("count") > 1)
            .select("po_number", "po_line", "extracted_at",
                    F.col("count").alias("copies")))


def reextracted_lines(lines: DataFrame) -> DataFrame:
    """Lines extracted at two or more distinct times, with received quantity first and last."""
    per_time = (lines.groupBy(*LINE_KEY, "extracted_at")
                .agg(F.first("qty_received", ignorenulls=False).alias("qty_received")))
    return (per_time.groupBy(*LINE_KEY)
            .agg(F.count("*").alias("extractions"),
                 F.min("extracted_at").alias("first_extracted_at"),
                 F.max("extracted_at").alias("last_extracted_at"),
                 F.min_by("qty_received", "extracted_at").alias("first_received"),
                 F.max_by("qty_received", "extracted_at").alias("last_received"))
            .where(F.col("extractions") >= 2))


def quantity_inconsistencies(lines: DataFrame) -> DataFrame:
    """Rows whose open quantity is missing, negative or not ordered minus received."""
    expected = F.col("qty") - F.col("qty_received")
    issue = (F.when(F.col("qty_open").isNull(), "missing")
             .when(F.col("qty_open") < 0, "negative")
             .when(F.col("qty").isNotNull() & F.col("qty_received").isNotNull()
                   & (F.col("qty_open") != expected), "mismatch"))
    flagged = lines.select(
        "po_number", "po_line", "extracted_at", issue.alias("issue"), "qty_open",
        expected.cast("decimal(18,2)").alias("expected_open"),
    ).where(F.col("issue").isNotNull())
    return flagged.dropDuplicates(["po_number", "po_line", "extracted_at"])


def supplier_name_variants(lines: DataFrame) -> DataFrame:
    """Suppliers whose rows carry two or more exact spellings, with rows per spelling."""
    counts = (lines.where(F.col("supplier_name").isNotNull())
              .groupBy("supplier_id", "supplier_name").agg(F.count("*").alias("rows")))
    w = Window.partitionBy("supplier_id")
    return (counts.withColumn("variants", F.count("*").over(w))
            .where(F.col("variants") >= 2))


def canonical_supplier_names(lines: DataFrame) -> DataFrame:
    """One display name per supplier: the spelling on most rows, ties to the least."""
    counts = (lines.where(F.col("supplier_name").isNotNull())
              .groupBy("supplier_id", "supplier_name").agg(F.count("*").alias("rows")))
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("supplier_name").alias("n")))
    return (counts.groupBy("supplier_id")
            .agg(best.alias("b"), F.count("*").alias("variants"))
            .select("supplier_id", F.col("b.n").alias("supplier_name"),
                    (-F.col("b.neg")).alias("rows"), "variants"))
