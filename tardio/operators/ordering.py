"""Global ordering without funnelling rows through one task."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a gap-free 1-based position of each row in ``order`` (which must be total).

    A window with no partition would sort every row in one task. Instead the rows are
    range-partitioned on the ordering (Spark samples the keys to balance the ranges,
    and a hot leading key is still split by the later keys), sorted inside each range,
    and numbered by ``monotonically_increasing_id``. The per-range row counts, one row
    per partition and so bounded by the partition count, give each range its offset
    and are broadcast back. The numbered rows are first written as a Parquet table, small as
    they are sorted, under the session's checkpoint folder, so that the counts and the rows
    come from the same partitioning.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tardio-ranked-{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn("_mid", F.monotonically_increasing_id())
     .withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT))
     .write.parquet(path))
    numbered = spark.read.parquet(path)
    counts = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_mid", "_pid", "_off"))


def ensure_checkpoint_dir(spark) -> str:
    """Return the session's checkpoint folder, choosing a scratch one only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is. A
    local session without the setting (tests, a laptop) gets a fresh folder under the
    system temporary directory; on a cluster the executors could not share that, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
