"""Writers: outbox table, per-message report files, send history.

Executors write every output directly; nothing is collected to the driver. Paths are
always arguments. A caller without a location of its own can use ``workspace`` to get a
fresh folder under the session's checkpoint directory (shared storage on a cluster).
"""

from __future__ import annotations

import contextlib
import itertools
import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tardio.operators.ordering import ensure_checkpoint_dir
from tardio.schemas import REPLY_COLUMN, REPORT_FIELDS

# CSV options that make a report file read back exactly: RFC 4180 quoting, no trimming
# of cell text on write; Spark writes '' as an empty quoted cell and NULL as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    # Only an unquoted empty cell is NULL; a quoted "" reads back as ''.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs, under the checkpoint directory."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tardio-{name}-{uuid.uuid4().hex}"


# Parquet checks the size of what it holds back every 100 rows or more. Message bodies can have
# 100 MB each, so tables of messages have it checked at every row, in row groups small enough for
# readers to hold one at a time.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "compression": "zstd",
}
MESSAGE_TASKS = 200


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_messages(messages: DataFrame, *key: str) -> DataFrame:
    """Deal messages over many tasks by ``key``, which is ``dispatch_id`` unless given.

    All messages of a large report carry its whole table and would otherwise lie side by side,
    so that whoever writes or sends them holds many large bodies at once. The number of tasks
    is given, as Spark would merge tasks whose bodies are small only while compressed.
    """
    return messages.repartition(MESSAGE_TASKS, *(key or ["dispatch_id"]))


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages with their bodies at ``path`` and return the table read back.

    They are spread again after reading, as Spark reads many small files in one task.
    """
    return spread_messages(write_table(spread_messages(messages), path,
                                       options=LARGE_ROW_OPTIONS))


# ---- report files -------------------------------------------------------------------

REPORT_FILE_DDL = (
    "created_date date, po_number bigint, order_ref string, item string, "
    "description string, edp string, po_line bigint, qty decimal(18,2), "
    "qty_received decimal(18,2), qty_open decimal(18,2), unit string, ship_date date, "
    "days_late bigint, new_commit_date string, dispatch_id string"
)


REPORT_FILE = "report.csv"
RECORDS_PER_BATCH = 1000


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it themselves, or None if its store is no mounted one."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getUri().getScheme() != "file":
        return None
    return store.makeQualified(p).toUri().getPath()


def export_reports(report_lines: DataFrame, path: str, copies: DataFrame | None = None) -> None:
    """Write one CSV file per ``dispatch_id`` under ``path/dispatch_id=<id>/``.

    Each file has a header row, the 13 report columns in report order and the blank
    reply column last, rows ordered by supplier name, creation date, order, line and
    item (NULLs first). Rows are hash-partitioned by message so each message's file is
    written by exactly one task, and sorted inside the partition; the task streams
    the sorted rows, so a large report costs time in its task but no memory.
    ``report_lines`` must hold ``dispatch_id``, ``line_supplier_name`` and the 13
    report columns; ids are hashes, which can name folders as they are.

    On a mounted store the tasks write the files themselves: Spark's writer starts several
    processes for every file there, to set its permissions, which takes far longer than
    writing a report. Only there can further messages get a copy of a file: ``copies`` names
    them by ``dispatch_id`` and the message whose file they share by ``copy_of``.
    """
    spark = report_lines.sparkSession
    order = ["dispatch_id", "line_supplier_name", "created_date", "po_number", "po_line",
             "item"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [*REPORT_FIELDS, REPLY_COLUMN[0]]
    rows = (report_lines
            .repartition(parts, "dispatch_id")
            .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
            .withColumn(REPLY_COLUMN[0], F.lit("")).select(*columns, "dispatch_id"))
    folder = mounted_folder(spark, path)
    if folder is None:
        if copies is not None:
            raise ValueError(f"tasks cannot copy files under {path}")
        rows.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS) \
            .partitionBy("dispatch_id").csv(path)
        return
    os.makedirs(folder)
    record = F.to_csv(F.struct(*columns), CSV_WRITE_OPTIONS).cast("binary")
    (rows.select("dispatch_id", record.alias("record"))
     .mapInArrow(_report_writer(folder, ",".join(columns).encode()), "dispatch_id string")
     .write.format("noop").mode("overwrite").save())
    if copies is not None:
        (copies.select("dispatch_id", "copy_of").repartition(parts, "dispatch_id")
         .mapInArrow(_report_copier(folder), "dispatch_id string")
         .write.format("noop").mode("overwrite").save())
    with open(f"{folder}/_SUCCESS", "wb"):
        pass


def _report_writer(folder: str, header: bytes) -> Callable:
    """A task's function that writes the records of each message, which come together."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (pair for b in batches for pair in zip(*[c.to_pylist() for c in b.columns]))
        for dispatch_id, report in itertools.groupby(records, key=lambda pair: pair[0]):
            with _whole_report(folder, dispatch_id) as f:
                f.write(header + b"\n")
                f.writelines(record + b"\n" for _, record in report)
        return iter(())
    return write


def _report_copier(folder: str) -> Callable:
    """A task's function that gives each message a copy of another one's report file."""
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dispatch_id, copy_of in (pair for b in batches
                                     for pair in zip(*[c.to_pylist() for c in b.columns])):
            with (open(f"{folder}/dispatch_id={copy_of}/{REPORT_FILE}", "rb") as report,
                  _whole_report(folder, dispatch_id) as f):
                shutil.copyfileobj(report, f)
        return iter(())
    return copy


@contextlib.contextmanager
def _whole_report(folder: str, dispatch_id: str) -> Iterator[BinaryIO]:
    """The report file of a message, which appears once it is complete.

    So a task that is stopped or runs twice never leaves a part of a report.
    """
    target = f"{folder}/dispatch_id={dispatch_id}"
    os.makedirs(target, exist_ok=True)
    unfinished = f"{target}/.{uuid.uuid4().hex}"
    with open(unfinished, "wb") as f:
        yield f
    os.replace(unfinished, f"{target}/{REPORT_FILE}")


def read_message_reports(messages: DataFrame, path: str) -> DataFrame:
    """Each row of ``messages`` with every line that the report file of its message holds.

    The files are found by ``dispatch_id``, so that nobody has to list all of them.
    """
    spark = messages.sparkSession
    folder = mounted_folder(spark, path)
    if folder is None:
        return messages.join(read_reports(spark, path), "dispatch_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in messages.dtypes)
    cells = F.from_csv(F.col("_record").cast("string"),
                       REPORT_FILE_DDL.removesuffix(", dispatch_id string"), CSV_READ_OPTIONS)
    return (messages.repartition(parts, "dispatch_id")
            .mapInArrow(_report_reader(folder), f"{kinds}, _record binary")
            .select(*messages.columns, cells.alias("_cells"))
            .select(*messages.columns, "_cells.*"))


def _report_reader(folder: str) -> Callable:
    """A task's function that adds the records of its report file to each message."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("dispatch_id")).to_pylist()
            files = [f"{folder}/dispatch_id={i}/{REPORT_FILE}" for i in ids]
            found = ((row, record) for row, file in enumerate(files)
                     for record in _csv_records(file))
            while some := list(itertools.islice(found, RECORDS_PER_BATCH)):
                rows, records = zip(*some)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(records, pa.binary())],
                    names=[*batch.schema.names, "_record"])
    return read


def _csv_records(path: str) -> Iterator[bytes]:
    """The records of a CSV file after its header; a quoted cell can hold line breaks."""
    with open(path, "rb") as f:
        next(f)
        record, quoted = [], False
        for text in f:
            record.append(text)
            quoted ^= text.count(b'"') % 2 == 1
            if not quoted:
                yield b"".join(record)[:-1]
                record = []


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read report files back, ``dispatch_id`` taken from the folder name as text.

    There is one folder per message, so the file index lists thousands of folders.
    Spark lists them in a job with one task per folder by default; here the listing
    job gets a few tasks per core instead, each listing many folders, which removes
    the per-task overhead. The index is built when the DataFrame is created, so the
    setting is restored right after.
    """
    previous = spark.conf.get(_LISTING_PARALLELISM, None)
    spark.conf.set(_LISTING_PARALLELISM, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return (spark.read.schema(REPORT_FILE_DDL).options(**CSV_READ_OPTIONS)
                .option("basePath", path).csv(path))
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_PARALLELISM)
        else:
            spark.conf.set(_LISTING_PARALLELISM, previous)


# ---- send history -------------------------------------------------------------------

def append_send_history(rows: DataFrame, path: str, dry_run: bool = True) -> int:
    """Append history rows at ``path`` and return how many were appended.

    Never deduplicates (a rerun appends again). A dry run writes nothing and returns 0.
    The count comes from an observation on the write itself, not a second pass.
    """
    if dry_run:
        return 0
    obs = Observation("send_history_append")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


# ---- atomically replaced tables -----------------------------------------------------

def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the new content of the table at ``root``, atomically.

    Each attempt writes to a folder of its own under ``root/data``; only after that write
    has committed is a record naming the folder written under ``root/commits``. Readers
    (``read_replaced_table``) take the highest committed version, so they see either the
    old or the new content, never a partial one, and an attempt that was stopped is no
    obstacle to the next. Older versions are kept.
    """
    spark = df.sparkSession
    version, attempt = _latest_version(spark, root)[0] + 1, uuid.uuid4().hex
    df.write.parquet(f"{root}/data/{attempt}")
    spark.createDataFrame([(version, attempt)], "version bigint, folder string").write.json(
        f"{root}/commits/{attempt}")
    return read_replaced_table(spark, root)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and folder of the version in force; number 0 if there is none."""
    if not path_exists(spark, f"{root}/commits"):
        return 0, ""
    latest = spark.read.schema("version bigint, folder string").json(f"{root}/commits/*") \
        .agg(F.max(F.struct("version", "folder"))).first()[0]
    return (latest.version, latest.folder) if latest else (0, "")


def read_replaced_table(spark: SparkSession, root: str) -> DataFrame:
    version, attempt = _latest_version(spark, root)
    if version == 0:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/data/{attempt}")
