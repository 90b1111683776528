"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that its predecessor kept, and hands on the columns of
``documents``; the last returns packed pieces. Rows are told apart by a hash of id and text,
so null and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.decontamination import benchmark_overlaps
from tardio.llm.language_id import UNKNOWN, identify_languages, train_trigrams
from tardio.llm.near_duplicates import near_duplicate_groups
from tardio.llm.packing import pack_documents, read_tokenizer
from tardio.llm.repeats import document_key, text_checksum
from tardio.llm.secret_scan import redact, scan_secrets
from tardio.llm.storage import corpus_table, stored

SIMILAR_PERCENT = 80


ROW = "_row_hash"  # tells rows apart while a stage joins its findings to them


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``docs`` without the rows whose key is in ``column`` of ``found``."""
    return (docs.withColumn(ROW, row_key())
            .join(found.select(F.col(column).alias(ROW)).distinct(), ROW, "left_anti").drop(ROW))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language; empty ones are among them."""
    texts = docs.select(row_key().alias("id"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"))
    found = identify_languages(texts, train_trigrams(docs))
    return without(docs, found.where(F.col("language") == UNKNOWN), "id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, SIMILAR_PERCENT)
    first = groups.where("first").select(
        document_key().alias("_doc"), F.col("row").alias("_row")).distinct()
    marked = docs.withColumns({"_doc": document_key(), "_row": text_checksum()})
    return (marked.join(first, ["_doc", "_row"])
            .dropDuplicates(["_doc", "_row"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    overlaps = benchmark_overlaps(docs.select(row_key().alias("doc_id"), "text"),
                                  corpus_table(spark, sf_dir, "benchmark"))
    return without(docs, overlaps, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; no document goes."""
    scanned = scan_secrets(docs.select(row_key().alias("doc_id"), "text"))
    found = (scanned.where(F.size("spans") > 0)
             .select(F.col("doc_id").alias(ROW), F.col("spans").alias("_spans")).dropDuplicates([ROW]))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        redact(F.col("text"), F.col("_spans")))
    n_chars = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return (docs.withColumn(ROW, row_key()).join(found, ROW, "left").withColumn("text", text)
            .withColumn("n_chars", n_chars.cast("long")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into training sequences of related texts."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
