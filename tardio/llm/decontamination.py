"""Documents that contain benchmark passages, also with some words replaced.

Spaced seeds: a mask picks some of the words in a short window and ignores the others, so
a replaced word hides a passage only from the masks that pick it. Hashes of the picked
words are joined between documents and benchmark; around every hit the aligned words are
compared, and an overlap counts if enough of them agree. Only Spark expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.bloom import possible_keys
from tardio.llm.storage import corpus_table, stored

#: Each picks six words ("1") of a window; replaced words elsewhere in it do no harm.
MASKS = ["111111", "1101100101", "110010100101"]
#: For items of up to ``OVERLAP_WORDS``: as many replaced words as are allowed leave three in a row.
SHORT_MASK = "111"
WHOLE_WORDS = 5  # items of up to so many words must occur unchanged
OVERLAP_WORDS = 12  # aligned words to compare; a shorter item is compared whole
AGREEING_SHARE = 0.8


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words; case and punctuation do not matter."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(size: int) -> list[str]:
    """The masks that find an item of ``size`` words."""
    if size <= WHOLE_WORDS:
        return ["1" * size]
    return [SHORT_MASK] if size <= OVERLAP_WORDS else MASKS


def _seeds(rows: DataFrame, keep: list[str], at: str, masks: dict[str, Column]) -> DataFrame:
    """One row per mask and position: ``keep``, the position ``at`` and the hash ``seed``.

    ``masks`` says for each mask which rows it is for.
    Words are picked by index from one array while its positions are generated, all within
    one pass of compiled code; no window is copied.
    """
    placed = rows.select("*", F.posexplode("words").alias(at, "_word"))
    seeds = []
    for mask, wanted in masks.items():
        picked = [F.get("words", F.col(at) + i) for i, c in enumerate(mask) if c == "1"]
        seeds.append(F.when(wanted & (F.col(at) + len(mask) <= F.size("words")),
                            F.xxhash64(F.lit(int(mask, 2)), *picked)))
    return placed.select(*keep, at, F.explode(F.array(*seeds)).alias("seed")).where(
        "seed IS NOT NULL")


def _agreement(item: Column, doc: Column) -> Column:
    """Most agreeing words in any window of the aligned item and document words."""
    same = F.transform(item, lambda w, i: F.coalesce((w == F.get(doc, i)).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(item) - OVERLAP_WORDS + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(
        F.slice(same, s, F.lit(OVERLAP_WORDS)), F.lit(0), lambda a, b: a + b)))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``agreeing_words`` for each document and item that overlap.

    An overlap has ``AGREEING_SHARE`` of ``OVERLAP_WORDS`` aligned words equal (of all words
    of an item with fewer). Items of up to ``WHOLE_WORDS`` words overlap only as a whole. Null
    and empty texts overlap with nothing; repeated rows change nothing; other columns are
    ignored, and texts that share an id are looked at one by one. Only hashes and positions
    are joined; the words around a hit are read from its document afterwards.
    """
    items = (benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
             .where(F.size("words") > 0))
    size = F.least(F.size("words"), F.lit(OVERLAP_WORDS + 1))
    sizes = [r[0] for r in items.select(size).distinct().collect()] or [OVERLAP_WORDS + 1]
    masks = {m: size.isin([n for n in sizes if m in masks_for(n)])
             for m in sorted({m for n in sizes for m in masks_for(n)})}
    seeds = stored(_seeds(items, ["item_id"], "item_at", masks).distinct())
    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    docs = documents.select("doc_id", F.xxhash64("text").alias("row"),
                            word_hashes(F.col("text")).alias("words"))
    placed = _seeds(docs, ["doc_id", "row"], "doc_at", dict.fromkeys(masks, F.lit(True)))
    start = F.col("doc_at") - F.col("item_at")
    hits = (possible_keys(placed, "seed", seeds.select("seed").distinct()).where("possible")
            .join(seeds, "seed").select("doc_id", "row", "item_id", start.alias("start")).distinct())
    # The document's words in line with the item's; null where the document begins later.
    lead = F.array_repeat(F.lit(None).cast("long"), F.greatest(-F.col("start"), F.lit(0)))
    aligned = F.concat(lead, F.slice("words", F.greatest("start", F.lit(0)) + 1, F.lit(longest)))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("row") == F.col("_row"))
    hits = (docs.withColumnsRenamed({"doc_id": "_doc", "row": "_row"}).join(hits, same)
            .select("doc_id", "item_id", aligned.alias("aligned")))
    need = F.when(F.size("words") <= WHOLE_WORDS, F.size("words")).otherwise(
        F.ceil(F.least(F.size("words"), F.lit(OVERLAP_WORDS)) * AGREEING_SHARE))
    return (hits.join(items, "item_id")
            .withColumn("agreeing_words", _agreement(F.col("words"), F.col("aligned")))
            .where(F.col("agreeing_words") >= need)
            .groupBy("doc_id", "item_id").agg(F.max("agreeing_words").alias("agreeing_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the items concerned."""
    return benchmark_overlaps(corpus_table(spark, folder, "documents"),
                              corpus_table(spark, folder, "benchmark"))
