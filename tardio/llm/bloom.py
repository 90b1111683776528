"""Blocked Bloom filters as small tables, to sort out rows that cannot find a partner in a join.

A filter is a table of 64-bit words. A key has one word and five bits in it, so a test reads
one row. The number of words follows the number of keys, up to a limit that lets the filter
always be broadcast; beyond it more rows pass, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 5  # about one in a hundred other keys passes
MOST_WORDS = 1 << 21  # 16 MB of words, for ten million keys
_BITS_PER_KEY = 5


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for k in range(_BITS_PER_KEY):
        place = F.shiftrightunsigned(h, 6 * k + 30).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(h, F.lit(words)).cast("int"), bits


def possible_keys(rows: DataFrame, key: str, keys: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``rows`` with ``possible``: false where column ``key`` is surely not among those of ``keys``.

    A null key is never possible.
    """
    words = min(max(keys.count() // KEYS_PER_WORD, 1), most_words)
    word, bits = _word_and_bits(F.col(key), words)
    table = (keys.select(word.alias("_word"), bits.alias("_set")).groupBy("_word")
             .agg(F.bit_or("_set").alias("_set")))
    passes = F.col("_set").bitwiseAND(bits) == bits
    return (rows.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
            .withColumn("possible", F.coalesce(passes, F.lit(False)) & F.col(key).isNotNull())
            .drop("_word", "_set"))
