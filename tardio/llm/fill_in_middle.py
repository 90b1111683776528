"""Rearranging documents so that a model learns to fill in a missing middle.

A text is a row of units: runs of the letters A to Z in either case, and single other
characters. Two cuts between units, drawn from a hash of the document's id, divide it into
prefix, middle and suffix. To turn a cut's rank among the units into a place in the text, the
units are held in an indexable skip list: every node of a lane carries how many units and how
many code points it covers, and express lanes cover more of them at a time. A search adds up
widths from the widest lane down until it stands exactly at the rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tardio.llm.hashing import text_bytes
from tardio.llm.storage import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SKIPPED = 16  # nodes of one lane that a node of the next lane covers
STRETCH = 1 << 16  # bytes


class Stretch:
    """Units that start in ``data[low:high]`` and the code points there, as counts.

    The lanes over single units are built when a search needs them, so only one stretch of a
    long text has them at a time.
    """

    def __init__(self, data: np.ndarray, low: int, high: int):
        part = data[low:high]
        self.point = (part & 0xC0) != 0x80
        letter = (data[max(low - 1, 0):high] | 32) - np.uint8(97) < 26
        before = letter[:-1] if low else np.append(False, letter[:-1])
        self.begin = self.point & ~(letter[-len(part):] & before)
        self.units, self.points = int(self.begin.sum()), int(self.point.sum())

    def lanes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Widths in units and code points of the nodes of every lane, single units first."""
        points = np.add.reduceat(self.point, np.flatnonzero(self.begin), dtype=np.int64)
        lanes = [(np.ones(len(points), np.int64), points)]
        while len(points) > SKIPPED:
            firsts = np.arange(0, len(points), SKIPPED)
            units, points = (np.add.reduceat(widths, firsts) for widths in lanes[-1])
            lanes.append((units, points))
        return lanes

    def place(self, rank: int) -> int:
        """Code points of the stretch before the unit of this ``rank``."""
        at = int(self.point[:np.argmax(self.begin)].sum())  # the end of an earlier unit
        node = 0
        for units, points in reversed(self.lanes()):
            while rank >= units[node]:
                rank, at, node = rank - int(units[node]), at + int(points[node]), node + 1
                if rank == 0:
                    return at
            node *= SKIPPED
        return at


def cut_places(data: np.ndarray, first: int, second: int) -> tuple[int, int, int]:
    """Number of units n of a text's UTF-8 bytes, and the code points before its two cuts.

    The cuts are at ranks ``first`` and ``second`` modulo n + 1, the smaller one first.
    """
    bounds = range(0, len(data), STRETCH)
    widths = [(s.units, s.points) for s in (Stretch(data, b, b + STRETCH) for b in bounds)]
    n = sum(units for units, _ in widths)

    def place(rank: int) -> int:
        at = 0
        for low, (units, points) in zip(bounds, widths, strict=True):
            if rank < units:
                return at + Stretch(data, low, low + STRETCH).place(rank)
            rank, at = rank - units, at + points
        return at

    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, place(low), place(high)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "low", "high")]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    data, ends = text_bytes(texts)
    found = [cut_places(data[a:b], h1, h2) for a, b, h1, h2 in zip(
        ends[:-1], ends[1:], first.to_pylist(), second.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["n", "low", "high"])


def _draws(doc_id: Column) -> list[Column]:
    """Four numbers from the hash of a document's id."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(documents: DataFrame, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Every document (``doc_id``, ``text``) as a training string with its middle last.

    Columns: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. About ``plain_percent`` of the documents keep their text, form ``plain``; of
    the others, ``suffix_first_percent`` start with the suffix (``spm``), the rest with the
    prefix (``psm``). An empty text, and one that holds a mark itself, is plain; so is a null
    text, which counts as empty. The same id is always cut at the same ranks; null ids share
    theirs. Repeated rows each get a row, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, third, fourth = _draws(F.col("doc_id"))
    cut = documents.select("doc_id", text.alias("text"), third.alias("h3"), fourth.alias("h4"),
                           _cuts(text, first, second).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col(
        "text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(F.col("h4") % 100 < suffix_first_percent, SUFFIX_FIRST
                                     ).otherwise(PREFIX_FIRST)
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", high + 1, F.lit(2**31 - 1)))
    cut = cut.withColumn("form", form)
    return cut.select(
        "doc_id", "cut.n", "form",
        F.when(F.col("form") != PLAIN, F.col("cut.low")).alias("prefix_chars"),
        F.when(F.col("form") != PLAIN, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == PLAIN, F.col("text"))
        .when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(one, three, two))
            .otherwise(F.concat(two, three, one)))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the training strings and of the texts
    rebuilt from them."""
    done = fill_in_middle(corpus_table(spark, folder, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256)
                       .alias("restored_sha256"))


REARRANGED_DOCUMENTS_SQL = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h,
         regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units
  FROM documents
), numbers AS (
  SELECT *, len(units) AS n, ('0x' || h[1:8])::BIGINT AS h1, ('0x' || h[9:16])::BIGINT AS h2,
         ('0x' || h[17:24])::BIGINT AS h3, ('0x' || h[25:32])::BIGINT AS h4
  FROM drawn
), parts AS (
  SELECT *, array_to_string(units[1:least(h1 % (n + 1), h2 % (n + 1))], '') AS prefix,
         array_to_string(units[least(h1 % (n + 1), h2 % (n + 1)) + 1:
                               greatest(h1 % (n + 1), h2 % (n + 1))], '') AS middle,
         array_to_string(units[greatest(h1 % (n + 1), h2 % (n + 1)) + 1:], '') AS suffix,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h3 % 100 >= 90 THEN 'plain'
              WHEN h4 % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM numbers
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END)
         AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
