"""Secrets in texts: fixed credential shapes, and strings that pass randomness tests.

Everything runs as Spark expressions. Three fixed shapes are always reported. Any other
long unbroken string is a candidate: its encoding (hex, base 32 or base 64) is inferred from
its characters, and a test battery asks whether it looks random in that alphabet: a
chi-squared test of uniform symbols, a runs test about the alphabet's middle, and the
serial correlation of neighbouring symbols. A string that passes all three is weighed
against a model of names, paths and numbers, in which letters are as frequent as in running
text and seldom change with digits or between cases. The ratio of the two likelihoods bounds
the chance that a natural string looks so random, so it is a p-value for any encoding and
length. Over all candidates of the corpus a Benjamini-Hochberg threshold keeps the expected
share of false findings below a limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardio.llm.storage import corpus_table, stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])"
KINDS = ["assign", "access", "hex", "random"]  # order of spans with the same start
HEX_SYMBOLS = "0123456789abcdef"
BASE32_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1,
           6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1]  # percent of running text, A to Z
#: How natural strings go on after an upper-case letter, a lower-case one, a digit, a mark, and
#: at the start: the chance of each of the four kinds.
GOES_ON = [[0.45, 0.45, 0.04, 0.06], [0.04, 0.90, 0.02, 0.04], [0.06, 0.06, 0.75, 0.13],
           [0.20, 0.55, 0.20, 0.05], [0.25, 0.50, 0.20, 0.05]]
UNLIKELY = 3.3  # standard deviations from a random string, for runs and serial correlation
UNEVEN = 5.0  # for the chi-squared test, whose tail is longer
BLOCK = 256  # matches of a text that are handled together
_SPAN = "struct<start:bigint,end:bigint,found:string>"


def _fold_in_blocks(items: Column, step, kind: str) -> Column:
    """The values of type ``kind`` that ``step`` adds to ``out`` while it folds over ``items``.

    ``step`` takes and returns a struct of ``at`` (a position) and ``out``. An array is copied
    when it grows, so every block of items fills a short one of its own.
    """
    def state(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))

    def over_block(acc: Column, block: Column) -> Column:
        done = F.aggregate(block, state(acc["at"]), step)
        return F.get(F.transform(F.array(done), lambda d: F.struct(
            d["at"].alias("at"), F.concat(acc["out"], F.array(d["out"])).alias("out"))), 0)

    def fold(all_items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        start = F.struct(F.lit(0).cast("long").alias("at"),
                         F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(F.transform(firsts, lambda i: F.slice(all_items, i, F.lit(BLOCK))),
                           start, over_block, lambda acc: F.flatten(acc["out"]))

    return F.get(F.transform(F.array(items), fold), 0)


def _spans(text: Column, pattern: str) -> Column:
    """(start, end, found) in code points of the leftmost non-overlapping matches.

    The text splits at the matches, so positions are running sums of the lengths of the
    parts between them and of the matches.
    """
    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.when(text.rlike(pattern), _fold_in_blocks(pairs, step, _SPAN)
                  ).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _natural_chances() -> Column:
    """Logarithms of the chance of each base-64 symbol after each kind, kind by kind."""
    # A tenth is spread evenly, for languages and abbreviations with other letters.
    letters = [0.9 * x / sum(LETTERS) + 0.1 / 26 for x in LETTERS]
    within = [letters, letters, [0.1] * 10, [0.5] * 2]
    return F.array(*[F.lit(math.log(chance * x)) for kinds in GOES_ON
                     for chance, symbols in zip(kinds, within, strict=True) for x in symbols])


def _kind(code: Column) -> Column:
    return (F.when(code < 26, 0).when(code < 52, 1).when(code < 62, 2).otherwise(3))


def natural_p_value(token: Column) -> Column:
    """Bound on the chance that a natural string looks as random as ``token``; 1 if a test fails."""
    bare = F.translate(token, "-_", "+/")
    symbols = (F.when(token.rlike("^[0-9a-fA-F]+$"), HEX_SYMBOLS)
               .when(token.rlike("^[A-Z2-7]+$"), BASE32_SYMBOLS).otherwise(BASE64_SYMBOLS))
    plain = F.when(symbols == HEX_SYMBOLS, F.lower(bare)).otherwise(bare)
    parts = F.struct(plain.alias("t"), symbols.alias("symbols"), bare.alias("bare"))

    def coded(text: Column, symbols: Column) -> Column:
        return F.transform(F.filter(F.split(text, ""), lambda c: c != ""),
                           lambda c: F.instr(symbols, c) - 1)

    def battery(p: Column) -> Column:
        k, n = F.length(p["symbols"]).cast("double"), F.length(p["t"]).cast("double")
        return F.struct(k.alias("k"), n.alias("n"), coded(p["t"], p["symbols"]).alias("codes"),
                        coded(p["bare"], F.lit(BASE64_SYMBOLS)).alias("read"))

    def chances(b: Column) -> Column:
        k, n, codes = b["k"], b["n"], b["codes"]
        middle = (k - 1) / 2
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(
            F.filter(codes, lambda d: d == c)).cast("double"))
        chi = k / n * F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) - n
        uneven = (chi - (k - 1)) / F.sqrt(2 * (k - 1))
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"),
                             F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle)
                             * (p["b"] - middle)) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        natural = F.aggregate(
            b["read"], F.struct(F.lit(4).alias("kind"), F.lit(0.0).alias("log")),
            lambda a, c: F.struct(_kind(c).alias("kind"), (a["log"] + F.get(
                _natural_chances(), a["kind"] * 64 + c)).alias("log")), lambda a: a["log"])
        failed = (F.abs(runs) > UNLIKELY) | (F.abs(serial) > UNLIKELY) | (uneven > UNEVEN)
        return F.when(failed, 1.0).otherwise(F.exp(F.least(natural + n * F.log(k), F.lit(0.0))))

    return F.get(F.transform(F.transform(F.array(parts), battery), chances), 0)


def discovery_threshold(p_values: DataFrame, false_share: float) -> float:
    """Largest p-value to accept so that at most ``false_share`` of findings are false.

    p-values are counted in bins of a tenth of a power of ten (each taken at its upper
    edge, which errs on the safe side), so one small table is ranked, whatever the corpus.
    """
    top = 300
    bins = (p_values.select(F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-300)))),
                                    F.lit(top)).cast("int").alias("bin"))
            .groupBy("bin").agg(F.count("*").alias("n")))
    ranked = bins.select("bin", F.sum("n").over(Window.orderBy(F.desc("bin"))).alias("accepted"),
                         F.sum("n").over(Window.partitionBy()).alias("all"))
    good = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("all")
                        <= false_share * F.col("accepted"))
    least = good.agg(F.min("bin")).first()[0]
    return -1.0 if least is None else math.pow(10, -least / 10)


def scan_secrets(documents: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``doc_id`` and ``spans``: array of (start, kind, end) structs in order, per document.

    Positions are code points, end exclusive. ``kind`` is an index into ``KINDS``. A null
    or empty text has no spans; repeated rows each get a row; other columns are ignored. A
    random string inside a span of a fixed shape is not reported again.
    """
    text = F.coalesce("text", F.lit(""))

    def of_kind(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            s["end"].alias("end")))

    assigned = F.filter(_spans(text, ASSIGN), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    found = documents.select(
        "doc_id",
        F.concat(of_kind(assigned, "assign"), of_kind(_spans(text, ACCESS), "access"),
                 of_kind(_spans(text, HEX), "hex")).alias("fixed"),
        F.transform(_spans(text, CANDIDATE), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            natural_p_value(s["found"]).alias("p"))).alias("candidates"))
    found = stored(found.withColumn("candidates", F.filter("candidates", lambda c: ~F.exists(
        "fixed", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))))
    limit = discovery_threshold(
        found.select(F.explode("candidates.p").alias("p")), false_share)
    random = F.filter("candidates", lambda c: c["p"] <= limit)
    return found.select("doc_id", F.array_sort(F.concat("fixed", of_kind(random, "random")))
                        .alias("spans"))


def _span_list(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts per fixed shape, a digest of their spans, and the list of all spans."""
    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return scanned.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                          count(2).alias("n_hex"),
                          F.sha2(_span_list(fixed), 256).alias("base_sha256"),
                          _span_list(F.col("spans")).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    def step(acc: Column, s: Column) -> Column:
        fresh = (s["start"] >= acc["at"]) & ((s["start"] > acc["at"]) | (acc["at"] == 0))
        gap = F.struct(acc["at"].alias("start"), s["start"].alias("end"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            fresh, F.concat(acc["out"], F.array(gap))).otherwise(acc["out"]).alias("out"))

    def cut(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, start.cast("int") + 1, (end - start).cast("int"))

    def kept(gaps: Column) -> Column:
        """The parts between secrets, cut out of the stretch of text that holds a block of them."""
        low, high = F.get(gaps, 0)["start"], F.element_at(gaps, -1)["end"]
        return F.get(F.transform(F.array(cut(text, low, high)), lambda part: F.transform(
            gaps, lambda g: cut(part, g["start"] - low, g["end"] - low))), 0)

    def join(gaps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(gaps), F.lit(BLOCK))
        parts = F.flatten(F.transform(firsts, lambda i: F.get(F.transform(
            F.array(F.slice(gaps, i, F.lit(BLOCK))), kept), 0)))
        return F.concat(F.array_join(parts, mark), F.lit(mark))

    gaps = _fold_in_blocks(spans, step, "struct<start:bigint,end:bigint>")
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])).cast("int") + 1,
                       F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.get(F.transform(F.array(gaps), join), 0), rest)
                  ).otherwise(text)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the corpus, per document."""
    return secret_report(scan_secrets(corpus_table(spark, folder, "documents")))
