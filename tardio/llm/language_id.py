"""Language of texts from several kinds of evidence, fused by Bayes' rule.

* the text: likelihood of its byte trigrams under each language, learned from labelled texts;
* the language that the page or record declares, as reliable as it proves on the corpus;
* the host: how often each language occurs there, smoothed towards its domain, that towards
  its address suffix, and that towards the whole corpus, so a host with few texts says little.

A model of trigrams drawn evenly competes with the languages; a text that it explains best,
or that has no trigram at all, is in no known language (``und``). That is rare, so a few
odd trigrams in a short text are not enough for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.storage import corpus_table, stored

BUCKETS = 1 << 14
UNKNOWN = "und"
LANGUAGE_ROWS = 10_000  # texts that a language is learned from; all if it has fewer
UNKNOWN_SHARE = 0.001  # of texts, expected before looking at them
HOST_WEIGHT = 20.0  # texts that the level above counts for
TRIGRAM_WEIGHT = 1 / 3  # each letter lies in three trigrams
_BLOCK = 1 << 20


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all trigrams, in blocks of bounded size."""
    for at in range(0, len(text), _BLOCK):
        b = np.frombuffer(text[at:at + _BLOCK + 2].lower().encode("utf-8", "replace"), np.uint8)
        b = b.astype(np.uint32)
        if len(b) > 2:
            yield (b[:-2] * 40503 + b[1:-1] * 9973 + b[2:] * 131) % BUCKETS


@dataclass
class TrigramModel:
    languages: list[str]
    log_probability: np.ndarray  # one row per language and a last one for no language

    def score(self, text: str | None) -> list[float]:
        total = np.zeros(len(self.languages) + 1)
        for grams in _trigrams(text or ""):
            counts = np.bincount(grams, minlength=BUCKETS)
            total += self.log_probability @ counts
        return list(total * TRIGRAM_WEIGHT)


def train_trigrams(labelled: DataFrame, rows: int = LANGUAGE_ROWS) -> TrigramModel:
    """Fit trigram frequencies on about ``rows`` of the labelled texts (``text``, ``lang``) of
    each language, or on all if it has no more.

    The bound keeps the fit cheap on any corpus; rows are chosen by a hash of their text.
    Rows without text or label are ignored. Languages are all labels that remain.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    shares = usable.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = (usable.join(F.broadcast(shares), "lang").where(drawn < F.col("share"))
              .select("text", "lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in _trigrams(text):
                    total += np.bincount(grams, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (sample.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages) + 1, BUCKETS), 0.1)
    at = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    table[at, counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.int64)
    table[-1] = 1
    return TrigramModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def _softmax(logs: Column) -> Column:
    top = F.array_max(logs)
    parts = F.transform(logs, lambda x: F.exp(x - top))
    return F.get(F.transform(F.array(parts), lambda p: F.transform(
        p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b))), 0)


def _sums(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per key, the expected number of texts in each language (an array column ``n``)."""
    sums = rows.groupBy(*keys).agg(*[F.sum(F.get("posterior", F.lit(i))).alias(f"_{i}")
                                     for i in range(n)])
    return sums.select(*keys, F.array(*[F.coalesce(f"_{i}", F.lit(0.0)) for i in range(n)])
                       .alias("n"))


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _smoothed(counts: Column, prior: Column) -> Column:
    size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda c, p: (c + HOST_WEIGHT * p) / (size + HOST_WEIGHT))


def host_priors(scored: DataFrame, n: int) -> DataFrame:
    """Language shares of every ``host``, smoothed level by level."""
    flat = F.array_repeat(F.lit(1.0 / n), n)
    levels = [["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]]
    hosts = _sums(scored, levels[-1], n)
    summed = hosts.withColumnRenamed("n", "posterior")
    total = _sums(summed.withColumn("all", F.lit(0)), ["all"], n).select(
        _smoothed(F.col("n"), flat).alias("prior")).first()
    prior = F.array(*[F.lit(p) for p in (total[0] if total else [1.0 / n] * n)])
    above = _sums(summed, levels[0], n).select(
        *levels[0], _smoothed(F.col("n"), prior).alias("prior"))
    for keys, counted in ((levels[1], _sums(summed, levels[1], n)), (levels[2], hosts)):
        above = counted.join(above, keys[:-1]).select(
            *keys, _smoothed(F.col("n"), F.col("prior")).alias("prior"))
    return above.select("host", "prior")


def identify_languages(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """``id``, ``language`` and ``confidence`` of every row of ``texts``.

    ``texts`` has ``id``, ``text``, ``declared`` (a language code or null) and ``host`` (or
    null). A null or empty text is ``und`` with confidence 1. Repeated rows each get a row
    and count as evidence each; other columns are ignored.
    """
    n = len(model.languages)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihoods(batch: pd.Series) -> pd.Series:
        return batch.map(shared.value.score)

    host = F.coalesce("host", F.lit(""))
    known = F.array(*[F.lit(x) for x in model.languages])
    code = F.lower(F.regexp_extract("declared", "^[A-Za-z]+", 0))
    scored = stored(texts.select(
        "id", host.alias("host"), F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0).alias("domain"),
        F.regexp_extract(host, r"\.([^.]*)$", 1).alias("suffix"),
        F.when(F.array_contains(known, code), code).otherwise("").alias("declared"),
        likelihoods(F.coalesce("text", F.lit(""))).alias("logs")))
    # A text counts for the priors if a language explains it better than chance does.
    by_chance = F.get("logs", F.lit(n))
    told = (by_chance != 0) & (by_chance + float(np.log(UNKNOWN_SHARE))
                               < F.array_max(F.slice("logs", 1, n)))
    evidence = (scored.where(told)
                .withColumn("posterior", _softmax(F.slice("logs", 1, n))))
    # At most one row per known language and one for all else, so small at any scale.
    claims = _sums(evidence, ["declared"], n).collect()
    per_language = [sum(r["n"][i] for r in claims) for i in range(n)]
    reliability = F.create_map(*[x for r in claims for x in (F.lit(r["declared"]), F.array(*[
        F.lit(float(np.log((r["n"][i] + 1) / (per_language[i] + n + 1)))) for i in range(n)]))]
        ) if claims else F.create_map().cast("map<string,array<double>>")
    fused = (scored.join(host_priors(evidence, n), "host", "left")
             .withColumn("claim", F.coalesce(reliability[F.col("declared")], F.array_repeat(F.lit(0.0), n)))
             .withColumn("prior", F.coalesce("prior", F.array_repeat(F.lit(1.0 / n), n)))
             .withColumn("fused", _plus(_plus(F.slice("logs", 1, n), F.col("claim")),
                                       F.transform("prior", lambda p: F.log(p + 1e-6))))
             .withColumn("posterior", _softmax(F.col("fused"))))
    best = F.array_max("posterior")
    language = F.get(known, F.array_position("posterior", best).cast("int") - 1)
    return fused.select("id", F.when(told, language).otherwise(UNKNOWN).alias("language"),
                        F.when(told, best).otherwise(1.0).alias("confidence"))


def page_text(html: Column) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page."""
    model = train_trigrams(corpus_table(spark, folder, "documents"))
    pages = corpus_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), page_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", "://([^/?#:]*)", 1)).alias("host"))
    return identify_languages(pages, model).withColumnRenamed("id", "page_id")
