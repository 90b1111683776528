"""Toxicity of texts by a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digits put back to the letters they
stand for, and everything else a space. The lexicon holds word beginnings and whole words that
toxic documents use more often, each with its log-odds as weight, and exception phrases: two
words that belong together in harmless texts and cancel a match inside. An Aho-Corasick
automaton finds all entries of a text in one pass. The weights found, per word of the text, give
the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.storage import corpus_table, stored

#: Cyrillic and Greek letters, digits and signs, and the Latin letters they can stand for.
LOOK_ALIKES = "авеёіјкмнорсѕтухαεικνορτυχ0134579@$"
LETTERS = "abeeijkmhopcstyxaeiknoptuxoieastgas"
STEM_SIZES = (4, 5, 6, 7, 8)
LONGEST_WORD = 12
SAMPLED_ROWS = 10_000  # of each label, to learn from
LEXICON_SIZE = 20_000
EVIDENCE = 16.0  # likelihood-ratio statistic of an entry; chance reaches it once in 16,000
LEAST_WEIGHT = 1.5  # toxic documents use an entry at least 4.5 times as often
ONE_WORD = 0.9  # share of a stem's documents that one longer entry has: the stem adds nothing
SEEN_HARMLESS = 3  # documents that make a phrase an exception


def fold(text: Column) -> Column:
    """Words of letters with one space around each."""
    letters = F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOK_ALIKES, LETTERS)
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(letters, F.lit(" ")),
                                                        r"[^\p{L}]+", " ")))


@dataclass
class ToxicityModel:
    """``weights``: entries with a space before and, if the word ends there, after them."""
    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)  # " one two "
    bias: float = 0.0
    slope: float = 1.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None, phrase.index(" ", 1)))
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight, 0))
        automaton.make_automaton()
        return automaton

    def matches(self, folded: str) -> dict[int, float]:
        """Weight of every word that has one, by the place of the space before the word."""
        found: dict[int, float] = {}
        excepted = set()
        for end, (length, weight, second) in self.automaton.iter(folded) if self.weights else ():
            start = end - length + 1
            if weight is None:
                excepted |= {start, start + second}
            else:
                found[start] = weight  # longer entries of a word end later and replace shorter ones
        return {start: weight for start, weight in found.items() if start not in excepted}

    def density(self, folded: str) -> float:
        words = max(folded.count(" ") - 1, 1)
        return float(np.log1p(100 * sum(self.matches(folded).values()) / words))


def _log_odds(toxic: Column, harmless: Column, totals: dict[int, int]) -> Column:
    return (F.log((toxic + 0.5) / (totals[1] + 1)) - F.log((harmless + 0.5) / (totals[0] + 1)))


def _counted(terms: DataFrame) -> DataFrame:
    """In how many toxic and harmless documents each ``term`` occurs."""
    return terms.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("a"),
                                     F.count_if(F.col("toxic") == 0).alias("b"))


def _stems(words: Column, size: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.length(w) >= size),
                       lambda w: F.concat(F.lit(" "), F.left(w, F.lit(size))))


def learn_lexicon(sample: DataFrame, totals: dict[int, int]) -> dict[str, float]:
    """Weights of the entries that tell toxic from harmless texts beyond chance."""
    words = F.array_distinct(F.split(F.trim("folded"), " "))
    stems = [_stems(words, size) for size in STEM_SIZES]
    whole = F.transform(F.filter(words, lambda w: F.length(w).between(2, LONGEST_WORD)),
                        lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    terms = sample.select("toxic", F.explode(F.array_distinct(F.concat(*stems, whole))).alias("term"))
    odds = _log_odds(F.col("a"), F.col("b"), totals)
    base = (totals[1] + 0.5) / (totals[0] + totals[1] + 1)
    seen = F.col("a") + F.col("b")
    evidence = 2 * sum(F.when(n > 0, n * F.log(n / (seen * p))).otherwise(0.0)
                       for n, p in ((F.col("a"), base), (F.col("b"), 1 - base)))
    rows = (_counted(terms).select("term", "a", odds.alias("weight"), evidence.alias("evidence"))
            .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= EVIDENCE))
            .orderBy(F.desc("evidence"), "term").limit(LEXICON_SIZE).collect())
    seen_toxic = {r.term: r.a for r in rows}
    one_word = {r.term[:size + 1] for r in rows for size in STEM_SIZES if size + 1 < len(r.term)
                and r.a >= ONE_WORD * seen_toxic.get(r.term[:size + 1], math.inf)}
    return {r.term: r.weight for r in rows if r.term not in one_word}


def learn_exceptions(sample: DataFrame, weights: dict[str, float], totals: dict[int, int]) -> list[str]:
    """Pairs of neighbouring words, one with a weight, that are no sign of toxicity."""
    model = sample.sparkSession.sparkContext.broadcast(ToxicityModel(weights))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["folded"], strict=True):
                text, found = text.as_py(), set()
                for start in model.value.matches(text):
                    end = text.index(" ", start + 1)
                    if start:
                        found.add(text[text.rindex(" ", 0, start):end + 1])
                    if end + 1 < len(text):
                        found.add(text[start:text.index(" ", end + 1) + 1])
                yield pa.RecordBatch.from_pydict({
                    "toxic": pa.repeat(toxic, len(found)), "term": pa.array(found, pa.string())})

    pairs = _counted(sample.select("toxic", "folded").mapInArrow(phrases, "toxic int, term string"))
    rows = (pairs.where((F.col("b") >= SEEN_HARMLESS) & (_log_odds(F.col("a"), F.col("b"), totals) <= 0))
            .orderBy(F.desc("b"), "term").limit(LEXICON_SIZE).collect())
    return [r.term for r in rows]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a lightly regularised logistic regression, by Newton's method."""
    rows = np.column_stack([np.ones(len(x)), x])
    found = np.zeros(2)
    ridge = np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(rows @ found)))
        slope = rows.T @ (weight * (y - p)) - ridge @ found
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge
        found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(found[0]), float(found[1])


def train_toxicity(texts: DataFrame, labels: DataFrame, rows: int = SAMPLED_ROWS) -> ToxicityModel:
    """Learn from texts (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``, 1 or 0).

    About ``rows`` documents of each label are used, or all if there are no more; the bound
    keeps the fit cheap on any corpus. Rows without an id or a label are ignored, and a null
    text is empty. Without labels every text scores one half.
    """
    usable = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .join(texts.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct())
    sizes = {r.toxic: r.n for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return ToxicityModel({})
    share = {label: min(1.0, rows / n) for label, n in sizes.items()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    wanted = F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    chosen = F.broadcast(usable.where(drawn < wanted))  # about 2 * rows ids
    sample = stored(texts.select("doc_id", "text").join(chosen, "doc_id")
                    .select("toxic", fold(F.col("text")).alias("folded")).distinct())
    counted = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    totals = {label: counted.get(label, 0) for label in (0, 1)}
    weights = learn_lexicon(sample, totals)
    model = ToxicityModel(weights, learn_exceptions(sample, weights, totals))
    fit = sample.select("toxic", _density(sample.sparkSession, model)(F.col("folded")).alias("x")).toPandas()
    per_row = fit["toxic"].map({label: 1 / s for label, s in share.items()}).to_numpy(float)
    model.bias, model.slope = _fit_logistic(fit["x"].to_numpy(), fit["toxic"].to_numpy(), per_row)
    return model


def _density(spark: SparkSession, model: ToxicityModel):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def density(folded: pa.Array) -> pa.Array:
        return pa.array([shared.value.density(text.as_py()) for text in folded], pa.float64())
    return density


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts`` with a column ``score`` from 0 to 1, higher for likelier toxic ones.

    A null or empty text has no matches, so it scores as any text without one. Repeated rows
    each keep their row; a column of ``texts`` named ``score`` is replaced.
    """
    density = _density(texts.sparkSession, model)(fold(F.col("text")))
    return texts.withColumn("score", 1 / (1 + F.exp(-(model.bias + model.slope * density))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = corpus_table(spark, folder, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = train_toxicity(documents.where("NOT held_out"), corpus_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
