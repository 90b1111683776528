"""Language identification on held-out texts of made-up sentences."""

from __future__ import annotations

import random

from tardio.llm.language_id import identify_languages, train_trigrams

RNG = random.Random(2)
WORDS = {
    "en": "the of and that which with house river bright thing should would letter night".split(),
    "es": "los que una para con casa noche puede donde mejor ciudad español niño carta".split(),
    "de": "der und nicht eine mit haus nacht schön straße können würde zwischen brief ich".split(),
}


def sentence(lang, n):
    return " ".join(RNG.choice(WORDS[lang]) for _ in range(n))


def test_held_out_texts(spark):
    labelled = [(sentence(x, 30), x) for x in WORDS for _ in range(40)] + [(None, "en"), ("a", None)]
    model = train_trigrams(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == sorted(WORDS)
    truth = [RNG.choice(list(WORDS)) for _ in range(300)]
    rows = [(i, sentence(x, RNG.randrange(2, 40)), x if i % 5 else "en", f"www.{x}-site.{x}", "q")
            for i, x in enumerate(truth)]
    noise = "".join(chr(RNG.randrange(0x4e00, 0x9000)) for _ in range(300))
    rows += [(1000, None, "en", "a.es", ""), (1001, "", None, None, ""), (1002, noise, "en", None, ""),
             (1003, sentence("de", 200_000), "xx-YY", "", ""), (1003, "nicht", "de", None, "")]
    texts = spark.createDataFrame(
        rows, "id long, text string, declared string, host string, language string")
    got = identify_languages(texts, model).collect()
    assert len(got) == len(rows)
    named = {r.id: r.language for r in got}
    assert sum(named[i] == x for i, x in enumerate(truth)) >= 0.97 * len(truth)
    assert [named[i] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]


def test_host_decides_where_the_text_cannot(spark):
    labelled = [(sentence(x, 30), x) for x in WORDS for _ in range(40)]
    model = train_trigrams(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(i, sentence("es", 20), None, "a.example.com") for i in range(200)]
    rows += [(i, sentence("de", 20), None, "b.example.org") for i in range(200, 400)]
    rows += [(900, "con mit", None, "a.example.com"), (901, "con mit", None, "b.example.org")]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    named = {r.id: r.language for r in identify_languages(texts, model).collect()}
    assert (named[900], named[901]) == ("es", "de")


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rare = [(sentence("de", 30), "de") for _ in range(5)]
    labelled = [(sentence(x, 30), x) for x in ("en", "es") for _ in range(3000)] + rare
    labelled = spark.createDataFrame(labelled, "text string, lang string")
    model = train_trigrams(labelled, rows=20)
    assert model.languages == ["de", "en", "es"]
    alone = train_trigrams(labelled.where("lang = 'de'"))
    assert (model.log_probability[0] == alone.log_probability[0]).all()


def test_no_texts(spark):
    model = train_trigrams(spark.createDataFrame([("the", "en")], "text string, lang string"))
    none = spark.createDataFrame([], "id long, text string, declared string, host string")
    assert identify_languages(none, model).count() == 0
