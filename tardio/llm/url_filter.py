"""Judging page addresses by host and path rules and by a list of unwanted addresses.

The list may be far larger than memory. A blocked Bloom filter of its canonical addresses,
sized by the list up to a limit, is broadcast; addresses that it lets through go to an exact
join with the list, which removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardio.llm.bloom import MOST_WORDS, possible_keys

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and all its subdomains / start of the path, and the verdict.
DEFAULT_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
                 ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
                 ("net", "/fr/", "block")]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query without trackers.

    Null for a null address and for one without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "")
                                   & ~p.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)")))
    base = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""),
                    F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(url.contains("://"), F.concat(
        base, F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&")))
        .otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict); null if none does.

    ``rules`` is a short configured list; each entry becomes one expression.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"),
                            F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.array_max(F.array(*fits))


def judge_urls(pages: DataFrame, listed: DataFrame,
               rules: list[tuple[str, str, str]] | None = None,
               filter_words: int = MOST_WORDS) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    ``pages`` has ``page_id`` and ``url``; ``listed`` has ``url``. The longest fitting rule
    decides; without one, a listed address is blocked and any other allowed. A null
    address, or one without ``://``, has an empty host and path, fits no rule and is
    allowed. Repeated pages each get a row; nulls and repeats in the list change nothing.
    """
    rules = DEFAULT_RULES if rules is None else rules
    known = (listed.select(canonical_url(F.col("url")).alias("canonical"))
             .where("canonical IS NOT NULL").distinct())
    if rules:
        rule = matching_rule(F.col("host"), F.col("path"), rules)
    else:
        rule = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    judged = possible_keys(
        pages.select("page_id", url_host(F.col("url")).alias("host"),
                     url_path(F.col("url")).alias("path"),
                     canonical_url(F.col("url")).alias("canonical")).withColumn("fit", rule),
        "canonical", known, filter_words)
    columns = ["page_id", "host", "path", "fit"]
    hits = (judged.where("possible").select(*columns, "canonical")
            .join(known.withColumn("listed", F.lit(True)), "canonical", "left")
            .select(*columns, F.coalesce("listed", F.lit(False)).alias("listed")))
    rest = judged.where("NOT possible").select(*columns, F.lit(False).alias("listed"))
    return hits.unionByName(rest).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
        .alias("verdict"), "listed")
