"""Rules, list and filter against a plain Python version (all addresses are made up)."""

from __future__ import annotations

import pytest

from tardio.llm.url_filter import judge_urls

PAGES = [
    (1, "https://WWW.Example.com/en/a?x=1#t", "r"),
    (2, "http://m.example.com/en/a", "r"),
    (3, "http://m.example.com", "r"),
    (4, "http://bad.org/x/?utm_source=a&b=2&a=1", "r"),
    (5, "http://bad.org/x?a=1", "r"),
    (6, None, "r"),
    (7, "no scheme net/es/", "r"),
    (8, "http://a.net/es/1", "r"),
    (9, "http://anet/es/1", "r"),
    (10, "http://a.net#/es/", "r"),
    (10, "http://a.net#/es/", "r"),
    (11, "http://example.org/" + "long/" * 5000, "r"),
]
LISTED = [("https://www.bad.org/x?a=1&b=2#top",), ("https://www.bad.org/x?b=2&a=1",), (None,),
          ("http://a.net/es/1",), ("http://m.example.com/",)]
EXPECTED = {
    1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    2: ("m.example.com", "/en/a", "example.com/en/", "block"),
    3: ("m.example.com", "", None, "block"),
    4: ("bad.org", "/x/", None, "block"),
    5: ("bad.org", "/x", None, "allow"),
    6: ("", "", None, "allow"),
    7: ("", "", None, "allow"),
    8: ("a.net", "/es/1", "net/es/", "block"),
    9: ("anet", "/es/1", None, "allow"),
    10: ("a.net", "", None, "allow"),
    11: ("example.org", "/" + "long/" * 5000, None, "allow"),
}


@pytest.mark.parametrize("words", [1, 1 << 17])
def test_verdicts(spark, words):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, rule string")
    listed = spark.createDataFrame(LISTED, "url string")
    rows = judge_urls(pages, listed, filter_words=words).collect()
    assert len(rows) == len(PAGES)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == EXPECTED[r.page_id], r.page_id


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, none).count() == 0
    some = spark.createDataFrame(PAGES[:1], "page_id long, url string, rule string")
    assert judge_urls(some, none, rules=[]).first().verdict == "allow"
