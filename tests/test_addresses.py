"""Address extraction, validation and file names, on hand-traced literal cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tardio.functions.emails import clean_email
from tardio.functions.text import name_key, report_file_name
from tardio.operators.contacts import validate_emails

# Made-up addresses and contact texts, shaped like what staff type into the master.
CLEAN_CASES = [
    ("ana@example.com", "ana@example.com"),
    ("Ana Ruiz <ana@example.com>", "ana@example.com"),
    ("Ana [mailto:ana@example.com]", "ana@example.com"),
    ("[Ana <ana@example.com>]", "ana@example.com"),
    ("[Ventas] <ana@example.com>", None),
    ("[] ana@example.com", None),
    ("<ana@example.com", "ana@example.com"),
    ("ana@example.com; bo@example.org", "bo@example.org"),
    ("ana@example.com;bo@example.org", "ana@example.com"),
    ("ana@example.com ", None),
    ("ana@example.com (ventas)", None),
    ("ana+po@example.com", "po@example.com"),
    ("PEÑA@Example.COM", "PEÑA@Example.COM"),
    ("maría@example.com", "a@example.com"),
    ("ana@mail.ex4mple.com", "ana@mail.ex"),
    ("ana..b@example.com", "ana..b@example.com"),
    ("ana@localhost", None),
    ("[x\r ana@example.com] fin", "ana@example.com"),
    ("correo: a@b.com", "a@b.com"),
    ("x [] y", None),
    ("", None),
    (None, None),
]


def test_clean_email_cases(spark):
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(CLEAN_CASES)],
                               "i int, x string")
    got = {r.i: r.c for r in df.select("i", clean_email(F.col("x")).alias("c")).collect()}
    for i, (raw, expected) in enumerate(CLEAN_CASES):
        assert got[i] == expected, raw


VALIDITY_CASES = [
    ("ana@example.com", True), ("PEÑA@Example.COM", True),
    ("ana..b@example.com", False), (".ana@example.com", False), ("ana.@example.com", False),
    ("ana@a_b.example.com", False), ("ana@-a.example.com", False),
    ("ana@nomail.example.net", False), ("ana@unknown.example.org", False), (None, False),
    ("a" * 250 + "@example.com", False),
]


def test_validate_emails_cases(spark):
    domains = spark.createDataFrame(
        [("example.com", True), ("example.org", True), ("nomail.example.net", False)],
        "mail_domain string, accepts_mail boolean")
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(VALIDITY_CASES)],
                               "i int, a string")
    got = {r.i: r.ok for r in validate_emails(df, domains, {"a": "ok"}).collect()}
    for i, (address, expected) in enumerate(VALIDITY_CASES):
        assert got[i] is expected, address


FILE_NAME_CASES = [
    ("Peña & Cía., S.A.", "Monterrey Norte", "Backorder_PeaCaSA_MonterreyNorte.csv"),
    (None, "MTY", "Backorder__MTY.csv"),
    ("A-B", "León", "Backorder_AB_Len.csv"),
    ("AB", "Len", "Backorder_AB_Len.csv"),
]


def test_report_file_names(spark):
    df = spark.createDataFrame([(s, b) for s, b, _ in FILE_NAME_CASES], "s string, b string")
    got = [r.f for r in df.select(report_file_name(F.col("s"), F.col("b")).alias("f")).collect()]
    assert got == [f for _, _, f in FILE_NAME_CASES]


def test_name_key_folds_spelling(spark):
    df = spark.createDataFrame([("  Válvulas   Gácaquimo S.A. ",), ("VALVULAS GACAQUIMO S.A.",),
                                (None,)], "n string")
    got = [r.k for r in df.select(name_key(F.col("n")).alias("k")).collect()]
    assert got == ["valvulas gacaquimo s.a.", "valvulas gacaquimo s.a.", None]


_TEXT = st.text(alphabet=st.sampled_from(list("ab.-_@ :<>[]ñÑ+xyz0")), max_size=30)


@settings(max_examples=3, deadline=None)
@given(st.lists(_TEXT, min_size=50, max_size=200))
def test_clean_email_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    once = df.select(clean_email(F.col("x")).alias("c"))
    rows = once.select("c", clean_email(F.col("c")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc


@pytest.mark.parametrize("text", ["sin correo", "N/A", "contacto@localhost"])
def test_non_addresses_clean_to_null(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(clean_email(F.col("x"))).first()[0] is None


def test_message_envelopes_raw_and_clean(spark):
    from tardio.operators.reports import message_envelopes
    # Made-up dispatch rows: a CC that is set, empty, NULL, and a To cleaned from text.
    rows = [
        ("d1", "Acme", "buyer@example.com", "Ana <ana@example.com>", "ana@example.com",
         "cc@example.com", "cc@example.com"),
        ("d2", "Beta", "buyer@example.com", "bo@example.org", "bo@example.org", "", None),
        ("d3", None, "buyer@example.com", "cy@example.net", "cy@example.net", None, None),
    ]
    df = spark.createDataFrame(
        rows, "dispatch_id string, supplier_name string, buyer_email string, email string, "
              "clean_email string, email_cc string, clean_cc string")
    cols = ["dispatch_id", "mail_from", "mail_to", "mail_cc", "subject"]
    raw = {r[0]: tuple(r) for r in message_envelopes(df).select(*cols).collect()}
    assert raw["d1"] == ("d1", "buyer@example.com", "Ana <ana@example.com>",
                         "buyer@example.com,cc@example.com", "Reporte de Backorder - Acme")
    assert raw["d2"][3] == "buyer@example.com"
    assert raw["d3"][3] == "buyer@example.com"
    assert raw["d3"][4] is None
    clean = {r[0]: tuple(r) for r in message_envelopes(df, "clean").select(*cols).collect()}
    assert clean["d1"][2:4] == ("ana@example.com", "buyer@example.com,cc@example.com")
    assert clean["d2"][3] == "buyer@example.com"
