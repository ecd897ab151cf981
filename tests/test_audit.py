"""E-mail checks and category counts."""

from __future__ import annotations

from anais.operators import categories as C
from anais.operators import emails as E

# E-mail fields made up for the tests.
EMAILS = [
    (1, "A.B@Example.com"),
    (2, "a@example.com; b@example.org"),
    (3, "a+b@example.com"),
    (4, "nobody"),
    (5, "a@example.com;"),
    (6, None),
    (7, ""),
    (8, "joão@example.com"),
]


def test_invalid_emails(spark):
    df = spark.createDataFrame(EMAILS, "codigo bigint, e_mail string")
    assert sorted(r.codigo for r in E.invalid_emails(df).collect()) == [3, 4, 7, 8]


def test_domains(spark):
    df = spark.createDataFrame(EMAILS, "codigo bigint, e_mail string")
    assert sorted(r.domain for r in E.email_domains(df).collect()) == ["", "example.com", "example.org", "nobody"]


def test_audit_counts_and_status(spark):
    df = spark.createDataFrame(EMAILS, "codigo bigint, e_mail string")
    mx = spark.createDataFrame([("example.com", True), ("example.org", None), ("nobody", False)], "domain string, has_mx boolean")
    a = {r.domain: (r.status, r.n_records, r.n_flagged) for r in E.email_audit(df, mx).collect()}
    assert a["example.com"] == ("ok", 5, 2)
    assert a["example.org"] == ("unknown", 1, 0)
    assert a["nobody"] == ("fail", 1, 1)
    assert a[""] == ("unknown", 2, 1)


def test_category_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "m string")
    got = {r.value: (r.n, r.share) for r in C.category_counts(df, "m").collect()}
    assert got == {"a": (2, 0.5), "b": (1, 0.25), None: (1, 0.25)}


def test_spelling_cleanup(spark):
    df = spark.createDataFrame([("Pôster Digital",), ("POSTER  DIGITAL ",), ("Outro",), (None,)], "m string")
    canon = spark.createDataFrame([("Pôster Digital",)], "key string")
    got = {r.value: (r.canonical, r.exact, r.n) for r in C.spelling_cleanup(df, "m", canon).collect()}
    assert got == {"Pôster Digital": ("Pôster Digital", True, 1), "POSTER  DIGITAL ": ("Pôster Digital", False, 1), "Outro": (None, False, 1)}
