"""Secret scans: patterns, odd rows, and texts that were scanned before."""

import hashlib
import re

from starforge.llm.jobs import document_secrets
from starforge.llm.secrets import find_secrets, scan_secrets, secret_history
from tests.conftest import data_root

# All credentials here are made up for the test.
KEY = "AKIA" + "A1B2C3D4E5F6G7H8"


def test_patterns():
    assert find_secrets('Password = "hunter22!"') == [(0, 0, 20)]
    assert find_secrets("secret=token: abcdefgh") == []
    assert find_secrets("é api-key: 'x' apikey:abcdef") == [(15, 0, 28)]
    assert find_secrets(f"x{KEY} AKIA123") == [(1, 1, 21)]
    assert find_secrets("token=" + "a" * 24) == [(0, 0, 30), (6, 2, 30)]
    assert find_secrets("toKen=abcdef") == [(0, 0, 12)]
    assert find_secrets("a" * 23) == find_secrets("token=abcde") == find_secrets("") == []


def test_each_text_is_scanned_once_for_each_version_of_the_rules(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    rows = [(1, f"id {KEY}"), (2, f"id {KEY}"), (3, None), (4, ""), (5, "x " * 100_000 + "token: abcdefg")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS blob")
    expected = {i: [tuple(s) for s in find_secrets(t or "")] for i, t in rows}
    scanned = lambda: spark.read.parquet(f"{ledger}/batch=*/attempt=*").count()
    spans = lambda found: {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in found.collect()}
    for _ in range(2):
        assert spans(scan_secrets(docs, ledger)) == expected
        assert scanned() == 3
    more = docs.unionByName(spark.createDataFrame([(6, f"new {KEY}", 0)], "doc_id long, text string, blob int"))
    assert spans(scan_secrets(more, ledger)) == {**expected, 6: [(4, 1, 24)]}
    assert scanned() == 4
    assert spans(scan_secrets(docs, ledger, rules="2")) == expected
    assert scanned() == 7


def test_no_documents(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_secrets_are_followed_through_the_versions_of_each_path(spark, tmp_path):
    """Made-up files: a key is removed from one, stays in another, and comes back in a third."""
    rows = [("a", 1, f"k {KEY}"), ("a", 2, f"k {KEY}"), ("a", 3, "clean"), ("b", 1, "token=abcdefg"), ("b", 2, 'x token: "abcdefg"'),
            ("c", 1, f"{KEY} {KEY}"), ("c", 2, None), ("c", 3, f"k {KEY}"), (None, 1, f"k {KEY}"), ("d", None, f"k {KEY}"),
            ("d", 1, ""), ("c", 3, f"k {KEY}")]
    versions = spark.createDataFrame(rows, "path string, version int, text string")
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    expected = {("a", "access", digest(KEY), 1, 2, 2, False), ("b", "assign", digest("abcdefg"), 1, 2, 2, True),
                ("c", "access", digest(KEY), 1, 3, 2, True), (None, "access", digest(KEY), 1, 1, 1, True)}
    found = [tuple(r) for r in secret_history(versions, f"{tmp_path}/ledger").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert spark.read.parquet(f"{tmp_path}/ledger/batch=*/attempt=*").count() == 6
    assert secret_history(versions.where("false")).isEmpty()


def plain_spans(text):
    """All secrets by patterns written out again, without shortcuts."""
    kinds = [("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
              r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, least) in enumerate(kinds)
             for m in re.finditer(pattern, text) if len(m.group(1)) >= least]
    return ",".join(s[2] for s in sorted(spans))


def test_all_documents_against_plain_patterns(spark):
    for scale in ("sf0.01", "odd"):
        texts = spark.read.parquet(f"{data_root(scale)}/documents.parquet").select("doc_id", "text").collect()
        found = document_secrets(spark, data_root(scale)).select("doc_id", "spans").collect()
        assert sorted(map(tuple, found)) == sorted((r.doc_id, plain_spans(r.text or "")) for r in texts)
        assert any(r.spans for r in found)
