"""The scan ledger: what it finds, and that nothing is scanned twice. All secrets here are made up for the tests."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import functions as F

from rentscope.llm.secret_scan import RULES, SecretLedger
from tests.llm.helpers import SCHEMA, odd_texts, table

KEY = "AKIA" + "Q7" * 10
TEXTS = odd_texts() + [
    "password = hunter2hunter2", "PassWord: 'abc'", "secret=token: abcdefgh", 'api_key": "0123456789abcdef0123456789abcdef"',
    "é\U0001F600 TOKEN=été", "toKen=abcdefghi", f"see {KEY}, {KEY[:19]}", "0123456789abcdef0123456789abcdeF", "AKIAAKIA" + "B" * 9,
    "eyJhbGciOiJIUzI1NiJ9x.eyJzdWIiOiIxMjM0NTY3.c2lnbmF0dXJlLXg end", "passwords are secret; a token of thanks"]


def _plain(text):
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_spans_equal_a_plain_search(spark, scratch):
    docs = table(spark, TEXTS).withColumn("spans", F.lit("old"))
    rows = SecretLedger(scratch).scan(docs).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}
    assert len(rows) == len(TEXTS) and rows[0].score == "old"
    for i, text in enumerate(TEXTS):
        assert [s for s in found[i] if s[0] in ("assign", "access", "hex")] == _plain(text), text
    assert any(s[0] == "web-token" for s in found[len(TEXTS) - 2])


def test_only_new_contents_and_changed_rules_are_scanned(spark, scratch):
    def scanned():
        return sorted((sorted(r.rules), r["count"]) for r in scratch.read("scans").groupBy("rules").count().collect())

    docs = table(spark, TEXTS)
    every = sorted(rule.key for rule in RULES)
    distinct = len({t or "" for t in TEXTS})
    first = SecretLedger(scratch).scan(docs.union(docs))
    assert first.count() == 2 * len(TEXTS)
    assert scanned() == [(every, distinct)]

    later = docs.union(table(spark, ["a new text, secret=abcdefg"]))
    assert SecretLedger(scratch).scan(later).count() == len(TEXTS) + 1
    assert scanned() == [(every, distinct + 1)]

    stricter = (replace(RULES[0], least=100, version=2), *RULES[1:])
    rows = SecretLedger(scratch, stricter).scan(later).collect()
    assert scanned() == [(every, distinct + 1), (["assign-2"], distinct + 1)]
    assert {s.kind for r in rows for s in r.spans} == {"access", "hex", "web-token"}


def test_no_files(spark, scratch):
    ledger = SecretLedger(scratch)
    assert ledger.scan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert ledger.scan(table(spark, ["x"])).count() == 1
