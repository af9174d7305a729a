"""Re-registrations in another spelling; all people are made up."""

from __future__ import annotations

import unicodedata

from frames import ledger_rows, registrations

from regaudit.functions.folding import fold_text
from regaudit.operators.hidden import hidden_reregistrations


def test_folding():
    for text, folded in {"  José \t María ": "jose maria", "İ": "i", "漢字": "漢字", "　": "", "ß": "ß", "a\x1fb": "a\x1fb"}.items():
        assert fold_text(text) == fold_text(unicodedata.normalize("NFD", text)) == folded


def test_only_matches_that_exact_ones_miss(spark):
    ledger = ledger_rows(spark, [dict(first_name="José", last_name="Lee", email_local="jlee")] * 3 + [
        dict(first_name=" ", last_name="", email_local=""), dict(first_name="Ann", last_name="Ray", email_local="A.Ray"),
        dict(first_name="ANN", last_name="Ray", email_local="other")])
    people = [("jose", "LEE ", "x@x.example"), ("José", "Lee", "JLEE@x.example"), ("", " ", "@x"), ("Ann", "Ray", "a.ray@x.example"),
              ("ann", "Ray", "A.Ray@x.example"), ("Lee", "José", None)]
    batch = registrations(spark, [("f", i, *p, "Student") for i, p in enumerate(people)]).withColumnRenamed("company", "batch_token")
    got = {r.line_no: (r.name_hidden, r.local_hidden) for r in hidden_reregistrations(batch, ledger).collect()}
    assert got == {0: (True, False), 1: (False, True), 3: (False, True), 4: (True, False)}
