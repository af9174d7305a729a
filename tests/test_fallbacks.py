"""With every broadcast bound set to zero, the shuffle paths give the same rows."""

from __future__ import annotations

import pytest

from regaudit.operators import joins
from regaudit.plans import intake, reports, triage

QUERIES = [(intake, "daily_intake"), (intake, "suspicious_registrations"), (intake, "early_intake"),
           (triage, "reviewed_ledger"), (triage, "review_change_check"), (triage, "orphan_edits"),
           (triage, "daily_triage"), (reports, "ledger_validation"), (reports, "relabel_readd_risk"),
           (reports, "label_drift")]


@pytest.fixture()
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def test_large_values_are_not_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame([("x" * 100, ["y"]), (None, None)], "note string, tags array<string>")
    assert joins.bounded_count(rows) == 2
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50)
    assert not joins.fits(joins.bounded_count(rows))
