"""Reviewers' edits: latest edit wins per cell, ties, removals, orphans, change check."""

from __future__ import annotations

import datetime as dt

from frames import by, edits, ledger_rows

from regaudit.operators import review as RV

T0 = dt.datetime(2025, 12, 1, 9, 0)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def base(spark):
    return ledger_rows(spark, [dict(first_name=f"P{i}", notes="orig", in_backend="Yes") for i in range(1, 6)])


def test_latest_edit_wins_per_cell(spark):
    e = edits(spark, [
        dict(row_id=1, edited_at=t(5), notes="late"),
        dict(row_id=1, edited_at=t(1), notes="early", in_backend="No"),
        dict(row_id=2, edited_at=t(3), notes="a"),
        dict(row_id=2, edited_at=t(3), notes="b"),
        dict(row_id=3, edited_at=t(1), remove=False),
        dict(row_id=3, edited_at=t(1), remove=True),
        dict(row_id=4, edited_at=t(1), remove=True),
        dict(row_id=4, edited_at=t(2), remove=False),
        dict(row_id=5, edited_at=t(2), notes=""),
        dict(row_id=5, edited_at=t(2), notes=""),
        dict(row_id=99, edited_at=t(1), notes="nobody", reviewer="rv-1"),
    ])
    out = by(RV.apply_edits(base(spark), e), "row_id")
    assert set(out) == {1, 2, 4, 5}
    assert (out[1].notes, out[1].in_backend) == ("late", "No")
    assert out[2].notes == "b"
    assert out[5].notes == ""
    orphans = RV.orphan_edits(e, base(spark)).collect()
    assert [(o.row_id, o.edits, o.reviewers) for o in orphans] == [(99, 1, ["rv-1"])]


def test_conflicts_and_change_check(spark):
    e = edits(spark, [
        dict(row_id=2, edited_at=t(3), notes="a", remove=True),
        dict(row_id=2, edited_at=t(3), notes="b", remove=False),
        dict(row_id=2, edited_at=t(3), notes="b"),
        dict(row_id=1, edited_at=t(4), notes="orig"),
    ])
    conf = {(r.row_id, r.column): r.edit_values for r in RV.edit_conflicts(e).collect()}
    assert conf == {(2, "notes"): ["a", "b"], (2, "remove"): ["false", "true"]}
    led = base(spark)
    unchanged = RV.ledger_changes(led, RV.apply_edits(led, e.filter("row_id = 1"))).first()
    assert (unchanged.changed, unchanged.removed_rows, unchanged.edited_rows) == (False, 0, 0)
    changed = RV.ledger_changes(led, RV.apply_edits(led, e)).first()
    assert (changed.changed, changed.removed_rows, changed.edited_rows) == (True, 1, 0)


def test_backlog_lists_missing_and_nonstandard(spark):
    led = ledger_rows(spark, [
        dict(batch_token="x", grad_year="", in_backend="3", has_duplicate="yes", has_licenses=""),
        dict(batch_token="x", grad_year="2027", in_backend="Yes", has_duplicate="No", has_licenses="No"),
        dict(batch_token="", grad_year="", in_backend=" Yes"),
    ])
    out = RV.review_backlog(led).collect()
    assert [(r.row_id, r.missing, r.nonstandard) for r in out] == [
        (1, ["grad_year", "has_licenses"], ["has_duplicate"])]


def test_review_changes_equals_full_comparison(spark, odd_dir):
    from regaudit.sources.tables import read_ledger, read_review_edits
    led, e = read_ledger(spark, odd_dir), read_review_edits(spark, odd_dir)
    quick = RV.review_changes(led, e).first()
    full = RV.ledger_changes(led, RV.apply_edits(led, e)).first()
    assert tuple(quick) == tuple(full)
