"""Builders for small hand-made input frames used by the tests."""

from __future__ import annotations

import datetime as dt

from regaudit.config import LEDGER_TEXT_COLUMNS
from regaudit.sources.tables import DELIVERIES_SCHEMA, LEDGER_SCHEMA, REGISTRATIONS_SCHEMA, REVIEW_EDITS_SCHEMA


def ledger_rows(spark, rows):
    """Ledger rows from dicts; unspecified text cells are '' and numbers NULL."""
    full = []
    for i, r in enumerate(rows, start=1):
        d = {f.name: ("" if f.name in LEDGER_TEXT_COLUMNS else None) for f in LEDGER_SCHEMA.fields}
        d["row_id"] = i
        d.update(r)
        full.append(tuple(d[f.name] for f in LEDGER_SCHEMA.fields))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def registrations(spark, rows):
    """Registration rows from (source_file, line_no, first, last, email, label) tuples."""
    full = [tuple(r) + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, REGISTRATIONS_SCHEMA)


def deliveries(spark, files, header=("FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"), loaded=None):
    loaded = loaded or {}
    rows = [(f, dt.datetime(2025, 12, 3, 6, 0), list(header), None, loaded.get(f)) for f in files]
    return spark.createDataFrame(rows, DELIVERIES_SCHEMA)


def edits(spark, rows):
    """Review edits from dicts with row_id and edited_at; other cells NULL."""
    full = []
    for r in rows:
        d = {f.name: None for f in REVIEW_EDITS_SCHEMA.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in REVIEW_EDITS_SCHEMA.fields))
    return spark.createDataFrame(full, REVIEW_EDITS_SCHEMA)


def by(df, key):
    return {r[key]: r for r in df.collect()}

