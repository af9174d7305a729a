"""The whole audit of one day, and of several days in a row, on ledgers held as frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.operators import intake as I
from regaudit.operators import numbering as N
from regaudit.operators import review as RV
from regaudit.operators import triage as T
from regaudit.operators.batch import pending_batch
from regaudit.session import checkpoint_dir


def on_day(rows: DataFrame, time: str, day: dt.date) -> DataFrame:
    return rows.filter(F.to_date(time) == F.lit(day))


def open_days(deliveries: DataFrame, edits: DataFrame) -> list[dt.date]:
    """Days with files not yet loaded or with edits, in order. There is one entry for each day."""
    pending = deliveries.filter(F.col("loaded_run").isNull()).select(F.to_date("delivered_at").alias("day"))
    days = pending.union(edits.select(F.to_date("edited_at"))).distinct().collect()
    return sorted(r["day"] for r in days)


def triage_reviewed(ledger: DataFrame, edits: DataFrame, config: AuditConfig) -> DataFrame | None:
    """The ledger with edits applied, triaged and numbered; None if the edits change nothing."""
    if not RV.review_changes(ledger, edits).first()["changed"]:
        return None
    ruled = T.recommend(RV.apply_edits(ledger, edits), config)
    numbered = N.assign_numbers(ruled, N.next_number_after_review(ledger, edits)).drop("assigned")
    return T.drop_rule_columns(T.clear_new_flags(numbered))


def audit_days(registrations: DataFrame, deliveries: DataFrame, ledger: DataFrame, edits: DataFrame,
               config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger after intake, review and triage of every open day, each on what the day before left.

    A day takes the files delivered and the edits saved on it. A day whose edits
    change nothing is not triaged, and its new rows stay new. Row ids continue
    from the largest ever given, even if its row was removed.
    """
    checkpoint_dir(ledger.sparkSession)
    next_id = I.next_row_id(ledger)
    extra = registrations.select("company", "registered_at").schema
    ledger = ledger.withColumns({f.name: F.lit(None).cast(f.dataType) for f in extra.fields if f.name not in ledger.columns})
    for day in open_days(deliveries, edits):
        today = config.with_(as_of=day)
        files = on_day(deliveries, "delivered_at", day)
        new = I.as_ledger_rows(I.intake(pending_batch(registrations, files), ledger, today, start_row_id=next_id)).checkpoint()
        next_id += new.count()
        ledger = ledger.unionByName(new).checkpoint()
        triaged = triage_reviewed(ledger, on_day(edits, "edited_at", day), today)
        ledger = ledger if triaged is None else triaged.checkpoint()
    return ledger
