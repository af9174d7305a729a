"""regaudit: a Spark engine for the daily audit of self-registered accounts.

Intake collapses repeated registrations, drops people the ledger already
holds, flags suspicious names and addresses and appends the rest to the
ledger; after review, triage corrects labels, recommends account and
licence actions, schedules follow-ups and numbers the rows.
"""

from regaudit.config import DEFAULT_CONFIG, EARLY_CONFIG, AuditConfig

__all__ = ["AuditConfig", "DEFAULT_CONFIG", "EARLY_CONFIG"]
