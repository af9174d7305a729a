"""Report queries: warning and action summaries, history reports, ledger checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.operators import deliveries as D
from regaudit.operators import reports as R
from regaudit.operators import review as RV
from regaudit.operators import triage as T
from regaudit.plans.intake import flagged_rows, pending_rows
from regaudit.operators.intake import unknown_registrations as _unknown
from regaudit.sources.tables import read_deliveries, read_ledger, read_registrations, read_review_edits


def intake_warning_summary(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per batch token and warning code: flagged new rows and all new rows."""
    return R.warning_summary(flagged_rows(spark, data_dir, config))


def triage_action_summary(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per action code: rows that gained it in this triage run, and new rows among them."""
    reviewed = RV.apply_edits(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))
    return R.action_summary(T.recommend(reviewed, config)).select("code", "rows", "new_rows")


def daily_registration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct registrants per file token and label, all files."""
    return R.registration_counts(read_registrations(spark, data_dir))


def repeat_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """People registering in two or more files."""
    return R.repeat_registrants(read_registrations(spark, data_dir))


def cross_domain_local_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local parts seen under more than one domain."""
    return R.cross_domain_local_parts(read_registrations(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered after their token date."""
    return D.late_deliveries(read_deliveries(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct addresses per email domain."""
    return R.email_domain_counts(read_registrations(spark, data_dir))


def followup_calendar(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger rows falling due per date, and which dates are overdue."""
    return R.followup_calendar(read_ledger(spark, data_dir), config).select("due_on", "rows", "new_rows", "overdue")


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached a file more than a day after registration."""
    return R.late_registrations(read_registrations(spark, data_dir))


def top_registration_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty person keys with the most registration rows."""
    return R.top_keys(read_registrations(spark, data_dir), 20)


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with problems for numbering, matching or due dates."""
    return R.ledger_problems(read_ledger(spark, data_dir))


def unassessed_new_rows(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """New rows triage would clear without assessing them."""
    reviewed = RV.apply_edits(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))
    return R.unassessed_new_rows(reviewed, config)


def ledger_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys held on two or more ledger rows."""
    return R.ledger_duplicate_keys(read_ledger(spark, data_dir))


def relabel_readd_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending new rows already in the ledger under another label."""
    ledger = read_ledger(spark, data_dir)
    cands = _unknown(pending_rows(spark, data_dir, keep_extra=False), ledger)
    return R.relabel_readd_risk(cands, ledger)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review workload per reviewer and day."""
    return R.reviewer_activity(read_review_edits(spark, data_dir))


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record numbers never handed out, as runs."""
    return R.number_gaps(read_ledger(spark, data_dir))


def repeated_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows already chased two or more times."""
    return R.repeated_followups(read_ledger(spark, data_dir))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose self-chosen labels differ from their corrected ledger labels."""
    return R.label_drift(read_registrations(spark, data_dir), read_ledger(spark, data_dir))
