"""Queries that follow the ledger over several days or review rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, LEDGER_COLUMNS, AuditConfig
from regaudit.operators import review as RV
from regaudit.operators import sheets as S
from regaudit.operators import triage as T
from regaudit.operators.accounts import other_addresses
from regaudit.operators.cycle import audit_days
from regaudit.operators.hidden import hidden_reregistrations as find_hidden
from regaudit.plans.intake import unknown_registrations
from regaudit.sources.tables import read_deliveries, read_ledger, read_registrations, read_review_edits, read_review_sheets


def audit_cycle(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger after the audit of every day still open."""
    rows = audit_days(read_registrations(spark, data_dir), read_deliveries(spark, data_dir), read_ledger(spark, data_dir),
                      read_review_edits(spark, data_dir), config)
    return rows.select(*LEDGER_COLUMNS, "company", "registered_at")


def sheet_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as the last sheet leaves it, with the columns that the sheet changed."""
    return S.reload_sheet(read_ledger(spark, data_dir), S.latest_sheet(read_review_sheets(spark, data_dir)))


def stale_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows whose answers have not moved for two triage runs or more."""
    return S.stale_reviews(read_ledger(spark, data_dir), read_review_sheets(spark, data_dir))


def hidden_reregistrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations of people whom the ledger holds in another spelling."""
    return find_hidden(unknown_registrations(spark, data_dir), read_ledger(spark, data_dir))


def account_choices(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The other addresses of everyone whom triage asks which account to keep."""
    reviewed = RV.apply_edits(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))
    asked = T.recommend(reviewed, config).filter(F.col("_r5"))
    return other_addresses(asked, reviewed, read_registrations(spark, data_dir))
