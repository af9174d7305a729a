"""Queries for staff and auditors: work to do, people and files lost or repeated, and where rows and values came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.operators import history, resent, tracing, worklist
from regaudit.operators.review import apply_edits
from regaudit.operators.triage import recommend
from regaudit.sources.tables import read_deliveries, read_ledger, read_registrations, read_review_edits


def staff_worklist(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Everything that staff have to do for each person after today's triage."""
    reviewed = apply_edits(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))
    return worklist.staff_worklist(recommend(reviewed, config))


def lost_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in loaded files who never reached the ledger."""
    return tracing.lost_registrations(read_registrations(spark, data_dir), read_deliveries(spark, data_dir), read_ledger(spark, data_dir))


def ledger_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file, line, company and registration time behind each ledger row."""
    return tracing.ledger_sources(read_ledger(spark, data_dir), read_registrations(spark, data_dir), read_deliveries(spark, data_dir))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a ledger cell by reviewers."""
    return history.review_history(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of registration files with nearly the same rows."""
    return resent.resent_files(read_registrations(spark, data_dir))
