"""Intake-side queries over a folder of audit tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is written. The jobs that
write ledger versions are in :mod:`regaudit.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, EARLY_CONFIG, AuditConfig
from regaudit.functions import email_local as email_local_expr
from regaudit.operators import batch as B
from regaudit.operators import deliveries as D
from regaudit.operators import intake as I
from regaudit.operators.flags import alumni_flag
from regaudit.operators.ordering import assign_positions
from regaudit.sources.tables import read_deliveries, read_ledger, read_registrations


def pending_rows(spark: SparkSession, data_dir: str, keep_extra: bool = True) -> DataFrame:
    """Rows of the accepted pending files, blanks filled, each with its file's token."""
    return B.pending_batch(read_registrations(spark, data_dir), read_deliveries(spark, data_dir),
                           keep_extra=keep_extra)


def batch_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's batch token and whether it is usable."""
    return D.with_batch_tokens(read_deliveries(spark, data_dir)).select(
        "source_file", "base_name", "token", "valid")


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, token, row-count and load status check of every delivered file."""
    return D.validate_deliveries(read_deliveries(spark, data_dir), read_registrations(spark, data_dir))


def registration_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the accepted pending files, blanks filled, with their token."""
    return pending_rows(spark, data_dir, keep_extra=False).select(*B.BATCH_COLUMNS)


def latest_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last arrival of each person key in the pending batch."""
    return B.latest_per_key(pending_rows(spark, data_dir, keep_extra=False)).select(*B.BATCH_COLUMNS)


def unknown_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed pending registrations whose key the ledger does not hold."""
    batch = pending_rows(spark, data_dir, keep_extra=False)
    return I.unknown_registrations(batch, read_ledger(spark, data_dir)).select(*B.BATCH_COLUMNS)


def flagged_rows(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """New registrations with every intake flag column and the warnings text."""
    ledger = read_ledger(spark, data_dir)
    cands = I.unknown_registrations(pending_rows(spark, data_dir, keep_extra=False), ledger)
    return I.suspicious(cands, ledger, config)


def suspicious_registrations(spark: SparkSession, data_dir: str,
                             config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """New registrations with the intake warnings each one gets."""
    return flagged_rows(spark, data_dir, config).select(*B.BATCH_COLUMNS, "email_local", "warnings")


def email_local_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local part of every registered address."""
    return read_registrations(spark, data_dir).select(
        "source_file", "line_no", "email", email_local_expr("email").alias("email_local"))


def alumni_email_flags(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each registered address has the alumni-style form."""
    regs = read_registrations(spark, data_dir).select("source_file", "line_no", "email")
    return alumni_flag(regs, config)


def name_repeat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations sharing first and last name with another new one."""
    return flagged_rows(spark, data_dir).select(
        "source_file", "line_no", "first_name", "last_name", "name_count",
        F.col("name_repeat").alias("repeat"))


def name_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations whose names the ledger already holds, with how often."""
    return flagged_rows(spark, data_dir).select(
        "source_file", "line_no", "first_name", "last_name", F.col("name_seen").alias("seen"),
        F.col("name_ledger_rows").alias("ledger_rows"))


def local_repeat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations sharing an address local part with another new one."""
    return flagged_rows(spark, data_dir).select(
        "source_file", "line_no", "email_local", "local_count", F.col("local_repeat").alias("repeat"))


def local_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations whose local part is stored on some ledger row."""
    return flagged_rows(spark, data_dir).select(
        "source_file", "line_no", "email_local", F.col("local_seen").alias("seen"))


def new_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order new rows are appended in: surname, given name, address, arrival."""
    batch = pending_rows(spark, data_dir, keep_extra=False)
    cands = I.unknown_registrations(batch, read_ledger(spark, data_dir)).select(
        "source_file", "line_no", "first_name", "last_name", "email")
    return assign_positions(cands, I.NEW_ROW_ORDER, name="position")


def daily_intake(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows today's intake appends to the ledger, with row ids and warnings."""
    batch = pending_rows(spark, data_dir)
    return I.intake(batch, read_ledger(spark, data_dir), config).select(*I.INTAKE_COLUMNS)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.accepted_pending_files(read_deliveries(spark, data_dir))


def first_token_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows tagged with the first pending file's token."""
    return B.tag_first_token(pending_rows(spark, data_dir, keep_extra=False), _files(spark, data_dir)).select(
        "source_file", "line_no", "batch_token")


def exact_duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows collapsed on all data columns, first arrival kept, copies counted."""
    tagged = B.tag_first_token(pending_rows(spark, data_dir), _files(spark, data_dir))
    data = ["batch_token", "first_name", "last_name", "email", "label", "company", "registered_at"]
    return B.first_per_row(tagged, data).select(
        "source_file", "line_no", "first_name", "last_name", "email", "label", "copies")


def drop_known_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-collapsed pending rows the ledger does not hold with the same token."""
    ledger = read_ledger(spark, data_dir)
    return I.early_candidates(pending_rows(spark, data_dir), ledger, _files(spark, data_dir)).select(
        "source_file", "line_no", "first_name", "last_name", "email", "label")


def early_intake(spark: SparkSession, data_dir: str, config: AuditConfig = EARLY_CONFIG) -> DataFrame:
    """Intake under the earlier rules (first-file token, exact collapse, token-only messages)."""
    batch = pending_rows(spark, data_dir)
    return I.intake(batch, read_ledger(spark, data_dir), config, _files(spark, data_dir)).select(
        "row_id", "processed_on", "batch_token", "warnings", "first_name", "last_name", "email",
        "label", "email_local")


def replay_intake_days(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger's growth rebuilt by one intake per token date, in date order."""
    from regaudit.plans.jobs import replay_days

    rows = replay_days(pending_rows(spark, data_dir), read_ledger(spark, data_dir), config)
    return rows.select("row_id", "processed_on", "batch_token", "warnings", "first_name", "last_name",
                       "email", "label", "email_local")
