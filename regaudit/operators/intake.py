"""The intake stage: collapse repeats, drop known people, flag, order and append.

Steps, in the order that changes their answers: last arrival per person key
-> drop keys the ledger holds -> stamp run date and token -> local part ->
alumni flag -> name repeat / seen -> local repeat / seen -> order new rows ->
continue row ids after the ledger's largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, LEDGER_COLUMNS, PERSON_KEY, AuditConfig
from regaudit.functions import date_lit
from regaudit.operators.batch import BATCH_COLUMNS, drop_known, first_per_row, latest_per_key, tag_first_token
from regaudit.operators.flags import flag_candidates, with_warnings
from regaudit.operators.ordering import assign_positions
from regaudit.session import checkpoint_dir

NEW_ROW_ORDER = ["last_name", "first_name", "email", "source_file", "line_no"]

INTAKE_COLUMNS = ["row_id", "processed_on", "batch_token", "warnings", "first_name", "last_name",
                  "email", "label", "email_local", "number", "company", "registered_at"]


def unknown_registrations(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Last arrival per person key, minus keys already in the ledger.

    The collapsed batch is checkpointed: its size decides whether its keys
    are broadcast, and the ledger match and later steps reuse it.
    """
    checkpoint_dir(batch.sparkSession)
    return drop_known(latest_per_key(batch).checkpoint(eager=True), ledger)


def early_candidates(batch: DataFrame, ledger: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The earlier rules: first file's token, exact-row collapse, all-column match."""
    tagged = tag_first_token(batch, files)
    data = [c for c in tagged.columns if c not in ("source_file", "line_no")]
    checkpoint_dir(batch.sparkSession)
    firsts = first_per_row(tagged, data).drop("copies").checkpoint(eager=True)
    return drop_known(firsts, ledger, keys=PERSON_KEY + ["batch_token"])


def suspicious(candidates: DataFrame, ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Candidates with every flag column and the warnings text.

    The candidates feed three branches (the rows, name counts and local-part
    counts), so they are checkpointed once instead of being recomputed from
    the registrations scan in each branch.
    """
    checkpoint_dir(candidates.sparkSession)
    return with_warnings(flag_candidates(candidates.checkpoint(eager=True), ledger, config), config)


def next_row_id(ledger: DataFrame) -> int:
    """The row id the next appended row gets (largest + 1, or 1)."""
    top = ledger.agg(F.max("row_id").alias("m")).first()["m"]
    return (top or 0) + 1


def intake(batch: DataFrame, ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG,
           files: DataFrame | None = None, start_row_id: int | None = None) -> DataFrame:
    """New ledger rows from a batch, with row ids continuing the ledger's.

    Returns only the appended rows; the ledger's own rows never change. Columns
    of the batch beyond the common ones pass through from the surviving rows.
    ``files`` (accepted pending files) gives the earlier rules their first token;
    ``start_row_id`` skips looking up the ledger's largest row id when known.
    """
    if config.profile == "early":
        candidates = early_candidates(batch, ledger, files)
    else:
        candidates = unknown_registrations(batch, ledger)
    flagged = suspicious(candidates, ledger, config)
    extra = [c for c in batch.columns if c not in BATCH_COLUMNS]
    rows = flagged.select(
        "source_file", "line_no", "batch_token", "warnings", "first_name", "last_name", "email",
        "label", F.coalesce("email_local", F.lit("")).alias("email_local"), *extra)
    start = start_row_id if start_row_id is not None else next_row_id(ledger)
    numbered = assign_positions(rows, NEW_ROW_ORDER, name="row_id", start=start, materialize=True)
    return numbered.select(
        "row_id", date_lit(config.as_of).alias("processed_on"), "batch_token", "warnings",
        "first_name", "last_name", "email", "label", "email_local",
        F.lit(None).cast("bigint").alias("number"), *extra)


def as_ledger_rows(new_rows: DataFrame) -> DataFrame:
    """Intake output widened to full ledger rows; reviewer cells start blank and extra columns follow."""
    blank = F.lit("")
    extra = [c for c in new_rows.columns if c not in LEDGER_COLUMNS]
    return new_rows.select(
        "row_id", "number", "processed_on", "batch_token", "warnings", "first_name", "last_name",
        "email", "label", "email_local",
        blank.alias("grad_year"), blank.alias("notes"), blank.alias("in_backend"),
        blank.alias("has_duplicate"), blank.alias("has_licenses"), blank.alias("actions"),
        blank.alias("email_text"), blank.alias("followup_due"), *extra)
