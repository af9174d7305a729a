"""Review- and triage-side queries over a folder of audit tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries
that treat the ledger "as reviewed" run the rules on the stored ledger;
``daily_triage`` and its summaries first apply the reviewers' edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, EARLY_CONFIG, LEDGER_COLUMNS, AuditConfig
from regaudit.functions import to_number
from regaudit.operators import numbering as N
from regaudit.operators import review as RV
from regaudit.operators import triage as T
from regaudit.operators.ordering import assign_positions
from regaudit.sources.tables import read_ledger, read_review_edits

RULE_OUTPUT = ["row_id", "label", "actions", "email_text", "followup_due"]


def _recommended(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return T.recommend(read_ledger(spark, data_dir), config)


def _reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.apply_edits(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))


def triage_ledger(reviewed: DataFrame, config: AuditConfig = DEFAULT_CONFIG,
                  first_number: int | None = None) -> DataFrame:
    """Rules, then numbering on the final actions, then new flags cleared.

    Rule flag columns (``_*``) are kept for summaries; drop them with
    :func:`regaudit.operators.triage.drop_rule_columns`. ``first_number``
    is the next free number when already known.
    """
    ruled = T.recommend(reviewed, config)
    if config.profile == "early":
        return T.clear_new_flags(ruled)
    numbered = N.assign_numbers(ruled, first_number).drop("assigned")
    return T.clear_new_flags(numbered)


# -- rules on the ledger taken as reviewed -------------------------------------------------

def due_followups(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose follow-up date has come, with the follow-up recorded."""
    df = T.due_followups(read_ledger(spark, data_dir), config)
    return df.filter("_r1").select("row_id", F.col("_due_on").alias("due_on"), "actions", "email_text",
                                   "followup_due")


def triage_eligibility(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether the relabel and account rules may assess each row in this run."""
    df = T.mark_eligible(T.due_followups(read_ledger(spark, data_dir), config))
    return df.select("row_id", F.col("_eligible").alias("eligible"))


def label_corrections(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label changes from graduation year and notes, one row per changed row."""
    df = T.relabel(T.mark_eligible(T.due_followups(read_ledger(spark, data_dir), config)))
    action = F.element_at(F.create_map(*[x for lbl, c in T.RELABEL_CODES.items() for x in (F.lit(lbl), F.lit(c))]),
                          F.col("_new_label"))
    return df.filter("_r2").select("row_id", F.col("_old_label").alias("old_label"),
                                   F.col("_new_label").alias("new_label"), action.alias("action"))


def triage_recommendations(spark: SparkSession, data_dir: str,
                           config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row after the follow-up, relabel, account and licence rules."""
    return _recommended(spark, data_dir, config).select(*RULE_OUTPUT)


def _fired(flag: str, config: AuditConfig = DEFAULT_CONFIG):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return _recommended(spark, data_dir, config).filter(F.col(flag)).select(*RULE_OUTPUT)
    return query


def license_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows relabelled or labelled alumni that still hold licences."""
    return _fired("_r3")(spark, data_dir)


def account_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows with no account and no duplicate: create one, send the ready draft."""
    return _fired("_r4")(spark, data_dir)


def duplicate_account_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows with a duplicate account: ask which to keep, follow up in a week."""
    return _fired("_r5")(spark, data_dir)


def license_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows without licences and without duplicates: assign licences."""
    return _fired("_r6")(spark, data_dir)


def conditional_license_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows without licences that have a duplicate: assign if this account is kept."""
    return _fired("_r7")(spark, data_dir)


def account_creations_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier rule: create an account when backend says No or counts zero or less."""
    return _fired("_r4", EARLY_CONFIG)(spark, data_dir)


def duplicate_queries_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier rule: ask which account to keep when the backend count exceeds one."""
    return _fired("_r5", EARLY_CONFIG)(spark, data_dir)


def license_assignments_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier rule: any open row without licences, duplicates or not."""
    return _fired("_r6", EARLY_CONFIG)(spark, data_dir)


def backend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-backend answer read as a number where it is one."""
    return read_ledger(spark, data_dir).select("row_id", "in_backend", to_number("in_backend").alias("count"))


def early_triage(spark: SparkSession, data_dir: str, config: AuditConfig = EARLY_CONFIG) -> DataFrame:
    """Triage under the earlier count rules, no numbering, ordered by action text."""
    df = T.clear_new_flags(_recommended(spark, data_dir, config)).select(*RULE_OUTPUT, "batch_token")
    return assign_positions(df, ["actions", "row_id"])


# -- numbering and order -------------------------------------------------------------------

def next_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first number the next numbering run hands out, with row counts."""
    return N.number_stats(read_ledger(spark, data_dir))


def assign_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable consecutive numbers for unnumbered rows; existing numbers kept."""
    return N.assign_numbers(read_ledger(spark, data_dir)).select("row_id", "number", "assigned")


def numbering_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's place in the order numbering reads the ledger."""
    return N.numbering_order(read_ledger(spark, data_dir))


def ledger_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's presentation order by record number."""
    return N.ledger_order(read_ledger(spark, data_dir))


def ledger_order_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier presentation order by action text."""
    return N.ledger_order_by_action(read_ledger(spark, data_dir))


def clear_new_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row marked as no longer new; warnings untouched."""
    ledger = read_ledger(spark, data_dir)
    return T.clear_new_flags(ledger.withColumn("was_new", F.col("batch_token") != "")).select(
        "row_id", "batch_token", "warnings", "was_new")


# -- review --------------------------------------------------------------------------------

def reviewed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with reviewers' edits applied and removed rows gone."""
    return _reviewed(spark, data_dir).select(*LEDGER_COLUMNS)


def review_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reviewers changed anything since intake."""
    return RV.review_changes(read_ledger(spark, data_dir), read_review_edits(spark, data_dir))


def edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells set to different values by edits saved at the same instant."""
    return RV.edit_conflicts(read_review_edits(spark, data_dir))


def orphan_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits aimed at row ids the ledger does not have."""
    return RV.orphan_edits(read_review_edits(spark, data_dir), read_ledger(spark, data_dir))


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows whose review is incomplete or non-standard after edits."""
    return RV.review_backlog(_reviewed(spark, data_dir))


def daily_triage(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reviewed ledger after triage: actions, labels, due dates, numbers."""
    ledger, edits = read_ledger(spark, data_dir), read_review_edits(spark, data_dir)
    reviewed = RV.apply_edits(ledger, edits)
    start = N.next_number_after_review(ledger, edits)
    return T.drop_rule_columns(triage_ledger(reviewed, config, start)).select(*LEDGER_COLUMNS)


def review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's line in the reviewers' sheet: by number (missing last), then row id."""
    from regaudit.plans.jobs import review_positions

    return review_positions(read_ledger(spark, data_dir)).select("row_id", "position")
