"""Triage rules: follow-ups, relabelling, and account and licence recommendations.

Every rule reads only its own row, so triage is a chain of projections with
no shuffle. Each rule records whether it fired in a boolean ``_r*`` column
so that reports can list the rows a rule touched in this run; the order of
the rules matters (later rules read the label relabelling wrote, and
eligibility is fixed after follow-ups and before new due dates are set).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit import config as C
from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.functions import (
    append_if, code, contains, date_lit, equals, is_integer, next_due, parse_due, to_number,
)

RULE_FLAGS = {
    "_r1": "SEND_FOLLOWUP",
    "_r3": "UNASSIGN_LICENSES",
    "_r4": "CREATE_ACCOUNT",
    "_r5": "PICK_ACCOUNT",
    "_r6": "ASSIGN_LICENSES",
    "_r7": "ASSIGN_IF_KEPT",
}

RELABEL_CODES = {
    C.LABEL_ALUMNI: "CHANGE_TO_ALUMNI",
    C.LABEL_STAFF: "CHANGE_TO_STAFF",
    C.LABEL_FACULTY: "CHANGE_TO_FACULTY",
    C.LABEL_STUDENT: "CHANGE_TO_STUDENT",
}


def due_followups(ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """R1, on any row: a readable due date on or before the run date.

    Appends the follow-up action, sets the follow-up draft and clears the date.
    """
    due_on = parse_due("followup_due")
    fired = F.coalesce(due_on <= date_lit(config.as_of), F.lit(False))
    return (ledger
            .withColumn("_due_on", due_on)
            .withColumn("_r1", fired)
            .withColumn("actions", append_if("actions", F.col("_r1"), code("SEND_FOLLOWUP")))
            .withColumn("email_text", F.when(F.col("_r1"), F.lit(C.DRAFT_FOLLOWUP)).otherwise(F.col("email_text")))
            .withColumn("followup_due", F.when(F.col("_r1"), F.lit("")).otherwise(F.col("followup_due"))))


def mark_eligible(ledger: DataFrame) -> DataFrame:
    """New rows whose due date is blank after follow-ups; nothing is dropped."""
    return ledger.withColumn(
        "_eligible", (F.col("batch_token") != F.lit("")) & (F.col("followup_due") == F.lit("")))


def _relabel_target() -> Column:
    """The first relabelling branch whose full condition holds, else NULL."""
    gy, notes, label = F.col("grad_year"), "notes", F.col("label")
    is_int = is_integer("grad_year")
    a = equals(gy, C.GRAD_ALUM) & (label != C.LABEL_ALUMNI)
    b = equals(gy, C.GRAD_NOT_APPLICABLE) & contains(notes, C.NOTE_STAFF) & (label != C.LABEL_STAFF)
    c = ((is_int | equals(gy, C.GRAD_NOT_APPLICABLE))
         & (contains(notes, C.NOTE_PHD) | contains(notes, C.NOTE_FACULTY))
         & (label != C.LABEL_FACULTY))
    d = (is_int | equals(gy, C.GRAD_UNKNOWN)) & ~contains(notes, C.NOTE_PHD) & (label != C.LABEL_STUDENT)
    return (F.when(a, F.lit(C.LABEL_ALUMNI)).when(b, F.lit(C.LABEL_STAFF))
            .when(c, F.lit(C.LABEL_FACULTY)).when(d, F.lit(C.LABEL_STUDENT)))


def relabel(ledger: DataFrame) -> DataFrame:
    """R2 on eligible rows: set the corrected label and append its change code."""
    target = F.when(F.col("_eligible"), _relabel_target())
    change = F.when(F.col("_new_label") == C.LABEL_ALUMNI, code(RELABEL_CODES[C.LABEL_ALUMNI]))
    for lbl in (C.LABEL_STAFF, C.LABEL_FACULTY, C.LABEL_STUDENT):
        change = change.when(F.col("_new_label") == lbl, code(RELABEL_CODES[lbl]))
    return (ledger
            .withColumn("_old_label", F.col("label"))
            .withColumn("_new_label", target)
            .withColumn("_r2", F.col("_new_label").isNotNull())
            .withColumn("actions", append_if("actions", F.col("_r2"), change))
            .withColumn("label", F.coalesce(F.col("_new_label"), F.col("label"))))


def _yes(col: str) -> Column:
    return equals(col, C.ANSWER_YES)


def _no(col: str) -> Column:
    return equals(col, C.ANSWER_NO)


def _which_draft() -> Column:
    """'WHICH(<address>)': asks which of the duplicate accounts to keep."""
    return F.concat(F.lit(f"{C.DRAFT_WHICH}("), F.coalesce(F.col("email"), F.lit("")), F.lit(")"))


def account_rules(ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """R3 to R7 on eligible rows, with the latest rules or the earlier ones."""
    early = config.profile == "early"
    eligible = F.col("_eligible")
    df = ledger.withColumn("_r3", eligible & (F.col("label") == C.LABEL_ALUMNI) & _yes("has_licenses"))
    df = df.withColumn("actions", append_if("actions", F.col("_r3"), code("UNASSIGN_LICENSES")))
    df = df.withColumn("_active", eligible & (F.col("label") != C.LABEL_ALUMNI))
    if early:
        count = to_number("in_backend")
        df = df.withColumn("_count", count)
        r4 = _no("in_backend") | F.coalesce(F.col("_count") <= 0, F.lit(False))
    else:
        r4 = _no("in_backend") & _no("has_duplicate")
    df = df.withColumn("_r4", F.col("_active") & r4)
    df = (df.withColumn("actions", append_if("actions", F.col("_r4"), code("CREATE_ACCOUNT")))
          .withColumn("email_text", F.when(F.col("_r4"), F.lit(C.DRAFT_READY)).otherwise(F.col("email_text"))))
    df = df.withColumn("_open", F.col("_active") & ~F.col("_r4"))
    r5 = F.coalesce(F.col("_count") > 1, F.lit(False)) if early else _yes("has_duplicate")
    due = next_due(config.as_of, config.followup_days)
    df = (df.withColumn("_r5", F.col("_open") & r5)
          .withColumn("actions", append_if("actions", F.col("_r5"), code("PICK_ACCOUNT")))
          .withColumn("email_text", F.when(F.col("_r5"), _which_draft()).otherwise(F.col("email_text")))
          .withColumn("followup_due", F.when(F.col("_r5"), F.lit(due)).otherwise(F.col("followup_due"))))
    if early:
        df = df.withColumn("_r6", F.col("_open") & _no("has_licenses")).withColumn("_r7", F.lit(False))
    else:
        df = (df.withColumn("_r6", F.col("_open") & _no("has_licenses") & _no("has_duplicate"))
              .withColumn("_r7", F.col("_open") & _no("has_licenses") & _yes("has_duplicate")))
    df = df.withColumn("actions", append_if("actions", F.col("_r6"), code("ASSIGN_LICENSES")))
    df = df.withColumn("actions", append_if("actions", F.col("_r7"), code("ASSIGN_IF_KEPT")))
    if not early:
        df = df.withColumn("_count", F.lit(None).cast("double"))
    return df


def recommend(ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """All triage rules in order; rule flags stay as ``_*`` columns."""
    df = ledger.withColumn("_was_new", F.col("batch_token") != F.lit(""))
    df = due_followups(df, config)
    df = mark_eligible(df)
    df = relabel(df)
    return account_rules(df, config)


def drop_rule_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def clear_new_flags(ledger: DataFrame) -> DataFrame:
    """Every row stops being new; warnings stay as they are."""
    return ledger.withColumn("batch_token", F.lit(""))


def appended_codes(df: DataFrame) -> Column:
    """Array of action codes this triage run appended to the row, in rule order."""
    parts = [F.when(F.col("_r1"), F.lit("SEND_FOLLOWUP"))]
    parts.append(F.when(F.col("_r2"), F.element_at(F.create_map(*[
        x for lbl, c in RELABEL_CODES.items() for x in (F.lit(lbl), F.lit(c))]), F.col("_new_label"))))
    for flag in ("_r3", "_r4", "_r5", "_r6", "_r7"):
        parts.append(F.when(F.col(flag), F.lit(RULE_FLAGS[flag])))
    return F.array_compact(F.array(*parts))
