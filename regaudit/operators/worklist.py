"""The work that a triage run leaves to staff, gathered by person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import ACTION_CODES
from regaudit.operators.triage import appended_codes

PERSON = ["first_name", "last_name", "email"]


def staff_worklist(triaged: DataFrame) -> DataFrame:
    """One entry for each person to whose rows this run appended an action.

    ``triaged`` still has the rule columns of
    :func:`regaudit.operators.triage.recommend`. An entry is contradictory when the
    person's rows disagree on the label, or when staff would ask which account to keep
    and also create or license one.
    """
    drafted = F.when(F.col("_r1") | F.col("_r4") | F.col("_r5"), F.col("email_text"))
    rows = (triaged.select("row_id", *PERSON, "label", appended_codes(triaged).alias("codes"), drafted.alias("message"))
            .filter(F.size("codes") > 0))
    people = rows.groupBy(*PERSON).agg(
        F.array_sort(F.collect_list("row_id")).alias("row_ids"), F.array_sort(F.collect_set("label")).alias("labels"),
        F.flatten(F.collect_set("codes")).alias("found"), F.array_sort(F.collect_set("message")).alias("messages"))
    in_rule_order = F.filter(F.array(*[F.lit(c) for c in ACTION_CODES]), lambda c: F.array_contains("found", c))
    at_odds = F.array_contains("actions", "PICK_ACCOUNT") & F.arrays_overlap(
        "actions", F.array(F.lit("CREATE_ACCOUNT"), F.lit("ASSIGN_LICENSES")))
    return (people.withColumn("actions", in_rule_order)
            .select(*PERSON, "row_ids", "labels", "actions", "messages",
                    ((F.size("labels") > 1) | at_odds).alias("contradictory")))
