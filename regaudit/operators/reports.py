"""Reports over registrations, the ledger and a triage run.

Counts use two-level aggregation (group by the finest key first, then roll
up) so that distinct counts never need Spark's row-expanding distinct plan
and hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, PERSON_KEY, WARNING_CODES, AuditConfig
from regaudit.functions import batch_token, date_lit, email_domain, email_local, has_code, parse_due, token_date
from regaudit.operators.joins import broadcast_if_small, restrict_to_keys
from regaudit.operators.triage import appended_codes
from regaudit.session import checkpoint_dir

_WARNING_FLAGS = {
    "ALUMNI_EMAIL": "alumni",
    "NAME_REPEAT": "name_repeat",
    "NAME_SEEN": "name_seen",
    "LOCAL_REPEAT": "local_repeat",
    "LOCAL_SEEN": "local_seen",
}


def _unpivot_counts(wide: DataFrame, ids, codes, prefix: str, value: str) -> DataFrame:
    long = wide.unpivot(ids, [f"{prefix}{c}" for c in codes], "code", value)
    return long.withColumn("code", F.expr(f"substring(code, {len(prefix) + 1})"))


def warning_summary(flagged: DataFrame) -> DataFrame:
    """Per (batch_token, warning code): rows flagged and rows in the token."""
    sums = [F.count_if(F.col(_WARNING_FLAGS[c])).cast("bigint").alias(f"w_{c}") for c in WARNING_CODES]
    wide = flagged.groupBy("batch_token").agg(F.count(F.lit(1)).cast("bigint").alias("batch_rows"), *sums)
    long = _unpivot_counts(wide, ["batch_token", "batch_rows"], WARNING_CODES, "w_", "flagged_rows")
    return long.filter(F.col("flagged_rows") > 0).select("batch_token", "code", "flagged_rows", "batch_rows")


def warning_summary_from_text(rows: DataFrame) -> DataFrame:
    """:func:`warning_summary` computed from stored warnings text instead of flag columns."""
    flags = rows.select("batch_token", *[has_code("warnings", c).alias(_WARNING_FLAGS[c]) for c in WARNING_CODES])
    return warning_summary(flags)


def action_summary(triaged: DataFrame) -> DataFrame:
    """Per action code appended in this run: rows that gained it, and new rows among them."""
    codes = triaged.select(F.explode(appended_codes(triaged)).alias("code"), "_was_new")
    return (codes.groupBy("code")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if("_was_new").cast("bigint").alias("new_rows")))


def registration_counts(registrations: DataFrame) -> DataFrame:
    """Rows and distinct (first, last, email) per (file token, label)."""
    people = (registrations.withColumn("token", batch_token("source_file"))
              .groupBy("token", "label", "first_name", "last_name", "email")
              .agg(F.count(F.lit(1)).alias("n")))
    return (people.groupBy("token", "label")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("people")))


def repeat_registrants(registrations: DataFrame) -> DataFrame:
    """People (names and address) found in two or more files.

    File counts come from one row per (person, file). Labels are collected
    afterwards, for these people only, from one row per (person, label).
    """
    checkpoint_dir(registrations.sparkSession)
    key = ["first_name", "last_name", "email"]
    regs = registrations.select("source_file", "label", *[F.coalesce(k, F.lit("")).alias(k) for k in key])
    per_file = regs.groupBy(*key, "source_file").agg(F.count(F.lit(1)).alias("n"))
    people = (per_file.groupBy(*key)
              .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                   F.sum("n").cast("bigint").alias("rows"),
                   F.min("source_file").alias("_first"), F.max("source_file").alias("_last"))
              .filter(F.col("files") >= 2).checkpoint())
    labelled = regs.filter(F.col("label").isNotNull()).select(*key, "label")
    labels = (restrict_to_keys(labelled, people, key).distinct()
              .groupBy(*key).agg(F.array_sort(F.collect_list("label")).alias("labels")))
    return (people.join(labels, key, "left")
            .select(*key, "files", "rows", batch_token("_first").alias("first_token"),
                    batch_token("_last").alias("last_token"),
                    F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))


def with_local_and_domain(registrations: DataFrame) -> DataFrame:
    return (registrations.withColumn("email_local", email_local("email"))
            .withColumn("domain", email_domain("email")))


def cross_domain_local_parts(registrations: DataFrame) -> DataFrame:
    """Local parts registered under two or more domains."""
    pairs = (with_local_and_domain(registrations).filter(F.col("email_local").isNotNull())
             .groupBy("email_local", "domain").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("email_local")
            .agg(F.array_sort(F.collect_list("domain")).alias("domains"),
                 F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("_d"))
            .filter(F.col("_d") >= 2).select("email_local", "domains", "rows"))


def email_domain_counts(registrations: DataFrame) -> DataFrame:
    """Rows and distinct addresses per domain; malformed addresses form the NULL group."""
    per_address = (with_local_and_domain(registrations)
                   .groupBy("domain", "email").agg(F.count(F.lit(1)).alias("n")))
    return (per_address.groupBy("domain")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count("email").cast("bigint").alias("addresses")))


def followup_calendar(ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger rows per readable follow-up date, with new rows and overdue flag."""
    due = ledger.withColumn("due_on", parse_due("followup_due")).filter(F.col("due_on").isNotNull())
    return (due.groupBy("due_on")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(F.col("batch_token") != "").cast("bigint").alias("new_rows"))
            .withColumn("overdue", F.col("due_on") <= date_lit(config.as_of)))


def late_registrations(registrations: DataFrame) -> DataFrame:
    """Rows that reached a file more than a day after the person registered."""
    rows = (registrations.filter(F.col("registered_at").isNotNull())
            .withColumn("token_date", token_date(batch_token("source_file")))
            .filter(F.col("token_date").isNotNull())
            .withColumn("registered_on", F.to_date("registered_at"))
            .withColumn("days_before", F.datediff("token_date", "registered_on").cast("bigint")))
    return (rows.filter(F.col("days_before") > 1)
            .select("source_file", "line_no", "registered_on", "token_date", "days_before"))


def top_keys(registrations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` person keys with the most rows, with rank and share of all rows.

    Ranking takes the top ``k`` per partition and merges them (no global
    sort of all keys); the grand total is one more aggregate.
    """
    counts = registrations.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    order = [F.desc("rows")] + [F.asc_nulls_first(c) for c in PERSON_KEY]
    top = counts.orderBy(*order).limit(k)
    total = registrations.count()
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *PERSON_KEY, "rows",
                         (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def ledger_problems(ledger: DataFrame) -> DataFrame:
    """Ledger rows with problems that break numbering, matching or due dates."""
    checkpoint_dir(ledger.sparkSession)
    repeated_numbers = (ledger.filter(F.col("number").isNotNull()).groupBy("number")
                        .agg(F.count(F.lit(1)).alias("_nn")).filter(F.col("_nn") > 1).select("number", F.lit(True).alias("_num_rep"))
                        .checkpoint())
    repeated_keys = (ledger.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("_nk"))
                     .filter(F.col("_nk") > 1).select(*PERSON_KEY, F.lit(True).alias("_key_rep"))
                     .checkpoint())
    # Repeated numbers and keys are normally few: broadcast them after a
    # bounded count so the ledger is checked without being shuffled.
    df = (ledger.join(broadcast_if_small(repeated_numbers), "number", "left")
          .join(broadcast_if_small(repeated_keys), PERSON_KEY, "left"))
    stale = F.coalesce(F.col("email_local"), F.lit("")) != F.coalesce(email_local("email"), F.lit(""))
    problems = F.array_compact(F.array(
        F.when(F.col("number") <= 0, F.lit("NUMBER_NOT_POSITIVE")),
        F.when(F.coalesce("_num_rep", F.lit(False)), F.lit("NUMBER_REPEATED")),
        F.when((F.col("batch_token") != "") & F.col("number").isNotNull(), F.lit("NEW_NUMBERED")),
        F.when(F.coalesce("_key_rep", F.lit(False)), F.lit("KEY_REPEATED")),
        F.when(stale, F.lit("LOCAL_STALE")),
        F.when((F.col("followup_due") != "") & parse_due("followup_due").isNull(), F.lit("DUE_UNPARSEABLE")),
    ))
    return ledger_rows_with(df, problems)


def ledger_rows_with(df: DataFrame, problems) -> DataFrame:
    return df.select("row_id", problems.alias("problems")).filter(F.size("problems") > 0)


def unassessed_new_rows(reviewed: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """New rows triage will clear unassessed: follow-up date in the future or unreadable."""
    due = parse_due("followup_due")
    reason = (F.when(due.isNull(), F.lit("unreadable"))
              .when(due > date_lit(config.as_of), F.lit("future")))
    return (reviewed.filter((F.col("batch_token") != "") & (F.col("followup_due") != ""))
            .select("row_id", "followup_due", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Person keys the ledger holds on two or more rows."""
    return (ledger.groupBy(*PERSON_KEY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.array_sort(F.collect_list("row_id")).alias("row_ids"),
                 F.count("number").cast("bigint").alias("numbered"))
            .filter(F.col("rows") >= 2))


def relabel_readd_risk(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """New rows whose names and address the ledger holds under another label."""
    checkpoint_dir(ledger.sparkSession)
    candidates = candidates.checkpoint()
    key = ["first_name", "last_name", "email"]
    labels = (restrict_to_keys(ledger.select(*key, "label"), candidates, key).distinct()
              .groupBy(*key).agg(F.array_sort(F.collect_list("label")).alias("ledger_labels")))
    return candidates.join(labels, key, "inner").select(
        "source_file", "line_no", *key, "label", "ledger_labels")



def reviewer_activity(edits: DataFrame) -> DataFrame:
    """Per reviewer and day: edits saved, distinct rows edited, removals, and cells touched."""
    from regaudit.operators.review import EDIT_COLUMNS
    cells = sum((F.col(c).isNotNull().cast("int") for c in EDIT_COLUMNS), F.lit(0))
    per_row = (edits.withColumn("day", F.to_date("edited_at"))
               .groupBy("reviewer", "day", "row_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce("remove", F.lit(False))).alias("_rm"),
                    F.sum(cells).alias("_cells")))
    return (per_row.groupBy("reviewer", "day")
            .agg(F.sum("_n").cast("bigint").alias("edits"), F.count(F.lit(1)).cast("bigint").alias("rows_edited"),
                 F.sum("_rm").cast("bigint").alias("removals"), F.sum("_cells").cast("bigint").alias("cells")))


def number_gaps(ledger: DataFrame) -> DataFrame:
    """Runs of record numbers below the largest that no ledger row holds.

    Distinct numbers get consecutive positions (no global window); joining
    each position with the next pairs every number with its successor.
    """
    from regaudit.operators.ordering import assign_positions
    nums = ledger.select("number").filter(F.col("number").isNotNull()).distinct()
    placed = assign_positions(nums, ["number"], name="_p")
    nxt = placed.select((F.col("_p") - 1).alias("_p"), F.col("number").alias("_next"))
    first = placed.filter(F.col("_p") == 1).select(F.lit(0).cast("bigint").alias("number"), F.lit(0).alias("_p"),
                                                    F.col("number").alias("_next"))
    pairs = placed.join(nxt, "_p").select("number", "_p", "_next").unionByName(first)
    return (pairs.filter(F.col("_next") - F.col("number") > 1)
            .select((F.col("number") + 1).cast("bigint").alias("first_missing"),
                    (F.col("_next") - 1).cast("bigint").alias("last_missing"),
                    (F.col("_next") - F.col("number") - 1).cast("bigint").alias("missing")))


def repeated_followups(ledger: DataFrame) -> DataFrame:
    """Rows whose action history holds the follow-up action two or more times."""
    sent = F.size(F.filter(F.split(F.col("actions"), ";"), lambda code: code == F.lit("SEND_FOLLOWUP")))
    return (ledger.withColumn("followups", sent.cast("bigint")).filter(F.col("followups") >= 2)
            .select("row_id", "number", "batch_token", "email", "followups", "followup_due", "email_text"))


def label_drift(registrations: DataFrame, ledger: DataFrame) -> DataFrame:
    """People whose registered labels differ from the labels their ledger rows now hold.

    Registrations with NULL names or address are read as ''; labels are
    compared as distinct sets, so a person who registered as 'Student' and
    was corrected to 'Alumni' appears with both lists. Only people found in
    both tables are listed.
    """
    key = ["first_name", "last_name", "email"]
    checkpoint_dir(registrations.sparkSession)
    regs = registrations.select(*[F.coalesce(k, F.lit("")).alias(k) for k in key], "label")
    registered = (regs.filter(F.col("label").isNotNull()).distinct()
                  .groupBy(*key).agg(F.array_sort(F.collect_list("label")).alias("registered_labels"))
                  .checkpoint())
    held = (restrict_to_keys(ledger.select(*key, "label"), registered, key).distinct()
            .groupBy(*key).agg(F.array_sort(F.collect_list("label")).alias("ledger_labels")))
    return (registered.join(held, key, "inner")
            .filter(F.col("registered_labels") != F.col("ledger_labels"))
            .select(*key, "registered_labels", "ledger_labels"))
