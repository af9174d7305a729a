"""Reviewers' edits: applying them, checking for change, and reporting problems.

Edits are resolved per (row, column) by an aggregation over row_id: the
value of the latest edit that touched the column wins, ties at the same
instant go to the greatest value (true beats false for removals). Partial
aggregation collapses a row's many edits before the shuffle, and the result
has one row per edited ledger row, which is then joined to the ledger
(broadcast when a bounded count shows the edits are few, so the ledger is
read without a shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.config import LEDGER_COLUMNS, REVIEW_COLUMNS
from regaudit.functions import is_digits
from regaudit.operators.joins import bounded_count, fits, restrict_to_keys

EDIT_COLUMNS = ["remove"] + REVIEW_COLUMNS


def _sized(resolved: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolved edits, broadcast when a bounded count of the edit rows proves them small.

    A broadcast lets the ledger be read without a shuffle; larger edit sets
    fall back to a shuffle join on row_id.
    """
    return F.broadcast(resolved) if fits(bounded_count(edits)) else resolved


def _latest_value(col: str) -> Column:
    pick = F.when(F.col(col).isNotNull(), F.struct(F.col("edited_at").alias("t"), F.col(col).alias("v")))
    return F.max(pick).getField("v").alias(col)


def resolve_edits(edits: DataFrame) -> DataFrame:
    """One row per edited row_id with the winning value of every edit column.

    NULL means no edit touched that column.
    """
    return edits.groupBy("row_id").agg(*[_latest_value(c) for c in EDIT_COLUMNS])


def without_outdated(edits: DataFrame, applied: DataFrame) -> DataFrame:
    """``edits`` without the cells that an edit applied earlier has set later in time.

    Edits may reach the ledger days after they were saved. Of two that touch a
    cell, the one saved last counts, whichever arrives first; of two saved at the
    same instant, the greater value. Earlier edits are first narrowed to the rows
    that ``edits`` touch.
    """
    def stamped(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("edited_at", F.col(c).alias("value")))

    earlier = restrict_to_keys(applied, edits, ["row_id"])
    latest = earlier.groupBy("row_id").agg(*[F.max(stamped(c)).alias(f"_last_{c}") for c in EDIT_COLUMNS])
    joined = edits.join(latest, "row_id", "left")
    cells = {c: F.when(F.coalesce(stamped(c) > F.col(f"_last_{c}"), F.col(f"_last_{c}").isNull()), F.col(c)) for c in EDIT_COLUMNS}
    return joined.withColumns(cells).select(edits.columns)


def apply_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """The ledger with edits applied and removed rows left out.

    Edits aimed at row ids the ledger lacks match nothing here; report them
    with :func:`orphan_edits`.
    """
    resolved = _sized(resolve_edits(edits), edits)
    renamed = resolved.select("row_id", *[F.col(c).alias(f"_e_{c}") for c in EDIT_COLUMNS])
    joined = ledger.join(renamed, "row_id", "left")
    out = []
    for c in LEDGER_COLUMNS:
        if c in REVIEW_COLUMNS:
            out.append(F.coalesce(F.col(f"_e_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [c for c in ledger.columns if c not in LEDGER_COLUMNS]
    return (joined.filter(~F.coalesce(F.col("_e_remove"), F.lit(False)))
            .select(*out, *extra))


def sheet_edits(sheet: DataFrame, reviewer: str, edited_at) -> DataFrame:
    """Edits from a reviewed sheet (see :func:`regaudit.sources.export.read_review_sheet`).

    Every reviewer cell becomes an edit saved at ``edited_at``; cells left
    as they were change nothing when applied, and a marked ``remove`` cell
    removes the row.
    """
    return sheet.select(
        "row_id", F.lit(edited_at).cast("timestamp").alias("edited_at"), F.lit(reviewer).alias("reviewer"),
        F.col("remove").cast("boolean").alias("remove"), *[F.col(c) for c in REVIEW_COLUMNS])


def orphan_edits(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Edits whose row id is not in the ledger, summarised per row id."""
    known = restrict_to_keys(ledger.select("row_id"), edits, ["row_id"])
    orphans = edits.join(known, "row_id", "left_anti")
    return (orphans.groupBy("row_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("edits"),
                 F.min("edited_at").alias("first_edited_at"),
                 F.max("edited_at").alias("last_edited_at"),
                 F.array_sort(F.collect_set("reviewer")).alias("reviewers")))


def edited_cells(edits: DataFrame) -> DataFrame:
    """One row for each value that an edit set: row_id, edited_at, reviewer, column and value; removals read 'true' or 'false'."""
    as_text = edits.withColumn("remove", F.col("remove").cast("string"))
    return as_text.unpivot(["row_id", "edited_at", "reviewer"], EDIT_COLUMNS, "column", "value").filter(F.col("value").isNotNull())


def edit_conflicts(edits: DataFrame) -> DataFrame:
    """Cells two edits saved at the same instant set to different values."""
    distinct_values = edited_cells(edits).drop("reviewer").distinct()
    return (distinct_values.groupBy("row_id", "edited_at", "column")
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("value")).alias("edit_values"))
            .filter(F.col("_n") >= 2)
            .select("row_id", "edited_at", "column", "edit_values"))


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: changed, removed_rows, edited_rows, comparing by content.

    Rows are matched on row_id; a row counts as edited when any column
    differs (NULL equal to NULL). Row order plays no part.
    """
    cols = [c for c in LEDGER_COLUMNS if c != "row_id"]
    b = before.select("row_id", *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select("row_id", *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, "row_id", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    both = F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull()
    stats = j.agg(
        F.count_if(F.col("_in_a").isNull()).cast("bigint").alias("removed_rows"),
        F.count_if(both & differs).cast("bigint").alias("edited_rows"),
        F.count_if(F.col("_in_b").isNull()).cast("bigint").alias("added_rows"))
    return stats.select(
        ((F.col("removed_rows") + F.col("edited_rows") + F.col("added_rows")) > 0).alias("changed"),
        "removed_rows", "edited_rows")


def review_changes(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """One row: changed, removed_rows, edited_rows that applying ``edits`` would cause.

    Equal to :func:`ledger_changes` of the ledger and :func:`apply_edits`,
    but only rows some edit touches are compared, so the whole ledger is
    not joined with a second copy of itself. Edits for unknown rows and
    edits that set a cell to its current value change nothing.
    """
    resolved = _sized(resolve_edits(edits), edits)
    removed = F.coalesce(F.col("remove"), F.lit(False))
    differs = F.lit(False)
    for c in REVIEW_COLUMNS:
        differs = differs | (resolved[c].isNotNull() & ~resolved[c].eqNullSafe(F.col(f"_l_{c}")))
    ledger_cells = ledger.select("row_id", *[F.col(c).alias(f"_l_{c}") for c in REVIEW_COLUMNS])
    touched = resolved.join(ledger_cells, "row_id", "inner")
    stats = touched.agg(F.count_if(removed).cast("bigint").alias("removed_rows"),
                        F.count_if(~removed & differs).cast("bigint").alias("edited_rows"))
    return stats.select(((F.col("removed_rows") + F.col("edited_rows")) > 0).alias("changed"),
                        "removed_rows", "edited_rows")


def review_backlog(reviewed: DataFrame) -> DataFrame:
    """New rows whose review answers are missing or not in a standard form."""
    new = reviewed.filter(F.col("batch_token") != "")
    missing = F.array_compact(F.array(*[
        F.when(F.col(c) == "", F.lit(c)) for c in ("grad_year", "in_backend", "has_duplicate", "has_licenses")]))

    def odd(c):
        standard = (F.col(c) == "") | (F.col(c) == "Yes") | (F.col(c) == "No")
        if c == "in_backend":
            standard = standard | is_digits(c)
        return F.when(~standard, F.lit(c))

    nonstandard = F.array_compact(F.array(*[odd(c) for c in ("in_backend", "has_duplicate", "has_licenses")]))
    return (new.select("row_id", "batch_token", missing.alias("missing"), nonstandard.alias("nonstandard"))
            .filter((F.size("missing") > 0) | (F.size("nonstandard") > 0)))
