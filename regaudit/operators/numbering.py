"""Record numbers: the next free number and stable consecutive assignment.

Existing numbers never change and gaps are never refilled. Unnumbered rows
are ordered by processing date (missing last), action text, surname, given
name, address and row id, and numbered from the largest existing number + 1.
Only the unnumbered rows are sorted; numbered rows pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.operators.ordering import assign_positions


def numbering_keys() -> list:
    """Sort key for unnumbered rows (a total order, ending in row_id)."""
    return [F.asc_nulls_last("processed_on"), "actions", "last_name", "first_name", "email", "row_id"]


def number_stats(ledger: DataFrame) -> DataFrame:
    """One row: next_number, numbered_rows, unnumbered_rows."""
    return ledger.agg(
        (F.coalesce(F.max("number"), F.lit(0)) + 1).cast("bigint").alias("next_number"),
        F.count("number").cast("bigint").alias("numbered_rows"),
        F.count_if(F.col("number").isNull()).cast("bigint").alias("unnumbered_rows"))


def next_number(ledger: DataFrame) -> int:
    return number_stats(ledger).first()["next_number"]


def assign_numbers(ledger: DataFrame, start: int | None = None) -> DataFrame:
    """Number every unnumbered row; add ``assigned`` for rows numbered now.

    ``start`` is the first number to hand out when already known (see
    :func:`next_number_after_review`); otherwise it is looked up.
    """
    start = start if start is not None else next_number(ledger)
    numbered = ledger.filter(F.col("number").isNotNull()).withColumn("assigned", F.lit(False))
    todo = ledger.filter(F.col("number").isNull()).drop("number")
    fresh = assign_positions(todo, numbering_keys(), name="number", start=start).withColumn("assigned", F.lit(True))
    return numbered.unionByName(fresh)


def numbering_order(ledger: DataFrame) -> DataFrame:
    """Position of every row in the order numbering reads the ledger."""
    keys = ledger.select("row_id", "number", "processed_on", "actions", "last_name", "first_name", "email")
    order = [F.asc_nulls_last("number")] + numbering_keys()
    return assign_positions(keys, order).select("row_id", "position")


def ledger_order(ledger: DataFrame) -> DataFrame:
    """Final presentation order: number (missing last), then row id."""
    keys = ledger.select("row_id", "number")
    return assign_positions(keys, [F.asc_nulls_last("number"), "row_id"]).select("row_id", "number", "position")


def ledger_order_by_action(ledger: DataFrame) -> DataFrame:
    """The earlier presentation order: action text, then row id."""
    keys = ledger.select("row_id", "actions")
    return assign_positions(keys, ["actions", "row_id"]).select("row_id", "actions", "position")


def next_number_after_review(ledger: DataFrame, edits: DataFrame) -> int:
    """The next free number of the ledger once ``edits`` are applied.

    Edits never change numbers, only remove rows, so this reads the ledger's
    row_id and number columns and drops rows whose latest removal answer is
    true; the ledger is not joined with the edit values again.
    """
    touched = edits.filter(F.col("remove").isNotNull())
    latest = touched.groupBy("row_id").agg(F.max(F.struct("edited_at", "remove")).getField("remove").alias("rm"))
    removed = latest.filter(F.col("rm")).select("row_id")
    numbers = ledger.select("row_id", "number").filter(F.col("number").isNotNull())
    top = numbers.join(removed, "row_id", "left_anti").agg(F.max("number").alias("m")).first()["m"]
    return (top or 0) + 1
