"""Reviewers' sheets as whole rows: taking one back as the ledger's new state, and finding stale answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.operators.joins import broadcast_if_small, restrict_to_keys

# What a sheet row sets, corrected names and addresses included.
SHEET_CELLS = ["first_name", "last_name", "email", "label", "grad_year", "notes", "in_backend", "has_duplicate",
               "has_licenses", "followup_due"]
# Cells that only reviewers can fill.
ANSWERS = ["grad_year", "notes", "in_backend", "has_duplicate", "has_licenses"]


def latest_sheet(sheets: DataFrame) -> DataFrame:
    """The rows of the last sheet handed back, each row id once."""
    last = sheets.agg(F.max("run_on")).first()[0]
    return sheets.filter(F.col("run_on") == F.lit(last)).dropDuplicates(["row_id"])


def reload_sheet(ledger: DataFrame, sheet: DataFrame) -> DataFrame:
    """The ledger with each sheet row as the new state of its row, and ``changed``: the columns whose value differs.

    An empty cell blanks the ledger's, a row marked ``remove`` goes, and rows
    missing from the sheet stay as they are. Comparison is exact. Sheet rows for
    unknown row ids change nothing (see :func:`unknown_sheet_rows`).
    """
    cells = sheet.select("row_id", F.lit(True).alias("_listed"), F.coalesce("remove", F.lit(False)).alias("_remove"),
                         *[F.coalesce(c, F.lit("")).alias(f"_new_{c}") for c in SHEET_CELLS])
    joined = ledger.join(broadcast_if_small(cells), "row_id", "left").filter(~F.coalesce("_remove", F.lit(False)))
    changed = F.array_compact(F.array(*[F.when(F.col(f"_new_{c}") != F.col(c), F.lit(c)) for c in SHEET_CELLS]))
    new = {c: F.coalesce(f"_new_{c}", c) for c in SHEET_CELLS}
    return joined.withColumn("changed", changed).withColumns(new).select(*ledger.columns, "changed")


def unknown_sheet_rows(sheet: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sheet rows whose row id the ledger lacks."""
    return sheet.join(restrict_to_keys(ledger.select("row_id"), sheet, ["row_id"]), "row_id", "left_anti")


def stale_reviews(ledger: DataFrame, sheets: DataFrame, runs: int = 2) -> DataFrame:
    """New rows whose answers were the same on their last ``runs`` sheets or more.

    Runs are counted back from the last one without a break, so answers that
    changed and changed back count from then on. ``missing`` are answers still empty.
    """
    new = ledger.filter(F.col("batch_token") != "").select("row_id", "batch_token")
    rows = restrict_to_keys(sheets, new, ["row_id"]).select("row_id", "run_on", *[F.coalesce(c, F.lit("")).alias(c) for c in ANSWERS])
    back = Window.partitionBy("row_id").orderBy(F.desc("run_on"))
    answers = F.struct(*ANSWERS)
    same = (rows.dropDuplicates(["row_id", "run_on"]).withColumn("_last", F.first(answers).over(back))
            .withColumn("_breaks", F.sum((answers != F.col("_last")).cast("int")).over(back)).filter("_breaks = 0"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_last.{c}") == "", F.lit(c)) for c in ANSWERS]))
    stale = (same.groupBy("row_id").agg(F.count("*").alias("unchanged_runs"), F.min("run_on").alias("unchanged_since"),
                                        F.first("_last").alias("_last"))
             .filter(F.col("unchanged_runs") >= runs))
    return new.join(stale, "row_id").select("row_id", "batch_token", "unchanged_runs", "unchanged_since", missing.alias("missing"))
