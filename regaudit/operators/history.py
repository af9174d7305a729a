"""What reviewers changed in each ledger cell, and how long it stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.config import REVIEW_COLUMNS
from regaudit.operators.joins import restrict_to_keys
from regaudit.operators.review import EDIT_COLUMNS, edited_cells


def review_history(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """One row for each instant at which a cell's value became another.

    A cell starts with the ledger's value. Of edits that disagree at one instant the
    greatest value counts, and saving a value again changes nothing. Edits of rows
    that the ledger lacks are left out.
    """
    saved = (edited_cells(edits).groupBy("row_id", "column", "edited_at", "value")
             .agg(F.array_sort(F.collect_set("reviewer")).alias("reviewers"))
             .groupBy("row_id", "column", "edited_at").agg(F.max(F.struct("value", "reviewers")).alias("now")))
    cells = (restrict_to_keys(ledger.select("row_id", *REVIEW_COLUMNS), edits, ["row_id"])
             .withColumn("remove", F.lit("false")).unpivot("row_id", EDIT_COLUMNS, "column", "first_value"))
    in_time = Window.partitionBy("row_id", "column").orderBy("edited_at")
    changes = (saved.join(cells, ["row_id", "column"])
               .withColumn("old_value", F.coalesce(F.lag("now.value").over(in_time), "first_value"))
               .filter(F.col("now.value") != F.col("old_value")))
    return changes.select("row_id", "column", F.col("edited_at").alias("changed_at"), "old_value",
                          F.col("now.value").alias("new_value"), F.col("now.reviewers").alias("reviewers"),
                          F.lead("edited_at").over(in_time).alias("valid_until"))
