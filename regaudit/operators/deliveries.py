"""Delivery manifest checks: batch tokens, header validation and file status.

The manifest has one row per delivered file, so everything here is a
projection of it, except ``data_rows``, which needs one aggregate of the
registrations table (combined map-side, so a file's rows never travel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import REQUIRED_HEADERS
from regaudit.functions import base_name, batch_token, token_date

STATUS_REJECTED = "rejected"
STATUS_LOADED = "loaded"
STATUS_PENDING = "pending"


def with_batch_tokens(deliveries: DataFrame) -> DataFrame:
    """Add base_name, token and valid (token non-empty) to each delivered file."""
    return (deliveries
            .withColumn("base_name", base_name("source_file"))
            .withColumn("token", batch_token("source_file"))
            .withColumn("valid", F.col("token") != F.lit("")))


def _required() -> F.Column:
    return F.array(*[F.lit(h) for h in REQUIRED_HEADERS])


def header_checks(deliveries: DataFrame) -> DataFrame:
    """Add missing, extra and reordered from each file's header.

    missing: required headers absent, in required order. extra: other
    header entries in file order. reordered: the required headers that are
    present do not appear in the required order.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    req = _required()
    present_pos = F.filter(F.transform(req, lambda h: F.array_position(header, h)), lambda p: p > 0)
    return (deliveries
            .withColumn("missing", F.filter(req, lambda h: ~F.array_contains(header, h)))
            .withColumn("extra", F.filter(header, lambda h: ~F.array_contains(req, h)))
            .withColumn("reordered", present_pos != F.array_sort(present_pos)))


def file_status(df: DataFrame) -> DataFrame:
    """Add status: rejected (bad header or token), loaded, or pending."""
    return df.withColumn(
        "status",
        F.when((F.size("missing") > 0) | (F.col("token") == ""), F.lit(STATUS_REJECTED))
        .when(F.col("loaded_run").isNotNull(), F.lit(STATUS_LOADED))
        .otherwise(F.lit(STATUS_PENDING)))


def rows_per_file(registrations: DataFrame) -> DataFrame:
    """Registration row count per source_file."""
    return registrations.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows"))


def validate_deliveries(deliveries: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per delivered file with token, header checks, row count and status."""
    checked = file_status(header_checks(with_batch_tokens(deliveries)))
    counts = rows_per_file(registrations.select("source_file"))
    return (checked.join(counts, "source_file", "left")
            .select("source_file", "token", "missing", "extra", "reordered",
                    F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                    "status"))


def accepted_pending_files(deliveries: DataFrame) -> DataFrame:
    """Files intake should load now: not yet loaded and not rejected.

    Returns source_file and its token; no registrations scan is needed.
    """
    checked = file_status(header_checks(with_batch_tokens(deliveries)))
    return (checked.filter(F.col("status") == STATUS_PENDING)
            .select("source_file", F.col("token").alias("batch_token")))


def rejected_files(deliveries: DataFrame) -> DataFrame:
    """Files intake must refuse, with the reason they fail."""
    checked = header_checks(with_batch_tokens(deliveries))
    return (checked.filter((F.size("missing") > 0) | (F.col("token") == ""))
            .select("source_file", "token", "missing"))


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Files delivered on a later day than their token date."""
    d = with_batch_tokens(deliveries)
    return (d.withColumn("token_date", token_date("token"))
            .filter(F.col("token_date").isNotNull())
            .withColumn("delivered_on", F.to_date("delivered_at"))
            .withColumn("days_late", F.datediff("delivered_on", "token_date").cast("bigint"))
            .filter(F.col("days_late") > 0)
            .select("source_file", "token_date", "delivered_on", "days_late",
                    F.col("loaded_run").isNotNull().alias("loaded")))
