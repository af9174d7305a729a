"""Declared schemas and loaders for the audit's stored tables.

Tables are Parquet; each loader selects and casts the declared columns so
that later steps never depend on what a file happened to contain, and so
that only the needed columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.config import LEDGER_COLUMNS, LEDGER_TEXT_COLUMNS

REGISTRATIONS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
    T.StructField("header", T.ArrayType(T.StringType()), False),
    T.StructField("byte_size", T.LongType()),
    T.StructField("loaded_run", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("number", T.LongType()),
    T.StructField("processed_on", T.DateType()),
] + [T.StructField(c, T.StringType(), False) for c in LEDGER_TEXT_COLUMNS])

REVIEW_EDITS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("edited_at", T.TimestampType(), False),
    T.StructField("reviewer", T.StringType()),
    T.StructField("remove", T.BooleanType()),
    T.StructField("label", T.StringType()),
    T.StructField("grad_year", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("in_backend", T.StringType()),
    T.StructField("has_duplicate", T.StringType()),
    T.StructField("has_licenses", T.StringType()),
    T.StructField("followup_due", T.StringType()),
])


REVIEW_SHEETS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("run_on", T.DateType(), False),
] + [T.StructField(c, T.StringType()) for c in (
    "first_name", "last_name", "email", "label", "grad_year", "notes", "in_backend", "has_duplicate", "has_licenses",
    "followup_due")] + [T.StructField("remove", T.BooleanType())])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _select_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows, one per data line of a delivered file."""
    return _select_declared(spark.read.parquet(table_path(data_dir, "registrations")),
                            REGISTRATIONS_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered registration file."""
    return _select_declared(spark.read.parquet(table_path(data_dir, "deliveries")), DELIVERIES_SCHEMA)


def normalize_ledger(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Declared ledger columns with blank text cells as '', then any others if ``keep_extra``.

    A stored ledger never holds NULL text; numbers, dates and times may be NULL.
    """
    cols = []
    for f in LEDGER_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in LEDGER_TEXT_COLUMNS:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    others = [f for f in df.schema.fields if keep_extra and f.name not in LEDGER_COLUMNS]
    cols += [F.coalesce(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in others]
    return df.select(cols)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running ledger ("accounts to check") table."""
    return normalize_ledger(spark.read.parquet(table_path(data_dir, "ledger")))


def read_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers' cell edits and row removals."""
    return _select_declared(spark.read.parquet(table_path(data_dir, "review_edits")),
                            REVIEW_EDITS_SCHEMA)


def read_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewers' sheet as each triage run read it, one row per run and ledger row."""
    return _select_declared(spark.read.parquet(table_path(data_dir, "review_sheets")), REVIEW_SHEETS_SCHEMA)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


__all__ = [
    "DELIVERIES_SCHEMA", "LEDGER_COLUMNS", "LEDGER_SCHEMA", "REGISTRATIONS_SCHEMA",
    "REVIEW_EDITS_SCHEMA", "empty_ledger", "normalize_ledger", "read_deliveries",
    "read_ledger", "read_registrations", "read_review_edits", "read_review_sheets", "table_path",
]
