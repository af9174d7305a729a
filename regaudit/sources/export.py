"""The reviewers' sheet: the ledger as headed CSV under its original headers.

Rows are range-partitioned on (number, row_id), missing numbers last, and
written in that order, so the part files read in name order give the sheet
in presentation order and no single task holds the whole ledger. Every part
has the header line, so each part is also a valid sheet on its own. Values
are quoted where needed and never trimmed, so spaces, tabs, quotes, commas,
line breaks and Unicode survive a read-back with :func:`read_review_sheet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.config import LEDGER_HEADERS
from regaudit.sources.ledger_store import extra_columns
from regaudit.sources.tables import LEDGER_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

SHEET_COLUMNS = [("row_id", "row_id"), ("remove", "remove")] + LEDGER_HEADERS


def review_sheet(ledger: DataFrame) -> DataFrame:
    """The ledger as sheet columns (all text), extra ones last, in presentation order."""
    cols = []
    for name, header in [*SHEET_COLUMNS, *((name, name) for name, _ in extra_columns(ledger))]:
        if name == "remove":
            c = F.lit(None).cast("string")
        elif name == "processed_on":
            c = F.date_format("processed_on", "yyyy-MM-dd")
        else:
            c = F.col(name).cast("string")
        cols.append(c.alias(header))
    order = [F.asc_nulls_last("number"), F.col("row_id")]
    return ledger.repartitionByRange(order[0], order[1]).sortWithinPartitions(*order).select(*cols)


def export_review(ledger: DataFrame, path: str) -> str:
    """Write the sheet as headed CSV part files in presentation order."""
    review_sheet(ledger).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def sheet_number(text) -> F.Column:
    """A sheet's Number cell: blank is NULL, a whole number is kept, anything else fails."""
    t = F.col(text) if isinstance(text, str) else text
    blank = t.isNull() | t.rlike(r"^\s*\z")
    whole = t.rlike(r"^\s*[0-9]+(\.0*)?\s*\z")
    value = F.regexp_extract(t, r"([0-9]+)", 1).cast("bigint")
    return (F.when(blank, F.lit(None).cast("bigint")).when(whole, value)
            .otherwise(F.raise_error(F.concat(F.lit("not a record number: "), t)).cast("bigint")))


def read_review_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet back as ledger rows, any extra columns as text, and the reviewer's ``remove`` column."""
    headers = spark.read.options(**READ_OPTIONS).csv(path).columns
    schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    extra = [h for h in headers if h not in {header for _, header in SHEET_COLUMNS}]
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    cols = [F.col("row_id").cast("bigint").alias("row_id")]
    for name, header in LEDGER_HEADERS:
        c = F.col(f"`{header}`")
        if name == "number":
            c = sheet_number(c)
        elif name == "processed_on":
            c = F.try_to_date(c, "yyyy-MM-dd")
        else:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(name))
    remove = F.coalesce(F.lower(F.trim(F.col("remove"))).isin("true", "yes", "y", "1", "x"), F.lit(False))
    cols += [F.coalesce(h, F.lit("")).alias(h) for h in extra]
    return raw.select(*cols, remove.alias("remove")).select(*[f.name for f in LEDGER_SCHEMA.fields], *extra, "remove")
