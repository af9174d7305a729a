"""Reading the vendor's registration CSV files.

Files come with different column orders, and some lack optional columns.
The manifest records each file's header, so files are read in one scan per
distinct header with a declared all-text schema in that header's order and
``enforceSchema=False``: Spark then checks every file's header against the
schema and fails rather than silently swapping columns. Empty fields read as
NULL; nothing is trimmed (both whitespace-trimming options are off).

Line numbers are recovered without a per-file window: rows are tagged with
their file block and a per-partition increasing id at the scan, each
block's row count gives its offset inside the file, and the (small) block
table is joined back. The file header is line 1, so data starts at line 2.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.config import REGISTRATION_HEADERS
from regaudit.sources.tables import REGISTRATIONS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def _header_schema(header) -> T.StructType:
    return T.StructType([T.StructField(h, T.StringType()) for h in header])


# Scheme and host of a file's address.
ADDRESS_RE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def folder_path(spark: SparkSession, root: str) -> str:
    """The folder's path as its file system names it, without scheme and host, ending in '/'.

    The file system resolves relative paths, double slashes and '.' the same way
    when it lists files, so listed paths start with the result.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"


def _relative(folder: str) -> F.Column:
    """source_file relative to ``folder``, from the scan's decoded file path; fails for files elsewhere."""
    decoded = F.regexp_replace(F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")), ADDRESS_RE, "")
    return (F.when(decoded.startswith(folder), F.substr(decoded, F.lit(len(folder) + 1)))
            .otherwise(F.raise_error(F.concat(F.lit(f"not in {folder}: "), decoded)).cast("string")))


def _scan_group(spark: SparkSession, root: str, files, header, multi_line: bool) -> DataFrame:
    paths = [os.path.join(root, f) for f in files]
    reader = spark.read.schema(_header_schema(header)).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    raw = reader.csv(paths)
    cols = []
    for h, name in REGISTRATION_HEADERS.items():
        if h in header:
            cols.append(F.col(f"`{h}`").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return raw.select(
        _relative(folder_path(spark, root)).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        *cols)


def read_registration_files(spark: SparkSession, root: str, manifest, multi_line: bool = False) -> DataFrame:
    """Registration rows of the listed files, shaped like the registrations table.

    ``manifest`` is an iterable of (source_file, header) pairs, or a
    DataFrame with those columns, with paths relative to ``root``. Unknown
    extra columns are ignored. ``multi_line`` allows quoted line breaks (a
    file is then read by one task, and line_no counts records).
    """
    if isinstance(manifest, DataFrame):
        manifest = [(r["source_file"], list(r["header"])) for r in manifest.select("source_file", "header").collect()]
    groups = defaultdict(list)
    for source_file, header in dict(manifest).items():  # a file listed twice is read once
        groups[tuple(header)].append(source_file)
    if not groups:
        return spark.createDataFrame([], REGISTRATIONS_SCHEMA)
    scans = [_scan_group(spark, root, files, list(h), multi_line) for h, files in groups.items()]
    rows = scans[0]
    for s in scans[1:]:
        rows = rows.unionByName(s)
    blocks = (rows.groupBy("source_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per input split, so the broadcast is bounded by the scan's task count.
    numbered = rows.join(F.broadcast(blocks.select("source_file", "_block", "_first", "_off")),
                         ["source_file", "_block"])
    line_no = (F.col("_off") + (F.col("_mid") - F.col("_first")) + 2).cast("bigint")
    return numbered.select(
        "source_file", line_no.alias("line_no"), "first_name", "last_name", "email", "label", "company",
        F.try_to_timestamp(F.col("registered_at")).alias("registered_at"))
