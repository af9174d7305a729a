"""Landed registration files, read from their raw bytes.

A landed file is one row with its path, landing time and bytes, so files of any
shape can be judged before they are trusted: whether they are UTF-8, which
columns they have, and whether quotes and field counts add up. Spark deals the
files out to tasks; inside one, a file's text is read line by line.

Lines end with a line feed, a carriage return or both. A field that starts with a
quote runs to its closing quote, and may hold commas and line breaks. Lines of
spaces and tabs alone are skipped, unless they stand inside quotes.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.config import REGISTRATION_HEADERS, REQUIRED_HEADERS
from regaudit.functions import batch_token
from regaudit.sources.tables import table_path

LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("content", T.BinaryType(), False),
])

ACCEPTED, LOADED = "accepted", "loaded"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_BATCH = 10_000  # records handed to Spark at once


class _Lines:
    """The lines of a text for a CSV reader, without blank ones between records."""

    def __init__(self, text: str):
        self._lines = io.StringIO(text, newline="")
        self.between_records = True  # the reader needs more lines only while a quote is open
        self.open_quote = False

    def __iter__(self) -> Iterator[str]:
        for line in self._lines:
            if self.between_records and not line.strip(" \t\r\n"):
                continue
            self.between_records = False
            yield line
        self.open_quote = not self.between_records


def scan_file(content: bytes | None, take: Callable[[list[str]], object]) -> tuple[str, list[str]]:
    """(status, header) of a file's bytes; ``take`` gets its records one by one.

    The status is ``accepted``, or else ``encoding`` (not UTF-8), ``header`` (a
    required column is missing or named twice) or ``record`` (a record has more
    fields than the header, or a quote is never closed). A leading byte-order
    mark is ignored, and fields are text exactly as written.
    """
    try:
        lines = _Lines((content or b"").removeprefix(BYTE_ORDER_MARK).decode("utf-8"))
    except UnicodeDecodeError:
        return "encoding", []
    csv.field_size_limit(sys.maxsize)
    header, most = None, 0
    for record in csv.reader(lines):
        lines.between_records = True
        if header is None:
            header = record
        else:
            most = max(most, len(record))
            take(record)
    header = header or []
    if any(header.count(name) != 1 for name in REQUIRED_HEADERS):
        return "header", header
    if lines.open_quote or most > len(header):
        return "record", header
    return ACCEPTED, header


def parse_file(content: bytes | None) -> tuple[str, list[str], list[list[str]]]:
    """(status, header, records) of a file's bytes; only an accepted file has records (see :func:`scan_file`)."""
    records = []
    status, header = scan_file(content, records.append)
    return status, header, records if status == ACCEPTED else []


def _count_records(content: bytes | None) -> tuple[str, list[str], int]:
    """(status, header, number of records) of a file's bytes, without keeping the records."""
    numbers = itertools.count()
    status, header = scan_file(content, lambda record: next(numbers))
    return status, header, next(numbers) if status == ACCEPTED else 0


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_count_records(content.as_py()) for content in batch["content"]]
        yield pa.RecordBatch.from_arrays(
            [batch["source_file"], batch["landed_at"], pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.list_(pa.string())), pa.array([f[2] for f in found], pa.int64()), batch["byte_size"]],
            ["source_file", "landed_at", "found", "header", "records", "byte_size"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source_file, content in zip(batch["source_file"].to_pylist(), batch["content"]):
            status, header, records = parse_file(content.as_py())
            own = [header.index(name) for name in REQUIRED_HEADERS] if status == ACCEPTED else []
            others = [i for i in range(len(header)) if i not in own]
            for first in range(0, len(records), _BATCH):
                rows = [record + [""] * (len(header) - len(record)) for record in records[first:first + _BATCH]]
                columns = [pa.array([row[i] for row in rows], pa.string()) for i in own]
                lists = [pa.array(values, pa.list_(pa.string())) for values in (
                    [[header[i] for i in others]] * len(rows), [[row[i] for i in others] for row in rows])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source_file] * len(rows), pa.string()), pa.array(range(first + 1, first + len(rows) + 1), pa.int64()),
                     *columns, *lists],
                    ["source_file", "record_no", *(REGISTRATION_HEADERS[h] for h in REQUIRED_HEADERS), "extra_names", "extra_values"])


def check_landed_files(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row for each landed file: source_file, landed_at, token, byte_size, status, header, records.

    The status is the first that applies of: loaded (an earlier run took the
    file), encoding, token (its name has none), header, record and accepted.
    header and records (their number) are set for accepted files only.
    """
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    found = files.select("source_file", "landed_at", "content", size.alias("byte_size")).mapInArrow(
        _check, "source_file string, landed_at timestamp, found string, header array<string>, records bigint, byte_size bigint")
    loaded = deliveries.filter(F.col("loaded_run").isNotNull()).select("source_file", F.lit(True).alias("_loaded"))
    status = (F.when(F.col("_loaded"), LOADED).when(F.col("found") == "encoding", F.col("found"))
              .when(F.col("token") == "", "token").otherwise(F.col("found")))
    accepted = F.col("status") == ACCEPTED
    return (found.join(loaded, "source_file", "left").withColumn("token", batch_token("source_file")).withColumn("status", status)
            .select("source_file", "landed_at", "token", "byte_size", "status",
                    F.when(accepted, F.col("header")).alias("header"), F.when(accepted, F.col("records")).alias("records")))


def read_landed_records(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The records of all accepted files, numbered from 1 in each file.

    Columns other than the four required ones are kept as extra_names and
    extra_values, in header order. Fields missing at a record's end are ''.
    """
    loaded = deliveries.filter(F.col("loaded_run").isNotNull())
    usable = files.filter(batch_token("source_file") != "").join(loaded, "source_file", "left_anti")
    return usable.select("source_file", "content").mapInArrow(
        _read, "source_file string, record_no bigint, first_name string, last_name string, email string, label string, "
               "extra_names array<string>, extra_values array<string>")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of landed files: path, landing time and bytes."""
    return spark.read.parquet(table_path(data_dir, "landing_files")).select(*LANDING_SCHEMA.names)
