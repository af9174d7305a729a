"""Building the day's batch: pending rows, repeat collapsing, known-key removal.

Arrival order is (source_file, line_no). Collapsing repeats is an
aggregation rather than a window so that a key repeated millions of times
(a kiosk test account, say) is reduced map-side before the shuffle instead
of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import PERSON_KEY
from regaudit.functions import batch_token, blank_to_empty
from regaudit.operators.deliveries import accepted_pending_files
from regaudit.operators.joins import restrict_to_keys
from regaudit.sources.landing import read_landed_records

BATCH_COLUMNS = ["source_file", "line_no", "batch_token", "first_name", "last_name", "email", "label"]


def fill_key_blanks(df: DataFrame) -> DataFrame:
    """NULL names, address and label become ''; nothing is trimmed."""
    return df.withColumns({c: blank_to_empty(c) for c in PERSON_KEY})


def pending_batch(registrations: DataFrame, deliveries: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Rows of the files intake loads now, each with its own file's token.

    A join on source_file against the set of accepted pending files. The
    range of their names is also pushed into the scan, so that Parquet
    statistics skip row groups outside it, however many files are pending.
    """
    files = accepted_pending_files(deliveries)
    low, high = files.agg(F.min("source_file"), F.max("source_file")).first()
    registrations = registrations.filter(F.col("source_file").between(F.lit(low), F.lit(high)))
    rows = registrations.join(files, "source_file", "inner")
    rows = fill_key_blanks(rows)
    extra = ["company", "registered_at"] if keep_extra else []
    return rows.select(*BATCH_COLUMNS, *extra)


def landed_batch(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All records of usable landed files, each with its file's token and its extra columns as two lists."""
    return (read_landed_records(files, deliveries).withColumnRenamed("record_no", "line_no")
            .withColumn("batch_token", batch_token("source_file")).select(*BATCH_COLUMNS, "extra_names", "extra_values"))


def tag_first_token(batch: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every row gets the token of the first pending file in source_file order.

    ``files`` are the accepted pending files (source_file, batch_token); a
    file with no rows still counts. Without it, the batch's own files are used.
    """
    source = files if files is not None else batch.select("source_file", "batch_token")
    first = source.agg(F.min(F.struct("source_file", "batch_token")).alias("f")).first()
    token = first["f"]["batch_token"] if first and first["f"] else ""
    return batch.withColumn("batch_token", F.lit(token))


def latest_per_key(batch: DataFrame, keys=PERSON_KEY) -> DataFrame:
    """One row per key: the one that arrived last, with its own file and token.

    ``max`` over a struct led by (source_file, line_no) picks the last
    arrival; partial aggregation keeps hot keys from skewing the shuffle.
    """
    carried = [c for c in batch.columns if c not in keys and c not in ("source_file", "line_no")]
    latest = F.max(F.struct("source_file", "line_no", *carried)).alias("_last")
    return (batch.groupBy(*keys).agg(latest)
            .select(*[F.col(f"_last.{c}").alias(c) for c in ("source_file", "line_no")],
                    *keys, *[F.col(f"_last.{c}").alias(c) for c in carried]))


def first_per_row(batch: DataFrame, data_columns) -> DataFrame:
    """One row per distinct combination of ``data_columns`` (NULL equals NULL).

    Keeps the first arrival's source_file and line_no and counts the copies.
    """
    return (batch.groupBy(*data_columns)
            .agg(F.min(F.struct("source_file", "line_no")).alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.source_file").alias("source_file"),
                    F.col("_first.line_no").alias("line_no"), *data_columns, "copies"))


def drop_known(batch: DataFrame, ledger: DataFrame, keys=PERSON_KEY) -> DataFrame:
    """Rows whose key no ledger row holds (a true anti-join).

    The ledger's keys are first narrowed to the batch's keys (a broadcast
    filter when the batch is small, so the ledger is not shuffled) and made
    distinct, so a key the ledger holds many times cannot fan out or skew
    the join.
    """
    known = restrict_to_keys(ledger.select(*keys), batch, keys).distinct()
    return batch.join(known, list(keys), "left_anti")
