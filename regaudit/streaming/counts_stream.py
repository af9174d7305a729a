"""Running registration counts and delivery checks as Structured Streaming jobs.

* Registration counts: each micro-batch is counted by registrant (token, label,
  names, address) and its counts are added to those published before; reading
  the result sums them up. Rows may arrive in any order and tokens never close,
  so nothing could ever leave a state store: a trigger would carry everybody seen
  so far. This way its work depends on its own rows only.
* Delivery checks: each delivered file is validated as its manifest row
  arrives, rejected files go to a quarantine list in the same micro-batch,
  and row counts per file are added up in the same way from the registration
  rows. Batches only add to what is published; reading the result keeps each
  file's last delivery and joins the counts.

Both publish through ``foreachBatch`` into
:class:`regaudit.sources.snapshots.Snapshots`, keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.functions import batch_token
from regaudit.operators import deliveries as D
from regaudit.sources.snapshots import Snapshots
from regaudit.sources.tables import DELIVERIES_SCHEMA, REGISTRATIONS_SCHEMA

REGISTRANT = ["token", "label", "first_name", "last_name", "email"]


def _rows_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REGISTRATIONS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source)


def _start_counts(rows: DataFrame, keys: list[str], snapshots: Snapshots, checkpoint: str, available_now: bool):
    """Start adding each micro-batch's rows per key to the published ones."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        snapshots.add(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), batch_id)
    w = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_registration_counts(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                              files_per_trigger: int | None = None, available_now: bool = True):
    """Start the count stream; returns a list with its StreamingQuery handle."""
    rows = _rows_stream(spark, source, files_per_trigger).withColumn("token", batch_token("source_file"))
    return [_start_counts(rows, REGISTRANT, Snapshots(spark, f"{out_root}/people"), f"{checkpoint_root}/people", available_now)]


def registration_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published counts: token, label, rows, people."""
    people = Snapshots(spark, f"{out_root}/people").read()
    if people is None:
        return spark.createDataFrame([], "token string, label string, rows bigint, people bigint")
    return (people.groupBy(*REGISTRANT).agg(F.sum("n").alias("n")).groupBy("token", "label")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("people")))


def start_delivery_validation(spark: SparkSession, deliveries_source: str, rows_source: str, out_root: str,
                              checkpoint_root: str, files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Start the manifest-check stream and the per-file row-count stream."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    manifest = reader.parquet(deliveries_source)
    checked = D.file_status(D.header_checks(D.with_batch_tokens(manifest))).select(
        "source_file", "token", "missing", "extra", "reordered", "status", "delivered_at")
    seen = Snapshots(spark, f"{out_root}/files")
    quarantine = Snapshots(spark, f"{out_root}/quarantine")

    def files_sink(batch: DataFrame, batch_id: int) -> None:
        quarantine.add(batch.filter(F.col("status") == D.STATUS_REJECTED).select("source_file", "delivered_at"), batch_id)
        seen.add(batch, batch_id)

    w = (checked.writeStream.foreachBatch(files_sink)
         .option("checkpointLocation", f"{checkpoint_root}/files"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    rows = _rows_stream(spark, rows_source, files_per_trigger)
    return [w.start(), _start_counts(rows, ["source_file"], Snapshots(spark, f"{out_root}/counts"), f"{checkpoint_root}/counts",
                                     available_now)]


def _last_deliveries(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Every file as it was delivered last."""
    files = Snapshots(spark, f"{out_root}/files").read()
    if files is None:
        return None
    return (files.groupBy("source_file")
            .agg(F.max_by(F.struct(*[c for c in files.columns if c != "source_file"]), "delivered_at").alias("s"))
            .select("source_file", "s.*"))


def delivery_validation_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest validation of every delivered file seen so far."""
    files = _last_deliveries(spark, out_root)
    counts = Snapshots(spark, f"{out_root}/counts").read()
    if files is None:
        return spark.createDataFrame([], "source_file string, token string, missing array<string>, "
                                         "extra array<string>, reordered boolean, data_rows bigint, status string")
    if counts is None:
        joined = files.withColumn("data_rows", F.lit(None).cast("bigint"))
    else:
        joined = files.join(counts.groupBy("source_file").agg(F.sum("n").alias("data_rows")), "source_file", "left")
    return joined.select("source_file", "token", "missing", "extra", "reordered",
                         F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"), "status")


def quarantined_files(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Rejected files that were not delivered anew since."""
    rejected, files = Snapshots(spark, f"{out_root}/quarantine").read(), _last_deliveries(spark, out_root)
    if rejected is None or files is None:
        return None
    return (files.filter(F.col("status") == D.STATUS_REJECTED).join(rejected, ["source_file", "delivered_at"], "left_semi")
            .select("source_file", "token", "missing"))
