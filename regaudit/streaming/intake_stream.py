"""Intake as a Structured Streaming job: take registrations in as they land, publish the day's new rows when asked.

A trigger's work depends on its own rows only. Each micro-batch, in
``foreachBatch``, is collapsed to the last arrival of each person and put aside;
a committed version records the batch id, so a batch replayed after a crash is
skipped. Spark's checkpoint knows which files each batch took.

:meth:`IntakeStream.publish` then runs one intake over everybody put aside. Row
ids and repeat warnings depend on all of a day's rows, so they are worked out
there, once, and not again at every trigger. Publishing again replaces what the
stream published before, so the rows always equal one intake over all files seen.
When another job has changed the ledger in between, published rows stay, and
intake goes on with those who arrived since.

Two sources are offered: a landing folder of CSV files, of which the stream only
lists the paths, and a folder of Parquet files with registrations already parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.operators import deliveries as D
from regaudit.operators import intake as I
from regaudit.operators.batch import latest_per_key, pending_batch
from regaudit.operators.reports import warning_summary_from_text
from regaudit.plans.jobs import mark_loaded
from regaudit.sources.csv_files import ADDRESS_RE, folder_path, read_registration_files
from regaudit.sources.ledger_store import LedgerStore, Version, extra_columns
from regaudit.sources.tables import LEDGER_SCHEMA, REGISTRATIONS_SCHEMA

# Columns of Spark's binaryFile source; only ``path`` is selected, so contents are never read.
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass
class StreamSettings:
    landing: str
    checkpoint: str
    files_per_trigger: int | None = None
    glob: str = "*.csv"
    multi_line: bool = False


def _relative_paths(spark: SparkSession, paths, landing: str) -> list[str]:
    folder = folder_path(spark, landing)
    return [re.sub(ADDRESS_RE, "", unquote(p)).removeprefix(folder) for p in paths]


class IntakeStream:
    """One stream's work on a store: a step for each micro-batch, and publishing."""

    def __init__(self, store: LedgerStore, landing: str = "", config: AuditConfig = DEFAULT_CONFIG,
                 stream_id: str = "", multi_line: bool = False):
        self.store = store
        self.landing = landing
        self.config = config
        self.stream_id = stream_id
        self.multi_line = multi_line

    def _state(self, latest: Version) -> dict:
        """What the stream has put aside: folders of people and of file names, and how many of them are published."""
        state = latest.meta.get("streams", {}).get(self.stream_id, {"batch_id": -1, "arrivals": [], "files": [], "published": 0})
        if state.get("ledger_paths") != latest.ledger_paths:  # another job changed the ledger: go on from there
            done = state["published"]
            state |= {"start_seq": latest.seq, "arrivals": state["arrivals"][done:], "files": state["files"][done:], "published": 0}
        return state

    def _commit(self, latest: Version, state: dict, ledger_paths: list, deliveries_path: str | None, meta: dict) -> Version:
        streams = latest.meta.get("streams", {}) | {self.stream_id: state | {"ledger_paths": ledger_paths}}
        return self.store.commit(ledger_paths, deliveries_path, meta | {"streams": streams}, latest)

    def _put_aside(self, batch_id: int, read: Callable[[Version], tuple[DataFrame, DataFrame, dict] | None]) -> None:
        """Store the people of a batch unless that was done before; ``read`` gives its rows, its files and more to record."""
        latest = self.store.latest()
        state = self._state(latest)
        if batch_id <= state["batch_id"]:
            return
        rows, files, meta = read(latest)
        people = latest_per_key(pending_batch(rows, self.store.read_deliveries(latest)))
        state |= {"batch_id": batch_id, "arrivals": [*state["arrivals"], self.store.write_table(people, "arrivals")],
                  "files": [*state["files"], self.store.write_table(files, "files-read")]}
        self._commit(latest, state, latest.ledger_paths, latest.deliveries_path, {"kind": "arrivals", "batch_id": batch_id, **meta})

    def process_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Take in a batch of parsed registrations."""
        self._put_aside(batch_id, lambda latest: (rows, rows.select("source_file").distinct(), {}))

    def process(self, files: DataFrame, batch_id: int) -> None:
        """Take in a batch of landed CSV files, given by path. Files that landed before their manifest row wait for it."""
        def read(latest: Version):
            spark = self.store.spark
            manifest = self.store.read_deliveries(latest)
            names = [*latest.meta.get("waiting_files", []), *_relative_paths(spark, [r["path"] for r in files.select("path").collect()], self.landing)]
            landed = spark.createDataFrame([(f,) for f in names], "source_file string").distinct()
            waiting = [r["source_file"] for r in landed.join(manifest, "source_file", "left_anti").collect()]
            accepted = D.accepted_pending_files(manifest).select("source_file")
            chosen = (manifest.join(accepted, "source_file", "left_semi").join(landed, "source_file", "left_semi")
                      .select("source_file", "header"))
            return (read_registration_files(spark, self.landing, chosen, multi_line=self.multi_line), chosen.select("source_file"),
                    {"waiting_files": waiting})

        self._put_aside(batch_id, read)

    def publish(self) -> Version:
        """Run intake over all people put aside and commit the ledger with their rows, their files marked loaded."""
        store, spark = self.store, self.store.spark
        latest = store.latest()
        state = self._state(latest)
        if state["published"] == len(state["arrivals"]):
            return latest
        start = store.version(state["start_seq"])
        new_rows = I.as_ledger_rows(I.intake(spark.read.parquet(*state["arrivals"]), store.read_ledger(start), self.config))
        appended = store.write_table(new_rows, "ledger-append")
        summary = store.write_table(warning_summary_from_text(spark.read.parquet(appended)), "warning-summary")
        run_id = store.next_run_id()
        manifest = mark_loaded(store.read_deliveries(latest), spark.read.parquet(*state["files"]).distinct(), run_id)
        return self._commit(latest, state | {"published": len(state["arrivals"])}, [*start.ledger_paths, appended],
                            store.write_table(manifest, "deliveries"), {
            "kind": "stream-intake", "run_id": run_id, "batch_id": state["batch_id"], "as_of": self.config.as_of.isoformat(),
            "appended_path": appended, "warning_summary_path": summary, "extra_columns": extra_columns(new_rows)})


def _start(rows: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_intake_stream(spark: SparkSession, store: LedgerStore, settings: StreamSettings,
                        config: AuditConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Start taking in CSV files; with ``available_now`` it stops once every file is taken.

    :func:`publish_intake` then puts the new rows into the ledger.
    """
    reader = (spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
              .option("pathGlobFilter", settings.glob)
              .option("recursiveFileLookup", "true"))
    if settings.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(settings.files_per_trigger))
    logic = IntakeStream(store, settings.landing, config, stream_id=settings.checkpoint, multi_line=settings.multi_line)
    return _start(reader.load(settings.landing).select("path"), logic.process, settings.checkpoint, available_now)


def start_registrations_stream(spark: SparkSession, store: LedgerStore, settings: StreamSettings,
                               config: AuditConfig = DEFAULT_CONFIG, available_now: bool = True):
    """The same for Parquet files of parsed registrations in ``settings.landing``."""
    reader = spark.readStream.schema(REGISTRATIONS_SCHEMA).option("recursiveFileLookup", "true")
    if settings.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(settings.files_per_trigger))
    logic = IntakeStream(store, config=config, stream_id=settings.checkpoint)
    return _start(reader.parquet(settings.landing), logic.process_rows, settings.checkpoint, available_now)


def publish_intake(store: LedgerStore, settings: StreamSettings, config: AuditConfig = DEFAULT_CONFIG) -> Version:
    """Put everybody whom the stream has taken in into the ledger (see :meth:`IntakeStream.publish`)."""
    return IntakeStream(store, settings.landing, config, stream_id=settings.checkpoint).publish()


def stream_intake_rows(store: LedgerStore) -> DataFrame:
    """Rows that the stream last published (none before it has)."""
    latest = store.latest()
    spark = store.spark
    if latest is None or not latest.meta.get("appended_path"):
        return (spark.createDataFrame([], LEDGER_SCHEMA).withColumn("company", F.lit(None).cast("string"))
                .withColumn("registered_at", F.lit(None).cast("timestamp")))
    return spark.read.parquet(latest.meta["appended_path"])


def stream_warning_counts(store: LedgerStore) -> DataFrame:
    """The warning counts published with the latest committed stream version."""
    latest = store.latest()
    path = latest.meta.get("warning_summary_path") if latest else None
    if not path:
        return store.spark.createDataFrame([], "batch_token string, code string, flagged_rows bigint, "
                                               "batch_rows bigint")
    return store.spark.read.parquet(path)
