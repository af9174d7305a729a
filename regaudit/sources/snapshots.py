"""Published results of streaming jobs, one committed version per micro-batch.

A version is a whole snapshot, or what a batch adds to the versions before it.
Each is written to a fresh folder and made visible by a commit
record carrying the batch id (see :mod:`regaudit.sources.ledger_store`), so a
micro-batch replayed after a crash is recognised and skipped, and readers
always see a whole snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.sources.ledger_store import LedgerStore


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.store = LedgerStore(spark, root)
        self.spark = spark

    def last_batch(self) -> int | None:
        latest = self.store.latest()
        return latest.meta.get("batch_id") if latest else None

    def publish(self, df: DataFrame, batch_id: int, **meta) -> bool:
        """Write ``df`` as the snapshot of ``batch_id``; False if already published."""
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return False
        path = self.store.write_table(df, "snapshot")
        self.store.commit([path], None, {"batch_id": batch_id, **meta}, self.store.latest())
        return True

    def add(self, df: DataFrame, batch_id: int) -> bool:
        """Publish ``df`` beside all that earlier batches added; False if ``batch_id`` was added already."""
        latest = self.store.latest()
        if latest and batch_id <= latest.meta["batch_id"]:
            return False
        path = self.store.write_table(df, "part")
        self.store.commit([*(latest.ledger_paths if latest else []), path], None, {"batch_id": batch_id}, latest)
        return True

    def read(self, schema=None) -> DataFrame | None:
        latest = self.store.latest()
        if latest is None:
            return None
        return self.spark.read.parquet(*latest.ledger_paths)
