"""Queries over landed registration files: their state, their records, and what intake makes of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.operators.batch import landed_batch
from regaudit.operators.intake import intake
from regaudit.sources.landing import check_landed_files, read_landed_records, read_landing_files
from regaudit.sources.tables import read_deliveries, read_ledger


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed file can be loaded, and if not, why."""
    return check_landed_files(read_landing_files(spark, data_dir), read_deliveries(spark, data_dir)).drop("landed_at")


def landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the usable landed files, with all columns that they bring."""
    return read_landed_records(read_landing_files(spark, data_dir), read_deliveries(spark, data_dir))


def landing_intake(spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that the landed files add to the ledger, with warnings and their extra columns."""
    batch = landed_batch(read_landing_files(spark, data_dir), read_deliveries(spark, data_dir))
    return intake(batch, read_ledger(spark, data_dir), config)
