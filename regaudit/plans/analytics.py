"""Approximate and graph queries over the registration history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.operators import clusters as CL
from regaudit.operators import sketches as SK
from regaudit.sources.tables import read_registrations


def approx_distinct_registrants_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct registrants per file token, with exact row counts."""
    return SK.approx_distinct_registrants(read_registrations(spark, data_dir))


def approx_distinct_locals_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct local parts per email domain, with exact row counts."""
    return SK.approx_distinct_locals(read_registrations(spark, data_dir))


def approx_heavy_local_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local parts making up a large share of registrations, estimated in one pass."""
    return SK.approx_heavy_local_parts(read_registrations(spark, data_dir))


def registrant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows grouped into likely-same-person clusters."""
    regs = read_registrations(spark, data_dir).select("source_file", "line_no", "first_name", "last_name", "email")
    return CL.registrant_clusters(regs)
