"""Prepare a training corpus: filter, remove copies and leaks, mix sources, and shard.

Each stage reads all rows that the stage before it kept, written as Parquet,
and the folder of tables for whatever else it needs. Decisions are made by
doc_id: rows that share one meet the same fate, and rows without one pass all
filters, as nothing can name them. Empty tables give an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm.decontamination import find_leaks
from regaudit.llm.mixing import mix_sources
from regaudit.llm.near_duplicates import near_duplicate_groups
from regaudit.llm.sharding import shard_rows
from regaudit.llm.site_quality import judge_quality
from regaudit.operators.joins import broadcast_if_small
from regaudit.session import checkpoint_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected; rows without a doc_id stay."""
    rejected = rejected.select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _without(docs, judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).filter("not kept"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).filter("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its target; rows without a doc_id stay once."""
    mixed = mix_sources(docs, weights=[3, 1, 2]).select(F.col("doc_id").alias("mixed_id"), F.col("copies").alias("times"))
    mixed = mixed.dropDuplicates(["mixed_id"])
    times = F.coalesce(mixed["times"], F.lit(1)).cast("int")
    return (docs.join(mixed, docs["doc_id"] == mixed["mixed_id"], "left")
            .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), times)).alias("copy"))
            .select([docs[c] for c in docs.columns]))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents out to shards."""
    return shard_rows(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_first_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result adds shard and slot to their columns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
