"""Approximate counts for very large registration histories.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose registers merge map-side, so a group never ships its values.
* Heavy local parts use mergeable Misra-Gries summaries: each partition
  keeps at most ``k`` counters (reducing all by the (k+1)-th largest when it
  overflows), summaries are summed per value in one small shuffle, and every
  estimate undercounts by at most N / (k + 1).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import PERSON_KEY
from regaudit.functions import batch_token, email_domain, email_local
from regaudit.session import checkpoint_dir


def _null_safe_key(cols) -> F.Column:
    """A struct that tells NULL from '' (hashing skips NULL fields otherwise)."""
    mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(cols)), F.lit(0))
    return F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols], mask.alias("_nulls"))


def approx_distinct_registrants(registrations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file token: exact rows and estimated distinct person keys."""
    return (registrations.withColumn("token", batch_token("source_file"))
            .groupBy("token")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct(_null_safe_key(PERSON_KEY), rsd).alias("_est"))
            .select("token", "rows", F.least(F.col("_est"), F.col("rows")).cast("double").alias("approx_people")))


def approx_distinct_locals(registrations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per email domain: exact rows and estimated distinct local parts."""
    parts = (registrations.withColumn("email_local", email_local("email"))
             .filter(F.col("email_local").isNotNull())
             .withColumn("domain", email_domain("email")))
    return (parts.groupBy("domain")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct("email_local", rsd).alias("_est"))
            .select("domain", "rows", F.least(F.col("_est"), F.col("rows")).cast("double").alias("approx_locals")))


def _misra_gries(k: int):
    def summarise(batches):
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vals = pdf["v"]
            total += len(vals)
            if len(vals) == 0:
                continue
            acc = acc.add(vals.value_counts(), fill_value=0).astype("int64")
            if len(acc) > 2 * k:
                cut = acc.nlargest(k + 1).iloc[-1]
                acc = acc[acc > cut] - cut
        if len(acc) > k:
            cut = acc.nlargest(k + 1).iloc[-1]
            acc = acc[acc > cut] - cut
        out = pd.DataFrame({"v": acc.index.astype(object), "c": acc.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"v": [None], "c": [total]})], ignore_index=True)
    return summarise


def heavy_hitters(values: DataFrame, column: str, report_share: float = 0.005,
                  floor_share: float = 0.0025, rel_error: float = 0.05) -> DataFrame:
    """Values of ``column`` making up at least ``report_share`` of the rows.

    No value below ``floor_share`` is listed, and each estimate is within
    ``rel_error`` of the exact count. NULL values are not counted.
    """
    k = int(math.ceil(1.0 / (floor_share * rel_error * 0.8)))
    v = values.select(F.col(column).cast("string").alias("v")).filter(F.col("v").isNotNull())
    summaries = v.mapInPandas(_misra_gries(k), "v string, c long")
    checkpoint_dir(values.sparkSession)
    # The merged summary holds at most k rows per input partition.
    merged = summaries.groupBy("v").agg(F.sum("c").alias("c")).checkpoint(eager=True)
    total = merged.filter(F.col("v").isNull()).agg(F.sum("c")).first()[0] or 0
    # Estimates undercount by at most N/(k+1); listing from the midpoint of
    # the two shares keeps every value above report_share and none below floor_share.
    cutoff = (report_share + floor_share) / 2.0
    return (merged.filter(F.col("v").isNotNull() & (F.col("c") >= F.lit(total * cutoff)))
            .select(F.col("v").alias(column), F.col("c").cast("double").alias("approx_rows")))


def approx_heavy_local_parts(registrations: DataFrame) -> DataFrame:
    """Local parts that make up at least 0.5% of addressed registrations."""
    locals_ = registrations.select(email_local("email").alias("email_local"))
    return heavy_hitters(locals_, "email_local")
