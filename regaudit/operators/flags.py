"""Intake flags: alumni-style addresses, repeated and already-seen names and local parts.

Repeat and seen tests share one aggregation per key: batch rows and ledger
rows are unioned, counted per key with map-side combining, and the counts
are joined back to the batch. Hot keys are therefore reduced before the
shuffle. The join back is the only place a hot key meets many rows: the
counts are broadcast when the batch is under a counted bound, and otherwise
AQE splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, AuditConfig
from regaudit.functions import append_if, code, email_local, matches, with_values
from regaudit.operators.joins import bounded_count, fits, restrict_to_keys


def with_email_local(df: DataFrame) -> DataFrame:
    return df.withColumn("email_local", email_local("email"))


def alumni_flag(df: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``alumni``: the whole address has the institution's alumni form."""
    return df.withColumn("alumni", matches("email", config.alumni_regex))


def key_counts(batch: DataFrame, ledger: DataFrame, keys, ledger_filter=None,
               batch_rows: int | None = None) -> DataFrame:
    """Per key present in ``batch``: rows in the batch and rows in the ledger.

    NULL key values group together (as Spark's grouping does); pass
    ``ledger_filter`` to keep ledger values that must never match out.
    """
    led = ledger.select(*keys)
    if ledger_filter is not None:
        led = led.filter(ledger_filter)
    # Only ledger rows sharing a key with the batch can matter.
    led = restrict_to_keys(led, batch, keys, small_rows=batch_rows)
    both = (batch.select(*keys, F.lit(1).alias("_b"), F.lit(0).alias("_l"))
            .unionByName(led.select(*keys, F.lit(0).alias("_b"), F.lit(1).alias("_l"))))
    return (both.groupBy(*keys)
            .agg(F.sum("_b").cast("bigint").alias("batch_rows"),
                 F.sum("_l").cast("bigint").alias("ledger_rows"))
            .filter(F.col("batch_rows") > 0))


def _join_counts(batch: DataFrame, counts: DataFrame, keys, null_safe: bool,
                 batch_rows: int | None = None) -> DataFrame:
    # counts has at most one row per batch row; under the bound it is broadcast,
    # which also makes the join indifferent to a hot key on the batch side.
    if batch_rows is not None and fits(batch_rows):
        counts = F.broadcast(counts)
    if not null_safe:
        return batch.join(counts, list(keys), "left")
    cond = None
    renamed = counts
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    for k in keys:
        c = batch[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return batch.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def name_flags(batch: DataFrame, ledger: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Add name_count (batch rows with the same names) and name_ledger_rows."""
    keys = ["first_name", "last_name"]
    counts = key_counts(batch, ledger, keys, batch_rows=batch_rows)
    return (_join_counts(batch, counts, keys, null_safe=False, batch_rows=batch_rows)
            .withColumnRenamed("batch_rows", "name_count")
            .withColumnRenamed("ledger_rows", "name_ledger_rows"))


def local_flags(batch: DataFrame, ledger: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Add local_count and local_ledger_rows for the batch's email_local.

    Batch rows without a local part count as one group with each other but
    never match the ledger, whose stored '' means "none".
    """
    keys = ["email_local"]
    counts = key_counts(batch, ledger, keys,
                        ledger_filter=F.col("email_local").isNotNull() & (F.col("email_local") != ""),
                        batch_rows=batch_rows)
    return (_join_counts(batch, counts, keys, null_safe=True, batch_rows=batch_rows)
            .withColumnRenamed("batch_rows", "local_count")
            .withColumnRenamed("ledger_rows", "local_ledger_rows"))


def flag_candidates(candidates: DataFrame, ledger: DataFrame,
                    config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """All intake flags of the new rows as boolean and count columns."""
    rows = bounded_count(candidates)
    df = alumni_flag(with_email_local(candidates), config)
    df = name_flags(df, ledger, rows)
    df = local_flags(df, ledger, rows)
    return (df.withColumn("name_repeat", F.col("name_count") > 1)
            .withColumn("name_seen", F.col("name_ledger_rows") > 0)
            .withColumn("local_repeat", F.col("local_count") > 1)
            .withColumn("local_seen", F.col("email_local").isNotNull() & (F.col("local_ledger_rows") > 0)))


def warning_text(config: AuditConfig = DEFAULT_CONFIG) -> F.Column:
    """The warnings cell built from the flag columns, in intake order."""
    early = config.profile == "early"
    tok = "batch_token"

    def named(name, *parts):
        return with_values(name, tok) if early else with_values(name, *parts, (", ",), tok)

    w = F.lit("")
    w = append_if(w, F.col("alumni"), code("ALUMNI_EMAIL"))
    w = append_if(w, F.col("name_repeat"), named("NAME_REPEAT", "first_name", (" ",), "last_name"))
    w = append_if(w, F.col("name_seen"), named("NAME_SEEN", "first_name", (" ",), "last_name"))
    w = append_if(w, F.col("local_repeat"), named("LOCAL_REPEAT", "email_local"))
    w = append_if(w, F.col("local_seen"), named("LOCAL_SEEN", "email_local"))
    return w


def with_warnings(flagged: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return flagged.withColumn("warnings", warning_text(config))
