"""Intake replayed once per token date, computed in a single pass.

Running intake day by day, in date order, each day matching against the
ledger plus the rows appended on earlier days, is equivalent to:

* per person key, keep the first pending day it appears on, and that day's
  last arrival; keys the ledger already holds are dropped;
* a name or local part is *seen* when the ledger holds it or a kept row of
  an earlier day has it, and *repeated* when another kept row of the same
  day has it;
* rows are numbered by day, then surname, given name, address and arrival,
  continuing after the ledger's largest row id, and stamped with their day.

Every step is an aggregation with map-side combining or a join on
aggregates, so the work does not grow with the number of days and no loop
over days runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, PERSON_KEY, AuditConfig
from regaudit.operators.batch import BATCH_COLUMNS, drop_known
from regaudit.operators.flags import alumni_flag, with_email_local, with_warnings
from regaudit.operators.intake import next_row_id
from regaudit.operators.joins import restrict_to_keys
from regaudit.operators.ordering import assign_positions
from regaudit.session import checkpoint_dir

DAY = "_day"


def first_day_rows(batch: DataFrame) -> DataFrame:
    """Per person key: the last arrival on the first day the key appears."""
    carried = [c for c in batch.columns if c not in PERSON_KEY and c not in ("source_file", "line_no", DAY)]
    per_day = (batch.groupBy(*PERSON_KEY, DAY)
               .agg(F.max(F.struct("source_file", "line_no", *carried)).alias("_last")))
    first = per_day.groupBy(*PERSON_KEY).agg(F.min(F.struct(DAY, "_last")).alias("_f"))
    return first.select(*PERSON_KEY, F.col(f"_f.{DAY}").alias(DAY),
                        *[F.col(f"_f._last.{c}").alias(c) for c in ("source_file", "line_no", *carried)])


def _day_flags(cands: DataFrame, ledger_keys: DataFrame, keys, prefix: str, null_safe: bool) -> DataFrame:
    """Per (key, day) of the candidates: same-day count and seen (ledger or earlier day)."""
    per_day = cands.groupBy(*keys, DAY).agg(F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_count"))
    ledger_keys = restrict_to_keys(ledger_keys, cands, keys)
    both = (per_day.select(*keys, F.col(DAY).alias("_d"), F.lit(0).alias("_led"))
            .unionByName(ledger_keys.select(*keys, F.lit(None).cast("string").alias("_d"), F.lit(1).alias("_led"))))
    per_key = both.groupBy(*keys).agg(F.min("_d").alias("_min_day"), F.max("_led").alias("_in_ledger"))
    if null_safe:
        cond = None
        pk = per_key
        for k in keys:
            pk = pk.withColumnRenamed(k, f"_k_{k}")
        for k in keys:
            c = per_day[k].eqNullSafe(pk[f"_k_{k}"])
            cond = c if cond is None else cond & c
        joined = per_day.join(pk, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    else:
        joined = per_day.join(per_key, list(keys), "inner")
    seen = (F.col("_in_ledger") == 1) | (F.col(DAY) > F.col("_min_day"))
    return joined.select(*keys, DAY, f"{prefix}_count", seen.alias(f"{prefix}_seen_any"))


def replay_intake(batch: DataFrame, ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that one intake per token date (first eight token characters) appends."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    extra = [c for c in batch.columns if c not in BATCH_COLUMNS]
    keyed = batch.withColumn(DAY, F.substring("batch_token", 1, 8))
    cands = drop_known(first_day_rows(keyed), ledger).checkpoint(eager=True)
    cands = alumni_flag(with_email_local(cands), config)
    names = _day_flags(cands, ledger.select("first_name", "last_name"), ["first_name", "last_name"], "name", False)
    led_locals = ledger.select("email_local").filter(F.col("email_local").isNotNull() & (F.col("email_local") != ""))
    locals_ = _day_flags(cands, led_locals, ["email_local"], "local", True)
    df = cands.join(names, ["first_name", "last_name", DAY], "left")
    lk = locals_.withColumnRenamed("email_local", "_k_local").withColumnRenamed(DAY, "_k_day")
    df = df.join(lk, df["email_local"].eqNullSafe(lk["_k_local"]) & (df[DAY] == lk["_k_day"]), "left") \
        .drop("_k_local", "_k_day")
    df = (df.withColumn("name_repeat", F.col("name_count") > 1)
          .withColumn("name_seen", F.col("name_seen_any"))
          .withColumn("local_repeat", F.col("local_count") > 1)
          .withColumn("local_seen", F.col("email_local").isNotNull() & F.col("local_seen_any")))
    rows = with_warnings(df, config).select(
        DAY, "source_file", "line_no", "batch_token", "warnings", "first_name", "last_name", "email", "label",
        F.coalesce("email_local", F.lit("")).alias("email_local"), *extra)
    order = [DAY, "last_name", "first_name", "email", "source_file", "line_no"]
    numbered = assign_positions(rows, order, name="row_id", start=next_row_id(ledger), materialize=True)
    return numbered.select(
        "row_id", F.try_to_date(F.col(DAY), "yyyyMMdd").alias("processed_on"), "batch_token", "warnings",
        "first_name", "last_name", "email", "label", "email_local",
        F.lit(None).cast("bigint").alias("number"), *extra, F.col(DAY).alias("token_day"))
