"""Trace people between the registration files and the ledger, in both directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.functions import batch_token, email_local
from regaudit.operators.deliveries import STATUS_LOADED, file_status, header_checks, with_batch_tokens
from regaudit.operators.joins import broadcast_if_small
from regaudit.session import checkpoint_dir

PERSON = ["first_name", "last_name", "email"]
RESTORED = ["company", "registered_at"]


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def loaded_rows(registrations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Registrations of files marked as loaded, blanks filled, with ``delivered_on``."""
    files = (file_status(header_checks(with_batch_tokens(deliveries))).filter(F.col("status") == STATUS_LOADED)
             .select("source_file", F.to_date("delivered_at").alias("delivered_on")))
    rows = registrations.select("source_file", "line_no", *[_text(c) for c in [*PERSON, "label"]], *RESTORED)
    return rows.join(broadcast_if_small(files), "source_file")


def lost_registrations(registrations: DataFrame, deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """People in loaded files whom the ledger holds neither by address nor by name and local part.

    Each comes with their last arrival, the number of ``files`` they are in, and of
    its file ``file_people``, those found in no other file, and ``file_lost``, those
    of them who are lost. Rows are reduced to people before anything is joined, so
    an account that registers all day counts once.
    """
    checkpoint_dir(ledger.sparkSession)
    arrivals = (loaded_rows(registrations, deliveries).groupBy(*PERSON, "source_file")
                .agg(F.max(F.struct("line_no", "label")).alias("last")))
    people = (arrivals.groupBy(*PERSON)
              .agg(F.max(F.struct("source_file", "last.line_no", "last.label")).alias("last"), F.count("last").alias("files"))
              .select(*PERSON, "last.*", "files", F.coalesce(email_local("email"), F.lit("")).alias("email_local"))
              .checkpoint())
    names = ["first_name", "last_name", "email_local"]
    has_address = F.col("email") != ""
    unknown = (people.filter(has_address).join(ledger.filter(has_address).select("email").distinct(), "email", "left_anti")
               .unionByName(people.filter(~has_address)))
    lost = unknown.join(ledger.select(*names).distinct(), names, "left_anti").checkpoint()

    def in_one_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter("files = 1").groupBy("source_file").agg(F.count(F.lit(1)).alias(name))

    files = in_one_file(lost, "file_lost").join(in_one_file(people, "file_people"), "source_file", "right").checkpoint()
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("file_people", "file_lost")]
    return (lost.join(broadcast_if_small(files), "source_file", "left")
            .select(*PERSON, "source_file", "line_no", "label", "files", *counts))


def files_lost_whole(lost: DataFrame) -> DataFrame:
    """source_file and people of files of which nobody reached the ledger, from :func:`lost_registrations`."""
    return (lost.filter((F.col("file_people") > 0) & (F.col("file_people") == F.col("file_lost")))
            .select("source_file", F.col("file_people").alias("people")).distinct())


def ledger_sources(ledger: DataFrame, registrations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The registration behind each ledger row, with what the ledger has not kept of it.

    That is the person's last arrival on the last delivery day up to the day the row
    was processed; arrivals with the row's label go first, since triage may have
    corrected it. Both sides are reduced before they meet, to one row for each
    person, label and day, so a person with many rows on both sides multiplies nothing.
    """
    arrivals = (loaded_rows(registrations, deliveries).groupBy(*PERSON, "delivered_on", F.col("label").alias("chosen"))
                .agg(F.max(F.struct("source_file", "line_no", *RESTORED)).alias("last")))
    asked = [*PERSON, "label", "processed_on"]
    best = F.max(F.struct("delivered_on", F.col("chosen") == F.col("label"), "last.source_file", "last.line_no",
                          *[f"last.{c}" for c in RESTORED]))
    sources = (ledger.select(*asked).dropna(subset=["processed_on"]).distinct().join(arrivals, PERSON)
               .filter(F.col("delivered_on") <= F.col("processed_on"))
               .groupBy(*asked).agg(best.alias("source")))
    return (ledger.select("row_id", *asked).join(sources, asked, "left")
            .select("row_id", "source.source_file", "source.line_no", batch_token("source.source_file").alias("token"),
                    *[f"source.{c}" for c in RESTORED]))


def with_sources(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """``ledger`` with company and registered_at taken from ``sources`` where it lacks them."""
    found = sources.select("row_id", *[F.col(c).alias(f"_{c}") for c in RESTORED])
    known = {"company": F.nullif("company", F.lit("")), "registered_at": F.col("registered_at")}
    values = {c: F.coalesce(known[c], f"_{c}") if c in ledger.columns else F.col(f"_{c}") for c in RESTORED}
    others = [c for c in ledger.columns if c not in RESTORED]
    return ledger.join(found, "row_id", "left").select(*[F.col(f"`{c}`") for c in others], *[v.alias(c) for c, v in values.items()])
