"""Other addresses of people who are to be asked which of their accounts to keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.functions import email_local
from regaudit.operators.joins import restrict_to_keys

NAMES = ["first_name", "last_name"]


def _has_name() -> Column:
    """Both names are there; a missing one would link strangers."""
    return (F.col("first_name") != "") & (F.col("last_name") != "")


def _gathered(addresses: DataFrame, asked: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Each key of ``asked`` with the distinct addresses found under it."""
    return (restrict_to_keys(addresses.select(*keys, "email"), asked, keys).distinct()
            .groupBy(*keys).agg(F.collect_set("email").alias(name)))


def other_addresses(asked: DataFrame, *people: DataFrame) -> DataFrame:
    """``asked`` rows with other_addresses: what else people of the same name or local part are registered under.

    ``asked`` has row_id, first_name, last_name and email; ``people`` are frames
    with the latter three. Links are direct and exact. Addresses are made distinct
    for each name and local part before they are joined, so a test account with
    millions of rows counts as one address.
    """
    seen = people[0].select(*NAMES, "email")
    for more in people[1:]:
        seen = seen.unionByName(more.select(*NAMES, "email"))
    seen = seen.filter(F.coalesce(F.col("email"), F.lit("")) != "").distinct().withColumn("local", email_local("email"))
    rows = asked.select("row_id", *NAMES, "email", email_local("email").alias("local")).checkpoint()
    by_name = _gathered(seen.filter(_has_name()), rows, NAMES, "_same_name")
    by_local = _gathered(seen.filter(F.col("local").isNotNull()), rows, ["local"], "_same_local")
    none = F.array().cast("array<string>")
    found = F.array_union(F.coalesce("_same_name", none), F.coalesce("_same_local", none))
    return (rows.join(by_name, NAMES, "left").join(by_local, "local", "left")
            .select("row_id", *NAMES, "email", F.array_sort(F.array_remove(found, F.coalesce("email", F.lit("")))).alias("other_addresses")))
