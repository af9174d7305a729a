"""Registration files that repeat the rows of another file.

Two files are compared only if they share one of the rarest contents of the
smaller one. If nine tenths of a file's n contents are in another file, at
most a tenth is not, so any n/10 + 1 of its contents include a shared one. Taking
the rarest keeps rows that every file has, such as those of a test account,
from pairing all files with each other, and misses no pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.operators.ordering import assign_positions

TEXTS = ["first_name", "last_name", "email", "label", "company"]


def file_contents(registrations: DataFrame) -> DataFrame:
    """The distinct contents of each file, as 16-byte hashes."""
    values = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS], F.unix_micros("registered_at").alias("registered_at"))
    return registrations.select("source_file", F.unhex(F.md5(F.to_json(values))).alias("content")).distinct()


def resent_files(registrations: DataFrame, tenths: int = 9) -> DataFrame:
    """Pairs of files that share at least ``tenths`` tenths of the contents of whichever has fewer."""
    contents = file_contents(registrations)
    spread = contents.groupBy("content").agg(F.count(F.lit(1)).alias("in_files"))
    # Places are counted over all files at once, so a file of any size is sorted by many tasks.
    placed = assign_positions(contents.join(spread, "content"), ["source_file", "in_files", "content"], "place", materialize=True)
    sizes = placed.groupBy("source_file").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    rows = placed.join(sizes, "source_file").select(
        "source_file", "content", "size", (F.col("place") - F.col("first")).alias("rank")).checkpoint()

    least_shared = F.ceil(F.col("size") * tenths / 10)
    rare = rows.filter(F.col("rank") <= F.col("size") - least_shared).select(
        "content", F.col("source_file").alias("smaller"), F.col("size").alias("smaller_size"))
    larger = rows.select("content", F.col("source_file").alias("larger"), F.col("size").alias("larger_size"))
    pairs = (rare.join(larger, "content")
             .filter(F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger"))
             .select("smaller", "smaller_size", "larger", "larger_size").distinct())
    shared = (pairs.join(rows.select(F.col("source_file").alias("smaller"), "content"), "smaller")
              .join(larger.select("larger", "content"), ["larger", "content"])
              .groupBy("smaller", "smaller_size", "larger", "larger_size").agg(F.count(F.lit(1)).alias("shared"))
              .filter(F.col("shared") * 10 >= F.col("smaller_size") * tenths))
    smaller, larger = (F.struct(F.col(c).alias("file"), F.col(f"{c}_size").alias("size")) for c in ("smaller", "larger"))
    later, earlier = F.greatest("a", "b"), F.least("a", "b")
    return (shared.select("shared", smaller.alias("a"), larger.alias("b"))
            .select("shared", later.alias("later"), earlier.alias("earlier"))
            .select(F.col("later.file").alias("source_file"), F.col("earlier.file").alias("earlier_file"), "shared",
                    F.col("later.size").alias("contents"), F.col("earlier.size").alias("earlier_contents")))
