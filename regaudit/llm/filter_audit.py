"""What each quality filter removes, alone and after others, in every order they could run in.

For each filter, a relation holds the ids of the documents that fail it. What a
filter removes after others have run is its relation without the ids in theirs
(left anti join); what it would have removed but others did first is the part of
its relation that theirs hold too (left semi join). Which filters ran before
matters, not their order, so few such sets answer for all orders. Texts are read
once, to fill the relations; all later steps handle ids.
"""

from __future__ import annotations

import functools
import itertools
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regaudit.session import checkpoint_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"


def standard_filters() -> dict[str, Column]:
    """Failure conditions over the column text, by the letter that stands for them in an order.

    A: fewer than 50 words. B: less than 65 % of the words are different ones.
    C: more than 5 % of the characters are capitals A-Z. D: a symbol of program
    code or tables. E: the same text under a smaller doc_id (a condition of None).
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": None,
    }


def _verdicts(documents: DataFrame, filters: dict[str, Column | None]) -> DataFrame:
    """doc_id, part, digest of the text and fails (letters of the failed conditions), one row for each doc_id."""
    rows = documents.withColumns({"text": F.coalesce("text", F.lit("")), "part": F.coalesce("source", F.lit(""))})
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in filters.items() if fails is not None]))
    return (rows.filter(F.col("doc_id").isNotNull())
            .select("doc_id", F.struct(F.sha2("text", 256).alias("digest"), "part", failed.alias("fails")).alias("row"))
            .groupBy("doc_id").agg(F.min("row").alias("row")).select("doc_id", "row.*").checkpoint())


def failing_ids(verdicts: DataFrame, filters: dict[str, Column | None], labels: DataFrame) -> dict[str, DataFrame]:
    """For each filter the documents that fail it: doc_id, part, and whether they are labelled good or toxic."""
    firsts = verdicts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    relations = {}
    for name, condition in filters.items():
        failed = verdicts.join(firsts, "doc_id", "left_anti") if condition is None else verdicts.filter(F.array_contains("fails", name))
        relations[name] = (failed.select("doc_id", "part").join(marks, "doc_id", "left")
                           .na.fill(0, ["good", "toxic"]).checkpoint())
    return relations


def _orders(names: list[str]) -> list[dict]:
    """Every order of the filters, step by step; sets of filters are numbers with a bit for each."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return [{"filter_order": "".join(order), "step": step + 1, "filter": bit[name], "before": sum(bit[n] for n in order[:step])}
            for order in itertools.permutations(names) for step, name in enumerate(order)]


def audit_filters(documents: DataFrame, labels: DataFrame, filters: dict[str, Column | None] | None = None) -> DataFrame:
    """What each filter does at each step of every order: part, filter_order, step and counts of documents.

    kept: left after this step. removed: taken out by it. redundant: would have been,
    but an earlier step did. unique_fails: fail no other filter. good_lost and
    toxic_lost: removed ones labelled so. shapley: removed by this step's filter,
    summed over all orders. A part is a source; null counts as ''. Each part has a row for
    every order and step, zeros included. A null text is empty; texts are read whole.
    ``filters`` gives failure conditions over columns of ``documents`` by letter
    (:func:`standard_filters` by default); its orders are all reported, so it should hold few. Rows without a doc_id are left out;
    rows that repeat one count once. An empty table has no parts.
    """
    checkpoint_dir(documents.sparkSession)
    filters = standard_filters() if filters is None else filters
    names = list(filters)
    everything = (1 << len(names)) - 1
    verdicts = _verdicts(documents, filters)
    relations = failing_ids(verdicts, filters, labels)

    failing = functools.reduce(DataFrame.unionByName, [rows.withColumn("filter", F.lit(1 << i))
                                                       for i, rows in enumerate(relations.values())]).repartition("doc_id")
    # Each failing id once for every set of other filters that may have run before.
    sets = F.filter(F.sequence(F.lit(0), F.lit(everything)), lambda before: before.bitwiseAND(F.col("filter")) == 0)
    own = failing.withColumn("before", F.explode(sets)).alias("own")
    theirs = failing.select("doc_id", "filter").alias("theirs")
    earlier = (F.col("own.doc_id") == F.col("theirs.doc_id")) & (F.col("own.before").bitwiseAND(F.col("theirs.filter")) != 0)
    removed = own.join(theirs, earlier, "left_anti").groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    redundant = own.join(theirs, earlier, "left_semi").groupBy("part", "filter", "before").agg(F.count("*").alias("redundant"))

    steps = F.from_json(F.lit(json.dumps(_orders(names))), "array<struct<filter_order string, step int, filter int, before int>>")
    grid = verdicts.groupBy("part").agg(F.count("*").alias("documents")).select("part", "documents", F.inline(steps))
    counted = grid.join(removed, ["part", "filter", "before"], "left").join(redundant, ["part", "filter", "before"], "left").na.fill(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    of_filter = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.col("before") + F.col("filter") == everything, F.col("removed")))
    return counted.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        alone.over(of_filter).alias("unique_fails"), "good_lost", "toxic_lost", F.sum("removed").over(of_filter).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the standard filters on every source, in every order."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "labels"))
    return audit_filters(documents, labels)
