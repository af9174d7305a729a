"""Mix sources to target weights by Pareto order sampling.

Each source has a target in words. A document's expected number of copies
grows with its preference and is scaled so that the source meets its target.
The whole part of that number is taken for certain. For the rest, documents
are ranked by random odds divided by their inclusion odds, and taken in that
order until the source's target is reached: a sample of fixed size with
unequal probabilities.

A source may hold most of the corpus, so its ranking is never sorted in one
place: ranks fall into fine bins, bins are summed, and only the one bin where
the target is reached is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regaudit.operators.joins import broadcast_if_small
from regaudit.operators.ordering import assign_positions
from regaudit.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Sources take the ``weights`` in turn, in code point order with null last.
    What a source cannot take (``most_copies`` times its size) goes to the
    others by weight.
    """
    sizes = assign_positions(sizes, [F.col("source").asc_nulls_last()], "turn", start=0, materialize=True)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    sizes = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).alias("most"))
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.col("most") <= F.col("weight") * F.lit(0.0)
    while True:  # the level only rises, and with it the sources that are full
        taken, free = sizes.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
        full = F.col("most") <= F.col("weight") * F.lit(level)
    return sizes.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def _by_source(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the facts of their source; null is a source too.

    Facts are sent to the rows while they are few, so a source's rows stay spread out.
    """
    facts = broadcast_if_small(facts.withColumnRenamed("source", "of"))
    return rows.join(facts, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _copy_rates(documents: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Per source: the factor that turns preferences into expected copies, none above ``most_copies``."""
    classes = documents.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    # From the strongest preference down, suppose all stronger ones are at the limit; the first that holds is right.
    stronger = Window.partitionBy("source").orderBy(F.desc("preference")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("source").orderBy("preference")
    rate = F.try_divide(F.col("target") - most_copies * F.coalesce(F.sum("words").over(stronger), F.lit(0)),
                        F.sum(F.col("words") * F.col("preference")).over(others))
    tried = (_by_source(classes, targets)
             .select("source", "preference", rate.alias("rate"))
             .filter(F.col("rate") * F.col("preference") <= most_copies))
    return tried.groupBy("source").agg(F.max_by("rate", "preference").alias("rate"))


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most_copies: int = 2,
                seed: int = 1) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every document.

    ``documents`` has doc_id, source and text. The mix holds ``share`` times
    all words. Longer documents are preferred slightly, by the number of
    binary digits of their size. A null text has no words; a null source is a
    source of its own. Runs over the same rows agree: randomness comes from
    doc_id and ``seed``, so repeated rows are taken alike.
    """
    checkpoint_dir(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / F.lit(float(2**52))
    sized = (documents.select("doc_id", "source", size.alias("size"), random.alias("random"))
             .withColumn("preference", F.length(F.bin("size")) + 8)
             .checkpoint())
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies).checkpoint()
    rates = _copy_rates(sized, targets, most_copies).checkpoint()
    plan = _by_source(targets, rates, "left").checkpoint()

    expected = F.least(F.coalesce(F.col("rate") * F.col("preference"), F.lit(most_copies)), F.lit(most_copies)).cast("double")
    certain = F.floor(F.col("expected") + 1e-9)
    chance = F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0))
    rank = F.try_divide(F.col("random") * (1 - F.col("chance")), F.col("chance") * (1 - F.col("random")))
    ranked = (_by_source(sized, plan)
              .withColumn("expected", expected).withColumn("certain", certain).withColumn("chance", chance)
              .withColumn("rank", rank)
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS).cast("int"))
              .select("doc_id", "source", "size", "source_size", "target", "certain", "rank", "bin")
              .checkpoint())

    # Words still wanted when a bin begins: the target less the certain copies and all lower bins.
    sums = ranked.groupBy("source", "target", "bin").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("certain")).alias("sure"))
    whole = Window.partitionBy("source")
    lower = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked_words = F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)
    bins = sums.select(F.col("source").alias("of"), F.col("bin").alias("at"), "words",
                       (F.col("target") - F.sum("sure").over(whole)
                        - F.coalesce(F.sum(ranked_words).over(lower), F.lit(0))).alias("wanted"))
    bins = broadcast_if_small(bins.filter(F.col("at").isNotNull() & (F.col("wanted") > 0)).checkpoint())
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")), "left")

    # Bins that fit whole are taken; in the bin where the target is reached, rows are taken in order.
    fits = F.col("words") <= F.col("wanted")
    at_edge = F.coalesce(~fits, F.lit(False))
    in_order = (Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = placed.filter(at_edge).withColumn(
        "more", (F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("wanted")).cast("long"))
    rest = placed.filter(~at_edge).withColumn("more", F.coalesce(fits, F.lit(False)).cast("long"))
    return edge.unionByName(rest).select("doc_id", "source", "size", "source_size", "target",
                                         (F.col("certain") + F.col("more")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents, weights=[3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
