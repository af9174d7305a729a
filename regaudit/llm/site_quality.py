"""Keep documents that read well, judged by their text and by where they come from.

A logistic regression on labelled documents gives each document's chance of
being good. Sites then lend evidence by hierarchical empirical Bayes: a host's
mean chance is shrunk towards the whole corpus, and a path's mean towards its
host, the more so the fewer documents they have. How strongly is estimated
from how much hosts, and paths within hosts, really differ. A document's own
chance is left out of what its site says about it, so it counts once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.operators.joins import broadcast_if_small
from regaudit.session import checkpoint_dir

# Words, and runs of symbols such as table bars or line noise.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _tokens() -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN), F.lit(0))


def fit_classifier(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> PipelineModel | None:
    """A model of P(good) from labelled documents; good means of quality 1 and not toxic.

    It is fitted on at most ``most_rows`` labels, taken by a hash of doc_id.
    Labels with a null are left out. Without labels of both kinds there is
    nothing to fit and the result is None.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    sample = (labels.select("doc_id", good.alias("good")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = (documents.join(F.broadcast(sample), "doc_id")  # most_rows rows at most
            .select(_tokens().alias("tokens"), "good").checkpoint())
    if rows.select("good").distinct().count() < 2:
        return None
    vocabulary = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 15, minDF=2, binary=True)
    regression = LogisticRegression(labelCol="good", regParam=0.001, elasticNetParam=1.0, maxIter=40,
                                    probabilityCol="chances")
    return Pipeline(stages=[vocabulary, regression]).fit(rows)


def document_chances(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """doc_id, host, path and ``chance``, the model's P(good) from the text alone."""
    rows = documents.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), _tokens().alias("tokens"))
    if model is None:
        return rows.drop("tokens").withColumn("chance", F.lit(0.5))
    return model.transform(rows).select("doc_id", "host", "path", vector_to_array("chances")[1].alias("chance"))


def _prior_weight(groups: DataFrame, mean: Column) -> float:
    """How many documents a group's prior counts for, by the method of moments.

    ``groups`` has n, total and squares of the chances. Groups that differ no
    more than their documents' spread explains get a heavy prior.
    """
    within = (F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n"))
              / F.greatest(F.sum(F.col("n") - 1), F.lit(1)))
    between = F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2) / F.sum("n")
    row = groups.agg(within.alias("within"), between.alias("between"), F.count(F.lit(1)).alias("groups"),
                     F.sum("n").alias("n")).first()
    if not row.n:
        return 1.0
    real = row.between - row.within * row.groups / row.n
    return min(max(row.within / real, 1.0), 1e6) if real > 0 else 1e6


def _shrunk(total: Column, n: Column, weight: float, prior: Column) -> Column:
    """The mean of ``n`` chances, drawn to ``prior`` as by ``weight`` documents more."""
    return (total + weight * prior) / (n + weight)


def site_sums(chances: DataFrame) -> tuple[DataFrame, float, float, float]:
    """Numbers and summed chances of every path and its host, the whole corpus's mean, and the prior weights of hosts and paths."""
    sums = [F.count("chance").alias("n"), F.sum("chance").alias("total"), F.sum(F.col("chance") ** 2).alias("squares")]
    paths = chances.groupBy("host", "path").agg(*sums).checkpoint()
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).checkpoint()
    whole = hosts.agg(F.sum("total") / F.greatest(F.sum("n"), F.lit(1))).first()[0]
    mean = 0.5 if whole is None else whole
    host_weight = _prior_weight(hosts, F.lit(mean))
    hosts = hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of").checkpoint()
    path_weight = _prior_weight(nested, _shrunk(F.col("host_total"), F.col("host_n"), host_weight, F.lit(mean)))
    return nested.drop("squares"), mean, host_weight, path_weight


def _log_odds(chance: Column) -> Column:
    inside = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def judge_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5, most_rows: int = 20_000) -> DataFrame:
    """doc_id, text_chance, host_chance, site_chance, chance and kept of every document.

    ``chance`` adds the site's log-odds against the corpus to the text's; a
    document is kept from ``least`` on. ``source`` is the host and ``lang`` the
    path within it; null is a site like any other. An empty or null text is
    judged by its site and the share of good labels. Repeated rows are judged
    alike. Without usable labels every text counts the same and all are kept.
    """
    checkpoint_dir(documents.sparkSession)
    chances = document_chances(documents, fit_classifier(documents, labels, most_rows)).checkpoint()
    sites, mean, host_weight, path_weight = site_sums(chances)
    sites = broadcast_if_small(sites.withColumnsRenamed({"host": "of_host", "path": "of_path"}))
    here = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    own = F.col("text_chance")
    host_chance = _shrunk(F.col("host_total") - own, F.col("host_n") - 1, host_weight, F.lit(mean))
    site_chance = _shrunk(F.col("total") - own, F.col("n") - 1, path_weight, F.col("host_chance"))
    odds = _log_odds(own) + _log_odds(F.col("site_chance")) - _log_odds(F.lit(mean))
    return (chances.withColumnRenamed("chance", "text_chance").join(sites, here)
            .withColumn("host_chance", host_chance).withColumn("site_chance", site_chance)
            .withColumn("chance", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_chance", "host_chance", "site_chance", "chance",
                    (F.round("chance", 9) >= least).alias("kept")))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents worth keeping, with the evidence for each."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(documents, labels).filter("kept").drop("kept")
