"""Find credentials in documents and tell live ones from widely copied examples.

Fixed patterns find assigned secrets, access keys and long hexadecimal
strings. Beyond these, any long run of credential characters that mixes
letters and digits is a candidate. The hash of every value found, without the
name it is assigned to, is counted over the whole corpus by distinct
repositories and owners: a value that many owners hold is a copied example, one
that a single owner holds looks live. Live candidates are reported too.

Everything runs on built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regaudit.session import checkpoint_dir

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
NAMES = "^.*=(?=[^=])"  # what comes before a value in the same run; '=' at the end is padding
# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "owned"]
SUM_BLOCK = 256  # numbers added up in one array

_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"
_VERDICTS = "array<struct<start:int,rank:int,end:int,live:boolean>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _last(numbers: Column) -> Column:
    return F.coalesce(F.get(numbers, F.size(numbers) - 1), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sums of the first 1, 2, ... of an array's numbers.

    Adding to an array copies it. Sums are therefore formed in short blocks, and
    each block is then raised by all before it, so time grows with the length.
    """
    def sums(some: Column) -> Column:
        return F.aggregate(some, F.array().cast("array<int>"), lambda done, n: F.concat(done, F.array(_last(done) + n)))

    def joined(blocks: Column) -> Column:
        ends = sums(F.transform(blocks, _last))
        return F.flatten(F.zip_with(blocks, ends, lambda block, end: F.transform(block, lambda n: n + end - _last(block))))

    def in_blocks(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(SUM_BLOCK))
        return _once(F.transform(starts, lambda at: sums(F.slice(all_numbers, at, SUM_BLOCK))), joined)

    return _once(numbers, in_blocks)


def pattern_spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """All matches from left to right: array of (start, rank of kind, end, value); end is exclusive.

    Extracted matches carry no positions, so these follow from the lengths of
    the matches and of the gaps between them.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, value_group))
    found = F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("length"), v.alias("value")))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    # The gap after the last match has no match to go with.
    steps = F.filter(F.zip_with(gaps, found, lambda gap, hit: F.struct((gap + hit["length"]).alias("step"), hit.alias("hit"))),
                     lambda s: s["hit"].isNotNull())

    def placed(steps: Column) -> Column:
        return F.zip_with(steps["hit"], running_sums(steps["step"]), lambda hit, end: F.struct(
            (end - hit["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), hit["value"].alias("value")))

    return F.when(text.rlike(pattern), _once(steps, placed)).otherwise(F.array().cast(_SPANS))


def _longer(spans: Column, length: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["value"]) >= length)


def _listed(spans: Column, judged: bool = False) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas; if judged, with ``:live`` or ``:copied``."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"],
        *[F.when(s["live"], "live").otherwise("copied")] * judged)), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def scan_secrets(documents: DataFrame, repository: Column, owner: Column, most_owners: int = 1,
                 most_repositories: int = 2) -> DataFrame:
    """doc_id, ``base`` spans by pattern, ``owned`` spans by ownership, ``verdicts``, and the number of copied examples.

    A value is live when at most ``most_owners`` owners and
    ``most_repositories`` repositories hold it anywhere in the corpus, under
    whatever name; else it is a copied example. ``verdicts`` has start, rank,
    end and live of every base span and of every candidate that no base span
    overlaps; the live ones of these candidates are owned. Null owners count as one owner. A null text
    has no spans; repeated rows are scanned alike and each returned.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = F.concat(_longer(pattern_spans(text, ASSIGNMENT, "assign", 2), 6), pattern_spans(text, ACCESS_KEY, "access"),
                    pattern_spans(text, HEX_STRING, "hex"))
    mixed = F.filter(pattern_spans(text, CANDIDATE, "owned"),
                     lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    found = (documents.select("doc_id", base.alias("base"), mixed.alias("candidates"), repository.alias("repository"),
                              owner.alias("owner"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    values = (found.select("row", "repository", "owner", F.explode(F.concat("base", "candidates")).alias("span"))
              .withColumn("hash", F.sha2(F.regexp_replace("span.value", NAMES, ""), 256)))
    holders = (values.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("held"))
               .groupBy("hash", "owner").agg(F.count("held").alias("repositories"))
               .groupBy("hash").agg(F.count("repositories").alias("owners"), F.sum("repositories").alias("repositories")))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    candidate = F.col("span.rank") == KINDS.index("owned")
    # A base span overlaps a candidate if it starts before the candidate's end and ends after its start.
    before = Window.partitionBy("row").orderBy(F.when(candidate, F.col("span.end")).otherwise(F.col("span.start")), ~candidate)
    values = values.withColumn("reach", F.max(F.when(~candidate, F.col("span.end"))).over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    covered = F.coalesce(F.col("reach") > F.col("span.start"), F.lit(False))
    verdict = F.struct("span.start", "span.rank", "span.end", live.alias("live"))
    judged = (values.filter(~(candidate & covered)).join(holders, "hash")
              .groupBy("row").agg(F.collect_list(F.when(live & candidate, F.col("span"))).alias("owned"),
                                  F.collect_list(verdict).alias("verdicts"), F.count_if(~live).alias("n_examples")))
    return found.join(judged, "row", "left").select(
        "doc_id", "base", F.coalesce("owned", F.array().cast(_SPANS)).alias("owned"),
        F.coalesce("verdicts", F.array().cast(_VERDICTS)).alias("verdicts"),
        F.coalesce("n_examples", F.lit(0)).cast("long").alias("n_examples"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of likely credentials in every document; a source is an owner, its languages are repositories."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scan_secrets(documents, F.struct("source", "lang"), F.col("source"))
    return found.select("doc_id", _number("assign").alias("n_assign"), _number("access").alias("n_access"),
                        _number("hex").alias("n_hex"), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "owned")).alias("spans"),
                        F.size("owned").cast("long").alias("n_owned"), "n_examples",
                        _listed(F.col("verdicts"), judged=True).alias("verdicts"))
