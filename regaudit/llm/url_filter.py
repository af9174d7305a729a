"""Block or allow web pages by their address: listed sites first, then a weighted vocabulary.

Rules name a host and the start of a path; the longest rule that fits a url
decides. Every other url is read by an Aho-Corasick automaton that finds all
vocabulary terms in one pass over the whole decoded url, with the values of its
parameters but not their names, which belong to the site's software. A term
counts only when it stands between characters other than letters and digits,
and once per url. A url is blocked when its terms weigh ``limit`` or more:
strict terms weigh that much alone, soft terms only in company.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# host/path -> verdict; a rule covers the host's subdomains.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# What a term says about a url: strict terms decide alone, topical ones with any other, weak ones only in number.
STRICT, TOPICAL, WEAK = 4, 3, 1
TERM_WEIGHTS = {
    **dict.fromkeys(["bestiality", "casino", "cialis", "hentai", "milf", "phishing", "porn", "porno", "pornhub", "viagra", "warez",
                     "xxx"], STRICT),
    **dict.fromkeys(["adult", "bet", "bets", "betting", "cams", "crack", "dating", "escort", "jackpot", "keygen", "loan", "loans",
                     "lottery", "malware", "nude", "pills", "poker", "replica", "sex", "slots", "spam", "torrent"], TOPICAL),
    **dict.fromkeys(["bonus", "cheap", "free", "girls", "hot", "instant", "win", "winner"], WEAK),
}


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty when there is no host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        on_site = (host == site) | host.endswith(f".{site}")
        fitting.append(F.when(on_site & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def readable(url: Column) -> Column:
    """A url's text in lower case, without parameter names, and decoded if it can be."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), "([?&;])[^=&;#]*=", "$1")
    return F.lower(F.coalesce(F.try_url_decode(plain), plain))


def vocabulary_weight(vocabulary: dict[str, int]):
    """A column function: total weight of the distinct bounded terms in a text."""

    @F.pandas_udf("int")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()

        def weight_of(text: str) -> int:
            found = {}
            for last, (term, weight) in automaton.iter(text):
                before, after = last - len(term), last + 1
                if (before < 0 or not text[before].isalnum()) and (after == len(text) or not text[after].isalnum()):
                    found[term] = weight
            return sum(found.values())

        for texts in batches:
            yield texts.map(weight_of).astype("int32")

    return weigh


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, terms: dict[str, int] | None = None,
               limit: int = STRICT) -> DataFrame:
    """page_id, host, path, rule, verdict and term_weight of every page.

    ``terms`` has the weight of each term in lower case, and ``limit`` is the weight
    that blocks a url. A url without ``://`` has an empty host and path and fits no
    rule, so only its terms count; a null url is allowed.
    Repeated rows are judged alike; other columns are ignored.
    """
    rules = SITE_RULES if rules is None else rules
    vocabulary = TERM_WEIGHTS if terms is None else terms
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    url = F.col("url")
    weight = vocabulary_weight(vocabulary)(readable(url))
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), weight.alias("term_weight"))
    judged = parts.select("*", site_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_terms = F.when(F.col("term_weight") >= limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, by_terms).alias("verdict"), "term_weight")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every crawled page's url."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
