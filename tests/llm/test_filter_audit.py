"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from regaudit.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """Letters of the filters that each document fails."""
    texts = {i: t or "" for i, t, _ in rows}
    out = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(j < i and t == text for j, t in texts.items())}
        out[i] = {name for name, failed in fails.items() if failed}
    return out


def expected(rows, labels):
    fails, result = failures(rows), {}
    for part in {s or "" for _, _, s in rows}:
        ids = {i for i, _, s in rows if (s or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                removed = failing & left
                redundant = len(failing - left)
                left -= removed
                shapley[name] += len(removed)
                result[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed), name]
        for key, row in result.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return {k: tuple(v) for k, v in result.items()}


def test_equals_running_every_order(spark):
    # Invented texts that fail different filters, with capitals and symbols of other scripts.
    rng = random.Random(5)
    texts = [None, "", " \n", "ÀÉ" * 60, "one\x0btwo three"]
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([30, 900]))}" for _ in range(rng.choice([10, 49, 50, 51, 120]))]
        words += rng.choice([[], ["$5"], ["LOUD" * 8], ["漢" * 30]])
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    texts += rng.choices(texts, k=60)
    rows = [(i, t, rng.choice(["a", "a", "b", "", None])) for i, t in enumerate(texts)] + [(999, " ".join(f"w{i}" for i in range(300_000)), "long")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 260, 3)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("filter", F.lit("x"))
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(documents, table).collect()}
    assert got == expected(rows, labels)


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], schema), labels).count() == 0
    twice = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "same", "s")], schema)
    first = audit_filters(twice, labels).filter("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in first] == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]
    conditions = {"x": F.length("text") > 3, "y": F.col("source").isNull()}
    assert audit_filters(twice, labels, conditions).count() == 4
