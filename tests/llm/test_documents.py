"""Near duplicates, quality, leaks, mixing, sharding and the pipeline that joins them."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from regaudit.llm import near_duplicates
from regaudit.llm.decontamination import find_leaks
from regaudit.llm.mixing import mix_sources
from regaudit.llm.near_duplicates import _send, near_duplicate_groups
from regaudit.llm.sharding import place_cells, shard_rows
from regaudit.llm.site_quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(rows):
    """Smallest reachable doc_id by comparing all pairs."""
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates(spark):
    # Invented texts; copies differ in a few words, letter case or spacing.
    rng = random.Random(3)
    texts = [None, "", "two words", "Two  WORDS", "two wordz"]
    for size in (30, 100, 300):
        for copies in (1, 2, 12):
            base = some_words(rng, size)
            for _ in range(copies):
                changed = list(base)
                for _ in range(rng.randrange(1 + size // 30)):
                    changed[rng.randrange(size)] = "changed"
                texts.append(rng.choice([" ", "\n "]).join(changed))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").withColumn("group", F.lit(0))).collect()
    assert {r.doc_id: r.component_id for r in got} == linked_groups(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    nameless = near_duplicate_groups(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string"))
    assert [r.kept for r in nameless.collect()] == [True, True]


def test_copies_linked_only_to_their_original(spark):
    # Invented texts: each copy is 79% similar to the original, and less than 75% to every other copy.
    rng = random.Random(9)
    original = some_words(rng, 204)
    rows = [(0, " ".join(original))]
    for copy in range(1, 3001):
        changed = list(original)
        for part in range(5):
            changed[part * 40 + rng.randrange(5, 35)] = f"new{copy}x{part}"
        rows.append((copy, " ".join(changed)))
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(groups) == 3001 and {r.component_id for r in groups} == {0}


def test_later_searches_leave_out_documents_unlike_all_others(spark, monkeypatch):
    # Invented texts: 400 documents with nothing in common, and two versions of one more.
    rng, searched = random.Random(6), []
    rows = [(i, " ".join(some_words(rng, 60))) for i in range(401)]
    rows.append((401, rows[400][1] + " more"))
    search = near_duplicates._neighbour_pairs
    monkeypatch.setattr(near_duplicates, "_neighbour_pairs", lambda sets, *rest: searched.append(sets.count()) or search(sets, *rest))
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: min(i, 400) for i, _ in rows}
    assert searched[:3] == [402] * 3 and max(searched[3:]) == 2


def test_reading_many_neighbours_takes_little_memory():
    # Invented signatures: 10,000 that are all alike, each a group of its own.
    size = 10_000
    symbols = np.random.default_rng(2).integers(0, 2, (size, near_duplicates.SYMBOLS), np.uint8)
    rows = sorted(row.tobytes() for row in symbols)
    ids = pa.array(np.arange(size))
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(size, np.int32)), pa.array(rows, pa.binary()), ids, ids, ids],
                                       ["forest_order", "symbols", "doc_id", "group", "centre"])
    tracemalloc.start()
    try:
        pairs = sum(found.num_rows for found in near_duplicates._neighbours(128, near_duplicates.SYMBOLS)(iter([batch])))
        assert pairs and tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_a_crowd_of_mere_look_alikes_makes_few_pairs(spark):
    # Invented texts: each of 400 documents is about 60% similar to every other; two more are linked to the first and second.
    rng = random.Random(12)
    original, rows = some_words(rng, 300), []
    for i in range(400):
        changed = list(original)
        for part in range(8):
            changed[part * 37 + rng.randrange(5, 32)] = f"new{i}x{part}"
        rows.append((i, " ".join(changed)))
    rows += [(400 + i, rows[i][1] + " and more") for i in range(2)]
    signed = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(
        near_duplicates._sign, "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary, sketch binary")
    sets = signed.withColumn("group", F.col("doc_id")).withColumn("centre", F.col("doc_id"))
    pairs = near_duplicates._neighbour_pairs(sets, None, 4, near_duplicates.ORDERS, 128, 75).filter("a != b").collect()
    assert {(0, 400), (1, 401)} <= {(r.a, r.b) for r in pairs}
    assert len(pairs) < 2 * len(rows)


def test_large_sides_do_not_pass_through_the_driver(spark, capsys):
    for rows, sent in ((1000, True), (300_000, False)):
        _send(spark.range(rows).checkpoint()).explain(True)
        assert ("broadcast" in capsys.readouterr().out) == sent


def test_planned_sizes_stay_bounded(spark, capsys):
    # Invented texts: a chain of versions, each of which drops eight words of the one before and adds eight.
    words = some_words(random.Random(4), 1200)
    rows = [(i, " ".join(words[8 * i:8 * i + 200])) for i in range(120)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    groups.explain(mode="cost")
    powers = [int(power) for power in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)]
    assert max(powers, default=0) < 200
    assert {r.component_id for r in groups.collect()} == {0}


def test_quality_on_held_out_labels(spark, medium_dir):
    documents, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = judge_quality(documents, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id").collect()
    right = sum(r.kept == (r.quality == 1 and r.toxic == 0) for r in judged)
    assert right >= 0.85 * len(judged)


def test_quality_without_labels_keeps_all(spark):
    documents = spark.createDataFrame([(1, "a text", None, "en"), (2, None, "x", None), (2, None, "x", None)],
                                      "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, quality int, toxic int")
    assert [r.kept for r in judge_quality(documents, labels).collect()] == [True] * 3
    assert judge_quality(documents.limit(0), labels).count() == 0


def test_leaks(spark):
    rng = random.Random(4)
    items = [(i, " ".join(some_words(rng, 30)) + "\n" + " ".join(some_words(rng, 8))) for i in range(40)]
    items += [(98, None), (99, " \n")]
    rows = [(0, None), (1, ""), (2, " ".join(some_words(rng, 4000)))]
    for i in range(20):
        around = some_words(rng, rng.randrange(300)), some_words(rng, rng.randrange(300))
        rows.append((10 + i, " ".join([*around[0], items[i][1].upper(), *around[1]])))
    question_only = items[30][1].split("\n")[0]
    rows.append((50, question_only + " " + " ".join(some_words(rng, 100))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10 + i, i) for i in range(20)]
    assert find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_with_short_answers(spark):
    rng = random.Random(8)
    questions = [some_words(rng, 30) for _ in range(4)]
    answers = ["paris", "42", questions[2][7], "not at all"]  # the third also stands in its question
    items = [(i, " ".join(q) + "\n" + a) for i, (q, a) in enumerate(zip(questions, answers))]
    rows = []
    for i, (q, a) in enumerate(zip(questions, answers)):
        before, after = some_words(rng, 50), some_words(rng, 50)
        rows.append((i, " ".join([*before, *q, "The answer is", a, *after])))
        rows.append((10 + i, " ".join([*before, *q, *after])))
        rows.append((20 + i, " ".join([*before, *q, *after, a])))  # too far away
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(4)]


def test_mix_meets_targets(spark):
    rows = [(i, ("a", "b", None)[min(i % 5, 2)], " ".join(["word"] * (1 + i % 37))) for i in range(3000)]
    rows += [(9000, "empty", None), (9001, "empty", "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(documents, [3, 1, 2]).collect()
    assert len(mixed) == len(rows)
    whole = sum(r.size for r in mixed)
    sources = {r.source: r.target for r in mixed}
    assert abs(sum(sources.values()) - 1.5 * whole) < 1e-6 * whole
    for source, target in sources.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 37
    assert {r.copies for r in mixed} <= {0, 1, 2}
    again = mix_sources(documents.repartition(7), [3, 1, 2]).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in mixed)
    assert mix_sources(documents.limit(0), [1]).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(i if i % 50 else None, "text") for i in range(1003)]
    dealt = shard_rows(spark.createDataFrame(rows, "doc_id long, slot string"), shards=7).collect()
    slots = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(dealt) == 1003 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {143, 144}
    assert shard_rows(spark.createDataFrame([], "doc_id long")).count() == 0


def test_a_new_shard_moves_few_rows():
    counts = {cell: 10 for cell in range(0, 1 << 16, 16)}

    def homes(shards):
        return {(cell, rank): shard for cell, first, rows, shard, _ in place_cells(counts, shards, headroom=0.25)
                for rank in range(first, first + rows)}

    before, after = homes(24), homes(25)
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_pipeline(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, medium_dir)
    assert result.columns == [*documents.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < documents.count()
    assert result.join(documents, ["doc_id", "text"]).count() == result.count()
