"""Long repeats against brute force, over words and over bytes."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from regaudit.llm.byte_dedup import remove_repeated_bytes
from regaudit.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Invented texts that share passages of many lengths; with copies, nulls, blanks and one long text."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "é", "naïve", *(f"w{i}" for i in range(300))]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [some(n) for n in (10, 19, 20, 21, 40, 90, 150)]
    texts: list[str | None] = [None, "", " \t\n ", "one", " ".join(["again"] * 70), "x" * 900, "ab" * 500]
    for i in range(120):
        words = some(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared) + some(rng.randrange(12))
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [texts[20], texts[20], texts[21], " ".join(some(3000) + shared[5])]
    return list(enumerate(texts))


def passages_left(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def bytes_left(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    times = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc_id] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


def test_passages(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("a clashing name")).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(frame, 20).collect()}
    assert got == passages_left(rows, 20)


def test_bytes(spark):
    rows = made_up_texts(2)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ranges", F.lit(1)).repartition(5)
    got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in remove_repeated_bytes(frame, 400).collect()}
    assert got == bytes_left(rows, 400)


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == remove_repeated_bytes(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    nameless = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(nameless).collect()] == [0, 0]
