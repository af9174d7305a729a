"""Span hashes and common extensions against brute force; fingerprints against the texts' real likeness."""

from __future__ import annotations

import random

import numpy as np

from regaudit.llm.fingerprints import (SPAN, PrefixHashes, common_extension, common_start, fingerprint,
                                       fingerprint_documents, likeness)


def test_equal_spans_have_equal_hashes():
    rng = random.Random(2)
    a, b = (bytes(rng.choice(b"\0ab") for _ in range(60)) for _ in range(2))
    x, y = (PrefixHashes(np.frombuffer(t, np.uint8)) for t in (a, b))
    spans = np.array([(i, j) for i in range(61) for j in range(i, 61)])
    seen = {}
    for text, hashes in ((a, x), (b, y)):
        for (i, j), h in zip(spans, hashes.spans(*spans.T).tolist()):
            assert seen.setdefault((text[i:j], j - i), h) == h
    assert len(set(seen.values())) == len(seen)
    starts = np.array([(i, j) for i in range(60) for j in range(60)])
    end = np.full(len(starts), 60)
    got = common_extension(x, starts[:, 0], end, y, starts[:, 1], end)
    for (i, j), length in zip(starts, got):
        assert a[i:i + length] == b[j:j + length] and (i + length == 60 or j + length == 60 or a[i + length] != b[j + length])


def test_where_texts_part(spark):
    # Characters of one to four bytes, some with equal first bytes.
    rng = random.Random(6)
    pairs = [(None, None), (None, "a"), ("é", "è"), ("aé", "aè"), ("漢", "漣x"), ("", ""), ("same", "same"), ("long é" * 500_000, "long é" * 500_001)]
    for _ in range(300):
        start = "".join(rng.choice("aéè漢漣😀") for _ in range(rng.randrange(9)))
        pairs.append(tuple(start + "".join(rng.choice("aéè漢") for _ in range(rng.randrange(4))) for _ in range(2)))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", common_start("a", "b").alias("n")).collect()
    for a, b, n in got:
        a, b = a or "", b or ""
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(7)

    def text(size):
        return " ".join(f"word{rng.randrange(10**6)}" for _ in range(size))

    rows = []
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        for _ in range(20):
            size = 300
            kept = text(int(size * share))
            rows.append((share, kept + text(size - int(size * share)), kept + text(size - int(size * share))))
    df = spark.createDataFrame(rows, "share double, a string, b string").select("share", likeness(fingerprint("a"), fingerprint("b")).alias("found"))
    for share, found in df.collect():
        assert 0 <= found <= 1 and abs(found - share) < 0.2 and (share < 1 or found == 1)


def test_odd_texts(spark):
    texts = [None, "", "", "a", "a", "é" * (SPAN // 2), "x" * 3_000_000, " ", "\0", "\0\0"]
    df = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = fingerprint_documents(df)
    assert got.columns == df.columns and fingerprint_documents(df.limit(0)).count() == 0
    prints = [(r.text or "", r.fingerprint) for r in got.repartition(3).collect()]
    assert len({f for _, f in prints}) == len({t for t, _ in prints}) == len(set(prints))
    assert len({len(f) for _, f in prints}) == 1
