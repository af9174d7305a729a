"""Fill-in-the-middle texts against a plain version, and the way back to the documents."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from regaudit.llm.fill_middle import fill_in_middle, restore_documents

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def key(row):
    return tuple(map(str, row))


def plain_version(doc_id, text, percent=90, suffix_first=20, seed=1):
    text = text or ""
    units = UNIT.findall(text)
    draw = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or doc_id is None or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents(spark):
    # Invented texts of letters, accents, wide characters, line ends and parts of sentinels.
    rng = random.Random(1)
    texts = [None, "", "a", "é", "<P>", "x<M>y", "<P", "<<", ">", "\0", "\r\n"]
    texts += ["".join(rng.choice("aZéß漢😀 \n<PSM>.") for _ in range(rng.randrange(40))) for _ in range(400)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rows += [(None, "no name", "x"), (7, texts[7], "again"), (-5, "below zero", ""), (9001, "long words é " * 400_000, "long")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, restored string")


def test_equals_a_plain_version(documents):
    rows, df = documents
    got = restore_documents(fill_in_middle(df)).collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=key) == \
        sorted(((i, *plain_version(i, t)) for i, t, _ in rows), key=key)
    assert all(hashlib.sha256(r.output.encode()).hexdigest() == r.output_sha256 for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(((r.doc_id, r.restored) for r in got), key=key) == sorted(((i, t or "") for i, t, _ in rows), key=key)


def test_other_settings(spark, documents):
    rows, df = documents
    marks = ("[pre]", "[mid]", "[suf]")
    got = restore_documents(fill_in_middle(df.repartition(3), percent=100, suffix_first=100, seed=9, sentinels=marks), marks).collect()
    assert {r.form for r in got} == {"plain", "spm"} and all(r.output.startswith("[suf]") for r in got if r.form == "spm")
    assert sorted(str((r.doc_id, r.restored)) for r in got) == sorted(str((i, t or "")) for i, t, _ in rows)
    assert fill_in_middle(df.limit(0)).count() == 0
    for wrong in (("<P>", "<M>", "<M>"), ("", "a", "b"), ("<<", "a", "b"), ("<P", "<P>", "<S>")):
        with pytest.raises(ValueError):
            fill_in_middle(df, sentinels=wrong)
