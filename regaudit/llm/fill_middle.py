"""Fill-in-the-middle training texts, and the way back to the documents.

A document is cut in three, and its parts are put in another order, each behind
a sentinel that names it. Texts are not copied for that. A document is a table of
pieces, each a stretch of an unchanging buffer: the text itself or a sentinel.
A cut splits a piece, an arrangement permutes pieces, and the inverse
permutation restores the document. Hashes read piece after piece, so the
arranged text is put together only where it is returned.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.llm import textarrays

PLAIN = "plain"
# Which part (0 prefix, 1 middle, 2 suffix) stands first, second and third.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
# What stands before the prefix, the middle and the suffix.
SENTINELS = ("<P>", "<M>", "<S>")

_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class Piece(NamedTuple):
    """A stretch of a buffer that nobody changes."""

    buffer: memoryview
    begin: int
    end: int

    def bytes(self) -> memoryview:
        return self.buffer[self.begin:self.end]


def split(piece: Piece, cuts: list[int]) -> list[Piece]:
    """The piece in several, cut at positions of its buffer."""
    ends = [piece.begin, *cuts, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(ends[:-1], ends[1:])]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces one after the other."""
    whole = hashlib.sha256()
    for piece in pieces:
        whole.update(piece.bytes())
    return whole.hexdigest()


def join(pieces: list[Piece]) -> bytes:
    return b"".join(piece.bytes() for piece in pieces)


def _whole(data: bytes) -> Piece:
    return Piece(memoryview(data), 0, len(data))


def _arranged(parts: list[Piece], form: str, sentinels: list[bytes]) -> list[Piece]:
    return [piece for part in ARRANGEMENTS[form] for piece in (_whole(sentinels[part]), parts[part])]


def _restored(output: bytes, form: str, sentinels: list[bytes]) -> list[Piece]:
    """The document's own pieces of an arranged text, in the document's order."""
    if form == PLAIN:
        return [_whole(output)]
    order, begins, ends, at = ARRANGEMENTS[form], [], [], 0
    for part in order:
        found = output.index(sentinels[part], at)
        ends.append(found)
        at = found + len(sentinels[part])
        begins.append(at)
    shown = [Piece(memoryview(output), a, b) for a, b in zip(begins, [*ends[1:], len(output)])]
    return [shown[order.index(part)] for part in range(3)]


def _encoded(sentinels: tuple[str, str, str]) -> list[bytes]:
    """The sentinels as bytes; refused when text before or behind one could be mistaken for another."""
    if (not all(sentinels) or any(a[0] in b[1:] for a in sentinels for b in sentinels)
            or any(a.startswith(b) for a, b in itertools.permutations(sentinels, 2))):
        raise ValueError("sentinels must differ, and the first character of each may stand at the start of sentinels only")
    return [s.encode() for s in sentinels]


def _unit_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units begin: runs of letters A-Z and a-z, and every other single character."""
    letter = _IS_LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[starts[starts < len(data)]] = False
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~inside)


def _arrange(percent: int, suffix_first: int, seed: int, sentinels: tuple[str, str, str]):
    marks = _encoded(sentinels)

    def chosen(doc_id, text: bytes, units: int) -> tuple[str, int, int]:
        """Form of a document, and the units that its first and second cut stand behind."""
        if doc_id is None or not text or any(mark in text for mark in marks):
            return PLAIN, 0, 0
        draw = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
        a, b, rate, kind = (int.from_bytes(draw[i:i + 4], "big") for i in range(0, 16, 4))
        cuts = sorted((a % (units + 1), b % (units + 1)))
        return PLAIN if rate % 100 >= percent else "spm" if kind % 100 < suffix_first else "psm", *cuts

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in textarrays.slices(batch["text"]):
                units = _unit_starts(data, starts)
                bounds = np.searchsorted(units, starts)
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                ids = batch["doc_id"].slice(first, len(starts) - 1)
                forms, prefixes, middles, outputs, digests = [], [], [], [], []
                for row, doc_id in enumerate(ids.to_pylist()):
                    begin, end = starts[row], starts[row + 1]
                    text = data[begin:end].tobytes()
                    own = np.append(units[bounds[row]:bounds[row + 1]], end)
                    form, *cuts = chosen(doc_id, text, len(own) - 1)
                    pieces, sizes = [_whole(text)], [None, None]
                    if form != PLAIN:
                        stops = own[cuts]
                        sizes = np.diff(characters[[begin, *stops]]).tolist()
                        pieces = _arranged(split(pieces[0], (stops - begin).tolist()), form, marks)
                    forms.append(form)
                    prefixes.append(sizes[0])
                    middles.append(sizes[1])
                    outputs.append(join(pieces))
                    digests.append(digest(pieces))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds), pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
                     pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return arrange


def fill_in_middle(documents: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars, output and output_sha256 of every document.

    A text has n units: runs of the letters A-Z and a-z, and all other characters
    one by one. It is cut behind two of them, so no English word is torn. About
    ``percent`` percent of the texts are arranged, ``suffix_first`` percent of those
    with the suffix first (form spm) and the others with the prefix first (psm).
    doc_id and ``seed`` alone decide, so every run gives the same texts. A text
    stays as it is (plain) when it is empty or null, holds a sentinel, or has no
    doc_id. Texts of any length are cut whole, repeated rows get equal results,
    other columns are left out, and an empty table gives an empty one.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _arrange(percent, suffix_first, seed, sentinels),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore_documents(arranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``arranged`` with the column restored: the document that output and form stand for.

    An output or form that is null gives null; a column called restored is replaced.
    """
    marks = _encoded(sentinels)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if output is None or form is None else join(_restored(output, form, marks))
                     for output, form in zip(batch["output"].cast(pa.binary()).to_pylist(), batch["form"].to_pylist())]
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    kept = arranged.drop("restored")
    return kept.mapInArrow(restore, T.StructType([*kept.schema.fields, T.StructField("restored", T.StringType())]))


def document_arrangements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is arranged, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return restore_documents(arranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                              F.sha2("restored", 256).alias("restored_sha256"))
