"""Fingerprints of texts, how alike two of them are, and where two texts part.

A prefix array holds the polynomial hash of everything before each byte of a
text, modulo a prime. The difference of two entries gives the hash of the span
between them, so any two spans are compared in one step, whatever their length.
A fingerprint keeps the least span hashes of a text. Where two texts part is
found by binary search over spans from their starts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.llm import textarrays

SPAN = 12     # bytes of the spans that a fingerprint is made of, about two words
RUN = 1 << 19  # bytes of text hashed at once, unless one text is longer
SLOTS = 128   # least span hashes that it keeps, one byte each

# Two primes below 2**31, so that products fit in 64 bits, and a base for each.
_MODULI = {2_147_483_647: 1_103_515_245, 2_147_483_629: 1_597_334_677}
_EMPTY = np.uint64(2**64 - 1)
_powers_of: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo prime; kept for later calls."""
    have = _powers_of.get((base, prime), np.ones(1, np.uint64))
    while len(have) < count:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), prime)) % np.uint64(prime)])
    _powers_of[base, prime] = have
    return have[:count]


class PrefixHashes:
    """Hashes of all prefixes of some bytes, from which the hash of any span follows."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self._sums = {}
        for prime, base in _MODULI.items():
            terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(base, prime, len(data)) % np.uint64(prime)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._sums[prime] = sums % np.uint64(prime)

    def spans(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of each span begin:end. Equal bytes have equal hashes, wherever and in whatever text they stand."""
        both = np.uint64(0)
        for prime, base in _MODULI.items():
            sums, back = self._sums[prime], _powers(pow(base, -1, prime), prime, self.size + 1)
            part = (sums[end] + np.uint64(prime) - sums[begin]) * back[begin] % np.uint64(prime)
            both = (both << np.uint64(31)) | part
        return both


def common_extension(a: PrefixHashes, at_a: np.ndarray, end_a: np.ndarray,
                     b: PrefixHashes, at_b: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """How many bytes are equal from each at_a in a and at_b in b on, up to the ends given, by binary search."""
    low, high = np.zeros(len(at_a), np.int64), np.minimum(end_a - at_a, end_b - at_b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = a.spans(at_a, at_a + middle) == b.spans(at_b, at_b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _fingerprints(texts: pa.Array) -> Iterator[str]:
    for _, data, starts in textarrays.slices(texts, RUN):
        hashes = PrefixHashes(data)
        rows = len(starts) - 1
        whole = textarrays.mix(hashes.spans(starts[:-1], starts[1:]) + np.diff(starts).astype(np.uint64))
        # Every span of a row; a shorter row is a span of its own.
        row = np.repeat(np.arange(rows), np.maximum(np.diff(starts) - SPAN + 1, 0))
        inside = np.arange(len(row)) - np.searchsorted(row, np.arange(rows))[row] + starts[row]
        short = np.flatnonzero((np.diff(starts) < SPAN) & (np.diff(starts) > 0))
        spans = np.concatenate([hashes.spans(inside, inside + SPAN), hashes.spans(starts[short], starts[short + 1])])
        mixed = textarrays.mix(spans)
        least = np.full(rows * SLOTS, _EMPTY)
        np.minimum.at(least, np.concatenate([row, short]) * SLOTS + (mixed % np.uint64(SLOTS)).astype(np.int64), mixed)
        # One byte of each least hash; 0 is a slot without spans.
        kept = np.where(least == _EMPTY, 0, textarrays.mix(least) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
        for identity, sketch in zip(whole, kept.reshape(rows, SLOTS)):
            yield base64.b64encode(identity.tobytes() + sketch.tobytes()).decode()


def _sketches(fingerprints: pa.Array) -> np.ndarray:
    parts = b"".join(base64.b64decode(f) for f in fingerprints.to_pylist())
    return np.frombuffer(parts, np.uint8).reshape(-1, 8 + SLOTS)[:, 8:]


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(_fingerprints(texts), pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = _sketches(a), _sketches(b)
    both, either = ((x > 0) & (y > 0)).sum(axis=1), ((x > 0) | (y > 0)).sum(axis=1)
    equal = ((x == y) & (x > 0)).sum(axis=1)
    # One slot in 255 whose least hashes differ looks equal all the same.
    same_spans = np.maximum(equal - (both - equal) / 254, 0) / np.maximum(either, 1)
    likeness = 2 * same_spans / (1 + same_spans)
    return pa.array(np.where(np.array(a.to_pylist(), object) == np.array(b.to_pylist(), object), 1.0, likeness))


@F.arrow_udf(T.LongType())
def _common_start(a: pa.Array, b: pa.Array) -> pa.Array:
    lengths = [np.zeros(0, np.int64)]
    for first, data, starts in textarrays.slices(a, RUN):
        _, other, others = next(textarrays.slices(b.slice(first, len(starts) - 1), max_bytes=1 << 62))
        same = common_extension(PrefixHashes(data), starts[:-1], starts[1:], PrefixHashes(other), others[:-1], others[1:])
        begins = (data & 0xC0) != 0x80
        characters, stop = np.concatenate([[0], np.cumsum(begins)]), starts[:-1] + same
        torn = (stop < starts[1:]) & ~np.append(begins, True)[stop]  # only the first bytes of its last character are equal
        lengths.append(characters[stop] - characters[starts[:-1]] - torn)
    return pa.array(np.concatenate(lengths), pa.int64())


def _text(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text, of equal length for all texts; equal texts have equal ones.

    In base64: eight bytes that identify the text, then a sketch of what it holds. A null text is empty. Texts of any length are read whole.
    """
    return _fingerprint(_text(text))


def likeness(a: str | Column, b: str | Column) -> Column:
    """About which share of two texts is the same, by their fingerprints: 1 for equal texts, 0 for nothing in common."""
    return _likeness(*(F.col(c) if isinstance(c, str) else c for c in (a, b)))


def common_start(a: str | Column, b: str | Column) -> Column:
    """How many characters two texts share from their starts on; null texts are empty."""
    return _common_start(_text(a), _text(b))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the column fingerprint added, or replaced if there is one.

    Rows without a doc_id and repeated rows are treated like all others; an
    empty table stays empty.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))
