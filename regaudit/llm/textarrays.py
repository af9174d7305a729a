"""Words, hashes and content-defined anchors of Arrow text columns, in numpy.

Everything here works on the bytes of many rows at once, so a Python worker
touches no single word. Hashes are 64 bits wide; callers that group a whole
corpus by content combine two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = [0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5]
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept for later calls."""
    have = _tables.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = _tables[base] = (both[0], both[1])
    return have[0][:n], have[1][:n]


def _ranges(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[begin:end] for many ranges, from one running sum."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[end] - total[begin]) * down[begin]


def slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row starts and end) of runs of rows of about ``max_bytes``.

    A longer text is a run of its own; a null text counts as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, row) of every maximal run of non-space bytes; runs end with their row."""
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~solid[1:]
    begin = np.flatnonzero(solid & (before | edge[:-1]))
    end = np.flatnonzero(solid & (after | edge[1:])) + 1
    return begin, end, np.searchsorted(starts, begin, "right") - 1


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(_ranges(_BYTE_CODES[data], begin, end, _BASES[0]) + (end - begin).astype(np.uint64))


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, second: bool = False) -> np.ndarray:
    """Hash of values[begin:end] for many ranges of hashed words; ``second`` gives another 64 bits."""
    if second:
        values = mix(values ^ np.uint64(_BASES[1]))
    return mix(_ranges(values, begin, end, _BASES[2 if second else 1]) + (end - begin).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed 64-bit value for each byte, to hash byte ranges with :func:`range_hashes`."""
    return _BYTE_CODES[data]


def least_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive hashes, the position of its least one; of equal ones the first.

    Equal runs choose equal offsets, wherever they stand. Hashes count as
    equal when their upper 33 bits are; the rest of each number holds its position.
    """
    low_bits = np.uint64((1 << 31) - 1)
    least, have = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:max(0, len(least) - step)], least[step:])
        have += step
    return (least & low_bits).astype(np.int64)
