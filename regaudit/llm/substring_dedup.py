"""Remove word passages that an earlier document already holds.

Every window of a fixed number of words is kept where it occurs first and
removed wherever it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm import textarrays
from regaudit.llm.repeats import Repeats, covered, repeated_ranges, with_ranges, word_units


def _again(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Words in a window that the same row holds further up."""
    change = np.zeros(len(hashes) + 1, np.int64)
    at = np.arange(max(0, len(hashes) - window + 1))
    windows = textarrays.range_hashes(hashes, at, at + window)
    for low, high in zip(bounds[:-1], bounds[1:] - window + 1):
        if high - low > 1:
            order = np.argsort(windows[low:high], kind="stable")
            one = windows[low:high][order]
            later = low + order[1:][one[1:] == one[:-1]]
            np.add.at(change, later, 1)
            np.add.at(change, later + window, -1)
    return np.cumsum(change)[:-1] > 0


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in textarrays.slices(batch["text"]):
                begin, end, row = textarrays.words(data, starts)
                hashes, bounds = word_units(data, starts)
                gone = covered(batch["ranges"], first, bounds) | _again(hashes, bounds, window)
                # Each kept word with the one space after it.
                change = np.zeros(len(data) + 2, np.int8)
                change[begin[~gone]] += 1
                change[np.minimum(end[~gone] + 1, starts[row[~gone] + 1])] -= 1
                kept = np.cumsum(change[:len(data)], dtype=np.int8) > 0
                text = data[kept]
                text[np.isin(text, textarrays.SPACE_BYTES)] = 0x20
                ends = np.concatenate([[0], np.cumsum(kept)])[starts]
                texts = [text[a:b].tobytes().removesuffix(b" ") for a, b in zip(ends[:-1], ends[1:])]
                rows = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, rows), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(np.bincount(row[gone], minlength=rows).astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text, the words left, joined by single spaces.

    A word goes when a window of ``window`` words over it also starts earlier:
    in a document with a smaller doc_id, or further up in the same one. Windows
    are judged on the texts as given. A null text has no words. Rows without a
    doc_id are compared with themselves only. doc_id names a text: rows that
    repeat it get the same result.
    """
    what = Repeats(word_units, window, seed=min(8, window), widths=(1,))
    ranges = repeated_ranges(documents, what, F.col("doc_id") > F.col("first"))
    return with_ranges(documents, ranges).mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
