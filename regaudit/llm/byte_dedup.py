"""Remove every long byte string that occurs more than once in a corpus, from all its places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm import textarrays
from regaudit.llm.repeats import Repeats, byte_units, covered, repeated_ranges, with_ranges


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in textarrays.slices(batch["text"]):
            gone = covered(batch["ranges"], first, starts)
            sums = np.concatenate([[0], np.cumsum(gone)])[starts]
            edge = np.zeros(len(data) + 1, bool)
            edge[starts] = True
            begins = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
            spans = np.concatenate([[0], np.cumsum(begins)])[starts]
            kept, ends = data[~gone], starts - sums
            texts = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(starts)), pa.array(np.diff(sums).astype(np.int64)),
                 pa.array(np.diff(spans).astype(np.int64)), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and ``kept``, the bytes left.

    A byte goes when a string of ``length`` bytes over it also starts anywhere
    else, in the same document or another; strings never cross documents.
    Removal may cut a character, so ``kept`` is binary. A null text is empty.
    Rows without a doc_id are not compared. doc_id must be unique: a repeated
    row is an occurrence of its own, so all its long strings go.
    """
    what = Repeats(byte_units, length, seed=min(128, length), widths=(16, 1))
    ranges = repeated_ranges(documents, what, F.col("times") > 1)
    return with_ranges(documents, ranges).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document's bytes occurs elsewhere, and a digest of the rest."""
    left = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
