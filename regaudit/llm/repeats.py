"""Find long strings that occur more than once in a corpus, by seed and extend.

A string of ``length`` units (words or bytes) that occurs twice chooses the
same seed in both places: the ``seed`` units with the least hash in it. So only
chosen seeds are compared across the corpus, a small share of all positions.

The strings that choose one seed start side by side and form a run. A run is
extended both ways to all that its strings cover: where that is found elsewhere
too, every string of the run is repeated. Of the others, one place for each
distinct surrounding goes on. Its run is split into narrower ones, and each of
these is followed up only if the part that all its strings share is found
elsewhere.

Hot seeds never meet in one task: places are reduced by grouped aggregation on
what surrounds them, and pairs of places are never formed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.llm import textarrays
from regaudit.operators.joins import broadcast_if_small
from regaudit.session import checkpoint_dir


def word_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each row's."""
    begin, end, row = textarrays.words(data, starts)
    return textarrays.word_hashes(data, begin, end), np.searchsorted(row, np.arange(len(starts)))


def byte_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return textarrays.byte_codes(data), starts


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how finely runs of strings are split on the way."""

    units: Callable
    length: int
    seed: int
    widths: tuple[int, ...]  # strings in a run, each a multiple of the next, falling to 1


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back."""
    path = f"{checkpoint_dir(rows.sparkSession)}/rows-{uuid.uuid4()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _seeds(what: Repeats):
    """doc_id, text -> a row for each chosen seed and the run of strings that chose it."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in textarrays.slices(batch["text"]):
                values, bounds = what.units(data, starts)
                begin = np.concatenate([np.arange(a, max(a, b - what.length + 1)) for a, b in zip(bounds[:-1], bounds[1:])])
                at = np.arange(max(0, len(values) - what.seed + 1))
                chosen = textarrays.least_in_window(
                    textarrays.range_hashes(values, at, at + what.seed), what.length - what.seed + 1)[begin]
                # Strings of two rows never share a seed, so a run ends where the seed changes.
                new = np.flatnonzero(np.concatenate([np.ones(min(1, len(chosen)), bool), chosen[1:] != chosen[:-1]]))
                low, at, wide = begin[new], chosen[new], np.diff(np.append(new, len(chosen)))
                row = np.searchsorted(bounds, low, "right") - 1
                yield _places(what, values, batch["doc_id"].take(pa.array(first + row)), low - bounds[row], low, at - low, wide,
                              textarrays.range_hashes(values, at, at + what.seed))

    return seeds


def _places(what: Repeats, values: np.ndarray, ids: pa.Array, start: np.ndarray, low: np.ndarray, lead: np.ndarray,
            wide: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
    """Runs of ``wide`` strings from ``low`` on, whose seed lies ``lead`` units further."""
    around = textarrays.range_hashes(values, low, low + wide - 1 + what.length, second=True)
    around = textarrays.mix(around + lead.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(shared.view(np.int64)), pa.array(around.view(np.int64)),
         *(pa.array(x.astype(np.int32)) for x in (start, lead, wide))], ["doc_id", "seed", "around", "start", "lead", "wide"])


def _runs(what: Repeats, narrow: int):
    """doc_id, text, runs -> the same strings in runs of at most ``narrow``; what a run's strings share is its seed.

    Runs are cut at fixed distances from the seed, so equal strings fall into corresponding runs.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["runs"].value_lengths().to_numpy()
            wanted = [batch["runs"].flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "lead", "wide")]
            ends = np.concatenate([[0], np.cumsum(counts)])
            for first, data, starts in textarrays.slices(batch["text"]):
                values, bounds = what.units(data, starts)
                last = first + len(starts) - 1
                start, lead, wide = (x[ends[first]:ends[last]] for x in wanted)
                row = np.repeat(np.arange(last - first), counts[first:last])
                # Distances from the seed fall from lead to lead - wide + 1; each cell holds ``narrow`` of them.
                far, near = lead // narrow, (lead - wide + 1) // narrow
                parts = far - near + 1
                cell = np.repeat(far, parts) - (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
                row, start, lead, wide = (np.repeat(x, parts) for x in (row, start, lead, wide))
                seed = bounds[row] + start + lead
                high_lead = np.minimum(lead, (cell + 1) * narrow - 1)
                low_lead = np.maximum(lead - wide + 1, cell * narrow)
                low = seed - high_lead
                shared = textarrays.range_hashes(values, seed - cell * narrow, seed - (cell + 1) * narrow + 1 + what.length)
                yield _places(what, values, batch["doc_id"].take(pa.array(first + row)), low - bounds[row], low, high_lead,
                              high_lead - low_lead + 1, textarrays.mix(shared + cell.astype(np.uint64)))

    return runs


def repeated_ranges(documents: DataFrame, what: Repeats, counts: Column) -> DataFrame:
    """doc_id and ``ranges``, array of (start, end) in units: together, all strings that repeat.

    ``counts`` tells whether an occurrence counts, from its doc_id, the
    ``first`` doc_id with the same string and the number of ``times`` it
    occurs. Rows without a doc_id take no part.
    """
    documents = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    columns = "doc_id long, seed long, around long, start int, lead int, wide int"
    runs, found = saved(documents.mapInArrow(_seeds(what), columns)), None
    for narrow in (*what.widths, None):
        repeated = saved(runs.groupBy("seed").count().filter("count > 1").select("seed"))
        places = saved(runs.join(repeated, "seed"))
        around = saved(places.groupBy("seed", "around").agg(F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("first")))
        placed = places.join(around, ["seed", "around"])
        whole = placed.filter(counts).select(
            "doc_id", "start", (F.col("start") + F.col("wide") - 1 + what.length).alias("end"))
        found = whole if found is None else found.unionByName(whole)
        if narrow is None:
            break
        # One document for each distinct surrounding goes on, where there are several.
        several = saved(around.groupBy("seed").count().filter("count > 1").select("seed"))
        split = saved(placed.filter("doc_id = first").join(several, "seed")
                      .groupBy("doc_id").agg(F.collect_list(F.struct("start", "lead", "wide")).alias("runs")))
        texts = documents.join(broadcast_if_small(split.select("doc_id")), "doc_id", "left_semi").join(split, "doc_id")
        runs = saved(texts.select("doc_id", "text", "runs").mapInArrow(_runs(what, narrow), columns))
    return saved(found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))


def with_ranges(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """doc_id, text and ranges of every document; only texts with ranges are shuffled while those are few."""
    documents = documents.select("doc_id", "text")
    touched = broadcast_if_small(ranges.select("doc_id"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (documents.join(touched, "doc_id", "left_semi").join(ranges, "doc_id")
            .unionByName(documents.join(touched, "doc_id", "left_anti").withColumn("ranges", none)))


def covered(ranges: pa.Array, first: int, bounds: np.ndarray) -> np.ndarray:
    """Which units of the rows from ``first`` on lie in one of their ranges."""
    ranges = ranges.slice(first, len(bounds) - 1)
    both = ranges.flatten()
    row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
    change = np.zeros(bounds[-1] + 1, np.int64)
    for part, sign in (("start", 1), ("end", -1)):
        at = np.minimum(bounds[row] + both.field(part).to_numpy(), bounds[row + 1])
        np.add.at(change, at, sign)
    return np.cumsum(change)[:-1] > 0
