"""Find benchmark items that leaked into training documents.

The benchmark's items form an inverted index with BM25 weights. Every document
is cut into overlapping passages, each long enough to hold a whole item, and
each passage queries the index: a block-max WAND search returns all items above
a share of the score that an item reaches against itself. Those are then compared word
by word: the question must be found in the passage, and the answer close to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm import textarrays
from regaudit.operators.ordering import assign_positions

SHINGLE_WORDS = 5
INDEX_ITEMS = 1_000  # items indexed at a time; more are searched in turns
BLOCK = 8            # items that share one score bound
NEAR = 10            # words, such as "The answer is", that may stand between question and answer
SCAN_TERMS = 50_000  # query terms whose block bounds are added up at a time
K1, B = 1.2, 0.75


class ItemIndex:
    """BM25 postings of benchmark items in blocks, scaled so that an item scores 1 against itself.

    For each word and block of items, one row holds the word's score in every
    item of the block, and ``block_most`` the highest of them.
    """

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = ids, []
        for _, data, starts in textarrays.slices(pa.array(texts, pa.string())):
            data = textarrays.lower_ascii(data)
            begin, end, row = textarrays.words(data, starts)
            hashes = textarrays.word_hashes(data, begin, end)
            self.words += np.split(hashes, np.searchsorted(row, np.arange(1, len(starts) - 1)))
        lengths = np.array([len(w) for w in self.words])
        self.longest = int(lengths.max())
        self.terms, term = np.unique(np.concatenate(self.words), return_inverse=True)
        pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(self.terms) + term, return_counts=True)
        item, term = pairs // len(self.terms), pairs % len(self.terms)
        held = np.bincount(term)
        rarity = np.log1p((len(lengths) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        score = rarity[term] * times * (K1 + 1) / (times + norm[item])
        score /= np.bincount(item, score)[item]
        self.keys, row = np.unique(item // BLOCK * len(self.terms) + term, return_inverse=True)
        self.rows = np.zeros((len(self.keys), BLOCK), np.float32)
        self.rows[row, item % BLOCK] = score
        self.block_most = np.zeros((len(self.terms), -(-len(lengths) // BLOCK)), np.float32)
        self.block_most[self.keys % len(self.terms), self.keys // len(self.terms)] = self.rows.max(axis=1)
        self.most = self.block_most.max(axis=1)

    def search(self, query: np.ndarray, term: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """(query, item) for all items that score ``least`` or more.

        ``query`` is sorted and ``term`` holds its distinct term numbers. As in
        block-max WAND, queries and then blocks whose summed maxima stay below
        ``least`` are skipped; only the items of the blocks left are scored.
        """
        for _ in range(2):  # once to find hopeless queries, once for the starts of the others
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            if not len(starts):
                return
            hopeful = np.repeat(np.add.reduceat(self.most[term], starts) >= least, np.diff(starts, append=len(query)))
            query, term = query[hopeful], term[hopeful]
        ends = np.append(starts[1:], len(query))
        at = 0
        while at < len(starts):
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SCAN_TERMS, "right")))
            bounds = np.add.reduceat(self.block_most[term[starts[at]:ends[stop - 1]]], starts[at:stop] - starts[at])
            for one, block in zip(*np.nonzero(bounds >= least)):
                wanted = block * len(self.terms) + term[starts[at + one]:ends[at + one]]
                row = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                scores = self.rows[row[self.keys[row] == wanted]].sum(axis=0)
                for place in np.flatnonzero(scores >= least):
                    yield int(query[starts[at + one]]), int(block * BLOCK + place)
            at = stop


def _found_shares(question: np.ndarray, answer: np.ndarray, passage: np.ndarray) -> tuple[float, float]:
    """Share of the question's distinct shingles in the passage, and of the answer's distinct words close to them.

    A word that the question holds itself counts for the answer only where it
    stands outside the question or more often than in it. Without an answer,
    both shares are the question's.
    """
    size = min(SHINGLE_WORDS, len(question))
    wanted, there = (textarrays.range_hashes(words, at, at + size) for words in (question, passage)
                     for at in [np.arange(max(0, len(words) - size + 1))])
    share = float(np.isin(np.unique(wanted), there).mean())
    if not len(answer):
        return share, share
    hits = np.flatnonzero(np.isin(there, wanted))

    def around(reach: int) -> np.ndarray:
        edges = np.zeros(len(passage) + 1, np.int64)
        np.add.at(edges, np.maximum(hits - reach, 0), 1)
        np.add.at(edges, np.minimum(hits + size + reach, len(passage)), -1)
        return np.cumsum(edges[:-1]) > 0

    near, inside = around(len(answer) + NEAR), around(0)
    outside = passage[near & ~inside]
    found = [word in outside or (passage[near] == word).sum() > (question == word).sum() for word in np.unique(answer)]
    return share, float(np.mean(found))


def _search_passages(index: ItemIndex, answer_words: list[int], least_score: float, least_overlap: float):
    stride = max(1, index.longest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for first, data, starts in textarrays.slices(batch["text"]):
                data = textarrays.lower_ascii(data)
                begin, end, row = textarrays.words(data, starts)
                hashes = textarrays.word_hashes(data, begin, end)
                bounds = np.searchsorted(row, np.arange(len(starts)))
                term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
                known = np.flatnonzero(index.terms[term] == hashes)
                # Passage p of a document spans strides p and p + 1, so each word is in two of them.
                stretch = (known - bounds[row[known]]) // stride
                base = np.concatenate([[0], np.cumsum(np.diff(bounds) // stride + 1)])
                passage = base[row[known]] + stretch
                in_passage = np.concatenate([passage, (passage - 1)[stretch > 0]])
                in_term = np.concatenate([term[known], term[known][stretch > 0]])
                query = np.unique(in_passage * len(index.terms) + in_term)
                in_passage, in_term = query // len(index.terms), query % len(index.terms)
                for p, item in index.search(in_passage, in_term, least_score):
                    doc = int(np.searchsorted(base, p, "right")) - 1
                    start = bounds[doc] + (p - base[doc]) * stride
                    words = hashes[max(start - NEAR, bounds[doc]):min(start + 2 * stride + NEAR, bounds[doc + 1])]
                    cut = len(index.words[item]) - answer_words[item]
                    question, answer = _found_shares(index.words[item][:cut], index.words[item][cut:], words)
                    if min(question, answer) >= least_overlap:
                        key = (first + doc, item)
                        best[key] = max(best.get(key, (0.0, 0.0)), (question, answer))
            rows = np.array([row for row, _ in best], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), pa.array([index.ids[item] for _, item in best], pa.int64()),
                 pa.array([q for q, _ in best.values()], pa.float64()), pa.array([a for _, a in best.values()], pa.float64())],
                ["doc_id", "item_id", "question_overlap", "answer_overlap"])

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.6,
               least_overlap: float = 0.75) -> DataFrame:
    """doc_id, item_id, question_overlap and answer_overlap of every benchmark item found in a document.

    An item's last line is its answer and the lines before it the question; an
    item of one line is all question. Overlap is the share of the question's
    five-word shingles found, and of the answer's words found close to them,
    letters A-Z in lower case. Null or empty texts hold
    nothing and items without words are never found. Repeated documents are
    searched alike and each returned; repeated items are found each.
    """
    found = None
    items = assign_positions(benchmark.select("item_id", "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")),
                             ["item_id", "text"], start=0)
    for turn in range(-(-items.count() // INDEX_ITEMS)):
        part = items.filter(F.floor(F.col("position") / INDEX_ITEMS) == turn).orderBy("position").collect()
        index = ItemIndex([r.item_id for r in part], [r.text for r in part])
        lines = [r.text.encode().strip().split(b"\n") for r in part]  # bytes, as words end at ASCII spaces only
        answers = [len(x[-1].split()) if len(x) > 1 else 0 for x in lines]
        leaks = documents.select("doc_id", "text").mapInArrow(
            _search_passages(index, answers, least_score, least_overlap),
            "doc_id long, item_id long, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        found = documents.select("doc_id", F.lit(None).cast("long").alias("item_id"),
                                 *[F.lit(0.0).alias(c) for c in ("question_overlap", "answer_overlap")]).filter("false")
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
