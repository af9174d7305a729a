"""Exact top-k search by inner product with vector-approximation files.

Every vector has a short approximation: each component's cell on a coarse
grid, and the length of what the cells leave out. A block of queries scans a
block of approximations for upper bounds of all scores. Exact vectors are then
read in the order of those bounds, until the k-th best score is above every
bound that is left. Blocks have a fixed size, so a task's memory does not grow
with the data; the best k of each block meet in one last ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regaudit.session import checkpoint_dir

CELL = 8                # integer steps in one grid cell
QUERY_ROWS = 8_192      # rows in a block of queries
CANDIDATE_ROWS = 32_768  # rows in a block of candidates
SCAN_ROWS = 512         # queries scanned at a time within a task


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of integers as float64, which holds them exactly; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, score) of each query's k best candidates, ties to the smaller id.

    ``vectors`` are sorted by id. A query is no candidate of itself.
    """
    cells = np.floor(vectors / CELL) * CELL + (CELL - 1) / 2
    left_out = np.sqrt(((vectors - cells) ** 2).sum(axis=1))
    rows, found, scores = [], [], []
    for start in range(0, len(queries), SCAN_ROWS):
        some = queries[start:start + SCAN_ROWS]
        length = np.sqrt((some ** 2).sum(axis=1))
        bound = some @ cells.T + length[:, None] * left_out
        bound += 1e-6 + 1e-9 * np.abs(bound)  # rounding must not lower a bound
        own = np.searchsorted(ids, query_ids[start:start + SCAN_ROWS])
        for i, query in enumerate(some):
            limits, itself = bound[i], query_ids[start + i]
            if own[i] < len(ids) and ids[own[i]] == itself:
                limits = np.where(ids == itself, -np.inf, limits)
            read = min(4 * k, len(limits))
            seen, best = np.zeros(0, np.int64), np.zeros(0)
            while True:
                first = np.argpartition(-limits, read - 1)[:read] if read < len(limits) else np.arange(len(limits))
                first = first[limits[first] > -np.inf]
                first.sort()
                exact = vectors[first] @ query
                order = np.lexsort((first, -exact))[:k]
                seen, best = first[order], exact[order]
                # Certain once nothing unread can reach the k-th score.
                if read == len(limits) or len(best) == k and np.count_nonzero(limits >= best[-1]) <= read:
                    break
                read = min(max(2 * read, np.count_nonzero(limits >= best[-1]) if len(best) == k else 0), len(limits))
            rows.append(np.full(len(seen), start + i))
            found.append(seen)
            scores.append(best)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, found, scores))


def _search_block(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        queries, candidates = queries.combine_chunks(), candidates.sort_by("vec_id").combine_chunks()
        parts = []
        for table in (queries, candidates):
            column = table["vector"]
            parts.append(column.chunk(0) if column.num_chunks else pa.array([], column.type))
        width = max([1, *(int(np.diff(p.offsets.to_numpy()).max(initial=0)) for p in parts)])
        ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        row, found, score = best_of_block(_matrix(parts[0], width), query_ids, _matrix(parts[1], width), ids, k)
        return pa.table({"query_id": query_ids[row.astype(int)], "vec_id": ids[found.astype(int)],
                         "score": np.rint(score).astype(np.int64)})

    return search


def _block(rows: int, per_block: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows // per_block)))).cast("int")


def top_scores(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of every query.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers whose inner
    products stay below 2**53; ``queries`` chooses the rows that ask. Shorter
    vectors count as ending in zeros. Rows with a null id, vector or component
    take no part. Repeated rows of an id are one candidate. Extra columns are
    ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.select("vec_id", "vector").filter(usable).dropDuplicates(["vec_id"]).checkpoint()
    asking = vectors.filter(queries)
    n_queries, n_vectors = asking.count(), vectors.count()
    query_block, block = _block(n_queries, QUERY_ROWS), _block(n_vectors, CANDIDATE_ROWS)
    query_blocks, blocks = (max(1, -(-n // per)) for n, per in ((n_queries, QUERY_ROWS), (n_vectors, CANDIDATE_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asking.select(query_block.alias("query_block"), every(blocks).alias("block"), "vec_id", "vector")
    right = vectors.select(every(query_blocks).alias("query_block"), block.alias("block"), "vec_id", "vector")
    found = (left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
             .applyInArrow(_search_block(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding against all others."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_scores(embeddings.filter(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
