"""Deal rows out to shards by a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring. A row belongs to the first
virtual node clockwise from its key's hash; when that shard is full, the row
continues clockwise to the next shard with room. Capacities bound the load,
and only the overflow of full shards leaves its home.

The ring is cut into a fixed number of cells. Spark counts the rows of each
cell, the placement is worked out on those counts alone, and each row then
finds its place from its rank within its cell. So a cell, not a row, is what
the driver sees, whatever the size of the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regaudit.llm.textarrays import mix

RING_BITS = 16


def _node_cells(shards: int, virtual_nodes: int) -> tuple[np.ndarray, list[int]]:
    """Sorted ring cells of all virtual nodes, and the shard of each."""
    shard = np.repeat(np.arange(shards, dtype=np.uint64), virtual_nodes)
    node = np.tile(np.arange(virtual_nodes, dtype=np.uint64), shards)
    cell = (mix((shard << np.uint64(32)) + node + np.uint64(1)) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    order = np.lexsort((shard, cell))
    return cell[order], shard[order].tolist()


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = 128,
                headroom: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, rows, shard, first slot) for every run of rows that stays together.

    A shard holds at most ``1 + headroom`` times its even share. Without
    headroom the capacities add up to the number of rows, so that all shards
    fill and their counts differ by one at most.
    """
    total = sum(counts.values())
    share = int(-(-total * (1 + headroom) // shards)) if headroom else total // shards
    room = [share + (0 if headroom else shard < total % shards) for shard in range(shards)]
    filled, runs, rest = [0] * shards, [], []
    node_cell, node_shard = _node_cells(shards, virtual_nodes)

    def put(cell: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - filled[shard])
        if taken:
            runs.append((cell, rank, taken, shard, filled[shard]))
            filled[shard] += taken
        return taken

    for cell in sorted(counts):
        node = int(np.searchsorted(node_cell, cell)) % len(node_cell)
        taken = put(cell, 0, counts[cell], node_shard[node])
        if taken < counts[cell]:
            rest.append((cell, taken, node))
    for cell, rank, node in rest:
        while rank < counts[cell]:
            node = (node + 1) % len(node_cell)
            rank += put(cell, rank, counts[cell] - rank, node_shard[node])
    return runs


def shard_rows(rows: DataFrame, key: str = "doc_id", shards: int = 24, virtual_nodes: int = 128,
               headroom: float = 0.0) -> DataFrame:
    """The given rows with ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard).

    Null keys share one ring position, as do repeated rows; they are dealt out
    like any others. Columns of these two names in the input are replaced.
    """
    spark = rows.sparkSession
    point = F.xxhash64(F.col(key))
    cell = F.shiftrightunsigned(point, 64 - RING_BITS).cast("int")
    counted = rows.select(cell.alias("cell")).groupBy("cell").count().collect()  # 2**RING_BITS rows at most
    runs = place_cells({r["cell"]: r["count"] for r in counted}, shards, virtual_nodes, headroom)
    places = spark.createDataFrame(runs, "at int, first long, rows long, shard int, slot long")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), point.alias("point"), cell.alias("cell"))
    others = [F.col("row")[c] for c in kept if dict(rows.dtypes)[c] in ("bigint", "int", "string")]
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("point", F.col("row")[key], *others)) - 1
    ranked = held.withColumn("rank", rank)
    # At most one run per cell and one more per filled shard, so the broadcast is bounded.
    here = (F.col("cell") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("rows"))
    return (ranked.join(F.broadcast(places), here)
            .select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
