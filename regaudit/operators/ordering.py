"""Consecutive positions in a global order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the full sort key and sorted within each
partition; the partitioned, sorted rows are checkpointed (range bounds are
sampled, so a re-evaluation could move rows between partitions); each
partition's row count gives its starting offset, and a row's position is its
partition's offset plus its index inside the partition. The offsets table has
one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regaudit.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _order_columns(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_positions(df: DataFrame, order_by, name: str = "position", start=1,
                     partitions: int | None = None, materialize: bool = False) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique column) for the
    result to be reproducible. ``start`` is an int or a one-value column
    expression built from literals. Range partitioning evaluates its input
    twice (once to sample the bounds); pass ``materialize`` when the input is
    expensive to compute, so it is checkpointed and read twice instead.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    order = _order_columns(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pos_id", F.monotonically_increasing_id())
              .withColumn("_pos_part", F.shiftright("_pos_id", _INDEX_BITS))
              .withColumn("_pos_idx", F.col("_pos_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pos_part")
            .withColumn(name, (start_col + F.col("_pos_off") + F.col("_pos_idx")).cast("bigint"))
            .drop("_pos_id", "_pos_part", "_pos_idx", "_pos_off"))
