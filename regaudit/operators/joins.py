"""Join helpers that broadcast a side only after checking its size.

A side is broadcast when a bounded count shows that it has at most
``BROADCAST_ROWS`` rows and ``BROADCAST_BYTES`` bytes; otherwise it is left to the planner and AQE, which
shuffle both sides. Callers pass small, already materialised frames (the
day's candidate keys), so the count is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows, and most bytes of values, sent to every executor.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20


def _bound(max_rows: int | None) -> int:
    return BROADCAST_ROWS if max_rows is None else max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if bounded_count(df, max_rows) <= _bound(max_rows) else df


def _value_bytes(df: DataFrame):
    """Bytes of a row's values; nested ones are measured as text."""
    def size(field: T.StructField):
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.octet_length(F.col(f"`{field.name}`"))
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`"))))
        return F.lit(8)
    return sum((F.coalesce(size(f), F.lit(0)).cast("long") for f in df.schema.fields), F.lit(0).cast("long"))


def bounded_count(df: DataFrame, max_rows: int | None = None) -> int:
    """Rows of ``df``, counted up to ``max_rows + 1``; that number too when they hold too many bytes."""
    limit = _bound(max_rows) + 1
    rows, size = df.select(_value_bytes(df).alias("size")).limit(limit).agg(F.count(F.lit(1)), F.sum("size")).first()
    return limit if (size or 0) > BROADCAST_BYTES else rows


def fits(rows: int) -> bool:
    """Whether a counted side is small enough to broadcast."""
    return rows <= BROADCAST_ROWS


def restrict_to_keys(big: DataFrame, small: DataFrame, keys, null_safe: bool = False,
                     max_rows: int | None = None, small_rows: int | None = None) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``small`` (a semi-join).

    With a small key set this filters ``big`` during its scan instead of
    shuffling it; NULL keys match each other when ``null_safe``. The row
    count of ``small`` (pass ``small_rows`` when already known) bounds its
    distinct keys, so the check needs no shuffle.
    """
    wanted = small.select(*keys).distinct()
    rows = small_rows if small_rows is not None else bounded_count(small.select(*keys), max_rows)
    if rows <= _bound(max_rows):
        wanted = F.broadcast(wanted)
    if not null_safe:
        return big.join(wanted, list(keys), "left_semi")
    renamed = wanted
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_w_{k}")
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_w_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, "left_semi")
