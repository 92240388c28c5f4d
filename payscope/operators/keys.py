"""Global positions, dense surrogate keys and running totals without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These operators range-partition the rows on the order instead and
write them once, each row with the block (partition) it fell in and its place
there.  Block counts and rows are then both taken from that written table, so
they always describe the same blocks; only one figure per block is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.sources.storage import materialize

__all__ = ["dense_key", "materialize", "ordered_blocks", "running_total"]

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _columns(order: str | Column | Sequence[Column | str]) -> list[Column]:
    order = [order] if isinstance(order, (str, Column)) else order
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` written in ``order``, with ``_block`` (ascending along the order) and ``_at`` (place in the block)."""
    cols = _columns(order)
    place = F.monotonically_increasing_id()
    return materialize(
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_block", F.shiftright(place, _LOCAL_BITS))
        .withColumn("_at", place.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
        "ordered_blocks",
    )


def _sum_before(value: str, within: Sequence[str]) -> Column:
    """Sum of ``value`` over the blocks before this one; few rows, one per block and group."""
    window = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def dense_key(
    df: DataFrame, order: Sequence[Column | str], key: str, start: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``key`` = start, start+1, ... following ``order`` across the whole table.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be repeatable.  Rows with a hot leading value still spread
    over partitions, because range bounds are drawn over the whole sort key.
    With ``within``, numbering starts anew in each group of those columns;
    they must hold few distinct values (shards, buckets, labels), since one
    offset per block and group is broadcast.
    """
    within = list(within)
    rows = ordered_blocks(df, [*within, *_columns(order)])
    blocks = rows.groupBy(*within, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    offsets = blocks.select(
        *[F.col(c).alias(f"_within_{i}") for i, c in enumerate(within)],
        F.col("_block").alias("_offset_block"),
        (_sum_before("_n", within) - F.col("_first")).alias("_offset"),
    )
    same = F.col("_block") == F.col("_offset_block")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_within_{i}"))
    return (
        rows.join(F.broadcast(offsets), same)
        .withColumn(key, (F.col("_offset") + F.col("_at") + F.lit(start)).cast("bigint"))
        .select(*df.columns, key)
    )


def running_total(df: DataFrame, order: str | Sequence[str], weight: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` (one column or several) must be unique.  Each block computes its
    own running sum, and the totals of the blocks before it (one row per
    block, broadcast) are added.  No single task sees the whole table.
    """
    rows = ordered_blocks(df, _columns(order))
    inside = Window.partitionBy("_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_block").agg(F.sum(weight).alias("_total"))
    offsets = totals.select("_block", _sum_before("_total", []).alias("_offset"))
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_block")
        .withColumn(out, F.col("_offset") + F.col("_inside"))
        .select(*df.columns, out)
    )
