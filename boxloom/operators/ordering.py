"""Distributed ordering helpers.

A window ordered over a whole table runs in one task.  ``global_rank`` gives
the same numbering from a range-partitioned sort instead: Spark samples the
sort keys, each task sorts its own key range, and a table with one row per
partition supplies the offsets.  The sorted rows are checkpointed once so
that the positions and the per-partition sizes come from the same physical
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxloom.tables import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key).  Rows are
    range-partitioned on the full key list, so ties on a leading key are split
    by the trailing ones and no key range lands whole in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count, adaptive execution merges neighbouring key ranges of small inputs.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("__gr_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__gr_pos"), _ROW_BITS)
    local = F.col("__gr_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = placed.groupBy(part.alias("__gr_part")).agg(F.count(F.lit(1)).alias("__gr_size"))
    # One row per partition: a bounded table, so the window and broadcast are small.
    offsets = sizes.select(
        "__gr_part",
        F.coalesce(
            F.sum("__gr_size").over(Window.orderBy("__gr_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__gr_offset"),
    )
    return (
        placed.withColumn("__gr_part", part)
        .join(F.broadcast(offsets), "__gr_part")
        .withColumn(name, (F.col("__gr_offset") + local + F.lit(1)).cast("bigint"))
        .drop("__gr_part", "__gr_pos", "__gr_offset")
    )


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k; the ranking window
    then sees at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
