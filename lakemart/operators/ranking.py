"""Skew-safe ranking and consecutive numbering.

A ``row_number()`` window partitioned by a group key sends each whole group to
one task, and an unpartitioned window sends everything to one task.  When one
group may hold a large share of all rows (the same file name delivered from
many folders, say), both stall.  These operators rank through a
range-partitioned sort instead: Spark samples the sort keys, splits even a
single hot group across many tasks, and each task numbers its rows locally;
small per-partition counts then turn local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_rk_pid"
_LOCAL = "_rk_local"
_GLOBAL = "_rk_global"


def _ordered_columns(cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def global_positions(df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order_cols``.

    Range partitioning samples its bounds, so two evaluations may cut the rows
    differently: the partitioned rows are checkpointed, and both the positions
    inside partitions and the partition sizes come from that one copy.  Carry
    only the columns that the ranking needs.  Cost: one range shuffle, one
    checkpoint, and a count per partition joined back by broadcast.
    """
    order = _ordered_columns(order_cols)
    # The sort key columns go to the exchange; sortWithinPartitions keeps them
    # in order inside each range partition.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition index in its upper bits
    # and the row's position inside the partition in the lower 33 bits.
    local = ranged.select("*", F.spark_partition_id().alias(_PID),
                          (F.monotonically_increasing_id()
                           - F.spark_partition_id().cast("long") * F.lit(1 << 33)).alias(_LOCAL)).checkpoint()
    per_partition = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: a single-task window over it is bounded by the
    # partition count, not by the data.
    offsets = per_partition.select(
        _PID, (F.sum("_rk_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_rk_offset"))
    return (local.join(F.broadcast(offsets), _PID, "left")
            .withColumn(name, F.coalesce(F.col("_rk_offset"), F.lit(0)) + F.col(_LOCAL))
            .drop(_PID, _LOCAL, "_rk_offset"))


def consecutive_ids(df: DataFrame, order_cols, name: str = "id", start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the total order ``order_cols``, without one task."""
    base = start if isinstance(start, Column) else F.lit(start)
    return global_positions(df, order_cols, "_rk_pos") \
        .withColumn(name, (base + F.col("_rk_pos")).cast("bigint")).drop("_rk_pos")


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols, name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based rank of each row inside its group, by ``order_cols``.

    Equivalent to ``row_number() OVER (PARTITION BY group_cols ORDER BY
    order_cols)`` for a total order, but no group is ever handled by a single
    task: rows get global positions in (group, order) order, and each group's
    first position (a partially aggregated minimum) is subtracted.  The join
    back on the group key is skew-handled by AQE.
    """
    order = [F.col(g) for g in group_cols] + _ordered_columns(order_cols)
    positioned = global_positions(df, order, _GLOBAL)
    starts = positioned.groupBy(*group_cols).agg(F.min(_GLOBAL).alias("_rk_start"))
    cond = None
    renamed = starts.select(*[F.col(g).alias(f"_rk_g_{g}") for g in group_cols], "_rk_start")
    for g in group_cols:
        c = positioned[g].eqNullSafe(renamed[f"_rk_g_{g}"])
        cond = c if cond is None else cond & c
    return (positioned.join(renamed, cond, "inner")
            .withColumn(name, (F.col(_GLOBAL) - F.col("_rk_start") + 1).cast("int"))
            .drop(_GLOBAL, "_rk_start", *[f"_rk_g_{g}" for g in group_cols]))
