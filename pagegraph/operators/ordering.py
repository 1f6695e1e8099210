"""Positions in a total order, computed without gathering a group in one task.

``row_number()`` over a window puts a whole window partition in one task; a
ranking run or a report can be arbitrarily large, so positions come from a
range-partitioned sort instead: each task numbers its own rows, and a small
table of per-task row counts (one row per task and group) turns those into
global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage


def top_positions(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``limit`` after ``orderBy`` runs as a per-task top-k merged at the end, so
    at most ``k`` rows per task move; numbering those ``k`` rows is then cheap.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


# Offsets tables up to this many rows are broadcast; beyond it they are joined
# by a shuffle on (task, group), which only happens with very many groups.
BROADCAST_OFFSETS_MAX_ROWS = 1_000_000

_LOCAL_MASK = (1 << 33) - 1


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``position``: 1-based place of each row within its ``group`` in ``order``.

    The rows are range-partitioned on ``group + order`` and sorted within each
    task, so every task holds a contiguous run of the total order; a group may
    span many tasks.  ``monotonically_increasing_id`` numbers rows within their
    task in that order without another shuffle, and a table of per-task,
    per-group counts -- at most ``tasks + groups`` rows -- gives each task's
    offset within its group by a running sum.  That table is broadcast after a
    size check.
    """
    group = list(group)
    ranged = (
        df.repartitionByRange(*[F.col(g) for g in group], *order)
        .sortWithinPartitions(*[F.col(g) for g in group], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    # Task numbers must not change when a task runs again, so the rows are written first.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    offsets = cut_lineage(offsets)
    small = offsets.count() <= BROADCAST_OFFSETS_MAX_ROWS
    side = F.broadcast(offsets) if small else offsets
    return (
        ranged.join(side, ["_part", *group])
        .withColumn("position", (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset", "_first")
    )
