"""Dense row numbering in a fixed order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned on the order (Spark samples the
boundaries), sorted within each partition and checkpointed to the shared
checkpoint folder, which pins the partitioning for the rest of the job and
cuts the lineage.  After that a row's place inside its partition is its
``monotonically_increasing_id()`` minus the partition's base, and each
partition's start is a running total over one row per partition, which is
broadcast back.  Only the range shuffle moves the data; a key holding a third
of all rows is split across partitions like any other range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordgap.session import checkpointed

_PID = "_wg_pid"
_LOCAL = "_wg_local"


def _order_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


ROWS_PER_RANGE = 1_000_000


def dense_index(df: DataFrame, order: list[Column | str], index_col: str = "row_index",
                partition_by: list[str] | None = None,
                num_partitions: int | None = None,
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add a zero-based, gap-free index following ``order``.

    With ``partition_by`` the index restarts at 0 in each group (the groups
    are ordered first, so each one is contiguous; keep it to few groups, such
    as languages, since one row per partition and group is broadcast).  Rows
    equal in every order column get consecutive indexes in either order.  The
    result does not depend on how the input is split.

    Without ``num_partitions`` the number of ranges follows the input: at
    most ``rows_per_range`` rows each (a count that Parquet answers from its
    footers for a plain scan), and never fewer than the shuffle partitions.
    """
    groups = list(partition_by or [])
    keys = _order_cols(groups) + _order_cols(order)
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              -(-df.count() // rows_per_range))
    ranged = checkpointed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    located = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_LOCAL),
    )
    # One row per (partition, group): how many rows it holds and its first
    # local position.  At most partitions + groups rows.
    counts = located.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("_wg_n"), F.min(_LOCAL).alias("_wg_first"))
    w = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        _PID, *groups, "_wg_first",
        F.coalesce(F.sum("_wg_n").over(w), F.lit(0)).alias("_wg_start"))
    joined = located.join(F.broadcast(starts), [_PID, *groups])
    return joined.withColumn(
        index_col, F.col("_wg_start") + F.col(_LOCAL) - F.col("_wg_first")
    ).drop(_PID, _LOCAL, "_wg_first", "_wg_start")


def attach_by_position(left: DataFrame, right: DataFrame, left_order: list[Column | str],
                       right_order: list[Column | str], position: str | None = None) -> DataFrame:
    """Join the i-th row of ``left`` to the i-th row of ``right``.

    Positions come from :func:`dense_index` over a total order on each side,
    so the pairing never depends on how either input is partitioned; rows
    beyond the shorter side drop.  The result is in position order.  With
    ``position`` it has the position, from 0, as a column of that name instead,
    which saves the sort.
    """
    name = position or "_wg_position"
    joined = dense_index(left, left_order, name).join(dense_index(right, right_order, name), name)
    return joined if position else joined.orderBy(name).drop(name)
