"""Sorting, top-k and positions in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def sort_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Total order on derived keys (a range shuffle, then a sort per partition)."""
    return df.orderBy(*keys)


def take_ordered(df: DataFrame, order: Sequence[Column | str], n: int,
                 rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of a total order; ``order`` must break every tie.

    Runs as a per-partition top-n followed by a merge of at most n rows per partition, so
    no task sees more than n rows per input partition. With ``rank_col`` the rows are
    numbered 1 to n; the numbering window sees only the n kept rows.
    """
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "position",
                   start: int = 1, total_col: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Number all rows in a total order without moving the table through one task.

    The rows are range-partitioned on ``order`` and sorted within each range; each row gets
    its index inside its range, the ranges' sizes are counted, and a running sum of those
    sizes (one row per range) gives each range its offset. The numbered ranges are
    checkpointed to the shared checkpoint folder first, so that a recomputation after a lost
    executor cannot renumber rows. ``order`` must be a total order for a repeatable result.
    With ``total_col`` the table's row count is attached to every row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ordered.select(
        "*", F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_local"),
    ).checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    # One row per range: the broadcast side is bounded by the partition count.
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        index_col, F.col("_off") + F.col("_local") + F.lit(start))
    if total_col:
        numbered = numbered.withColumn(total_col, F.col("_rows"))
    return numbered.drop("_pid", "_local", "_off", "_rows")


def contiguous_bucket(index: Column, total: Column, n: int) -> Column:
    """Slice number of zero-based row ``index`` of ``total`` when cut into ``n`` contiguous
    slices that differ in size by at most one: ``((index + 1) * n - 1) div total``."""
    return F.call_function("div", (index + 1) * F.lit(n) - 1, total).cast("int")
