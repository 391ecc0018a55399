"""Per-group ranking and adjacent pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   n: int, rank_col: str = "rank") -> DataFrame:
    """Standard competition rank within each group, keeping ranks up to ``n`` (ties kept,
    so a group may return more than ``n`` rows). Spark inserts a group limit before the
    shuffle, so only candidate rows move."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1 to n; ``order`` must break ties."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def adjacent_pairs(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                   value: str, next_col: str | None = None) -> DataFrame:
    """Pair each row's ``value`` with the next row's in the group's order.

    The last row of a group has a NULL next value. Each group is sorted once by the window;
    the window buffer spills to disk for a very long group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(next_col or f"next_{value}", F.lead(value).over(w))
