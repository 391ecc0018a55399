"""Set operations with the multiset rules of pair collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of every frame, matched by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows found in both, each once. Repeats go before the join, so a frequent row moves once."""
    return a.distinct().intersect(b.distinct())


def subtract_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Drop every row of ``a`` whose value appears in ``b``, keeping repeats of the rest.

    NULL equals NULL here (a NULL-safe anti join); ``DataFrame.subtract`` would also remove
    the repeats.
    """
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")
