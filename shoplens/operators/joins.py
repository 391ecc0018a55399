"""Joins: equi-joins (optionally NULL-safe), broadcast lookups with a size check, cogroup
and positional zip."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for a small table and
    bounded for a large one; beyond the bound the join falls back to a shuffle join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def equi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_safe: bool = False) -> DataFrame:
    """Join on equal key columns, the key columns appearing once in the result.

    With ``null_safe`` NULL keys match each other (``<=>``), as pair-RDD joins do.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("right", "full", "outer")
              else left[k] for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *rest)


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, default,
           out_col: str | None = None) -> DataFrame:
    """Attach ``table[value]`` by ``key`` with a default for missing keys; every row of
    ``df`` is kept once, so ``table``'s keys must be unique. The table is broadcast when its
    size check passes."""
    small = table.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(sized_broadcast(small), df[key] == F.col("_lk"), "left")
    return joined.withColumn(out_col or value, F.coalesce(F.col("_lv"), F.lit(default))).drop(
        "_lk", "_lv")


def cogroup_sorted(sides: Sequence[tuple[DataFrame, str, str]], key: str) -> DataFrame:
    """For each key present on any side, one sorted array of values per side.

    ``sides`` holds (frame, value column, output name). Each side is first counted per
    (key, value), so a hot key moves one row per distinct value rather than one per row;
    the arrays are then rebuilt with repeats. A side with no rows for a key gives an empty
    array, never NULL.
    """
    tagged = []
    for i, (df, value, _) in enumerate(sides):
        counted = df.groupBy(F.col(key).alias("_k"), F.col(value).alias("_v")).agg(
            F.count("*").alias("_n"))
        tagged.append(counted.withColumn("_side", F.lit(i)))
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    aggs = []
    for i, (_, _, name) in enumerate(sides):
        entries = F.sort_array(F.collect_list(
            F.when(F.col("_side") == i, F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))))
        aggs.append(F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
                    .alias(name))
    return union.groupBy(F.col("_k").alias(key)).agg(*aggs)


def zip_by_position(left: DataFrame, right: DataFrame, position: str = "position") -> DataFrame:
    """Pair rows with equal ``position``; fails the job if either side lacks a partner, so
    lists of different lengths are never padded."""
    joined = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), position, "full")
    missing = F.col("_left").isNull() | F.col("_right").isNull()
    check = F.when(missing, F.raise_error(F.lit("zip: the two sides differ in length")))
    return joined.where(check.isNull()).drop("_left", "_right")
