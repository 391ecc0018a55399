"""Repeatable random samples.

Draws are hashes of a seed and of columns that identify a row, so they don't depend on how the table
is split among tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that identify a row of a table read from files.
FILE_ROW = ("_metadata.file_name", "_metadata.row_index")


def uniform(seed: int, keys: Sequence[str]) -> Column:
    """A number from 0 to below 1 for each row."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sample_bernoulli(df: DataFrame, fraction: float, seed: int,
                     keys: Sequence[str] = FILE_ROW) -> DataFrame:
    """Each row kept at most once, independently with probability ``fraction``."""
    return df.where(uniform(seed, keys) < fraction)


def sample_poisson(df: DataFrame, rate: float, seed: int,
                   keys: Sequence[str] = FILE_ROW) -> DataFrame:
    """Each row repeated k times, k drawn from a Poisson law with mean ``rate``."""
    chance, total, bounds = math.exp(-rate), 0.0, []
    while total < 1 - 1e-15 and len(bounds) < 10 * rate + 50:
        total += chance
        bounds.append(total)
        chance *= rate / len(bounds)
    u = uniform(seed, keys)
    times = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= u))
    return df.select("*", F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")).drop("_copy")
