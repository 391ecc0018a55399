"""Exact inner products between two sets of integer vectors, dealt into blocks of bounded size.

Each pair of blocks is one group of work, so no task holds more than two blocks, whatever the size of
the table. Vectors that are NULL or hold NULL or non-finite components take no part; a shorter vector
counts as filled up with zeros; of repeated ids one vector counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
# Stands for a score that is ruled out.
NONE = np.iinfo(np.int64).min
# Integers up to here are exact as doubles.
EXACT = 2.0 ** 53


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """Usable rows as ``id`` and ``v``, the components scaled and rounded down, which makes scores
    exact."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        F.coalesce(usable, F.lit(False)).alias("_usable"), *more,
    ).where(F.col("id").isNotNull() & F.col("_usable")).drop("_usable")


def against_all(queries: DataFrame, candidates: DataFrame, n_queries: int, n_candidates: int,
                search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], columns: Sequence[str],
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``search`` each block of queries in each block of candidates; the results' columns are longs."""
    def found(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return search(own, others) if len(own) and len(others) else pd.DataFrame(columns=columns, dtype="int64")

    blocks, query_blocks = (ceil(max(1, n) / block_rows) for n in (n_candidates, n_queries))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Both sides can come from one table; new names keep their columns apart.
    queries, candidates = (df.toDF(*df.columns) for df in (queries, candidates))
    left = queries.select("*", every(blocks).alias("_b"), block(query_blocks).alias("_q"))
    right = candidates.select("*", block(blocks).alias("_b"), every(query_blocks).alias("_q"))
    return left.groupBy("_b", "_q").cogroup(right.groupBy("_b", "_q")).applyInPandas(
        found, ", ".join(f"{c} long" for c in columns))


def matrices(*frames: pd.DataFrame) -> list[tuple[pd.DataFrame, np.ndarray]]:
    """Each frame's rows by ascending id, one for each, and their vectors, all of one width."""
    width = max([1, *(v for f in frames for v in f["v"].map(len))])
    out = []
    for frame in frames:
        if not frame["id"].is_unique:
            rest = [c for c in frame.columns if c not in ("id", "v")]
            order = frame.assign(v=frame["v"].map(tuple), **{c: frame[c].map(str) for c in rest})
            frame = frame.loc[order.sort_values(["id", "v", *rest]).drop_duplicates("id").index]
        frame = frame.sort_values("id")
        x = np.zeros((len(frame), width))
        for i, v in enumerate(frame["v"]):
            x[i, :len(v)] = v
        out.append((frame, x))
    return out


def may_round(q: np.ndarray, x: np.ndarray) -> bool:
    """Whether inner products can be too large for exact doubles."""
    return q.shape[1] * np.abs(q).max(initial=0) * np.abs(x).max(initial=0) >= EXACT


def inner_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of the rows of both, as exact integers."""
    if may_round(q, x):
        return q.astype(np.int64) @ x.astype(np.int64).T
    return (q @ x.T).astype(np.int64)


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores, in ascending order; of equal ones the first count.
    Scores that are ruled out come last, but aren't left out."""
    width = scores.shape[1]
    if width <= k:
        return np.broadcast_to(np.arange(width), scores.shape)
    out = scores == NONE
    if np.abs(np.where(out, 0, scores)).max(initial=0) >= 2**62 // width:
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
    keys = scores * width - np.arange(width)
    keys[out] = NONE
    return np.sort(np.argpartition(keys, width - k, axis=1)[:, width - k:], axis=1)
