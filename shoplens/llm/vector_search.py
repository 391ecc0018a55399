"""Exact top-k search by inner product over integer vectors.

Vectors are summarised by the means and deviations of their segments, first of few long segments,
then of many short ones. Two vectors' summaries give a lower bound on their distance and hence an
upper bound on their inner product: over a segment of length n it is at most
n * (mean * mean' + deviation * deviation'). A candidate whose bound is below a query's k-th best
score so far is ruled out; a candidate that no query leaves open isn't looked at again. Those left get
exact scores. No result is lost that way.

Candidates and queries are dealt into blocks of bounded size; each pair of blocks is one group of
work, and the best scores of the groups are merged.

Defined results: vectors that are NULL or hold NULL or non-finite components take no part; a shorter
vector counts as filled up with zeros; rows with the same id are never each other's results, and of
repeated ids one vector counts; equal scores rank by id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.vector_blocks import BLOCK_ROWS, NONE, against_all, highest, inner_products, integer_vectors, matrices
from shoplens.sources.tables import load_table

K = 20
# Components are scaled and rounded down to integers, which makes scores exact.
SCALE = 64
# Queries are the rows whose id is divisible by this.
QUERY_STEP = 20
# Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4, 16, 32)
# Candidates and queries that are compared at once.
CHUNK = 1024
FOUND = ("query_id", "id", "score")


def segment_summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Rows of weighted segment means and deviations; the product of two rows bounds the inner
    product of the vectors."""
    parts = np.array_split(x, min(segments, max(1, x.shape[1])), axis=1)
    columns = [f(p, axis=1) * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts if p.shape[1]]
    return np.stack(columns, axis=1) if columns else np.zeros((len(x), 1))


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of a block as (query id, id, score), exactly. Ids ascend."""
    levels = [(segment_summary(queries, s), segment_summary(vectors, s)) for s in RESOLUTIONS]
    found = []
    for a in range(0, len(queries), CHUNK):
        own, q = query_ids[a:a + CHUNK, None], queries[a:a + CHUNK]
        best, best_at = np.full((len(q), 0), NONE), np.full((len(q), 0), 0)
        for b in range(0, len(vectors), CHUNK):
            at = np.arange(b, min(b + CHUNK, len(vectors)))
            is_open = own != ids[at]
            # Until k rows are found, all are open.
            kth = best.min(axis=1, initial=0)[:, None] if best.shape[1] == k else np.full((len(q), 1), NONE)
            for of_query, of_vector in levels:
                if (kth == NONE).any() or not len(at):
                    break
                # Rounding of the summaries is far below the half that separates two scores.
                bound = of_query[a:a + CHUNK] @ of_vector[at].T
                is_open &= bound + (0.5 + 1e-9 * np.abs(bound)) >= kth
                left = is_open.any(axis=0)
                at, is_open = at[left], is_open[:, left]
            scores = np.where(is_open, inner_products(q, vectors[at]), NONE)
            # Earlier rows stand first, so that equal scores rank by id.
            best = np.concatenate([best, scores], axis=1)
            best_at = np.concatenate([best_at, np.broadcast_to(at, scores.shape)], axis=1)
            top = highest(best, k)
            best, best_at = np.take_along_axis(best, top, axis=1), np.take_along_axis(best_at, top, axis=1)
        rows, columns = np.nonzero(best != NONE)
        found.append((own[rows, 0], ids[best_at[rows, columns]], best[rows, columns]))
    none = np.array([], np.int64)
    return tuple(np.concatenate(x) for x in zip((none, none, none), *found, strict=True))


def top_k_search(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row with ``is_query``, the ``k`` other rows of highest inner product.

    Returns ``query_id``, ``rank`` (from 1), the found row's id and ``score``.
    """
    rows = integer_vectors(vectors, scale, id_col, vector_col, is_query.alias("is_query"))
    n, n_queries = vectors.select(F.count("*"), F.count_if(is_query)).first()

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        (own, q), (others, x) = matrices(own, others)
        found = best_of_block(own["id"].to_numpy(), q, others["id"].to_numpy(), x, k)
        return pd.DataFrame(dict(zip(FOUND, found, strict=True)))

    found = against_all(rows.where("is_query").select("id", "v"), rows.select("id", "v"), n_queries, n, search,
                        FOUND, block_rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def run_vector_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search the neighbours of every twentieth embedding among all others."""
    return top_k_search(load_table(spark, input_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
