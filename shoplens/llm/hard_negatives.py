"""Hard negatives for contrastive training: rows of other labels that are nearly as close to an anchor
as its positives.

Both positives and negatives come from threshold joins by inner product. Of every candidate, only the
first components are indexed: the rest is left out as soon as its norm, times the largest norm of the
anchors' rest, can't reach the least threshold. Partial scores are added up over the index, and pairs
whose partial score and remaining norms stay below the anchor's threshold are pruned; the others'
scores are completed exactly. Thresholds start high and are lowered for those windows of scores that
haven't got enough rows yet.

Defined results: rows whose label or vector is NULL, or whose vector holds NULL or non-finite
components, take no part; a shorter vector counts as filled up with zeros; of repeated ids one row
counts; equal scores rank by id; an anchor without positives, or a positive without negatives, gives no
rows, as does an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vector_blocks import (BLOCK_ROWS, NONE, against_all, highest, inner_products, integer_vectors, matrices,
                                        may_round)

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Anchors that are compared at once.
CHUNK = 512
# Groups of components that are indexed or left out together.
SEGMENTS = 8
# Thresholds, as shares of the way from the lowest to the highest score asked for.
STARTS = (0.75, 0.5, 0.0)
# What a search of one block returns.
FOUND = ("anchor_id", "positive_id", "id", "positive_score", "score")


def scores_from(q: np.ndarray, x: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``q`` and ``x`` that reach the row's ``least``; ``NONE`` elsewhere."""
    if may_round(q, x):
        scores = inner_products(q, x)
        return np.where(scores >= least[:, None], scores, NONE)
    # Components with the largest values come first, so that little is left in the rest.
    order = np.argsort(-np.square(x).sum(axis=0), kind="stable")
    parts = np.array_split(order, min(SEGMENTS, len(order)))
    rest = lambda v: np.sqrt(np.cumsum([np.zeros(len(v)), *(np.square(v[:, p]).sum(axis=1) for p in parts[::-1])], axis=0)[::-1])
    q_rest, x_rest = rest(q), rest(x)
    indexed = (x_rest[:-1] * q_rest[:-1].max(axis=1, initial=0)[:, None] >= least.min(initial=np.inf)).sum(axis=0)
    scores = np.zeros((len(q), len(x)))

    def add(segment: int, columns: np.ndarray) -> None:
        part = parts[segment]
        if columns.all():
            scores[:] += q[:, part] @ x[:, part].T
        elif columns.any():
            scores[:, columns] += q[:, part] @ x[np.ix_(columns, part)].T

    for segment in range(len(parts)):
        add(segment, indexed > segment)
    # Rounding of the norms is far below the half that separates two scores.
    remaining = q_rest[indexed].T * x_rest[indexed, np.arange(len(x))]
    is_open = scores + remaining * (1 + 1e-9) + 0.5 >= least[:, None]
    left = is_open.any(axis=0)
    for segment in range(len(parts)):
        add(segment, (indexed <= segment) & left)
    return np.where(is_open & (scores >= least[:, None]), scores, NONE).astype(np.int64)


def fill_windows(q: np.ndarray, x: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k highest allowed scores in each window of each row of ``q``: row, window, column of
    ``x`` and score. Windows reach from ``low`` to ``high``, both included."""
    found = []
    waiting = low <= high
    for start in STARTS:
        rows = np.flatnonzero(waiting.any(axis=1))
        if not len(rows) or not len(x):
            break
        threshold = np.where(waiting, low + np.ceil((high - low) * start), np.inf)[rows]
        scores = scores_from(q[rows], x, threshold.min(axis=1))
        scores[~allowed[rows]] = NONE
        for w in range(low.shape[1]):
            own = np.flatnonzero(waiting[rows, w])
            inside = np.where((scores[own] >= threshold[own, w, None]) & (scores[own] <= high[rows[own], w, None]), scores[own], NONE)
            full = (inside != NONE).sum(axis=1) >= k if start else np.ones(len(own), bool)
            own, inside = own[full], inside[full]
            top = highest(inside, k)
            best = np.take_along_axis(inside, top, axis=1)
            at, place = np.nonzero(best != NONE)
            found.append((rows[own[at]], np.full(len(at), w), top[at, place], best[at, place]))
            waiting[rows[own], w] = False
    none = np.array([], np.int64)
    return tuple(np.concatenate(f) for f in zip((none,) * 4, *found, strict=True))


def _search(own: pd.DataFrame, others: pd.DataFrame, k: int, same_label: bool,
            percent: Sequence[int] = (LEAST_PERCENT, MOST_PERCENT)) -> pd.DataFrame:
    """Anchors' positives in a block of rows, or with ``positives`` given, the negatives of each."""
    (own, q), (others, x) = matrices(own, others)
    ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
    out = []
    longest = np.sqrt(np.square(x).sum(axis=1).max(initial=0))
    for a in range(0, len(own), CHUNK):
        part, vectors = own[a:a + CHUNK], q[a:a + CHUNK]
        anchor = part["id"].to_numpy()
        allowed = ((labels == part["label"].to_numpy()[:, None]) == same_label) & (ids != anchor[:, None])
        if same_label:
            # No score is beyond the product of norms.
            high = np.ceil(np.sqrt(np.square(vectors).sum(axis=1, keepdims=True)) * longest * (1 + 1e-9)) + 1
            low, positive, of_positive = -high, np.zeros_like(high, np.int64), np.zeros_like(high, np.int64)
        else:
            width = max(1, part["positives"].map(len).max())
            positive, of_positive = np.zeros((2, len(part), width), np.int64)
            low, high = np.ones((len(part), width)), np.zeros((len(part), width))
            for i, known in enumerate(part["positives"]):
                for w, p in enumerate(known):
                    positive[i, w], of_positive[i, w] = p["id"], p["score"]
                    low[i, w], high[i, w] = -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100
        row, window, column, score = fill_windows(vectors, x, allowed, low, high, k)
        values = anchor[row], positive[row, window], ids[column], of_positive[row, window], score
        out.append(pd.DataFrame(dict(zip(FOUND, values, strict=True))))
    return pd.concat(out)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES,
                   percent: Sequence[int] = (LEAST_PERCENT, MOST_PERCENT), scale: int = SCALE, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row with ``is_anchor`` and each of its ``n_positives`` nearest rows of the same label, the
    ``n_negatives`` nearest rows of other labels within ``percent`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    rows = integer_vectors(vectors, scale, id_col, vector_col, F.col(label_col).alias("label"), is_anchor.alias("is_anchor"))
    rows = rows.where("label is not null")
    n, n_anchors = vectors.select(F.count("*"), F.count_if(is_anchor)).first()
    anchors, candidates = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def best(found: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = against_all(anchors, candidates, n_anchors, n, lambda a, b: _search(a, b, n_positives, True), FOUND, block_rows)
    positives = best(near, ["anchor_id"], n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    known = anchors.join(positives, "id").toDF("id", "v", "label", "positives")
    found = against_all(known, candidates, n_anchors, n,
                        lambda a, b: _search(a, b, n_negatives, False, percent), FOUND, block_rows)
    return best(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
