"""Top-k search against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.vector_search import top_k_search

NAN, INF = float("nan"), float("inf")


def brute(rows, k):
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in good if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [64, 8192])
def test_equals_scoring_every_pair(spark, block_rows):
    rng = random.Random(3)
    # Few distinct values make many ties; whole vectors repeat under other ids.
    rows = [(i, [rng.choice((-0.5, 0.1, 0.30000001, 1.7)) for _ in range(20)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)]
    rows += [(430, None), (435, [NAN] * 20), (440, [0.1] * 19 + [None]), (441, [INF] * 20), (445, []), (450, [3e7, -3e7])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = top_k_search(df, F.col("vec_id") % 5 == 0, k=7, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == brute(rows, 7)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k_search(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_k_search(df.limit(0), F.lit(True)).count() == 0
