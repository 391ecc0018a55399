"""Hard negatives against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.hard_negatives import hard_negatives

NAN = float("nan")


def brute(rows):
    good = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in good if i % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(good[a][0], v)), i, label) for i, (v, label) in good.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == good[a][1]][:5]:
            window = [(i, -s) for s, i, label in scored if label != good[a][1] and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(window[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [64, 8192])
def test_equals_scoring_every_pair(spark, block_rows):
    rng = random.Random(4)
    # Few distinct values make many ties; whole vectors repeat under other ids and labels.
    rows = [(i, [rng.choice((-0.5, 0.1, 0.3, 1.7)) for _ in range(12)], rng.randint(0, 4)) for i in range(300)]
    rows += [(300 + i, [rng.gauss(0, 1) for _ in range(12)], rng.randint(0, 4)) for i in range(200)]
    rows += [(500 + i, rows[i][1], rng.randint(0, 4)) for i in range(30)]
    rows += [(530, None, 1), (535, [NAN] * 12, 1), (540, [0.1] * 11 + [None], 1), (545, [0.1] * 12, None), (550, [], 2),
             (555, [9.0], 7), (560, [5e6, -5e6], 1), (561, [5e6, -5e6], 1), (562, [4e6, -4e6], 2)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives(df, F.col("vec_id") % 5 == 0, block_rows=block_rows)
    expected = brute(rows)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 500
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.75], 1), (2, [0.75], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
