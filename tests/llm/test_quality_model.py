"""The quality classifier: held-out accuracy on built documents, and odd rows."""

import random

import numpy as np

from shoplens.llm.quality_model import QualityModel, quality_scores


def built(n):
    """Made-up documents; label 0 marks symbol soup, shouting and endless repeats."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeionrstlm", k=rng.randint(2, 9)))
    for i in range(n):
        w = [word() for _ in range(rng.randint(5, 300))]
        if i % 6 == 0:
            w = [[x + "###" for x in w], [x.upper() + "!!" for x in w], [w[0]] * 90][i // 6 % 3]
        text = " ".join(w)
        yield i, text, int(i % 6 != 0)


def test_held_out_accuracy(spark):
    rows = list(built(600))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    held = [(r["predicted"], rows[r["doc_id"]][2]) for r in got if r["held_out"]]
    assert len(got) == 600 and len(held) > 60
    assert np.mean([a == b for a, b in held]) > 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "some text"), (4, "x" * 200000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (9, 1), (None, 0), (1, None)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_score_is_the_ratio_of_gaussian_densities():
    factors = np.array([np.eye(2), [[2, 0], [1, 1]]])
    means, x = np.array([[0, 0], [1, 2]]), np.array([[0.5, -1], [2, 2]])
    want = []
    for v in x:
        p = [w * np.exp(-0.5 * (v - m) @ np.linalg.inv(f @ f.T) @ (v - m)) / np.sqrt(np.linalg.det(f @ f.T))
             for w, m, f in zip((0.25, 0.75), means, factors)]
        want.append(p[1] / sum(p))
    np.testing.assert_allclose(QualityModel(np.log([0.25, 0.75]), means, factors).score(x), want)
