"""Fingerprints: equality, likeness and the place of edits, against plain comparisons."""

import random

from pyspark.sql import functions as F

from shoplens.llm.text_fingerprints import edited_part, fingerprint, likeness


def span(a, b):
    """First and last differing lines of ``b``."""
    a, b = (t.split("\n") for t in (a, b))
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    end = 0
    while end < min(len(a), len(b)) - first and a[-1 - end] == b[-1 - end]:
        end += 1
    return first, len(b) - 1 - end


def test_equality_and_edits(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(3, 12))) + rng.choice(".!?")
    pairs = [("", ""), ("", "\n"), (" ", ""), ("a", "a\n"), ("a\n\nb", "a\nb"), ("x" * 200_000, "x" * 199_999), ("é.é", "é. é")]
    for _ in range(60):
        lines = [" ".join(sentence() for _ in range(rng.randint(0, 4))) for _ in range(rng.randint(1, 30))]
        other, at = list(lines), rng.randrange(len(lines))
        change = rng.randrange(4)
        if change == 0:
            other[at] += " more"
        elif change == 1:
            other.insert(at, sentence())
        elif change == 2 and len(other) > 1:
            del other[at]
        pairs.append(("\n".join(lines), "\n".join(other)))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    marked = df.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = marked.select("*", likeness(F.col("a"), F.col("b")).alias("like"), edited_part(F.col("a"), F.col("b")).alias("at")).collect()
    assert len(got) == len(pairs)
    for r in got:
        a, b = pairs[r["i"]]
        assert (a == b) == (r["a"] == r["b"]) == (r["like"] == 1) == (r["at"] is None)
        assert 0 <= r["like"] <= 1
        if a != b:
            assert tuple(r["at"]) == span(a, b)


def test_likeness_of_half_a_text_and_of_another(spark):
    rng = random.Random(2)
    text = lambda: " ".join(" ".join(f"w{rng.randint(0, 9999)}" for _ in range(8)) + "." for _ in range(40))
    a, b = text(), text()
    df = spark.createDataFrame([(a, a[:len(a) // 2] + b[len(b) // 2:], b), (None, "", "x")], "a string, half string, b string")
    like = lambda c: likeness(fingerprint(F.col("a")), fingerprint(F.col(c)))
    first, empty = df.select(like("half").alias("half"), like("b").alias("other")).collect()
    assert 0.4 < first["half"] < 0.6 and first["other"] < 0.05
    assert tuple(empty) == (1.0, 0.0)
