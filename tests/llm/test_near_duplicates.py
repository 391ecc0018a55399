"""Near-duplicate groups against comparing every pair."""

import random
import re

import pytest

from shoplens.llm import near_duplicates as nd


def brute(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (d, _), g in zip(rows, group):
        least[g] = min(d, least.get(g, d))
    return {(d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(rows, sets, group)}


def corpus():
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 4000)}" for _ in range(n)]
    rows = []
    for base in (text(80) for _ in range(12)):
        for edits in range(12):
            copy = base[:]
            for _ in range(edits // 3):
                copy[rng.randrange(80)] = f"n{rng.randint(0, 9999)}"
            rows.append(" ".join(copy) if edits % 2 else "\n ".join(copy).upper())
    rows += [None, "", " \n", "one", "ONE", "one two three four", "a b c d e", "Été a b c d", "été a b c d", "x" * 200000]
    rows += [" ".join(text(9)) for _ in range(20)] + rows[:5]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("bucket, block", [(24, 4000), (3, 4)])
def test_equals_comparing_every_pair(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(nd, "PAIRED_BUCKET", bucket)
    monkeypatch.setattr(nd, "CLUSTER_BLOCK", block)
    rows = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    assert {tuple(r) for r in nd.near_duplicates(df).collect()} == brute(rows)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(5, long, "a"), (3, long + " more", "b"), (9, "other", "c"), (8, None, "d"), (7, "", "e")],
                               "doc_id long, text string, kept string")
    out = nd.drop_near_duplicates(df)
    assert out.columns == df.columns and {r["doc_id"] for r in out.collect()} == {3, 9, 8, 7}
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_repeated_ids(spark):
    one, two = (" ".join(f"{a}{i}" for i in range(50)) for a in "vw")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, two), (4, None), (4, None)]
    out = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.collect())) == [(1, one), (2, two), (4, None)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).selectExpr("id AS a", "id + 1 AS b").unionByName(
        spark.createDataFrame([(1000, 1001), (1001, 1000), (2000, 2000)], "a long, b long"))
    got = {r["node"]: r["component"] for r in nd.components(edges).collect()}
    assert got == {i: 1 for i in range(1, 401)} | {1000: 1000, 1001: 1000, 2000: 2000}
