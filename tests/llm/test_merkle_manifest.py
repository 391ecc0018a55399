"""The manifest against a plain tree built in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.merkle_manifest import dataset_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of the nodes, and for each the hashes to its left and right, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for at in below[i]:
                    paths[at].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, below = [sha(*nodes[r[0]:r[-1] + 1]) for r in runs], [sum((below[i] for i in r), []) for r in runs]
    return nodes[0], paths


def expected(rows):
    """Per row: leaf, subroot, root and hash of the proof."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return [(r[0], leaf(r), subroot, root, sha(*(a + b for a, b in path + over)))
            for (own, subroot, paths), over in zip(trees, above, strict=True) for r, path in zip(own, paths, strict=True)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash int"


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_plain_tree(spark, levels):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "é", "", None]), rng.choice(["en", None]), i * 7,
             rng.choice(["", None, f"line {i}\nnext", "é" * i])) for i in range(150)]
    # A source of one row, a NULL id, and a repeated row.
    rows += [(400, "one", "en", 1, "x"), (None, "a", None, None, None), rows[0], (rows[1][0], *rows[0][1:])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    got = dataset_manifest(df, received, levels=levels).collect()
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == sorted(expected(rows), key=repr)
    changed = {leaf(r) for r in rows if r[0] is not None and r[0] % 2 == 0 and r[4] and "\n" in r[4]}
    assert changed and all(r["verified"] == (r["leaf"] not in changed) == (r["folded_root"] == r["root"]) for r in got)


def test_smallest_tables(spark):
    df = spark.createDataFrame([(1, "a", "en", 1, "x", 0)], SCHEMA)
    row, = dataset_manifest(df).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == [] and row["proof_sha256"] == sha()
    assert dataset_manifest(df.limit(0)).count() == 0
