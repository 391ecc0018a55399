"""Repeated passages against a plain search of all runs of words."""

import random

from pyspark.sql import functions as F

from shoplens.llm.line_runs import drop_repeated_runs, without_repeated_runs


def expected(docs, min_words):
    """The words left when every run of enough words that also stands at an earlier place, without
    overlapping it, goes."""
    seen, out = {}, {}
    for d, text in sorted(docs):
        words, gone = text.split(), set()
        for a in range(len(words) - min_words + 1):
            run = tuple(words[a:a + min_words])
            first, at = seen.setdefault(run, (d, a))
            if first != d or at + min_words <= a:
                gone.update(range(a, a + min_words))
        out[d] = [w for i, w in enumerate(words) if i not in gone]
    return out


def test_equals_a_search_of_all_runs(spark):
    rng = random.Random(11)
    pool = [" ".join(f"w{rng.randint(0, 9)}" for _ in range(rng.randint(1, 6))) for _ in range(12)] + ["", "  "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(60)]
    for i in range(20):
        docs.append((100 + i, "\n".join(["own line " + str(i), *docs[i][1].split("\n")[1:7], "end " + str(i)])))
    long = [f"v{rng.randint(0, 300)}" for _ in range(900)] + ["same"] * 90
    for i in range(40):
        a = rng.randrange(900)
        docs.append((200 + i, f" own{i} " + rng.choice(" \n").join(long[a:a + rng.randint(5, 150)]) + f"\tend{i}"))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_lines int")
    for least in (9, 50):
        rows = without_repeated_runs(df, least).select(F.col("row.doc_id").alias("id"), "text", "n_words", "n_removed").collect()
        assert {r["id"]: r["text"].split() for r in rows} == expected(docs, least)
        assert all(r["n_words"] - r["n_removed"] == len(r["text"].split()) for r in rows)


def test_passages_inside_longer_lines(spark):
    passage = [f"word{i}" for i in range(60)]
    rows = [(1, "Before " + " ".join(passage) + " after"), (2, "Own " + "\n".join(passage) + " words\nstay"),
            (3, "Third " + " ".join(passage) + "\nline"), (4, "Fourth\n\n" + " ".join(passage) + " text")]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Own words\nstay", 3: "Third\nline", 4: "Fourth\n\ntext"}


def test_documents_keep_their_columns(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage, "a"), (2, f"Own start\n{passage}\nown end", "b"), (3, passage, "c"), (4, None, "d"),
            (5, "", "e"), (6, "short\nshort", "f"), (7, "x" * 300000, "g"), (7, "x" * 300000, "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    out = drop_repeated_runs(df)
    assert out.columns == df.columns
    got = sorted(map(tuple, out.collect()))
    assert got == sorted([rows[0], (2, "Own start\nown end", "b"), *rows[3:]], key=lambda r: r[0])
    assert drop_repeated_runs(df.limit(0)).count() == 0


def test_repeating_words_are_no_copies_of_themselves(spark):
    rows = [(1, " ".join(["ha"] * 60)), (2, " ".join(["ho"] * 120))]
    got = dict(map(tuple, drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == {1: rows[0][1], 2: " ".join(["ho"] * 50)}
