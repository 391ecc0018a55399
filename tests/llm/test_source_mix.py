"""Source mixing: shares, limits, repeatability and odd rows."""

from pyspark.sql import functions as F

from shoplens.llm.source_mix import mix_sources, mixed_documents, running_total


def corpus(spark, sizes):
    """``sizes``: source -> sizes of its documents in words."""
    rows = [(s, " ".join(["w"] * n)) for s, many in sizes.items() for n in many]
    return spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, weight string")


def by_source(mix):
    return {r["source"]: r for r in mix.groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"),
        F.max("source_size").alias("size")).collect()}


def test_shares_follow_weights_and_limits(spark):
    docs = corpus(spark, {"a": [10] * 600, "b": [10] * 20, "c": [7, 13] * 100, None: [5] * 40})
    got = by_source(mix_sources(docs))
    # Weights 1, 2, 3, 1: b and the NULL source reach three times their size, the rest is
    # shared 1 to 3.
    assert got["b"]["target"] == 600 and got[None]["target"] == 600
    assert got["c"]["target"] == 5400 and got["a"]["target"] == 1800
    for r in got.values():
        assert abs(r["taken"] - r["target"]) <= 5


def test_no_document_is_taken_more_than_three_times_and_reruns_agree(spark):
    docs = corpus(spark, {"a": [1, 500, 3, 0, 40], "b": [60] * 9, "c": [2000]})
    rows = mix_sources(docs).collect()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows) and len(rows) == 15
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == sum(r["copies"] for r in rows)
    twice = docs.unionByName(docs)
    assert mixed_documents(twice).count() == sum(r["copies"] for r in mix_sources(twice).collect())


def test_odd_rows(spark):
    docs = corpus(spark, {"a": [3]}).limit(0)
    assert mix_sources(docs).count() == 0
    nulls = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "x y", None)],
                                  "doc_id long, text string, source string")
    assert sorted(r["taken"] for r in mix_sources(nulls).collect()) == [0, 0, 2]


def test_running_total_over_slices(spark):
    df = spark.range(200).selectExpr("id % 2 AS k", "id / 200 AS at", "id", "id AS n")
    got = {r["id"]: r["s"] for r in running_total(df, ["k"], "at", ["id"], "n", "s", 7).collect()}
    assert got == {i: sum(range(i % 2, i + 1, 2)) for i in range(200)}
