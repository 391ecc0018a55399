"""General operators on the recorded small cases."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.aggregates import fold_by_bucket, max_then_sum, mean_truncated
from shoplens.operators.joins import cogroup_sorted, equi_join, lookup, zip_by_position
from shoplens.operators.ordering import contiguous_bucket, take_ordered, with_row_index
from shoplens.operators.sampling import sample_bernoulli, sample_poisson
from shoplens.operators.setops import intersect_distinct, subtract_values, union_all
from shoplens.operators.windows import rank_per_group, top_n_per_group


def pairs(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint")


def test_inner_join_multiplies_duplicates(spark):
    a, b = pairs(spark, [("a", 1), ("a", 2), ("c", 3)]), pairs(spark, [("a", 5), ("c", 6), ("a", 4)])
    got = sorted(tuple(r) for r in equi_join(a, b.withColumnRenamed("v", "w"), ["k"]).collect())
    assert got == [("a", 1, 4), ("a", 1, 5), ("a", 2, 4), ("a", 2, 5), ("c", 3, 6)]


def test_null_safe_right_join(spark):
    a = pairs(spark, [("a", 1), ("b", 2), (None, 7)])
    b = pairs(spark, [("a", 4), ("b", 5), ("c", 6), (None, 8)]).withColumnRenamed("v", "w")
    got = sorted((tuple(r) for r in equi_join(a, b, ["k"], "right", null_safe=True).collect()),
                 key=repr)
    assert got == sorted([("a", 1, 4), ("b", 2, 5), ("c", None, 6), (None, 7, 8)], key=repr)


def test_cogroup(spark):
    a, b = pairs(spark, [("a", 1), ("b", 2)]), pairs(spark, [("a", 4), ("b", 5), ("c", 6), ("c", 7)])
    got = {r["k"]: (r["x"], r["y"]) for r in cogroup_sorted([(a, "v", "x"), (b, "v", "y")], "k").collect()}
    assert got == {"a": ([1], [4]), "b": ([2], [5]), "c": ([], [6, 7])}


def test_lookup_with_default(spark):
    a = pairs(spark, [("a", 1), ("z", 2)])
    table = spark.createDataFrame([("a", 4)], "k string, w bigint")
    got = sorted(tuple(r) for r in lookup(a, table, "k", "w", 0).collect())
    assert got == [("a", 1, 4), ("z", 2, 0)]


def test_aggregate_by_bucket_recorded_cases(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("b", 4, 1), ("b", 5, 1),
                                ("a", 6, 1)], "k string, v bigint, b int")
    got = {r["k"]: r["m"] for r in max_then_sum(df, ["k"], F.col("b"), "v", 5, "m").collect()}
    assert got == {"a": 11, "b": 10}
    got = {r["k"]: r["m"] for r in mean_truncated(df, ["k"], "v", "m").collect()}
    assert got == {"a": 3, "b": 4}
    nums = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "v bigint, b int")
    assert fold_by_bucket(nums, "v", F.col("b"), 10).first()[0] == 40


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "x bigint")
    b = spark.createDataFrame([(3,), (None,)], "x bigint")
    assert sorted(r[0] for r in subtract_values(a, b).collect()) == [1, 1, 2]
    c = spark.createDataFrame([(3,), (4,), (5,), (6,)], "x bigint")
    d = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x bigint")
    assert sorted(r[0] for r in intersect_distinct(d, c).collect()) == [3, 4]
    assert union_all(d, c).count() == 8


def test_rank_keeps_ties_and_top_n_does_not(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 4), ("g", "c", 3), ("g", "d", 3)],
                               "g string, id string, n bigint")
    assert rank_per_group(df, ["g"], [F.desc("n")], 3).count() == 4
    got = [r["id"] for r in top_n_per_group(df, ["g"], [F.desc("n"), F.asc("id")], 3)
           .orderBy("rank").collect()]
    assert got == ["a", "b", "c"]


def test_row_index_and_slices(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("v")).repartition(7)
    numbered = with_row_index(df, ["v"], "i", start=0, total_col="n")
    rows = numbered.select("v", "i", contiguous_bucket(F.col("i"), F.col("n"), 4).alias("b")).collect()
    assert all(r["v"] == r["i"] for r in rows)
    sizes = {}
    for r in rows:
        sizes[r["b"]] = sizes.get(r["b"], 0) + 1
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 1
    five = spark.createDataFrame([(i,) for i in range(5)], "v bigint")
    five_rows = with_row_index(five, ["v"], "i", start=0, total_col="n").select(
        "v", contiguous_bucket(F.col("i"), F.col("n"), 3).alias("b")).orderBy("v").collect()
    assert [r["b"] for r in five_rows] == [0, 1, 1, 2, 2]


def test_zip_fails_on_different_lengths(spark):
    left = spark.createDataFrame([(i, i) for i in range(1, 7)], "position bigint, a bigint")
    right = spark.createDataFrame([(i, i) for i in range(1, 5)], "position bigint, b bigint")
    with pytest.raises(Exception):
        zip_by_position(left, right).collect()
    same = zip_by_position(left.limit(4), right).orderBy("position").collect()
    assert [tuple(r) for r in same] == [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4)]


def test_take_ordered_numbers_rows(spark):
    df = spark.createDataFrame([("1",), ("11",), ("2",)], "s string")
    got = take_ordered(df, [F.col("s").cast("int").desc()], 3, "rank").collect()
    assert [(r["s"], r["rank"]) for r in got] == [("11", 1), ("2", 2), ("1", 3)]


def test_samples_are_repeatable_and_in_range(spark):
    df = spark.range(0, 20000)
    a = sorted(r[0] for r in sample_bernoulli(df, 0.1, 7, ['id']).collect())
    assert a == sorted(r[0] for r in sample_bernoulli(df, 0.1, 7, ['id']).collect())
    assert abs(len(a) - 2000) <= 5 * (20000 * 0.1 * 0.9) ** 0.5 + 1 and len(set(a)) == len(a)
    p = sample_poisson(df, 2.0, 7, ['id']).count()
    assert abs(p - 40000) <= 5 * (40000) ** 0.5 + 1


def test_bucket_operators(spark):
    from shoplens.operators.partitions import bucket_arrays, bucket_max, map_batches

    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "v bigint, b int")
    arrays = {r["bucket"]: r["values"] for r in bucket_arrays(df, F.col("b"), ["v"], "v").collect()}
    assert arrays == {0: [1, 2], 1: [3, 4]}
    m = bucket_max(df, F.col("b"), "v").first()
    assert [tuple(x) for x in m["maxima"]] == [(0, 2), (1, 4)] and m["total"] == 6

    def double(batches):
        import pyarrow.compute as pc
        for b in batches:
            yield b.set_column(0, "v", pc.multiply(b.column(0), 2))

    assert sorted(r[0] for r in map_batches(df, double, "v bigint, b int").collect()) == [2, 4, 6, 8]
