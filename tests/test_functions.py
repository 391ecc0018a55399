"""Edge cases of the shared column expressions."""

from pyspark.sql import functions as F

from shoplens.functions import (
    int_mean, is_long_text, prefix_name, split_dropping_trailing, usable_list,
)


def test_split_drops_only_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (None,), (" x",)], "s string")
    got = [r[0] for r in df.select(split_dropping_trailing("s", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], None, ["", "x"]]


def test_split_with_regex_characters_in_separator(spark):
    df = spark.createDataFrame([("a.b..",)], "s string")
    assert df.select(split_dropping_trailing("s", ".")).first()[0] == ["a", "b"]


def test_long_text(spark):
    vals = ["12", "-3", "u123", "5.0", "", "99999999999999999999", "+4", "1\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(is_long_text("s")).collect()] == [
        True, True, False, False, False, False, False, False]


def test_int_mean_truncates_toward_zero_and_is_null_when_empty(spark):
    df = spark.createDataFrame([(-3,), (-4,), (None,)], "v bigint")
    assert df.agg(int_mean("v")).first()[0] == -3
    assert df.where("v > 100").agg(int_mean("v")).first()[0] is None


def test_prefix_name_of_null(spark):
    df = spark.createDataFrame([(None,), ("Ann",)], "n string")
    assert [r[0] for r in df.select(prefix_name("n")).collect()] == ["Name: null", "Name: Ann"]


def test_usable_list(spark):
    df = spark.createDataFrame([("1,2",), ("null",), (None,)], "s string")
    assert [r[0] for r in df.select(usable_list("s")).collect()] == [True, False, False]


def test_map_helpers(spark):
    from shoplens.functions.maps import map_add, map_lookup

    df = spark.sql("SELECT map('a', 1L, 'b', 2L) AS x, map('b', 5L, 'c', 1L) AS y")
    row = df.select(map_lookup(F.col("x"), F.lit("z"), 0).alias("miss"),
                    map_lookup(F.col("x"), F.lit("b"), 0).alias("hit"),
                    map_add(F.col("x"), F.col("y")).alias("sum")).first()
    assert row["miss"] == 0 and row["hit"] == 2 and row["sum"] == {"a": 1, "b": 7, "c": 1}
