"""File layout of the rewrite jobs, read back from the files each row came from."""

from pyspark.sql import functions as F

from oracle import data_dir
from shoplens.plans import storage



def file_of_row():
    return F.col("_metadata.file_path")


def test_compact_writes_at_most_four_files(spark):
    df = storage.run_compact_click_files(spark, data_dir("odd"))
    assert df.select(file_of_row()).distinct().count() <= 4


def test_rebalance_writes_sixteen_even_files(spark):
    df = storage.run_rebalance_actions(spark, data_dir("odd"))
    sizes = [r[1] for r in df.groupBy(file_of_row()).count().collect()]
    n = sum(sizes)
    assert len(sizes) == 16
    assert all(abs(s - n / 16) <= max(0.1 * n / 16, 1) for s in sizes)


def test_cluster_keeps_each_user_in_one_file(spark):
    df = storage.run_cluster_actions_by_user(spark, data_dir("odd"))
    per_user = df.groupBy("user_id").agg(F.count_distinct(file_of_row()).alias("files"))
    assert per_user.where("files > 1").count() == 0
    assert df.select(file_of_row()).distinct().count() <= 16


def test_routes_have_their_own_folders(spark):
    df = storage.run_route_clicks_by_area(spark, data_dir("odd"))
    folders = df.select("route", F.regexp_extract(file_of_row(), r"route=([0-9]+)/", 1).alias("dir")).distinct()
    assert all(str(r["route"]) == r["dir"] for r in folders.collect())
    assert {r["route"] for r in df.select("route").distinct().collect()} == {0, 1, 2}


def test_buckets_are_written_without_sorting_them_in_memory(spark, scratch):
    spark.sql(f"create table bucketed_rows (k bigint) using parquet clustered by (k) into 4 buckets location '{scratch}/b'")
    with storage.open_writers(spark, 4):
        plan = spark.sql("explain insert into bucketed_rows select id from range(9)").first()[0]
    spark.sql("drop table bucketed_rows")
    assert "Insert" in plan and "Sort" not in plan
