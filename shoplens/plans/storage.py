"""Storage jobs: round trips through text, sequence and columnar files, file layout
rewrites (compaction, rebalancing, bucketing, routing) and catalog registration.

Every job writes into a new folder below the shared work folder and reads it back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.pages import SESSION_ORDER
from shoplens.plans.words import pair_lines, word_count
from shoplens.schemas import ACTION_NAMES, SESSION_RECORD_SCHEMA
from shoplens.session import new_work_dir
from shoplens.sources import files
from shoplens.sources.ad_clicks import read_ad_clicks
from shoplens.sources.catalog import save_to_database
from shoplens.sources.tables import INPUT_TABLES, load_table

# Routing rules of ad clicks by area: listed areas to their own outputs, others to the last.
AREA_ROUTES = {"Nordmark": 0, "Ostwald": 1}
DEFAULT_ROUTE = 2


def session_records(actions: DataFrame) -> DataFrame:
    """One nested record per session: smallest user id and its (time, page) actions in order."""
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_list(F.struct(*SESSION_ORDER))).alias("actions"))


def route_by_area(df: DataFrame, routes: dict[str, int] = AREA_ROUTES,
                  default: int = DEFAULT_ROUTE) -> DataFrame:
    """Add ``route``: the listed areas' own outputs, ``default`` for every other area."""
    route = F.lit(default)
    for area, r in reversed(list(routes.items())):
        route = F.when(F.col("area") == area, F.lit(r)).otherwise(route)
    return df.withColumn("route", route.cast("int"))


def compact(df: DataFrame, max_files: int) -> DataFrame:
    """At most ``max_files`` output partitions. A round-robin shuffle keeps the upstream
    stages at full parallelism, unlike a narrow coalesce."""
    return df.repartition(max_files)


def rebalance(df: DataFrame, files_count: int) -> DataFrame:
    """Round-robin repartitioning: partitions differ in size by at most the number of input
    partitions."""
    return df.repartition(files_count)


def cluster_by_key(df: DataFrame, buckets: int, key: str) -> DataFrame:
    """Hash partitioning on ``key``: equal keys share one partition, hence one file. A hot
    key fills its bucket; the contract of the layout is that it stays whole."""
    return df.repartition(buckets, key)


@contextmanager
def open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write to up to ``files`` buckets at once, rather than sort its rows by bucket first,
    which would hold a whole bucket in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_write_pair_text(spark: SparkSession, input_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "pair-text")
    files.write_text_lines(pair_lines(word_count(load_table(spark, input_dir, "text_lines"))),
                           folder)
    return files.read_text_lines(spark, folder)


def run_sequence_file_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "word-seq")
    files.write_sequence_file(word_count(load_table(spark, input_dir, "text_lines")), folder,
                              "word", "count")
    return files.read_sequence_file(spark, folder, "word", "count")


def run_record_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "session-records")
    files.write_records(session_records(load_table(spark, input_dir, "user_visit_action")), folder)
    return files.read_records(spark, folder, SESSION_RECORD_SCHEMA)


def run_compact_click_files(spark: SparkSession, input_dir: str, max_files: int = 4) -> DataFrame:
    folder = new_work_dir(spark, "compact-clicks")
    compact(read_ad_clicks(load_table(spark, input_dir, "ad_click_stream")), max_files) \
        .write.parquet(folder)
    return spark.read.parquet(folder)


def run_rebalance_actions(spark: SparkSession, input_dir: str, files_count: int = 16) -> DataFrame:
    folder = new_work_dir(spark, "rebalanced-actions")
    rebalance(load_table(spark, input_dir, "user_visit_action").select(*ACTION_NAMES),
              files_count).write.parquet(folder)
    return spark.read.parquet(folder)


def run_cluster_actions_by_user(spark: SparkSession, input_dir: str,
                                buckets: int = 16) -> DataFrame:
    """Writes a bucketed catalog table on user_id (one file per bucket), so later joins and
    aggregations on user_id need no shuffle, and scans it back."""
    folder = new_work_dir(spark, "actions-by-user")
    table = "default.actions_by_user_" + folder.rsplit("-", 1)[-1]
    rows = cluster_by_key(load_table(spark, input_dir, "user_visit_action").select(*ACTION_NAMES), buckets, "user_id")
    with open_writers(spark, buckets):
        rows.write.option("path", folder).bucketBy(buckets, "user_id").saveAsTable(table)
    return spark.table(table)


def run_route_clicks_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "routed-clicks")
    routed = route_by_area(read_ad_clicks(load_table(spark, input_dir, "ad_click_stream")))
    routed.write.partitionBy("route").parquet(folder)
    return spark.read.parquet(folder).select("partition", "offset", "area",
                                             F.col("route").cast("int"))


def run_catalog_tables(spark: SparkSession, input_dir: str, database: str = "shop") -> DataFrame:
    tables = {t: load_table(spark, input_dir, t) for t in INPUT_TABLES}
    return save_to_database(spark, database, tables, new_work_dir(spark, "catalog-" + database))
