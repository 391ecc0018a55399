"""Loading the input tables, one Parquet dataset per table below an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import path_exists

INPUT_TABLES = [
    "user_visit_action", "action_log", "city_info", "product_info",
    "ad_click_stream", "access_log", "text_lines", "user_json",
]


# Logs as the shop's systems write them, one record per line.
RAW_LOGS = ("action_log", "access_log", "ad_click_stream", "user_json")


def table_path(input_dir: str, name: str) -> str:
    """Location of table ``name`` below ``input_dir``."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<input_dir>/<name>.parquet``.

    Raw logs can also be plain text, as they are written: a file or a folder ``<name>.txt``.
    """
    text = f"{input_dir.rstrip('/')}/{name}.txt"
    if name in RAW_LOGS and not path_exists(spark, table_path(input_dir, name)) and path_exists(spark, text):
        return raw_lines(spark, text, name)
    return spark.read.parquet(table_path(input_dir, name))


def raw_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of text files as table ``name``. Topic records in a text file have no partition; their
    offsets follow from their place in the files."""
    lines = spark.read.text(path)
    if name != "ad_click_stream":
        return lines.select(F.col("value").alias("line"))
    return lines.select(F.monotonically_increasing_id().alias("offset"), F.lit(0).alias("partition"),
                        F.lit(None).cast("timestamp").alias("arrival_time"), "value")
