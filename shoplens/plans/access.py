"""Access-log analyses: hits per hour, per URL, total bytes and one day's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir
from shoplens.sources import access_log
from shoplens.sources.tables import load_table


def _log(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, "access_log")


def url_hits(lines: DataFrame) -> DataFrame:
    """Good requests per exact URL text."""
    return access_log.read_access_log(lines).groupBy("url").agg(F.count("*").alias("hits"))


def run_hits_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    return access_log.hits_per_hour(_log(spark, input_dir))


def run_read_access_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Good requests; all lines are stored, bad ones with their text."""
    return access_log.parse_access_lines(_log(spark, input_dir)).stored(new_work_dir(spark, "access-log"))


def run_access_url_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    return url_hits(_log(spark, input_dir))


def run_access_total_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    return access_log.total_bytes(_log(spark, input_dir))


def run_access_log_day(spark: SparkSession, input_dir: str,
                       day: str = "03/03/2026") -> DataFrame:
    return access_log.lines_of_day(_log(spark, input_dir), day)
