"""Visits of the web server's clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.access_log import parse_access_lines
from shoplens.sources.parsed import OK
from shoplens.sources.tables import load_table

GAP_SECONDS = 1800


def access_visits(lines: DataFrame, gap_seconds: int = GAP_SECONDS, line_col: str = "line") -> DataFrame:
    """One row per visit: a request more than ``gap_seconds`` after the client's last starts a new one.

    Requests of a client in one time slot of ``gap_seconds`` can't lie further apart than that, so they
    are of one visit and shrink to one row before anything is put in order. A client with most of the
    requests is thus counted by many tasks, and what is ordered grows with its slots only.
    """
    good = parse_access_lines(lines, line_col).tagged.where(F.col(OK)).select(
        F.substring_index("raw_line", " ", 1).alias("client"), F.unix_micros("request_time").alias("t"), "url")
    gap = gap_seconds * 1_000_000
    ends = [F.min(F.struct("t", "url")).alias("first"), F.min(F.struct(-F.col("t"), F.col("url"))).alias("last")]
    slots = good.groupBy("client", F.floor(F.col("t") / gap).alias("slot")).agg(*ends, F.count("*").alias("requests"))
    order = Window.partitionBy("client").orderBy("slot")
    starts = F.coalesce(F.col("first.t") + F.lag("last.col1").over(order) > gap, F.lit(True))
    visits = slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order)).groupBy(
        "client", "visit").agg(F.min("first").alias("first"), F.min("last").alias("last"), F.sum("requests").alias("requests"))
    return visits.select("client", F.timestamp_micros("first.t").alias("visit_start"),
                         F.timestamp_micros(-F.col("last.col1")).alias("visit_end"), "requests",
                         F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def run_access_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    return access_visits(load_table(spark, input_dir, "access_log"))
