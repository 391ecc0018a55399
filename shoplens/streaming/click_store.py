"""A store of all valid clicks that a stream fills batch by batch and that is merged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.ad_clicks import click_day
from shoplens.streaming.ad_jobs import start_click_batches
from shoplens.streaming.versioned_table import MERGED_AT_ONCE, MergedBatches

CLICKS = ("partition int, offset bigint, arrival_time timestamp, ts_ms bigint, event_time timestamp, "
          "area string, city string, userid string, adid string")


def start_click_store(records: DataFrame, table_path: str, checkpoint: str, merge_at: int = MERGED_AT_ONCE,
                      trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's valid clicks, and merge stored batches whenever ``merge_at`` small parts have
    come together. Merging can also be left to another job, which calls ``merge`` on the same table."""
    table = MergedBatches(table_path, CLICKS)

    def step(clicks: DataFrame, batch_id: int) -> None:
        table.append(clicks, batch_id)
        table.merge(clicks.sparkSession, merge_at)

    return start_click_batches(records, step, checkpoint, trigger)


def read_clicks(spark: SparkSession, table_path: str) -> DataFrame:
    """All clicks stored so far."""
    return MergedBatches(table_path, CLICKS).read(spark)


def clicks_by_day(clicks: DataFrame) -> DataFrame:
    """Clicks and different users per UTC day."""
    return clicks.groupBy(click_day().alias("dt")).agg(
        F.count("*").alias("clicks"), F.countDistinct("userid").alias("users"))
