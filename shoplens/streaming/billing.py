"""Clicks to bill: those of the ad-click stream without the later clicks of blacklisted users.

Clicks count in arrival slots of some seconds. A user is banned at the end of the first slot by which
their clicks on one ad within one day reach a threshold; their clicks in later slots are blocked. A late
delivery can show that a user was to be banned earlier: then clicks that were billable are blocked
afterwards. So the result doesn't depend on the order of delivery.

Two keyed tables are kept: each user's clicks by day, ad and slot, of which those after the ban are
summed up, and one row of totals per day and ad, which each batch changes by the difference it makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.ad_jobs import BLACKLIST_THRESHOLD, arrival_counts, start_click_batches
from shoplens.streaming.versioned_table import KeyedTable

USER_KEYS = ["userid", "dt", "adid"]
TOTALS = ["clicks", "blocked_clicks"]


def with_ban_slot(counts: DataFrame, threshold: int) -> DataFrame:
    """Add ``ban_slot``, the slot at whose end each user is banned; NULL if never."""
    so_far = Window.partitionBy(*USER_KEYS).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("_running", F.sum("count").over(so_far))
    reached = F.when(F.col("_running") >= threshold, F.col("slot"))
    return running.withColumn("ban_slot", F.min(reached).over(Window.partitionBy("userid"))).drop("_running")


def user_clicks(rows: DataFrame, threshold: int) -> DataFrame:
    """Clicks per user, day, ad and slot. A ban can only move to earlier slots, so all clicks after it
    stay blocked and count under one slot."""
    banned = with_ban_slot(rows.groupBy(*USER_KEYS, "slot").agg(F.sum("count").alias("count")), threshold)
    return banned.withColumn("slot", F.least("slot", F.col("ban_slot") + 1)).groupBy(*USER_KEYS, "slot").agg(
        F.sum("count").alias("count"))


def totals(counts: DataFrame, threshold: int) -> DataFrame:
    """Clicks and blocked clicks per day and ad."""
    blocked = F.when(F.col("slot") > F.col("ban_slot"), F.col("count")).otherwise(0)
    return with_ban_slot(counts, threshold).groupBy("dt", "adid").agg(
        F.sum("count").alias("clicks"), F.sum(blocked).alias("blocked_clicks"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "adid").agg(*[F.sum(c).alias(c) for c in TOTALS])


def _tables(path: str, threshold: int = BLACKLIST_THRESHOLD) -> tuple[KeyedTable, KeyedTable]:
    users = KeyedTable(f"{path}/user_clicks", "userid string, dt string, adid string, slot bigint, count bigint",
                       ["userid"], lambda rows: user_clicks(rows, threshold))
    bills = KeyedTable(f"{path}/daily_clicks", "dt string, adid string, clicks bigint, blocked_clicks bigint", ["dt"], _summed)
    return users, bills


def start_billing(records: DataFrame, table_path: str, checkpoint: str, threshold: int = BLACKLIST_THRESHOLD,
                  slot_seconds: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Keep the clicks to bill per day and ad, from a stream of topic records."""
    users, bills = _tables(table_path, threshold)

    def step(clicks: DataFrame, batch_id: int) -> None:
        spark = clicks.sparkSession
        before = users.version(spark, before_batch=batch_id)
        users.update(arrival_counts(clicks, slot_seconds).select(*USER_KEYS, "slot", "count"), batch_id)
        touched = clicks.select("userid").distinct()
        new = totals(users.read(spark).join(touched, "userid", "left_semi"), threshold)
        old = totals(users.read(spark, before).join(touched, "userid", "left_semi"), threshold)
        change = new.unionByName(old.select("dt", "adid", *[(-F.col(c)).alias(c) for c in TOTALS]))
        bills.update(_summed(change), batch_id)

    return start_click_batches(records, step, checkpoint, trigger)


def read_billable_clicks(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day and ad: ``clicks``, ``blocked_clicks`` and ``billable_clicks``."""
    return _tables(table_path)[1].read(spark).withColumn("billable_clicks", F.col("clicks") - F.col("blocked_clicks"))
