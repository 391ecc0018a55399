"""Which ads lead to orders: each order is credited to the ad that its user clicked last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import list_items, usable_list
from shoplens.plans.ads import clicks
from shoplens.sources.actions import action_event_time
from shoplens.sources.tables import load_table

LOOKBACK_MS = 24 * 3_600_000
# A user's events are put in order within slots of this length.
SLOT_MS = 3_600_000


def last_clicks(orders: DataFrame, valid: DataFrame, lookback_ms: int = LOOKBACK_MS, slot_ms: int = SLOT_MS) -> DataFrame:
    """Add ``adid`` of the user's last click at or before each order, NULL if there is none within
    ``lookback_ms``; of clicks at the same time the smallest ad id counts.

    ``orders`` and ``valid`` have ``userid`` and ``ts_ms``. Both are merged in time order within slots,
    and each slot starts with the last click of the slots before it. So no pairs are built, and a user
    with most of the events is dealt to many tasks.
    """
    slot = F.floor(F.col("ts_ms") / slot_ms).alias("slot")
    times = valid.groupBy("userid", "ts_ms").agg(F.min("adid").alias("adid"))
    clicked = times.select("userid", slot, "ts_ms", F.struct("ts_ms", "adid").alias("click"))
    by_slot = Window.partitionBy("userid").orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    # What a slot carries on: the last click before it. Slots without clicks are there for their orders.
    slots = orders.select("userid", slot, F.lit(None).cast("struct<ts_ms:bigint,adid:string>").alias("click")).distinct()
    carried = clicked.select("userid", "slot", "click").unionByName(slots).groupBy("userid", "slot").agg(
        F.max("click").alias("click")).withColumn("click", F.max("click").over(by_slot)).where("click is not null")
    # Clicks come before orders of the same time.
    rows = carried.select("userid", "slot", F.lit(None).cast("long").alias("ts_ms"), "click").unionByName(clicked)
    rows = rows.withColumn("order", F.lit(None).cast(orders.select(F.struct("*").alias("o")).schema["o"].dataType)).unionByName(
        orders.select("userid", slot, "ts_ms", F.lit(None).cast("struct<ts_ms:bigint,adid:string>").alias("click"), F.struct("*").alias("order")))
    before = Window.partitionBy("userid", "slot").orderBy(F.col("ts_ms").asc_nulls_first(), F.col("order").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    last = rows.withColumn("click", F.last("click", ignorenulls=True).over(before)).where("order is not null")
    recent = F.col("click.ts_ms") >= F.col("ts_ms") - lookback_ms
    return last.select("order.*", F.when(recent, F.col("click.adid")).alias("adid"))


def ad_order_attribution(valid: DataFrame, actions: DataFrame) -> DataFrame:
    """Per clicked ad: ``clicks``, ``orders`` credited to it, their ``ordered_items`` and ``order_rate``."""
    orders = actions.where(usable_list("order_product_ids")).select(
        F.col("user_id").cast("string").alias("userid"), F.floor(F.unix_micros(action_event_time()) / 1000).alias("ts_ms"),
        F.size(list_items("order_product_ids")).alias("items"))
    credited = last_clicks(orders, valid).where("adid is not null").groupBy("adid").agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"))
    ads = valid.groupBy("adid").agg(F.count("*").alias("clicks"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return ads.join(credited, "adid", "left").select(
        "adid", "clicks", count(F.col("orders")).alias("orders"), count(F.col("items")).alias("ordered_items"),
        (count(F.col("orders")) / F.col("clicks")).alias("order_rate"))


def run_ad_order_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    return ad_order_attribution(clicks(spark, input_dir), load_table(spark, input_dir, "user_visit_action"))
