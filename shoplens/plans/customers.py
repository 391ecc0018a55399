"""Who comes back, and who has ordered without paying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import list_items
from shoplens.sources.tables import load_table


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of users and days later: ``users`` who first came then, and how many ``returned``.

    Days on which nobody returned have rows too. A day is that of the action, not of its log.
    """
    days = actions.groupBy("user_id", F.to_date(F.substring("action_time", 1, 10)).alias("day")).agg(F.count("*"))
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    latest = F.max(F.date_add("first_day", F.col("days_later"))).over(Window.partitionBy())
    # Only counts are left here, one row per pair of days.
    cohorts = counts.withColumn("latest", latest).where("days_later = 0").select(
        "first_day", F.col("returned").alias("users"), F.explode(F.sequence(F.lit(0), F.date_diff("latest", "first_day"))).alias("days_later"))
    returned = F.coalesce("returned", F.lit(0))
    return cohorts.join(counts, ["first_day", "days_later"], "left").select(
        F.col("first_day").cast("string").alias("first_day"), "days_later", "users", returned.alias("returned"),
        (returned / F.col("users")).alias("rate"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and product with items ordered but not paid: ``unpaid_items`` and ``oldest_order``.

    A payment settles the earliest open item ordered until then. So the items open at any time are the
    running balance of orders and payments, which never falls below zero, and the latest orders are the
    ones still open at the end.
    """
    def items(column: str, name: str) -> DataFrame:
        product = F.explode(F.filter(list_items(column), lambda x: x.rlike(r"\A[0-9]+\z"))).alias("item")
        return actions.select("user_id", "action_time", product).select(
            "user_id", F.col("item").try_cast("bigint").alias("product_id"), "action_time", F.lit(name).alias("kind"))

    counts = items("order_product_ids", "ordered").unionByName(items("pay_product_ids", "paid")).where(
        "product_id is not null").groupBy("user_id", "product_id", "action_time").agg(
        F.count_if(F.col("kind") == "ordered").alias("ordered"), F.count_if(F.col("kind") == "paid").alias("paid"))
    own = Window.partitionBy("user_id", "product_id")
    so_far = own.orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    balance = counts.withColumn("balance", F.sum(F.col("ordered") - F.col("paid")).over(so_far)).withColumn(
        "total", F.sum("ordered").over(so_far))
    # Payments beyond the open items settle nothing: they are what the balance falls below zero by.
    ends = balance.groupBy("user_id", "product_id").agg(
        F.max_by("balance", "action_time").alias("balance"), F.min("balance").alias("lowest"), F.sum("ordered").alias("orders"),
        F.array_sort(F.collect_list(F.when(F.col("ordered") > 0, F.struct("total", "action_time")))).alias("times"))
    left = F.col("balance") - F.least("lowest", F.lit(0))
    oldest = F.filter("times", lambda t: t["total"] > F.col("orders") - F.col("unpaid_items"))[0]["action_time"]
    return ends.withColumn("unpaid_items", left).where("unpaid_items > 0").select(
        "user_id", "product_id", "unpaid_items", oldest.alias("oldest_order"))


def run_user_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return user_retention(load_table(spark, input_dir, "user_visit_action"))


def run_unpaid_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return unpaid_orders(load_table(spark, input_dir, "user_visit_action"))
