"""What users do after searching: clicks, orders and payments per keyword, and products to show first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import usable_list
from shoplens.sources.tables import load_table


def keyword_conversion(actions: DataFrame) -> DataFrame:
    """Per keyword the sessions that searched it, and those that clicked, ordered and paid at or after
    their first search of it.

    A session's latest click, order and payment tell that, so sessions aren't joined with their actions.
    """
    did = {"clicked": F.coalesce(F.col("click_category_id") != -1, F.lit(False)), "ordered": usable_list("order_product_ids"),
           "paid": usable_list("pay_product_ids")}
    latest = actions.groupBy("session_id").agg(*[F.max(F.when(c, F.col("action_time"))).alias(n) for n, c in did.items()])
    searches = actions.where(usable_list("search_keyword")).groupBy(F.col("search_keyword").alias("keyword"), "session_id").agg(
        F.min("action_time").alias("searched"))
    counts = searches.join(latest, "session_id").groupBy("keyword").agg(
        F.count("*").alias("sessions"), *[F.count_if(F.col(n) >= F.col("searched")).alias(f"{n}_sessions") for n in did])
    return counts.withColumn("order_rate", F.col("ordered_sessions") / F.col("sessions"))


def search_products(actions: DataFrame) -> DataFrame:
    """Products by clicks after each keyword's searches: ``clicks``, ``share`` and ``rank``.

    A click belongs to its session's latest search at or before it.
    """
    searches = actions.where(usable_list("search_keyword")).groupBy("session_id", "action_time").agg(
        F.min("search_keyword").alias("keyword"))
    clicks = actions.where(F.col("click_product_id") != -1).groupBy(
        "session_id", "action_time", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("clicks"))
    so_far = Window.partitionBy("session_id").orderBy("action_time", F.col("product_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    both = searches.unionByName(clicks, allowMissingColumns=True)
    found = both.withColumn("keyword", F.last("keyword", ignorenulls=True).over(so_far)).where(
        "product_id is not null and keyword is not null").groupBy("keyword", "product_id").agg(F.sum("clicks").alias("clicks"))
    own = Window.partitionBy("keyword")
    return found.select("keyword", "product_id", "clicks", (F.col("clicks") / F.sum("clicks").over(own)).alias("share"),
                        F.row_number().over(own.orderBy(F.desc("clicks"), "product_id")).alias("rank"))


def run_keyword_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    return keyword_conversion(load_table(spark, input_dir, "user_visit_action"))


def run_search_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return search_products(load_table(spark, input_dir, "user_visit_action"))
