"""Hot categories and their most active sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import split_all, usable_list
from shoplens.operators.ordering import take_ordered
from shoplens.operators.windows import top_n_per_group
from shoplens.sources.tables import load_table

_CLICK, _ORDER, _PAY = 0, 1, 2


def is_click(df_col: str = "click_category_id"):
    """A row is a click when its clicked category is neither NULL nor -1."""
    c = F.col(df_col)
    return c.isNotNull() & (c != -1)


def _credits(kind: int, ids):
    return F.transform(ids, lambda x: F.struct(x.alias("cat"), F.lit(kind).alias("kind")))


def category_credits(actions: DataFrame, exclusive: bool = True) -> DataFrame:
    """One row (cat, kind) per credited action of each row.

    With ``exclusive`` a row is credited to its first applicable action: a click, else each
    id of its order list, else each id of its pay list. Otherwise every action counts.
    Ids are kept as written, as text; repeated ids count each time.
    """
    click = F.array(F.struct(F.col("click_category_id").cast("string").alias("cat"),
                             F.lit(_CLICK).alias("kind")))
    orders = _credits(_ORDER, split_all("order_category_ids", ","))
    pays = _credits(_PAY, split_all("pay_category_ids", ","))
    orders_ok, pays_ok = usable_list("order_category_ids"), usable_list("pay_category_ids")
    if exclusive:
        credits = (F.when(is_click(), click).when(orders_ok, orders).when(pays_ok, pays))
    else:
        empty = F.array().cast("array<struct<cat:string,kind:int>>")
        credits = F.concat(F.when(is_click(), click).otherwise(empty),
                           F.when(orders_ok, orders).otherwise(empty),
                           F.when(pays_ok, pays).otherwise(empty))
    return actions.select(F.inline(credits))


def category_counts(actions: DataFrame, exclusive: bool = True) -> DataFrame:
    """click_count, order_count and pay_count per category id (text), zero where absent.

    The three conditional counts come from one scan and one partially aggregated shuffle.
    """
    return (category_credits(actions, exclusive).groupBy(F.col("cat").alias("category_id"))
            .agg(F.count_if(F.col("kind") == _CLICK).alias("click_count"),
                 F.count_if(F.col("kind") == _ORDER).alias("order_count"),
                 F.count_if(F.col("kind") == _PAY).alias("pay_count")))


def hot_categories(actions: DataFrame, k: int = 10, exclusive: bool = True) -> DataFrame:
    """The top ``k`` categories by clicks, then orders, then payments, all descending, ties
    by category id ascending as text; numbered 1 to k in ``rank``."""
    counts = category_counts(actions, exclusive)
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
             F.asc("category_id")]
    top = take_ordered(counts, order, k, rank_col="rank")
    return top.select("category_id", "click_count", "order_count", "pay_count",
                      F.col("rank").cast("int"))


def hot_category_sessions(actions: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """For each of the top ``k`` categories, the ``n`` sessions with the most clicks on it.

    The top categories (at most ``k`` rows) are broadcast into a semi join, so only clicks on
    them are counted; the per-category limit runs before and after the shuffle.
    """
    top = hot_categories(actions, k).select("category_id")
    clicks = (actions.where(is_click())
              .select(F.col("click_category_id").cast("string").alias("category_id"),
                      "session_id"))
    kept = clicks.join(F.broadcast(top), "category_id", "left_semi")
    counts = kept.groupBy("category_id", "session_id").agg(F.count("*").alias("clicks"))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.desc("clicks"), F.asc("session_id")], n)
    return ranked.select("category_id", "session_id", "clicks", F.col("rank").cast("int"))


def run_hot_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return hot_categories(load_table(spark, input_dir, "user_visit_action"))


def run_hot_categories_independent(spark: SparkSession, input_dir: str) -> DataFrame:
    return hot_categories(load_table(spark, input_dir, "user_visit_action"), exclusive=False)


def run_hot_category_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    return hot_category_sessions(load_table(spark, input_dir, "user_visit_action"))


def category_funnel(actions: DataFrame) -> DataFrame:
    """Every category's clicks, orders and payments (each action counted independently) with
    the click-to-order and order-to-payment ratios; a ratio is NULL when its base is zero."""
    counts = category_counts(actions, exclusive=False)
    return counts.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.try_divide(F.col("order_count"), F.col("click_count")).alias("order_rate"),
        F.try_divide(F.col("pay_count"), F.col("order_count")).alias("pay_rate"),
    )


def run_category_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    return category_funnel(load_table(spark, input_dir, "user_visit_action"))
