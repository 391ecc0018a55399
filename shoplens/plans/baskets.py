"""Products that are ordered together, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import list_items, usable_list
from shoplens.sources.tables import load_table

# Products of a basket are paired in chunks of so many, which different tasks can take.
CHUNK = 100


def product_pairs(baskets: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Baskets holding both products, per pair of different ones (``product_a`` < ``product_b``).

    ``baskets``: ``products``, a sorted list without repeats, and ``baskets``, how many have it. Lists
    of more than a chunk are cut, and their pairs of chunks are dealt anew, so that a huge basket
    doesn't fill one task.
    """
    one = baskets.where(F.size("products") <= chunk).select(F.col("products").alias("a"), F.col("products").alias("b"), "baskets")
    cut = baskets.where(F.size("products") > chunk).withColumn("n", F.expr(f"(size(products) - 1) div {chunk}")).select(
        "products", "baskets", "n", F.explode(F.expr("sequence(0, n)")).alias("i")).select(
        "products", "baskets", "i", F.explode(F.expr("sequence(i, n)")).alias("j"))
    piece = lambda at: F.slice("products", F.col(at) * chunk + 1, F.lit(chunk))
    many = cut.select(piece("i").alias("a"), piece("j").alias("b"), "baskets").repartition("a", "b")
    pairs = one.unionByName(many).select(F.explode("a").alias("product_a"), "b", "baskets").select(
        "product_a", F.explode("b").alias("product_b"), "baskets").where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Per pair of products that share a basket: ``baskets`` holding both, the confidence that one comes
    with the other, and the lift over chance.

    A basket is an action with an order list. Its products are the distinct decimal numbers in the list.
    """
    numbers = F.filter(F.transform(F.filter(list_items("order_product_ids"), lambda x: x.rlike(r"\A[0-9]+\z")),
                                   lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    lists = actions.where(usable_list("order_product_ids")).select(F.array_sort(F.array_distinct(numbers)).alias("products"))
    # Equal baskets are paired once.
    baskets = lists.groupBy("products").agg(F.count("*").alias("baskets"))
    total = baskets.agg(F.sum("baskets")).first()[0] or 0
    holding = baskets.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(F.sum("baskets").alias("n"))
    found = (product_pairs(baskets).join(holding.toDF("product_a", "with_a"), "product_a")
             .join(holding.toDF("product_b", "with_b"), "product_b"))
    share = F.col("baskets") / F.col("with_a")
    return found.select("product_a", "product_b", "baskets", share.alias("confidence_ab"),
                        (F.col("baskets") / F.col("with_b")).alias("confidence_ba"),
                        (share / (F.col("with_b") / F.lit(total))).alias("lift"))


def run_products_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    return products_bought_together(load_table(spark, input_dir, "user_visit_action"))
