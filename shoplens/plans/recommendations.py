"""Products to recommend to each user, learned from all users' clicks.

A product's score for a user is the clicks that users give it on average, plus what the user's own clicks
say: products that share users more often than chance lift each other. Weak signs of that count for
nothing, so where users follow no pattern, the most popular products remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import sized_broadcast
from shoplens.operators.ordering import with_row_index
from shoplens.operators.windows import top_n_per_group
from shoplens.plans.baskets import product_pairs
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

RECOMMENDED = 10
# Neighbours kept per product, and how far beyond chance, in standard deviations, they must be.
NEIGHBOURS, CLEARLY = 100, 3.0
# Clicked products whose users one task scores, about. Each can bring all its neighbours.
CLICKS_PER_TASK = 20_000


def user_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per user and known product."""
    known = products.select(F.col("product_id")).distinct()
    return actions.where("user_id is not null").select("user_id", F.col("click_product_id").alias("product_id")).join(
        known, "product_id", "left_semi").groupBy("user_id", "product_id").agg(F.count("*").alias("clicks"))


def by_user(clicks: DataFrame) -> DataFrame:
    """Deal stored clicks by user, to more tasks the more there are, so that what a task scores fits in memory."""
    usual = int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return clicks.repartition(max(usual, -(-clicks.count() // CLICKS_PER_TASK)), "user_id")


def product_lifts(clicks: DataFrame, n_users: int) -> DataFrame:
    """Products that go together: ``product_id``, ``other``, and ``lift``, by how much more of the users
    of ``product_id`` clicked ``other`` than of all users."""
    baskets = clicks.groupBy("user_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    pairs = product_pairs(baskets.groupBy("products").agg(F.count("*").alias("baskets")))
    both = pairs.select("product_a", "product_b", "baskets").unionByName(
        pairs.select(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), "baskets"))
    users = clicks.groupBy("product_id").agg(F.count("*").alias("n"))
    expected = F.col("n_a") * F.col("n_b") / F.lit(n_users)
    more = F.col("baskets") - expected
    lifts = both.join(users.toDF("product_a", "n_a"), "product_a").join(users.toDF("product_b", "n_b"), "product_b").select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("other"),
        F.when(more > CLEARLY * F.sqrt(expected), more / F.col("n_a")).alias("lift")).where("lift is not null")
    return top_n_per_group(lifts, ["product_id"], [F.desc("lift"), F.asc("other")], NEIGHBOURS).select("product_id", "other", "lift")


def recommend_products(clicks: DataFrame, products: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """``rank`` 1 to ``n`` of the best products for each user, none of which the user has clicked."""
    ensure_checkpoint_dir(clicks.sparkSession)
    clicks = clicks.checkpoint()
    n_users = clicks.agg(F.count_distinct("user_id")).first()[0] or 1
    popular = products.select("product_id").distinct().join(clicks.groupBy("product_id").agg(F.sum("clicks").alias("all")), "product_id", "left")
    popular = with_row_index(popular.select("product_id", (F.coalesce("all", F.lit(0)) / F.lit(n_users)).alias("average")),
                             [F.desc("average"), F.asc("product_id")], "place")
    popular = sized_broadcast(popular.checkpoint())
    # All rows of a user stay in one partition from here on: with small tables of products, only clicks move.
    clicks = by_user(clicks)
    own = clicks.groupBy("user_id").agg(F.count("*").alias("k"), F.sum("clicks").alias("own"))
    # Of the k + n most popular products, a user with k clicked ones has n left.
    usual = own.select("user_id", F.explode(F.sequence(F.lit(1), F.col("k") + n)).alias("place")).join(popular, "place").select(
        "user_id", "product_id", F.lit(0.0).alias("lift"), F.lit(False).alias("clicked"))
    lifted = clicks.join(own, "user_id").join(sized_broadcast(product_lifts(clicks, n_users).checkpoint()), "product_id").select(
        "user_id", F.col("other").alias("product_id"), (F.col("lift") * F.col("clicks") / F.col("own")).alias("lift"), F.lit(False).alias("clicked"))
    known = clicks.select("user_id", "product_id", F.lit(0.0).alias("lift"), F.lit(True).alias("clicked"))
    scored = usual.unionByName(lifted).unionByName(known).groupBy("user_id", "product_id").agg(
        F.sum("lift").alias("lift"), F.max("clicked").alias("clicked")).where("not clicked").join(popular, "product_id")
    # Rounding keeps sums in another order from changing ranks.
    score = F.round(F.col("lift") + F.col("average"), 9)
    return top_n_per_group(scored.select("user_id", "product_id", score.alias("score")), ["user_id"],
                           [F.desc("score"), F.asc("product_id")], n).select("user_id", F.col("rank").cast("int"), "product_id", "score")


def most_clicked(clicks: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """The ``n`` most clicked products for each user, none of which the user has clicked."""
    popular = with_row_index(clicks.groupBy("product_id").agg(F.sum("clicks").alias("all")), [F.desc("all"), F.asc("product_id")], "place")
    popular = sized_broadcast(popular.select("product_id", "place").checkpoint())
    # All rows of a user stay in one partition, so that only clicks move and not the places made from them.
    clicks = by_user(clicks.select("user_id", "product_id"))
    usual = clicks.groupBy("user_id").agg(F.count("*").alias("k")).select(
        "user_id", F.explode(F.sequence(F.lit(1), F.col("k") + n)).alias("place")).join(popular, "place")
    left = usual.select("user_id", "product_id", "place").unionByName(
        clicks.withColumn("place", F.lit(None).cast("long"))).groupBy("user_id", "product_id").agg(
        F.min("place").alias("place"), F.count_if(F.col("place").isNull()).alias("clicked")).where("clicked = 0")
    return top_n_per_group(left, ["user_id"], [F.asc("place")], n).select("user_id", "product_id")


def recommendation_quality(actions: DataFrame, products: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """Learn without the latest date and count which recommended products were clicked on it.

    One row: ``hits``, and ``popular_hits`` of giving each user the most clicked products instead.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    latest = actions.agg(F.max("date")).first()[0]
    before = user_clicks(actions.where(F.col("date") < latest), products).checkpoint()
    after = user_clicks(actions.where(F.col("date") == latest), products).select("user_id", "product_id").checkpoint()
    hits = lambda chosen, name: chosen.join(after, ["user_id", "product_id"]).agg(F.count("*").alias(name)).first()[0]
    counts = hits(recommend_products(before, products, n), "hits"), hits(most_clicked(before, n), "popular_hits")
    return actions.sparkSession.createDataFrame([counts], "hits bigint, popular_hits bigint")


def _tables(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, input_dir, "user_visit_action"), load_table(spark, input_dir, "product_info")


def run_recommend_products(spark: SparkSession, input_dir: str) -> DataFrame:
    actions, products = _tables(spark, input_dir)
    return recommend_products(user_clicks(actions, products), products)


def run_recommendation_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    return recommendation_quality(*_tables(spark, input_dir))
