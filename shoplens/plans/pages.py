"""Page flow: transitions between consecutive pages of a session, conversion rates along a
path, per-session page lists and page views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.windows import adjacent_pairs
from shoplens.sources.tables import load_table

# A session's rows in order: action time as text, ties by page id.
SESSION_ORDER = ["action_time", "page_id"]


def page_pairs(actions: DataFrame) -> DataFrame:
    """(from_page, to_page) for every row that has a next row in its session."""
    paired = adjacent_pairs(actions.select("session_id", "action_time", "page_id"),
                            ["session_id"], SESSION_ORDER, "page_id", "to_page")
    return (paired.where(F.col("to_page").isNotNull())
            .select(F.col("page_id").alias("from_page"), "to_page"))


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each adjacent page pair over all sessions."""
    return page_pairs(actions).groupBy("from_page", "to_page").agg(
        F.count("*").alias("transitions"))


def page_conversion(actions: DataFrame, path: Sequence[int] = tuple(range(1, 8))) -> DataFrame:
    """Single-step conversion rates along ``path``.

    page_count of p counts every row on p (a session's last rows included); pair_count of a
    step counts adjacent positions in the unfiltered session order. Only the path's steps are
    kept, before aggregation. Steps that never occur give no row.
    """
    steps = list(zip(path, path[1:]))
    pairs = page_pairs(actions)
    wanted = reduce(lambda a, b: a | b,
                    [(F.col("from_page") == p) & (F.col("to_page") == q) for p, q in steps])
    pair_counts = pairs.where(wanted).groupBy("from_page", "to_page").agg(
        F.count("*").alias("pair_count"))
    page_counts = (actions.where(F.col("page_id").isin(list(path[:-1])))
                   .groupBy(F.col("page_id").alias("from_page"))
                   .agg(F.count("*").alias("page_count")))
    return (pair_counts.join(page_counts, "from_page")
            .select("from_page", "to_page", "pair_count", "page_count",
                    (F.col("pair_count") / F.col("page_count")).alias("rate")))


def session_page_lists(actions: DataFrame) -> DataFrame:
    """Each session's page ids in session order, repeated rows kept."""
    return actions.groupBy("session_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(*SESSION_ORDER))),
                    lambda s: s["page_id"]).alias("pages"))


def page_views(actions: DataFrame) -> DataFrame:
    """Action rows per page id."""
    return actions.groupBy("page_id").agg(F.count("*").alias("views"))


def run_page_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    return page_conversion(load_table(spark, input_dir, "user_visit_action"))


def run_page_transition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return page_transition_counts(load_table(spark, input_dir, "user_visit_action"))


def run_session_page_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    return session_page_lists(load_table(spark, input_dir, "user_visit_action"))


def run_page_views(spark: SparkSession, input_dir: str) -> DataFrame:
    return page_views(load_table(spark, input_dir, "user_visit_action"))
