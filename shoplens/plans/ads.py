"""Batch analyses of the ad-click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import int_mean
from shoplens.operators.ordering import take_ordered, with_row_index
from shoplens.operators.windows import top_n_per_group
from shoplens.session import new_work_dir
from shoplens.sources.ad_clicks import click_day, parse_delivered, read_ad_clicks
from shoplens.sources.tables import load_table


def clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid, de-duplicated clicks of the stored ad-click topic."""
    return read_ad_clicks(load_table(spark, input_dir, "ad_click_stream"))


def top_ads_per_area(valid: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each area, ties by ad id as text."""
    counts = valid.groupBy("area", "adid").agg(F.count("*").alias("clicks"))
    ranked = top_n_per_group(counts, ["area"], [F.desc("clicks"), F.asc("adid")], n)
    return ranked.select("area", "adid", "clicks", F.col("rank").cast("int"))


def peak_user_clicks(valid: DataFrame, zero: int = 0) -> DataFrame:
    """Per ad, the sum over days of that day's largest single-user click count.

    ``zero`` is the floor of each day's maximum. Three partially aggregated shuffles, on
    (ad, day, user), (ad, day) and ad; a hot user or ad is pre-counted map-side.
    """
    per_user = valid.groupBy("adid", click_day().alias("dt"), "userid").agg(
        F.count("*").alias("n"))
    per_day = per_user.groupBy("adid", "dt").agg(F.greatest(F.max("n"), F.lit(zero)).alias("m"))
    return per_day.groupBy("adid").agg(F.sum("m").cast("bigint").alias("peak_sum"))


def mean_delay_ms(valid: DataFrame) -> DataFrame:
    """Per ad, the truncated integer mean of arrival (whole ms) minus click time."""
    delay = F.unix_millis("arrival_time") - F.col("ts_ms")
    return valid.groupBy("adid").agg(int_mean(delay).alias("mean_delay_ms"))


def click_summaries(valid: DataFrame) -> DataFrame:
    """Clicks by area, by ad and by day from one scan: each click is expanded into its three
    (dimension, value) pairs and counted in one aggregation."""
    pairs = F.array(
        F.struct(F.lit("area").alias("dimension"), F.col("area").alias("value")),
        F.struct(F.lit("adid").alias("dimension"), F.col("adid").alias("value")),
        F.struct(F.lit("dt").alias("dimension"), click_day().alias("value")),
    )
    return (valid.select(F.inline(pairs)).groupBy("dimension", "value")
            .agg(F.count("*").alias("clicks")))


def daily_ad_counts(valid: DataFrame) -> DataFrame:
    """Clicks per (UTC day, area, city, ad)."""
    return valid.groupBy(click_day().alias("dt"), "area", "city", "adid").agg(
        F.count("*").alias("count"))


CLICK_ORDER = ["ts_ms", "partition", "offset"]


def clicks_in_time_order(valid: DataFrame) -> DataFrame:
    """Every click numbered 1.. in (ts_ms, partition, offset) order."""
    numbered = with_row_index(valid.select("partition", "offset", "ts_ms", "userid", "adid"),
                              CLICK_ORDER, "position")
    return numbered


def earliest_clicks(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest clicks by (ts_ms, partition, offset), ranked 1 to n."""
    top = take_ordered(valid.select("partition", "offset", "ts_ms", "userid", "adid"),
                       CLICK_ORDER, n, rank_col="rank")
    return top.select(F.col("rank").cast("int"), "partition", "offset", "ts_ms", "userid", "adid")


def run_read_ad_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid clicks; all records are stored, bad ones with partition, offset and text."""
    records = load_table(spark, input_dir, "ad_click_stream")
    return parse_delivered(records).stored(new_work_dir(spark, "ad-clicks"))


def run_top_ads_per_area(spark: SparkSession, input_dir: str) -> DataFrame:
    return top_ads_per_area(clicks(spark, input_dir))


def run_ad_peak_user_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    return peak_user_clicks(clicks(spark, input_dir))


def run_ad_mean_delay_ms(spark: SparkSession, input_dir: str) -> DataFrame:
    return mean_delay_ms(clicks(spark, input_dir))


def run_ad_click_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    return click_summaries(clicks(spark, input_dir))


def run_clicks_in_time_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return clicks_in_time_order(clicks(spark, input_dir))


def run_earliest_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    return earliest_clicks(clicks(spark, input_dir))


def run_checkpointed_daily_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily ad counts from a checkpointed copy of the parsed clicks: the copy lives in the
    shared checkpoint folder, so later steps no longer depend on the raw topic data."""
    from shoplens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    stored = clicks(spark, input_dir).checkpoint(eager=True)
    return daily_ad_counts(stored)


def hourly_ad_clicks(valid: DataFrame) -> DataFrame:
    """Clicks per ad and UTC hour of day of the click, all days pooled: when each ad is
    clicked."""
    hour = F.lpad((F.floor(F.col("ts_ms") / 3_600_000) % 24).cast("string"), 2, "0")
    return valid.groupBy("adid", hour.alias("hour")).agg(F.count("*").alias("clicks"))


def run_hourly_ad_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    return hourly_ad_clicks(clicks(spark, input_dir))
