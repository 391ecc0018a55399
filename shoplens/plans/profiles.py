"""User-profile analyses: ages, tags, name labels and profile lookups for clicks."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shoplens.functions import int_mean
from shoplens.schemas import PROFILE_SCHEMA
from shoplens.session import new_work_dir
from shoplens.sources.ad_clicks import read_ad_clicks
from shoplens.sources.profiles import parse_profile_lines, profile_tags, read_user_json
from shoplens.sources.tables import load_table

PREFIX_NAME_DDL = ("CREATE OR REPLACE TEMPORARY FUNCTION prefixName(name STRING) RETURNS STRING "
                   "RETURN concat('Name: ', coalesce(name, 'null'))")


def register_prefix_name(spark: SparkSession) -> None:
    """``prefixName(text)``: a SQL function, inlined by the optimizer (no Python at run time)."""
    spark.sql(PREFIX_NAME_DDL)


def make_age_avg():
    """Arrow grouped-aggregate function: truncated integer mean of the non-NULL values.

    Built in a closure so that it ships to Python workers by value.
    """

    def age_avg(ages: pa.Array) -> int | None:
        valid = pc.drop_null(ages)
        if len(valid) == 0:
            return None
        total, n = int(pc.sum(valid).as_py()), len(valid)
        q = abs(total) // n
        return q if total >= 0 else -q

    return arrow_udf(age_avg, "bigint")


def register_age_avg(spark: SparkSession) -> None:
    """``ageAvg(bigint)``: SQL aggregate, truncated integer mean of the non-NULL values.

    It is an Arrow grouped-aggregate function; Spark gives each group to one Python worker
    without partial aggregation, so use it on bounded groups, and prefer the native
    :func:`shoplens.functions.int_mean` for large ones.
    """
    spark.udf.register("ageAvg", make_age_avg())


def _profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_user_json(load_table(spark, input_dir, "user_json"))


def average_age(profiles: DataFrame) -> DataFrame:
    """Floating-point mean of the non-NULL ages; NULL when there is none."""
    return profiles.agg(F.avg("age").alias("avg_age"))


def typed_average_age(profiles: DataFrame) -> DataFrame:
    """The truncated mean over whole typed records: the frame is conformed to the profile
    schema, then aggregated natively with partial sums and counts."""
    return profiles.to(PROFILE_SCHEMA).agg(int_mean("age").alias("avg_age"))


def clicks_with_profiles(clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left outer join of clicks with profiles on the decimal user id; a click without a
    profile keeps NULL profile fields, repeated profile rows multiply the click."""
    p = profiles.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("userid"), "username", "age")
    return clicks.select("partition", "offset", "userid", "adid").join(p, "userid", "left").select(
        "partition", "offset", "userid", "adid", "username", "age")


def run_read_user_json(spark, input_dir):
    """Good profiles; all lines are stored, malformed ones with their text."""
    return parse_profile_lines(load_table(spark, input_dir, "user_json")).stored(new_work_dir(spark, "profiles"))


def run_average_age(spark, input_dir):
    return average_age(_profiles(spark, input_dir))


def run_flatten_user_tags(spark, input_dir):
    return profile_tags(load_table(spark, input_dir, "user_json"))


def run_udf_prefix_name(spark, input_dir):
    register_prefix_name(spark)
    _profiles(spark, input_dir).createOrReplaceTempView("profiles")
    return spark.sql("SELECT user_id, prefixName(username) AS label FROM profiles")


def run_udaf_int_avg(spark, input_dir):
    register_age_avg(spark)
    _profiles(spark, input_dir).createOrReplaceTempView("profiles")
    return spark.sql("SELECT ageAvg(age) AS avg_age FROM profiles")


def run_udaf_typed_avg(spark, input_dir):
    return typed_average_age(_profiles(spark, input_dir))


def run_clicks_with_profiles(spark, input_dir):
    clicks = read_ad_clicks(load_table(spark, input_dir, "ad_click_stream"))
    return clicks_with_profiles(clicks, _profiles(spark, input_dir))
