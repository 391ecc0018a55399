"""Keyed and whole-table aggregates, including the partition-dependent folds.

Folds whose zero value enters once per partition take an explicit bucket expression, so
that the result does not depend on how Spark happens to split the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import int_mean


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key, values ignored (partial counts before the shuffle)."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_by_value(df: DataFrame, name: str = "count") -> DataFrame:
    """Frequency of each whole row."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(name))


def sorted_values(df: DataFrame, key: Column | str, value: str, name: str = "values") -> DataFrame:
    """Key and the ascending array of all its values, repeats kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def fold_by_bucket(df: DataFrame, value: str, bucket: Column, zero: int,
                   name: str = "total") -> DataFrame:
    """Sum of ``value`` plus ``zero`` once per distinct bucket and once more for the final
    combination."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0))
                   + F.lit(zero) * (F.count_distinct(bucket) + 1)).cast("bigint").alias(name))


def max_then_sum(df: DataFrame, keys: Sequence[str], bucket: Column, value: str,
                 zero: int, name: str) -> DataFrame:
    """Per key, the sum over buckets of max(zero, the bucket's largest value)."""
    per_bucket = df.groupBy(*keys, bucket.alias("_b")).agg(
        F.greatest(F.max(value), F.lit(zero)).alias("_m"))
    return per_bucket.groupBy(*keys).agg(F.sum("_m").alias(name))


def mean_truncated(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key, the integer mean truncated toward zero."""
    return df.groupBy(*keys).agg(int_mean(value).alias(name))
