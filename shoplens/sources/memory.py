"""Tables from in-memory rows, for small lookup data and tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str,
              slices: int | None = None) -> DataFrame:
    """A DataFrame of ``rows`` with a declared schema, spread over ``slices`` partitions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(slices) if slices else df
