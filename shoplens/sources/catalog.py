"""Registering tables in a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_to_database(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                     location: str | None = None) -> DataFrame:
    """Create ``database`` if absent, make it current, save each frame under its name
    (replacing an earlier copy), and list the database's permanent tables."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    spark.catalog.setCurrentDatabase(database)
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The permanent tables of ``database``, names in lower case."""
    shown = spark.sql(f"SHOW TABLES IN `{database}`")
    return shown.where(~F.col("isTemporary")).select(
        F.lit(database).alias("database"), F.lower("tableName").alias("table_name"))
