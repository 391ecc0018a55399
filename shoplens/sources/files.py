"""File round trips: text folders, sequence files, columnar records, whole files, and
relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_text_lines(df: DataFrame, folder: str, line_col: str = "line") -> None:
    """One text file per partition of ``df``, one line per row."""
    df.select(line_col).write.text(folder)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder``, column ``line``."""
    return spark.read.text(folder).select(F.col("value").alias("line"))


def write_sequence_file(df: DataFrame, folder: str, key: str, value: str) -> None:
    """Save (text, 32-bit int) pairs as a Hadoop sequence-file folder.

    Spark has no DataFrame writer for this format, so the pairs go through the RDD API.
    """
    df.select(F.col(key).cast("string"), F.col(value).cast("int")).rdd.map(tuple) \
        .saveAsSequenceFile(folder)


def read_sequence_file(spark: SparkSession, folder: str, key: str = "key",
                       value: str = "value") -> DataFrame:
    """(Text, IntWritable) pairs of a sequence-file folder as a typed DataFrame."""
    pairs = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.Text",
                                            "org.apache.hadoop.io.IntWritable")
    return spark.createDataFrame(pairs, f"`{key}` string, `{value}` int")


def write_records(df: DataFrame, folder: str) -> None:
    """Nested records to Parquet, which stores the schema with the data."""
    df.write.parquet(folder)


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Records written by :func:`write_records`, read with the given schema."""
    return spark.read.schema(schema).parquet(folder)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``: its path relative to the folder and its content.

    Files are read whole (one row each, no line splitting); the relative path is what
    follows the folder's own path in the file's full path.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    tail = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    # Spark gives the path percent-encoded, with plus signs as they are.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.substring(full, F.locate(tail, full) + F.lit(len(tail) + 1), F.lit(1 << 30))
    return raw.select(rel.alias("file_path"), F.col("value").alias("content"))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table; errors fail the job."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str,
                          lower: int, upper: int, partitions: int,
                          properties: dict | None = None) -> DataFrame:
    """Parallel read in ``partitions`` ranges of ``column``; the first range also takes
    NULLs and values below ``lower``, the last values above ``upper``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_roundtrip(df: DataFrame, url: str, table: str, column: str, partitions: int = 4,
                   properties: dict | None = None) -> DataFrame:
    """Append ``df`` to a database table, then read it back partitioned on ``column``.

    The range bounds come from a distributed min/max of the appended rows.
    """
    write_jdbc(df, url, table, properties)
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = int(bounds["lo"]) if bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds["hi"] is not None else lo
    return read_jdbc_partitioned(df.sparkSession, url, table, column, lo, max(hi, lo + 1),
                                 partitions, properties)
