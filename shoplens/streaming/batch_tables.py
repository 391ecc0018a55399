"""Tables written one micro-batch at a time, safe to replay.

Layout: ``<path>/data/[<partition columns>=.../]batch_id=<n>/`` holds the batch's rows and
an empty file ``<path>/commits/<n>`` marks the batch as complete. A batch whose marker
exists is skipped on replay; a batch without one is rewritten, replacing only its own
partial files. Batches commit in order, so readers keep ``batch_id`` up to the highest
marker and never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import file_system, path_exists


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file (and its parent folders)."""
    fs, p = file_system(spark, path)
    fs.create(p, True).close()


class BatchTable:
    """A table whose rows are appended per micro-batch, idempotently."""

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id}"

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, self._marker(batch_id))

    def last_committed(self, spark: SparkSession) -> int | None:
        """Highest committed batch id, from the marker folder's listing."""
        fs, p = file_system(spark, f"{self.path}/commits")
        if not fs.exists(p):
            return None
        ids = [int(s.getPath().getName()) for s in fs.listStatus(p)
               if s.getPath().getName().isdigit()]
        return max(ids) if ids else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, then its commit marker (skipped if already committed)."""
        spark = df.sparkSession
        if self.is_committed(spark, batch_id):
            return
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if self.partition_by:
            # Few files per partition value and batch, rather than one per task and value; a value with
            # most of the rows is split.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write
        if self._has_files(spark, batch_id):
            # A partial earlier attempt of this batch: replace only its own partitions.
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.partitionBy(*self.partition_by, "batch_id").parquet(self.data_path)
        create_marker(spark, self._marker(batch_id))

    def _has_files(self, spark: SparkSession, batch_id: int) -> bool:
        pattern = "/".join([self.data_path] + ["*"] * len(self.partition_by)
                           + [f"batch_id={batch_id}"])
        fs, p = file_system(spark, pattern)
        found = fs.globStatus(p)
        return found is not None and len(found) > 0

    def read(self, spark: SparkSession, schema: str | None = None,
             before: int | None = None) -> DataFrame:
        """Rows of committed batches (those with id below ``before``, if given).

        ``schema`` (a DDL string of the data columns, partition columns included) gives an
        empty table before the first batch and pins the partition columns' types.
        """
        last = self.last_committed(spark)
        if last is None or not path_exists(spark, self.data_path):
            if schema is None:
                raise FileNotFoundError(self.data_path)
            return spark.createDataFrame([], schema + ", batch_id bigint")
        reader = spark.read.schema(schema + ", batch_id bigint") if schema else spark.read
        rows = reader.parquet(self.data_path).where(F.col("batch_id") <= last)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return rows

    def read_partitions(self, spark: SparkSession, partitions: Sequence[dict[str, str]], schema: str,
                        before: int | None = None, upto: int | None = None) -> DataFrame:
        """Committed rows of some partitions (each gives every partition column's value, in order).
        Only their folders are listed, so the cost does not grow with the table's history. A writer
        that has just committed batch ``upto`` passes it, which spares listing the commit markers."""
        paths = ["/".join([self.data_path, *(f"{c}={values[c]}" for c in self.partition_by)]) for values in partitions]
        last = upto if upto is not None else self.last_committed(spark)
        paths = [path for path in paths if last is not None and path_exists(spark, path)]
        if not paths:
            return spark.createDataFrame([], schema + ", batch_id bigint")
        rows = (spark.read.schema(schema + ", batch_id bigint").option("basePath", self.data_path)
                .parquet(*paths).where(F.col("batch_id") <= last))
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return rows

    def read_batch(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """Rows of one committed batch of an unpartitioned table."""
        path = f"{self.data_path}/batch_id={batch_id}"
        if batch_id < 0 or not self.is_committed(spark, batch_id) or not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)


def sum_by_key(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Fold per-batch count deltas into the current keyed counts."""
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest_by_key(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each key, the value written by the latest batch."""
    return rows.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
