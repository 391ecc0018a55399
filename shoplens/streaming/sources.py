"""Streaming sources: the ad-click topic, folders of arriving files, a socket, and a
user-written partitioned source serving a stored topic table."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shoplens.schemas import TOPIC_RECORD_SCHEMA
from shoplens.session import new_work_dir


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Topic records (partition, offset, arrival_time, value as text) from Kafka.

    Needs the Kafka connector on the classpath. The broker's log-append time serves as the
    arrival time.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset"), F.col("partition"), F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"))


def record_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files, read as new files arrive (oldest first)."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def parquet_files(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None):
    """Rows of Parquet files arriving in a folder, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def text_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder, one row per line in column ``line``."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path).select(F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a network socket (no replay: for demonstrations, not production)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load().select(F.col("value").alias("line")))


class _Slice(InputPartition):
    def __init__(self, file: str, partition: int, start: int, end: int):
        self.file, self.partition, self.start, self.end = file, partition, start, end


class TopicTableReader(DataSourceStreamReader):
    """Serves an ordered topic table in (partition, offset) order.

    The offset is a map from topic partition to the next offset to serve. Each micro-batch
    takes all that is stored and not yet served, split into one input partition per file and topic
    partition, which executors read in parallel with Arrow. So the input partitions grow with the
    records, however far apart their offsets are, and no file is read twice. A restarted query
    asks again for exactly the ranges it had not committed. There is no limit per batch: Spark
    doesn't tell a Python source where a restarted query stands, which a limit would count from.
    """

    def __init__(self, options: dict):
        self.path = options["path"]
        self.slices = json.loads(options["slices"])

    def initialOffset(self) -> dict:
        first: dict[str, int] = {}
        for _, p, lo, _ in self.slices:
            first[str(p)] = min(lo, first.get(str(p), lo))
        return first

    def latestOffset(self) -> dict:
        end: dict[str, int] = {}
        for _, p, _, hi in self.slices:
            end[str(p)] = max(hi + 1, end.get(str(p), hi + 1))
        return end

    def partitions(self, start: dict, end: dict):
        parts = []
        for file, p, lo, hi in self.slices:
            first, stop = max(lo, start.get(str(p), lo)), min(hi + 1, end.get(str(p), lo))
            if first < stop:
                parts.append(_Slice(file, p, first, stop))
        return parts

    def read(self, partition: _Slice):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        table = ds.dataset(f"{self.path}/{partition.file}", format="parquet").to_table(
            columns=["partition", "offset", "arrival_us", "value"],
            filter=(pc.field("partition") == partition.partition)
            & (pc.field("offset") >= partition.start) & (pc.field("offset") < partition.end))
        times = table["arrival_us"].cast(pa.timestamp("us", "UTC"))
        yield from table.set_column(2, "arrival_time", times).to_batches()

    def commit(self, end: dict) -> None:
        pass


class TopicTableSource(DataSource):
    """``spark.readStream.format("topic_table")`` with options ``path``, a folder that
    :func:`order_topic` wrote, and ``slices``, its result as JSON."""

    @classmethod
    def name(cls) -> str:
        return "topic_table"

    def schema(self) -> str:
        return "partition int, offset bigint, arrival_time timestamp, value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TopicTableReader(self.options)


def order_topic(records: DataFrame, path: str, records_per_file: int) -> list[list]:
    """Write topic records in (partition, offset) order as files of about ``records_per_file``.

    Returns file name, partition, first and last offset of each file and topic partition in it.
    """
    files = max(1, -(-records.count() // records_per_file))
    (records.select("partition", "offset", F.unix_micros("arrival_time").alias("arrival_us"), "value")
     .repartitionByRange(files, "partition", "offset").sortWithinPartitions("partition", "offset").write.parquet(path))
    stored = records.sparkSession.read.parquet(path)
    slices = stored.groupBy(F.col("_metadata.file_name").alias("file"), "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    return sorted(([r["file"], r["partition"], r["lo"], r["hi"]] for r in slices), key=lambda s: s[1:])


def topic_table_stream(spark: SparkSession, path: str,
                       offsets_per_partition: int = 100_000) -> DataFrame:
    """Stream a stored topic table through :class:`TopicTableSource`.

    The table is first put in order, so that each input partition, of about
    ``offsets_per_partition`` records, is read from a file of its own.
    """
    # Ship the source's code with the job, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TopicTableSource)
    ordered = new_work_dir(spark, "ordered-topic")
    slices = order_topic(spark.read.parquet(path), ordered, offsets_per_partition)
    return (spark.readStream.format("topic_table").option("path", ordered)
            .option("slices", json.dumps(slices)).load())
