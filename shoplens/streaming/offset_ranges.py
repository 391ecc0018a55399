"""Which records of a topic have been seen, kept as ranges of offsets instead of single records.

Neighbouring ranges merge as soon as the gap between them closes, so what is kept grows with the gaps of
a topic and not with its records, however late a record comes. Every record is passed on exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.streaming.versioned_table import KeyedTable

RANGES = "partition int, first_offset bigint, last_offset bigint, redelivered bigint"
# Offsets are dealt to tasks by blocks of so many: few enough that a long batch is spread over all tasks.
BLOCK = 1 << 17


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch; their redeliveries add up."""
    before = Window.partitionBy("partition").orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True))
    numbered = ranges.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(so_far))
    return numbered.groupBy("partition", "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("redelivered").alias("redelivered")).drop("_run")


def mark_seen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``_seen`` to records: whether their offset lies in a range, or an equal record stands before."""
    blocked = records.withColumn("_block", F.expr(f"offset div {BLOCK}"))
    blocks = blocked.select("partition", "_block").distinct()
    # Ranges are cut at the borders of those blocks that the records touch.
    cut = ranges.join(blocks, "partition").where(
        f"first_offset div {BLOCK} <= _block and last_offset div {BLOCK} >= _block").select(
        "partition", "_block", F.greatest("first_offset", F.col("_block") * BLOCK).alias("offset"), F.col("last_offset").alias("_last"))
    both = blocked.withColumn("_last", F.lit(None).cast("long")).unionByName(cut, allowMissingColumns=True)
    order = Window.partitionBy("partition", "_block").orderBy("offset", F.col("_last").isNull())
    seen = F.coalesce(F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, 0)) >= F.col("offset"), F.lit(False))
    again = F.coalesce(F.lag("offset").over(order) == F.col("offset"), F.lit(False))
    return both.withColumn("_seen", seen | again).where("_last is null").drop("_block", "_last")


def ranges_of(marked: DataFrame) -> DataFrame:
    """The ranges that marked records make up."""
    offsets = marked.groupBy("partition", "offset", F.expr(f"offset div {BLOCK}").alias("_block")).agg(
        F.count_if("_seen").alias("redelivered"))
    order = Window.partitionBy("partition", "_block").orderBy("offset")
    return offsets.withColumn("_start", F.col("offset") - F.row_number().over(order)).groupBy("partition", "_block", "_start").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum("redelivered").alias("redelivered")).drop("_block", "_start")


class SeenOffsets:
    """The seen ranges of a topic, stored below ``path``."""

    def __init__(self, path: str):
        self.table = KeyedTable(path, RANGES, ["partition"], merge_ranges)

    @contextmanager
    def fresh(self, records: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The batch's records that no earlier batch had, each once.

        They follow from the ranges before the batch, so a replayed batch gives the same records.
        """
        spark = records.sparkSession
        known = self.table.read(spark, self.table.version(spark, before_batch=batch_id))
        marked = mark_seen(records, known).persist()
        self.table.update(ranges_of(marked), batch_id)
        try:
            yield marked.where("not _seen").drop("_seen")
        finally:
            marked.unpersist()

    def runs(self, spark: SparkSession) -> DataFrame:
        """Runs of received offsets: ``partition``, ``first_offset``, ``last_offset``, ``redelivered`` and
        ``missing_before``, the offsets missing between a run and the one before it."""
        before = F.lag("last_offset").over(Window.partitionBy("partition").orderBy("first_offset"))
        return self.table.read(spark).withColumn("missing_before", F.col("first_offset") - before - 1)
