"""Per-partition and per-bucket operators: batch-wise transforms, row emission to external
writers, and arrays or maxima per explicit bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Apply ``fn`` to each partition's Arrow record batches (set-up once per partition).

    ``fn`` takes an iterator of ``pyarrow.RecordBatch`` and yields batches of ``schema``.
    Use it only for logic no built-in expression can state.
    """
    return df.mapInArrow(fn, schema)


def emit_rows(df: DataFrame, open_writer: Callable[[], Callable[[Row], None]],
              close: Callable[[Callable], None] | None = None) -> None:
    """Send every row to an external writer from the executors, one writer per partition
    (for example one connection per partition), never through the driver."""

    def run(rows: Iterator[Row]) -> None:
        write = open_writer()
        try:
            for row in rows:
                write(row)
        finally:
            if close is not None:
                close(write)

    df.foreachPartition(run)


def bucket_arrays(df: DataFrame, bucket: Column, order: Sequence[Column | str], value: str,
                  name: str = "values") -> DataFrame:
    """One array per bucket: the bucket's ``value`` in ``order``. A bucket is one group, so
    use this only for bounded buckets."""
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(o) if isinstance(o, str) else o
                                                     for o in order], F.col(value).alias("_v"))))
    return df.groupBy(bucket.alias("bucket")).agg(
        F.transform(entries, lambda e: e["_v"]).alias(name))


def bucket_max(df: DataFrame, bucket: Column, value: str) -> DataFrame:
    """The largest ``value`` of each bucket, and their sum in column ``total``."""
    per = df.groupBy(bucket.alias("bucket")).agg(F.max(value).alias("max"))
    return per.agg(F.sort_array(F.collect_list(F.struct("bucket", "max"))).alias("maxima"),
                   F.sum("max").alias("total"))


def slices_of(index: Column, total: Column, n: int) -> Column:
    """Bucket of zero-based row ``index`` of ``total`` rows cut into ``n`` contiguous slices,
    the way a collection of ``total`` items is sliced over ``n`` partitions."""
    return F.call_function("div", (index + 1) * F.lit(n) - 1, total).cast("int")
