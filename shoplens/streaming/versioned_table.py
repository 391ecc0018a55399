"""Tables that are changed while they are read: parts that never change, and numbered lists of those
that make up the table.

Layout: ``<path>/parts/<name>/`` holds rows as Parquet, ``<path>/versions/<n>`` the parts of version n.
A change writes new parts first and then the next list, which is the only step that readers notice.
If another writer was faster, the change is made again on that writer's version. Lists tell which batch
was stored last, so a replayed batch changes nothing.

Replaced parts are removed some versions later, by the writer that made them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import file_system

# Versions whose parts stay readable.
KEPT_VERSIONS = 3
BUCKETS = 16
# So many parts of one level are merged into one of the next.
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class Version:
    """Parts by name with what is known of them, and the last stored batch."""
    number: int = 0
    batch: int = -1
    parts: dict[str, dict] = field(default_factory=dict)


class VersionedTable:
    """A table of columns ``schema`` (DDL) below ``path``."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path.rstrip("/"), schema
        self._made: dict[str, int] = {}

    def _numbers(self, spark: SparkSession) -> list[int]:
        fs, folder = file_system(spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def version(self, spark: SparkSession, before_batch: int | None = None) -> Version:
        """The latest version, or the latest one without ``before_batch`` and later batches."""
        for number in self._numbers(spark):
            fs, file = file_system(spark, f"{self.path}/versions/{number}")
            stream = fs.open(file)
            try:
                found = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
            if before_batch is None or found["batch"] < before_batch:
                return Version(number, found["batch"], found["parts"])
        return Version()

    def read(self, spark: SparkSession, version: Version | None = None, parts: Sequence[str] | None = None) -> DataFrame:
        """Rows of a version (the latest one if omitted), or of some of its parts."""
        parts = list((version or self.version(spark)).parts if parts is None else parts)
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/{p}" for p in parts])

    def _publish(self, spark: SparkSession, version: Version) -> bool:
        """Store the list of a version; False if its number is taken."""
        jvm = spark.sparkContext._jvm
        fs, draft = file_system(spark, f"{self.path}/drafts/{uuid.uuid4().hex}")
        _, target = file_system(spark, f"{self.path}/versions/{version.number}")
        stream = fs.create(draft)
        stream.write(json.dumps({"batch": version.batch, "parts": version.parts}).encode())
        stream.close()
        fs.mkdirs(target.getParent())
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            fs.delete(draft, False)
            return False
        return True

    def change(self, spark: SparkSession, step: Callable[[Version], tuple[int, dict[str, dict], Sequence[str]] | None]) -> None:
        """Publish the next version. ``step`` gets the latest one and returns the last stored batch, parts
        to add and names of those to leave out, or None if there is nothing to do."""
        while True:
            current = self.version(spark)
            result = step(current)
            if result is None:
                return
            batch, added, dropped = result
            parts = {n: i for n, i in current.parts.items() if n not in dropped} | added
            if self._publish(spark, Version(current.number + 1, batch, parts)):
                for name in {n.split("/")[0] for n in added}:
                    self._made[name] = current.number + 1
                self._remove_old(spark, current.number + 1)
                return

    def _remove_old(self, spark: SparkSession, number: int) -> None:
        """Remove parts made by this writer that none of the last versions holds."""
        recent = [self._list(spark, n) for n in range(max(1, number - KEPT_VERSIONS + 1), number + 1)]
        held = {p.split("/")[0] for parts in recent for p in parts}
        for name in [n for n, made in self._made.items() if n not in held and made < number]:
            fs, folder = file_system(spark, f"{self.path}/parts/{name}")
            fs.delete(folder, True)
            del self._made[name]

    def _list(self, spark: SparkSession, number: int) -> list[str]:
        fs, file = file_system(spark, f"{self.path}/versions/{number}")
        stream = fs.open(file)
        try:
            return list(json.loads(bytes(stream.readAllBytes()))["parts"])
        finally:
            stream.close()

    def _new_part(self) -> str:
        return uuid.uuid4().hex


class KeyedTable(VersionedTable):
    """One row per key, kept in buckets by some of the key columns; a batch rewrites the buckets that it
    touches, so reading costs the same after any number of batches."""

    def __init__(self, path: str, schema: str, bucket_by: Sequence[str], combine: Callable[[DataFrame], DataFrame],
                 buckets: int = BUCKETS):
        super().__init__(path, schema)
        self.bucket_by, self.combine, self.buckets = list(bucket_by), combine, buckets

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows into those stored; ``combine`` makes one row of all with the same key."""
        spark = rows.sparkSession
        bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")
        rows = rows.persist()
        touched = {str(r[0]) for r in rows.select(bucket).distinct().collect()}

        def step(current: Version) -> tuple[int, dict[str, dict], Sequence[str]] | None:
            if current.batch >= batch_id:
                return None
            old = [n for n, info in current.parts.items() if info["bucket"] in touched]
            part = self._new_part()
            merged = self.combine(self.read(spark, parts=old).unionByName(rows))
            if touched:
                merged.withColumn("_bucket", bucket).write.partitionBy("_bucket").parquet(f"{self.path}/parts/{part}")
            return batch_id, {f"{part}/_bucket={b}": {"bucket": b} for b in touched}, old

        self.change(spark, step)
        rows.unpersist()


class MergedBatches(VersionedTable):
    """Rows appended batch by batch; small parts are merged while the table is written and read."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, unless they are stored already."""
        spark = rows.sparkSession
        if self.version(spark).batch >= batch_id:
            return
        part = self._new_part()
        rows.write.parquet(f"{self.path}/parts/{part}")
        self.change(spark, lambda v: None if v.batch >= batch_id else (batch_id, {part: {"level": 0}}, []))

    def merge(self, spark: SparkSession, at_once: int = MERGED_AT_ONCE) -> None:
        """Merge parts level by level until each has fewer than ``at_once``. A part is rewritten once per
        level, and the number of parts grows with the logarithm of the number of batches."""
        while True:
            levels: dict[int, list[str]] = {}
            for name, info in self.version(spark).parts.items():
                levels.setdefault(info["level"], []).append(name)
            full = min((n for n, names in levels.items() if len(names) >= at_once), default=None)
            if full is None:
                return
            old, part = levels[full], self._new_part()
            self.read(spark, parts=old).hint("rebalance").write.parquet(f"{self.path}/parts/{part}")
            # If another merge took some of these parts, this one is dropped.
            self.change(spark, lambda v: (v.batch, {part: {"level": full + 1}}, old) if set(old) <= set(v.parts) else None)
