"""The result of parsing raw lines: good rows, bad lines set aside, and their counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "_ok"


@dataclass(frozen=True)
class Parsed:
    """Good rows and quarantined bad input, both lazy views of one tagged plan.

    ``tagged`` holds every input row with the parsed columns, the raw input columns and a
    boolean ``_ok``; ``good`` and ``bad`` are its two halves. Writing ``tagged`` partitioned
    by ``_ok`` stores both halves in a single pass.
    """

    tagged: DataFrame
    columns: tuple[str, ...]
    raw_columns: tuple[str, ...]

    @property
    def good(self) -> DataFrame:
        return self.tagged.where(F.col(OK)).select(*self.columns)

    @property
    def bad(self) -> DataFrame:
        return self.tagged.where(~F.col(OK)).select(*self.raw_columns)

    def write(self, out_dir: str, tagged: DataFrame | None = None) -> None:
        """Store good rows under ``<out_dir>/part=good`` and bad input under
        ``<out_dir>/part=quarantine`` in one pass over the input. ``tagged`` may replace
        the tagged plan, for example one carrying observed metrics. Raw text is kept for bad input."""
        source = self.tagged if tagged is None else tagged
        raw = [c if c in self.columns else F.when(~F.col(OK), F.col(c)).alias(c) for c in self.raw_columns]
        (source.select(F.when(F.col(OK), "good").otherwise("quarantine").alias("part"), *raw,
                       *[c for c in self.columns if c not in self.raw_columns])
         .write.partitionBy("part").parquet(out_dir))

    def stored(self, out_dir: str) -> DataFrame:
        """:meth:`write` all input and return the good rows as stored."""
        self.write(out_dir)
        return self.read(out_dir)

    def read(self, out_dir: str, part: str = "good") -> DataFrame:
        """Rows that :meth:`write` has stored: good rows, or bad input for ``quarantine``."""
        names = [*self.raw_columns, *[c for c in self.columns if c not in self.raw_columns]]
        schema = self.tagged.select(*names, F.lit("").alias("part")).schema
        rows = self.tagged.sparkSession.read.schema(schema).parquet(out_dir).where(F.col("part") == part)
        return rows.select(*(self.columns if part == "good" else self.raw_columns))

    def counts(self) -> DataFrame:
        """One row: good and bad, the numbers of good rows and bad inputs."""
        return self.tagged.agg(
            F.count_if(F.col(OK)).alias("good"),
            F.count_if(~F.col(OK)).alias("bad"),
        )
