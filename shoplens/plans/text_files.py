"""Analyses over lines of text files: per-file arrays and lengths, search, slicing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ordering import contiguous_bucket, take_ordered, with_row_index
from shoplens.sources.tables import load_table

LINE_ORDER = ["file_path", "line_no"]


def _lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, "text_lines")


def file_line_arrays(lines: DataFrame) -> DataFrame:
    """Each file's lines in line order as one array."""
    return lines.groupBy("file_path").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("line_no", "value"))),
                    lambda s: s["value"]).alias("lines"))


def file_max_line_length(lines: DataFrame) -> DataFrame:
    """Longest line per file in code points (Spark's ``length`` counts code points)."""
    return lines.groupBy("file_path").agg(F.max(F.length("value")).cast("int").alias("max_length"))


def search_text(lines: DataFrame, query: str = "qui") -> DataFrame:
    """Lines containing ``query`` as a case-sensitive substring (pushed to the scan as a
    string-contains filter)."""
    return lines.where(F.col("value").contains(query)).select("file_path", "line_no", "value")


def first_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in (file path, line number) order."""
    return take_ordered(lines.select("file_path", "line_no", "value"), LINE_ORDER, n)


def tag_bucket(lines: DataFrame, n: int = 4) -> DataFrame:
    """Each line's slice number when the ordered lines are cut into ``n`` contiguous slices."""
    numbered = with_row_index(lines.select(*LINE_ORDER), LINE_ORDER, "_i", start=0,
                              total_col="_total")
    return numbered.select(*LINE_ORDER,
                           contiguous_bucket(F.col("_i"), F.col("_total"), n).alias("bucket"))


def select_bucket(lines: DataFrame, bucket: int = 1, n: int = 4) -> DataFrame:
    """The lines of slice ``bucket`` when the ordered lines are cut into ``n`` contiguous slices."""
    numbered = with_row_index(lines.select(*LINE_ORDER, "value"), LINE_ORDER, "_i", start=0,
                              total_col="_total")
    return numbered.where(contiguous_bucket(F.col("_i"), F.col("_total"), n) == bucket).select(
        *LINE_ORDER, "value")


def run_file_line_arrays(spark, input_dir):
    return file_line_arrays(_lines(spark, input_dir))


def run_file_max_line_length(spark, input_dir):
    return file_max_line_length(_lines(spark, input_dir))


def run_search_text(spark, input_dir, query="qui"):
    return search_text(_lines(spark, input_dir), query)


def run_first_lines(spark, input_dir):
    return first_lines(_lines(spark, input_dir))


def run_tag_bucket(spark, input_dir):
    return tag_bucket(_lines(spark, input_dir))


def run_select_bucket(spark, input_dir):
    return select_bucket(_lines(spark, input_dir))
