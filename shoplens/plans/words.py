"""Word counts over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import split_dropping_trailing
from shoplens.sources.tables import load_table


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per word: the value split on single spaces, Java-style (inner and leading
    empty pieces are words, trailing ones are dropped). No trimming, case folding or
    normalization."""
    return lines.select(F.explode(split_dropping_trailing(F.col(value_col), " ")).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each word over all lines (map-side partial counts, one shuffle)."""
    return words(lines, value_col).groupBy("word").agg(F.count("*").alias("count"))


def word_count_map(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All word counts gathered into one map from word to count, in one row.

    The counts are aggregated in parallel first; only the final (word, count) pairs, one per
    distinct word, are merged into the map.
    """
    counts = word_count(lines, value_col)
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("word", "count")))
                      .alias("counts"))


def pair_lines(counts: DataFrame) -> DataFrame:
    """Word counts as '(word,count)' text lines."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("line"))


def run_word_count(spark: SparkSession, input_dir: str) -> DataFrame:
    return word_count(load_table(spark, input_dir, "text_lines"))


def run_word_count_map(spark: SparkSession, input_dir: str) -> DataFrame:
    return word_count_map(load_table(spark, input_dir, "text_lines"))
