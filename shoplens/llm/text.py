"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space; everything between them is a word.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def occurrences(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` belong to the regular-expression class."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def computed_once(df: DataFrame, plain: Sequence[str], costly: Sequence[str]) -> DataFrame:
    """Select the columns so that later filters on ``costly`` ones don't compute them again.

    The optimizer moves a filter below a projection by copying the projected expressions into
    it. It can't do so through a generator, which here yields exactly one row for each input row.
    """
    return df.select(*plain, F.inline(F.array(F.struct(*costly))))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of a frame of short rows if it has at most ``max_rows``; beyond that the
    join shuffles. The frame should be stored already, since it is counted here."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often the result names it."""
    return F.transform(F.array(value), result)[0]
