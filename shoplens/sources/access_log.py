"""Web-server access log: ``ip - - dd/MM/yyyy:HH:mm:ss zone METHOD url status bytes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_digits, split_all, split_dropping_trailing
from shoplens.sources.parsed import OK, Parsed

TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
_TIME_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def valid_time_field(c) -> F.Column:
    """True for a real date-time written exactly as dd/MM/yyyy:HH:mm:ss (31/02 is not)."""
    return c.rlike(_TIME_SHAPE) & F.try_to_timestamp(c, F.lit(TIME_PATTERN)).isNotNull()


def time_field_at_zone(c, zone: str = "UTC") -> F.Column:
    """The instant a dd/MM/yyyy:HH:mm:ss text names when read in ``zone``."""
    return F.make_timestamp(
        F.substring(c, 7, 4).cast("int"), F.substring(c, 4, 2).cast("int"),
        F.substring(c, 1, 2).cast("int"), F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"), F.substring(c, 18, 2).cast("decimal(8,6)"),
        F.lit(zone))


# A good line's shape: pieces 0-2 and 4-5 any text, piece 3 a dd/MM/yyyy:HH:mm:ss time and
# piece 6 (the URL) non-empty, split by single spaces; anything may follow.
_GOOD_SHAPE = (r"\A[^ ]* [^ ]* [^ ]* [0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r" [^ ]* [^ ]* [^ ]+(?: .*)?\z")


def parse_access_lines(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> Parsed:
    """Request time and URL of each access-log line, bad lines set aside.

    A good line splits on single spaces (trailing empty pieces dropped) into at least seven
    pieces, piece 3 is a real date-time and piece 6 is not empty. The zone piece is ignored:
    the time is read in ``zone``. One regular expression checks the shape, then the line is
    split once and the date checked for existence (31/02 is not a date).
    """
    staged = lines.select(F.col(line_col).alias("raw_line"),
                          F.col(line_col).rlike(_GOOD_SHAPE).alias("_shape"),
                          F.split(F.col(line_col), " ", -1).alias("_f"))
    t, url = F.get(F.col("_f"), 3), F.get(F.col("_f"), 6)
    ok = F.coalesce(F.col("_shape")
                    & F.try_to_timestamp(t, F.lit(TIME_PATTERN)).isNotNull(), F.lit(False))
    tagged = staged.select(
        ok.alias(OK), "raw_line",
        F.when(ok, time_field_at_zone(t, zone)).alias("request_time"),
        url.alias("url"),
    )
    return Parsed(tagged, ("request_time", "url"), ("raw_line",))


def read_access_log(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Request time and URL of the good access-log lines."""
    return parse_access_lines(lines, line_col, zone).good


def parse_hours(lines: DataFrame, line_col: str = "line") -> Parsed:
    """The hour of each line whose piece 3 (single-space split, trailing empty pieces
    dropped) is a real date-time; other lines are set aside. The rest of the line is not
    checked."""
    staged = lines.select(F.col(line_col).alias("raw_line"),
                          F.get(split_dropping_trailing(F.col(line_col), " "), 3).alias("_t"))
    ok = F.coalesce(valid_time_field(F.col("_t")), F.lit(False))
    tagged = staged.select(ok.alias(OK), "raw_line", F.substring("_t", 12, 2).alias("hour"))
    return Parsed(tagged, ("hour",), ("raw_line",))


def hits_per_hour(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests per two-digit hour of day as written, all days pooled; lines without a
    real time field are set aside (see :func:`parse_hours`)."""
    return parse_hours(lines, line_col).good.groupBy("hour").agg(F.count("*").alias("hits"))


def total_bytes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sum of the bytes field over lines of exactly nine pieces whose bytes are digits."""
    parts = split_dropping_trailing(F.col(line_col), " ")
    staged = lines.select(parts.alias("_f"))
    b = F.get(F.col("_f"), 8)
    counted = staged.where((F.size("_f") == 9) & is_digits(b))
    return counted.agg(F.coalesce(F.sum(b.cast("bigint")), F.lit(0)).cast("bigint").alias("total_bytes"),
                       F.count("*").alias("lines"))


def lines_of_day(lines: DataFrame, day: str = "03/03/2026", line_col: str = "line") -> DataFrame:
    """Whole lines whose time field (piece 3, all pieces kept) starts with ``day``."""
    parts = split_all(F.col(line_col), " ")
    return (lines.where((F.size(parts) >= 4) & F.get(parts, 3).startswith(day))
            .select(F.col(line_col).alias("line")))
