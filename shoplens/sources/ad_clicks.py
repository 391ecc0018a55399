"""Ad-click records from the message topic: ``ts area city userid adid`` in one text value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import AD_CLICK_NAMES
from shoplens.sources.parsed import OK, Parsed

RECORD_COLUMNS = ("partition", "offset", "arrival_time", "value")


# A valid value: five non-empty fields split by single spaces, ts, userid and adid made of
# digits; trailing spaces (trailing empty pieces) are allowed.
# The last millisecond that a timestamp can hold.
LAST_MS = 9_223_372_036_854_775
VALID_VALUE = r"\A[0-9]+ [^ ]+ [^ ]+ [0-9]+ [0-9]+ *\z"


def parse_click_records(records: DataFrame) -> Parsed:
    """Tag each topic record as a valid click or a bad record.

    A valid value splits on single spaces (trailing empty pieces dropped) into exactly five
    non-empty fields, with ts, userid and adid decimal digits and ts a time that a timestamp can hold.
    One regular expression checks the shape; the value is then split once. Bad records keep
    partition, offset, arrival time and value. No de-duplication here.
    """
    staged = records.select(*RECORD_COLUMNS,
                            F.col("value").rlike(VALID_VALUE).alias("_shape"),
                            F.split(F.col("value"), " ", -1).alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(5)]
    ts_ms = f[0].try_cast("bigint")
    ts_ms = F.when(ts_ms <= LAST_MS, ts_ms)
    ok = F.coalesce(F.col("_shape") & ts_ms.isNotNull(), F.lit(False))
    tagged = staged.select(
        ok.alias(OK),
        "partition", "offset", "arrival_time", "value",
        ts_ms.alias("ts_ms"),
        F.timestamp_millis(ts_ms).alias("event_time"),
        f[1].alias("area"), f[2].alias("city"), f[3].alias("userid"), f[4].alias("adid"),
    )
    return Parsed(tagged, tuple(AD_CLICK_NAMES), RECORD_COLUMNS)


def parse_delivered(records: DataFrame) -> Parsed:
    """Parse a batch of topic records, a redelivered record counted once.

    Copies of a record are equal in all columns, so they are removed before parsing, by a hash
    aggregation without sorting.
    """
    return parse_click_records(records.select(*RECORD_COLUMNS).distinct())


def read_ad_clicks(records: DataFrame) -> DataFrame:
    """Valid clicks of a batch of topic records (see :func:`parse_delivered`)."""
    return parse_delivered(records).good


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Streaming de-duplication of redelivered records by (partition, offset).

    The stream's state store keeps the key of every record seen. A time limit would bound it, but
    also drop every record of a partition that lags behind the others.
    """
    return records.dropDuplicates(["partition", "offset"])


def click_day(c: str = "ts_ms"):
    """UTC day of an epoch-millisecond time as ``yyyy-MM-dd``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.col(c) / 86_400_000).cast("int")).cast("string")
