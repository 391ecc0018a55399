"""Landing of the shop's raw logs: clean typed tables, and what was accepted and rejected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir
from shoplens.sources.access_log import parse_access_lines
from shoplens.sources.actions import parse_action_lines
from shoplens.sources.ad_clicks import parse_delivered
from shoplens.sources.parsed import Parsed
from shoplens.sources.profiles import parse_profile_lines
from shoplens.sources.tables import load_table

# How each log is parsed. What a parser passes over is skipped: empty profile lines and redelivered records.
PARSERS: dict[str, Callable[[DataFrame], Parsed]] = {
    "action_log": parse_action_lines,
    "access_log": parse_access_lines,
    "ad_click_stream": parse_delivered,
    "user_json": parse_profile_lines,
}


def land_raw_logs(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Store every record of the raw logs and count them by class.

    Each source becomes a table ``<out_dir>/<source>`` of typed rows below ``part=good`` and of bad
    records with their text below ``part=quarantine``, written in one pass; ``Parsed.read`` reads either.
    One row per source: ``records``, of which ``good``, ``bad`` and ``skipped``.
    """
    report = []
    for source, parse in PARSERS.items():
        records = load_table(spark, input_dir, source)
        path = f"{out_dir.rstrip('/')}/{source}"
        parse(records).write(path)
        good, bad = spark.read.schema("part string").parquet(path).agg(
            *[F.count_if(F.col("part") == part) for part in ("good", "quarantine")]).first()
        total = records.count()
        report.append((source, total, good, bad, total - good - bad))
    return spark.createDataFrame(report, "source string, records bigint, good bigint, bad bigint, skipped bigint")


def run_land_raw_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    return land_raw_logs(spark, input_dir, new_work_dir(spark, "landed"))
