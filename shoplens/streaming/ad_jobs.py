"""Streaming jobs over the ad-click topic.

All jobs take a streaming DataFrame of topic records (partition, offset, arrival_time,
value), whatever its source, parse the valid clicks, drop redelivered records, and write through
``foreachBatch`` into tables where a replayed micro-batch changes nothing.

Daily counts keep one row per key. Windowed counts and trend counts are stored as per-batch deltas and
summed when read. No job keeps an unbounded aggregation state, and no late click is ever dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import path_exists
from shoplens.sources.ad_clicks import RECORD_COLUMNS, click_day, dedupe_stream, parse_click_records
from shoplens.sources.parsed import OK
from shoplens.streaming.batch_tables import BatchTable, sum_by_key
from shoplens.streaming.offset_ranges import SeenOffsets
from shoplens.streaming.versioned_table import KeyedTable

BLACKLIST_THRESHOLD = 30


def valid_click_stream(records: DataFrame) -> DataFrame:
    """Valid clicks of a record stream, each (partition, offset) once, however late it comes."""
    parsed = parse_click_records(records)
    return dedupe_stream(parsed.tagged.where(F.col(OK)).select(*parsed.columns))


def start_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``step(batch_df, batch_id)`` as its sink.

    ``trigger`` defaults to processing everything available and then stopping.
    """
    writer = (stream.writeStream.foreachBatch(step).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def seen_offsets(checkpoint: str) -> SeenOffsets:
    """The offsets that the job with this checkpoint has received."""
    return SeenOffsets(f"{checkpoint}/seen_offsets")


def start_record_batches(records: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start a topic's records with ``step`` as their sink, which gets each of them once, however often
    or late it is delivered. Ranges of seen offsets are kept with the job's checkpoint."""
    seen = seen_offsets(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        with seen.fresh(batch.select(*RECORD_COLUMNS), batch_id) as fresh:
            step(fresh, batch_id)

    return start_batches(records, each, checkpoint, trigger)


def start_click_batches(records: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Like :func:`start_record_batches`, for the valid clicks among the records."""
    return start_record_batches(records, lambda batch, batch_id: step(parse_click_records(batch).good, batch_id),
                                checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; errors in any batch fail the call."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stop_when_requested(spark: SparkSession, query: StreamingQuery, flag_path: str,
                        poll_seconds: float = 0.5) -> None:
    """Graceful stop: wait for the stop flag to appear, finish all data received so far,
    then stop the query."""
    import time

    while not path_exists(spark, flag_path):
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        time.sleep(poll_seconds)
    query.processAllAvailable()
    query.stop()


# Daily counts per (day, area, city, ad).

DAILY_KEYS = ["dt", "area", "city", "adid"]


def daily_counts_table(path: str) -> KeyedTable:
    """One row per day, area, city and ad."""
    return KeyedTable(path, "dt string, area string, city string, adid string, count bigint", ["dt"],
                      lambda rows: sum_by_key(rows, DAILY_KEYS, "count"))


def start_daily_ad_counts(records: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running click totals per (UTC day, area, city, ad); the blacklist is not applied."""
    table = daily_counts_table(table_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.groupBy(click_day().alias("dt"), "area", "city", "adid").agg(
            F.count("*").alias("count")), batch_id)

    return start_click_batches(records, step, checkpoint, trigger)


def read_daily_ad_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current daily counts."""
    return daily_counts_table(table_path).read(spark)


# Blacklist of users who click one ad too often in a day.

ARRIVAL_KEYS = ["dt", "userid", "adid"]
ARRIVAL_COUNTS = "slot bigint, userid string, adid string, count bigint, dt string"


@dataclass(frozen=True)
class BlacklistTables:
    """The tables of the blacklist job below one folder.

    ``counts`` holds the clicks per arrival slot, day, user and ad, which is all that the rules
    need; ``bans`` the users banned so far.
    """
    counts: BatchTable
    bans: BatchTable

    @classmethod
    def at(cls, path: str) -> BlacklistTables:
        return cls(BatchTable(f"{path}/user_ad_count", partition_by=["dt"]),
                   BatchTable(f"{path}/black_list"))


def arrival_counts(clicks: DataFrame, slot_seconds: int = 3) -> DataFrame:
    """Clicks per arrival slot of ``slot_seconds``, day, user and ad."""
    slot = F.floor(F.unix_micros("arrival_time") / (slot_seconds * 1_000_000)).cast("bigint")
    return clicks.groupBy(slot.alias("slot"), "userid", "adid", click_day().alias("dt")).agg(
        F.count("*").alias("count"))


def apply_ban_rules(counts: DataFrame, threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """The stored click count per (dt, userid, adid) under the blacklist rules.

    Slots count in the order of arrival. A slot that alone reaches ``threshold`` for a key bans the
    user and is not stored; any other is added to the key's stored count and bans the user if that
    reaches the threshold. Clicks of a banned user are ignored from the next slot on.

    The rules work on all slots at once: a running sum per key finds the slot in which each user is
    banned. So the result doesn't depend on how, or in what order, the clicks were delivered.
    """
    slots = counts.groupBy("slot", *ARRIVAL_KEYS).agg(F.sum("count").alias("n"))
    so_far = Window.partitionBy(*ARRIVAL_KEYS).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    running = slots.withColumn("running", F.sum("n").over(so_far))
    banned = running.where(F.col("running") >= threshold).groupBy("userid").agg(
        F.min("slot").alias("ban_slot"))
    kept = running.join(banned, "userid", "left").where(
        (F.col("n") < threshold) & (F.col("ban_slot").isNull() | (F.col("slot") <= F.col("ban_slot"))))
    return kept.groupBy(*ARRIVAL_KEYS).agg(F.sum("n").cast("bigint").alias("count"))


def start_blacklist(records: DataFrame, state_path: str, checkpoint: str,
                    threshold: int = BLACKLIST_THRESHOLD, slot_seconds: int = 3,
                    trigger: dict | None = None) -> StreamingQuery:
    """Maintain the click counts and the blacklist from the click stream.

    Each micro-batch adds its counts, then bans the users whose clicks on one ad and day have
    reached the threshold. Only the days and keys that the batch carries are read back. A replayed
    batch finds its commit markers and changes nothing.
    """
    tables = BlacklistTables.at(state_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.bans.is_committed(spark, batch_id):
            return
        counts = arrival_counts(batch, slot_seconds).persist()
        tables.counts.write(counts, batch_id)
        touched = counts.select(*ARRIVAL_KEYS).distinct()
        days = [{"dt": r[0]} for r in touched.select("dt").distinct().collect()]
        stored = tables.counts.read_partitions(spark, days, ARRIVAL_COUNTS, upto=batch_id)
        totals = stored.join(touched, ARRIVAL_KEYS, "left_semi").groupBy(
            *ARRIVAL_KEYS).agg(F.sum("count").alias("total"))
        tables.bans.write(totals.where(F.col("total") >= threshold).select("userid").distinct(), batch_id)
        counts.unpersist()

    return start_click_batches(records, step, checkpoint, trigger)


def read_blacklist(spark: SparkSession, state_path: str) -> DataFrame:
    """Banned user ids."""
    return BlacklistTables.at(state_path).bans.read(spark, "userid string").select("userid").distinct()


def read_user_ad_counts(spark: SparkSession, state_path: str,
                        threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """Stored counts per (dt, userid, adid) under the blacklist rules."""
    return apply_ban_rules(BlacklistTables.at(state_path).counts.read(spark, ARRIVAL_COUNTS), threshold)


# Windowed counts.

def start_windowed_ad_counts(records: DataFrame, table_path: str, checkpoint: str,
                             length: str, slide: str | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Clicks per ad in event-time windows of ``length`` sliding by ``slide`` (tumbling when
    omitted), aligned to the epoch. Each batch's window counts are stored as deltas, so a
    late click is added to its window whenever it arrives."""
    table = BatchTable(table_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        # Clicks are counted per slide first, so that counts and not clicks are copied into each window.
        counts = batch.groupBy(F.window("event_time", slide or length).start.alias("slot"), "adid").agg(F.count("*").alias("clicks"))
        counts = counts.groupBy(F.window("slot", length, slide).alias("w"), "adid").agg(F.sum("clicks").alias("clicks"))
        table.write(counts.select(F.col("w.start").alias("window_start"),
                                  F.col("w.end").alias("window_end"), "adid", "clicks"), batch_id)

    return start_click_batches(records, step, checkpoint, trigger)


def read_windowed_ad_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Clicks per (window, ad): the committed deltas summed."""
    rows = BatchTable(table_path).read(
        spark, "window_start timestamp, window_end timestamp, adid string, clicks bigint")
    return sum_by_key(rows, ["window_start", "window_end", "adid"], "clicks")


def start_batch_ad_counts(records: DataFrame, table_path: str, checkpoint: str,
                          batch_seconds: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Click counts per ad for each arrival batch of ``batch_seconds``, no state carried."""
    table = BatchTable(table_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        w = F.window("arrival_time", f"{batch_seconds} seconds")
        counts = batch.groupBy(w.start.alias("batch_start"), "adid").agg(
            F.count("*").alias("clicks"))
        table.write(counts, batch_id)

    return start_click_batches(records, step, checkpoint, trigger)


def read_batch_ad_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Clicks per (arrival batch, ad) over all committed batches."""
    rows = BatchTable(table_path).read(spark, "batch_start timestamp, adid string, clicks bigint")
    return sum_by_key(rows, ["batch_start", "adid"], "clicks")


def start_running_ad_count(records: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running total per ad kept in the stream's state store (restored from the
    checkpoint after a restart); every batch writes the totals of all ads seen so far."""
    table = BatchTable(table_path)
    totals = valid_click_stream(records).groupBy("adid").agg(F.count("*").alias("total"))

    def step(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return start_batches(totals, step, checkpoint, trigger, output_mode="complete")


def read_running_ad_count(spark: SparkSession, table_path: str) -> DataFrame:
    """Totals as written by the latest batch."""
    table = BatchTable(table_path)
    last = table.last_committed(spark)
    return table.read_batch(spark, -1 if last is None else last, "adid string, total bigint")


# Click trend: the last minute of clicks in 10-second buckets, every 10 seconds.



TREND_KEYS = ["window_start", "window_end", "bucket_time"]


def trend_counts(clicks: DataFrame, length: str = "60 seconds", slide: str = "10 seconds",
                 bucket_seconds: int = 10) -> DataFrame:
    """Clicks per (arrival-time window, click-time bucket). Windows use the arrival clock,
    buckets the click's own time, so a late click shows under its old bucket."""
    bucket = F.timestamp_millis(F.floor(F.col("ts_ms") / (bucket_seconds * 1000)).cast("bigint")
                                * (bucket_seconds * 1000))
    # Clicks are counted per slide first, so that counts and not clicks are copied into each window.
    slots = clicks.groupBy(F.window("arrival_time", slide).start.alias("slot"), bucket.alias("bucket_time")).agg(
        F.count("*").alias("clicks"))
    return slots.groupBy(F.window("slot", length, slide).alias("w"), "bucket_time").agg(
        F.sum("clicks").alias("clicks")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "bucket_time", "clicks")


def trend_json(rows: DataFrame) -> DataFrame:
    """One row, ``json``: the rows as a JSON array of {xtime: 'mm:ss', yval: clicks}, sorted
    by bucket time (not by text, since minutes wrap every hour)."""
    seconds = F.floor(F.unix_micros("bucket_time") / 1_000_000)
    # Minute and second of the UTC time, computed from epoch seconds (zone-free).
    xtime = F.format_string("%02d:%02d", (F.floor(seconds / 60) % 60).cast("int"),
                            (seconds % 60).cast("int"))
    entries = F.sort_array(F.collect_list(F.struct(
        "bucket_time", xtime.alias("xtime"),
        F.col("clicks").cast("string").alias("yval"))))
    return rows.agg(F.to_json(F.transform(entries, lambda e: F.struct(
        e["xtime"].alias("xtime"), e["yval"].alias("yval")))).alias("json"))


def start_click_trend(records: DataFrame, table_path: str, snapshot_path: str,
                      checkpoint: str, slide_seconds: int = 10, length_seconds: int = 60,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep trend counts per batch and overwrite the snapshot file of the last window (the
    one ending at the first slide boundary after the latest arrival) each trigger.

    Trend rows are stored by the hour of their window end, so the snapshot reads one hour's
    folder; the latest arrival is carried from batch to batch in a one-row table. Neither
    read grows with the stream's history.
    """
    table = BatchTable(table_path, partition_by=["window_hour"])
    marks = BatchTable(f"{table_path}_latest")
    slide_us = slide_seconds * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("arrival_time", "ts_ms").persist()
        counts = trend_counts(batch, f"{length_seconds} seconds", f"{slide_seconds} seconds")
        # Partition by hours since the epoch of the window end (zone-free).
        hour_of_end = F.floor(F.unix_micros("window_end") / 3_600_000_000).cast("bigint")
        table.write(counts.withColumn("window_hour", hour_of_end), batch_id)
        # The latest arrival so far: this batch's, or the one carried by the previous batch.
        # Times travel to the driver as epoch microseconds, free of any time zone.
        newest = batch.agg(F.max(F.unix_micros("arrival_time"))).first()[0]
        previous = marks.read_batch(spark, batch_id - 1, "latest_us bigint").first()
        candidates = [t for t in (newest, previous[0] if previous else None) if t is not None]
        batch.unpersist()
        if not candidates:
            return
        latest_us = max(candidates)
        marks.write(spark.createDataFrame([(latest_us,)], "latest_us bigint"), batch_id)
        end_us = (latest_us // slide_us + 1) * slide_us
        rows = table.read_partitions(
            spark, [{"window_hour": str(end_us // 3_600_000_000)}],
            "window_start timestamp, window_end timestamp, bucket_time timestamp, clicks bigint, "
            "window_hour bigint", upto=batch_id)
        current = sum_by_key(rows.where(F.col("window_end") == F.timestamp_micros(F.lit(end_us))),
                             TREND_KEYS, "clicks")
        trend_json(current).coalesce(1).write.mode("overwrite").text(snapshot_path)

    return start_click_batches(records, step, checkpoint, trigger)


def read_click_trend(spark: SparkSession, table_path: str) -> DataFrame:
    """Clicks per (arrival window, click bucket): the committed deltas summed."""
    rows = BatchTable(table_path, partition_by=["window_hour"]).read(
        spark, "window_start timestamp, window_end timestamp, bucket_time timestamp, clicks bigint, "
               "window_hour bigint")
    return sum_by_key(rows, TREND_KEYS, "clicks")


def read_trend_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The snapshot file's JSON text (without the text writer's final line break)."""
    return spark.read.text(snapshot_path, wholetext=True).select(
        F.regexp_replace("value", r"\n\z", "").alias("json"))


# Landing and publishing topic records.

def start_topic_ingest(records: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land every record, unparsed, once per (partition, offset), into a landing table."""
    return start_record_batches(records, BatchTable(table_path).write, checkpoint, trigger)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed topic records of all committed batches."""
    return BatchTable(table_path).read(
        spark, "partition int, offset bigint, arrival_time timestamp, value string").drop("batch_id")


def click_messages(clicks: DataFrame) -> DataFrame:
    """Keyless topic messages: ts_ms, area, city, userid and adid joined by single spaces."""
    return clicks.select(F.lit(None).cast("string").alias("key"),
                         F.concat_ws(" ", F.col("ts_ms").cast("string"), "area", "city",
                                     "userid", "adid").alias("value"))


def start_click_publish(records: DataFrame, checkpoint: str, kafka_servers: str | None = None,
                        topic: str | None = None, file_path: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish parsed clicks as text messages to Kafka, or to a Parquet folder of
    (key, value) records standing in for the topic."""
    messages = click_messages(valid_click_stream(records))
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if kafka_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("topic", topic))
    else:
        writer = writer.format("parquet").option("path", file_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_console(stream: DataFrame, checkpoint: str, output_mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's rows on the console (for watching a job, not for storage)."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
