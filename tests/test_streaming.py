"""Streaming jobs on small topic files built by the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.schemas import TOPIC_RECORD_SCHEMA
from shoplens.streaming import ad_jobs, sources
from shoplens.streaming.batch_tables import BatchTable

DAY = dt.datetime(2026, 3, 2)
MS = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def clicks(spark, rows):
    """rows: (arrival seconds after DAY, click ms after DAY, user, ad)."""
    data = [(DAY + dt.timedelta(seconds=a), MS + t, u, ad) for a, t, u, ad in rows]
    return spark.createDataFrame(data, "arrival_time timestamp, ts_ms bigint, userid string, adid string")


def run_rules(spark, deliveries):
    """Stored counts after the deliveries, whose slots are counted separately."""
    counts = [ad_jobs.arrival_counts(clicks(spark, rows)) for rows in deliveries]
    union = counts[0]
    for more in counts[1:]:
        union = union.unionByName(more)
    return {(r["dt"], r["userid"], r["adid"]): r["count"] for r in ad_jobs.apply_ban_rules(union).collect()}


def test_ban_on_running_total(spark):
    b1 = [(10, 1000 * i, "u", "1") for i in range(29)]
    b2 = [(20, 1000 * i, "u", "1") for i in range(2)]
    b3 = [(30, 1000 * i, "u", "1") for i in range(5)]
    want = {("2026-03-02", "u", "1"): 31}
    # The third slot comes after the ban. Deliveries in any order and size give the same counts.
    for deliveries in ([b1, b2, b3], [b1 + b2 + b3], [b3, b2, b1[15:], b1[:15]]):
        assert run_rules(spark, deliveries) == want


def test_slot_of_threshold_is_not_stored(spark):
    slot = [(10, 1000 * i, "u", "1") for i in range(30)]
    assert run_rules(spark, [slot]) == run_rules(spark, [slot[:15], slot[15:]]) == {}


def test_days_are_separate(spark):
    before = [(10, -1000 * (i + 1), "u", "1") for i in range(29)]
    after = [(10, 1000 * i, "u", "1") for i in range(29)]
    assert run_rules(spark, [before + after]) == {("2026-03-01", "u", "1"): 29, ("2026-03-02", "u", "1"): 29}


def test_replayed_batch_changes_nothing(spark, scratch):
    table = BatchTable(f"{scratch}/t")
    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    table.write(df, 0)
    table.write(df, 0)
    table.write(df, 1)
    assert table.read(spark).count() == 2
    assert table.read(spark, before=1).count() == 1


def test_trend_json_sorts_by_time_not_text(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 1, 0, 0), 1), (dt.datetime(2026, 3, 2, 0, 59, 50), 3)],
        "bucket_time timestamp, clicks bigint")
    got = ad_jobs.trend_json(rows).first()["json"]
    assert got == '[{"xtime":"59:50","yval":"3"},{"xtime":"00:00","yval":"1"}]'


def write_topic_file(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(folder)


def topic_rows(start_offset, n, minute):
    # Made-up click records for the test; one is delivered twice and one is damaged.
    out = []
    for i in range(n):
        t = DAY + dt.timedelta(minutes=minute, seconds=i)
        out.append((start_offset + i, 0, t, f"{MS + minute * 60000 + i * 1000} North C1 {i % 3} {i % 2}"))
    out.append(out[0])
    out.append((start_offset + n, 0, DAY + dt.timedelta(minutes=minute), "bad  record"))
    return out


def test_daily_counts_resume_and_match_batch(spark, scratch):
    write_topic_file(spark, f"{scratch}/topic/s0", topic_rows(0, 20, 1))
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_daily_ad_counts(records, f"{scratch}/table", f"{scratch}/ckpt"))
    first = {tuple(r)[:4]: r["count"] for r in ad_jobs.read_daily_ad_counts(spark, f"{scratch}/table").collect()}
    assert first == {("2026-03-02", "North", "C1", "0"): 10, ("2026-03-02", "North", "C1", "1"): 10}
    write_topic_file(spark, f"{scratch}/topic/s1", topic_rows(100, 10, 5))
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_daily_ad_counts(records, f"{scratch}/table", f"{scratch}/ckpt"))
    final = {tuple(r)[:4]: r["count"] for r in ad_jobs.read_daily_ad_counts(spark, f"{scratch}/table").collect()}
    assert final == {("2026-03-02", "North", "C1", "0"): 15, ("2026-03-02", "North", "C1", "1"): 15}


def test_blacklist_stream(spark, scratch):
    write_topic_file(spark, f"{scratch}/topic/s0", topic_rows(0, 70, 1))
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_blacklist(records, f"{scratch}/state", f"{scratch}/ckpt"))
    banned = {r["userid"] for r in ad_jobs.read_blacklist(spark, f"{scratch}/state").collect()}
    # Users 0, 1 and 2 each click ads 0 and 1; no (user, ad) pair reaches 30 in 70 clicks.
    assert banned == set()
    counts = ad_jobs.read_user_ad_counts(spark, f"{scratch}/state").agg(F.sum("count")).first()[0]
    assert counts == 70


def click_record(offset, arrival_s, click_ms, user, ad):
    # Made-up click record for the test.
    return (offset, 0, DAY + dt.timedelta(seconds=arrival_s), f"{MS + click_ms} North C1 {user} {ad}")


def test_stateful_rules_match_the_batch_rules(spark, scratch):
    rows = ([click_record(i, 10, 1000 * i, "11", "1") for i in range(29)]
            + [click_record(100 + i, 20, 1000 * i, "11", "1") for i in range(2)]
            + [click_record(200 + i, 30, 1000 * i, "11", "1") for i in range(5)]
            + [click_record(300 + i, 10, 1000 * i, "12", "2") for i in range(30)]
            + [click_record(400 + i, 40, 1000 * i, "12", "3") for i in range(3)]
            + [click_record(500 + i, 10, -1000 * (i + 1), "13", "1") for i in range(29)]
            + [click_record(600 + i, 11, 1000 * i, "13", "1") for i in range(29)])
    # Two deliveries in arrival order, each holding whole 3-second arrival batches.
    first = DAY + dt.timedelta(seconds=15)
    write_topic_file(spark, f"{scratch}/topic/s0", [r for r in rows if r[2] < first])
    write_topic_file(spark, f"{scratch}/topic/s1", [r for r in rows if r[2] >= first])
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_blacklist(records, f"{scratch}/state", f"{scratch}/ckpt"))
    banned = {r["userid"] for r in ad_jobs.read_blacklist(spark, f"{scratch}/state").collect()}
    counts = {(r["dt"], r["userid"], r["adid"]): r["count"]
              for r in ad_jobs.read_user_ad_counts(spark, f"{scratch}/state").collect()}
    assert banned == {"11", "12"}
    assert counts == {("2026-03-02", "11", "1"): 31, ("2026-03-01", "13", "1"): 29,
                      ("2026-03-02", "13", "1"): 29}


def test_partial_batch_is_rewritten(spark, scratch):
    table = BatchTable(f"{scratch}/t", partition_by=["k"])
    stale = spark.createDataFrame([("a", 9, 3)], "k string, n bigint, batch_id bigint")
    # Rows of an attempt that failed before its commit marker.
    stale.write.partitionBy("k", "batch_id").parquet(table.data_path)
    assert table.read(spark, "n bigint, k string").count() == 0
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint"), 3)
    got = sorted(tuple(r) for r in table.read(spark, "n bigint, k string").select("k", "n").collect())
    assert got == [("a", 1), ("b", 2)]


def test_late_click_still_counts_in_its_window(spark, scratch):
    # Made-up click records for the test: the second delivery holds a click from 25
    # minutes before its arrival.
    on_time = [click_record(0, 100, 100_000, "11", "1"), click_record(1, 101, 101_000, "12", "1")]
    late = [click_record(2, 1600, 101_500, "13", "1"), click_record(3, 1600, 1_600_000, "14", "2")]
    write_topic_file(spark, f"{scratch}/topic/s0", on_time)
    write_topic_file(spark, f"{scratch}/topic/s1", late)
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_windowed_ad_counts(records, f"{scratch}/w", f"{scratch}/ckpt",
                                                        "6 seconds"))
    got = {(r["window_start"], r["adid"]): r["clicks"]
           for r in ad_jobs.read_windowed_ad_counts(spark, f"{scratch}/w").collect()}
    assert got[(DAY + dt.timedelta(seconds=96), "1")] == 3
    assert got[(DAY + dt.timedelta(seconds=1596), "2")] == 1


def test_lagging_partition_loses_no_click(spark, scratch):
    # Made-up click records: the second and third deliveries arrived up to 50 minutes earlier.
    for part, minute in ((0, 60), (1, 30), (2, 10)):
        rows = [(i, part, DAY + dt.timedelta(minutes=minute), f"{MS + i} North C1 1 1") for i in range(5)]
        write_topic_file(spark, f"{scratch}/topic/s{part}", rows + rows[:1])
    records = lambda: sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_daily_ad_counts(records(), f"{scratch}/d", f"{scratch}/c1"))
    ad_jobs.run_to_end(ad_jobs.start_topic_ingest(records(), f"{scratch}/l", f"{scratch}/c2"))
    assert [r["count"] for r in ad_jobs.read_daily_ad_counts(spark, f"{scratch}/d").collect()] == [15]
    assert ad_jobs.read_landed(spark, f"{scratch}/l").count() == 15


def test_future_click_does_not_hide_a_ban(spark, scratch):
    # Made-up clicks of one user: 20, one dated a week ahead, and 15 more on the first ad and day.
    week = 7 * 86_400_000
    parts = [[click_record(i, 10, i, "7", "1") for i in range(20)], [click_record(20, 20, week, "7", "2")],
             [click_record(21 + i, 30, i, "7", "1") for i in range(15)]]
    for i, rows in enumerate(parts):
        write_topic_file(spark, f"{scratch}/topic/s{i}", rows)
    records = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(ad_jobs.start_blacklist(records, f"{scratch}/state", f"{scratch}/ckpt"))
    assert [r["userid"] for r in ad_jobs.read_blacklist(spark, f"{scratch}/state").collect()] == ["7"]


def test_custom_source_serves_each_row_once_after_a_restart(spark, scratch):
    def run():
        stream = sources.topic_table_stream(spark, f"{scratch}/topic", offsets_per_partition=7)
        ad_jobs.run_to_end(ad_jobs.start_batches(stream, table.write, f"{scratch}/c"))

    table, stored = BatchTable(f"{scratch}/t"), []
    for start in (0, 50):
        rows = [(start + i, i % 2, DAY + dt.timedelta(seconds=i), f"value {start + i}") for i in range(50)]
        # Spark's default timestamps, which other readers see as nanoseconds.
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
        stored += rows
        run()
    got = table.read(spark).select("offset", "partition", "arrival_time", "value").collect()
    assert sorted(map(tuple, got)) == sorted(stored)


def test_custom_source_plans_by_records_and_not_by_offsets(spark, scratch):
    # Offsets far apart, as after a topic was moved.
    rows = [(i * 10**12 + k, 0, DAY, f"value {i}") for i in range(3) for k in range(4)]
    slices = sources.order_topic(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), f"{scratch}/o", 4)
    reader = sources.TopicTableReader({"path": f"{scratch}/o", "slices": json.dumps(slices)})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len({p.file for p in parts}) == len(parts) <= 3
    served = [o for p in parts for batch in reader.read(p) for o in batch.column("offset").to_pylist()]
    assert served == [r[0] for r in rows]
