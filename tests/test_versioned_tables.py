"""Keyed and merged tables, seen offsets, and the stream jobs that rest on them."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shoplens.schemas import TOPIC_RECORD_SCHEMA
from shoplens.streaming import ad_jobs, billing, click_store, sources
from shoplens.streaming.offset_ranges import RANGES, SeenOffsets, mark_seen
from shoplens.streaming.versioned_table import KeyedTable, MergedBatches

DAY = dt.datetime(2026, 3, 2)
MS = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_keyed_table_keeps_one_row_per_key(spark, scratch):
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = KeyedTable(f"{scratch}/t", "k string, n bigint", ["k"], total, buckets=4)
    assert table.read(spark).count() == 0
    for batch in range(12):
        table.update(spark.createDataFrame([("a", 1), (f"k{batch % 3}", 10), ("a", 1)], "k string, n bigint"), batch)
    # A replayed batch changes nothing, nor does one without rows.
    table.update(spark.createDataFrame([("a", 100)], "k string, n bigint"), 11)
    table.update(spark.createDataFrame([], "k string, n bigint"), 12)
    assert rows_of(table.read(spark)) == [("a", 24), ("k0", 40), ("k1", 40), ("k2", 40)]
    before = table.version(spark, before_batch=11)
    assert rows_of(table.read(spark, before))[0] == ("a", 22)
    assert len(os.listdir(f"{scratch}/t/parts")) <= 8


def test_merged_batches_read_each_row_once(spark, scratch):
    table = MergedBatches(f"{scratch}/t", "n bigint")
    for batch in range(20):
        table.append(spark.createDataFrame([(batch,)], "n bigint"), batch)
        if batch % 5 == 4:
            # A reader that planned its work before a merge still finds all rows after it.
            early = table.read(spark)
            table.merge(spark, 4)
            table.merge(spark, 4)
            assert rows_of(early) == rows_of(table.read(spark)) == [(n,) for n in range(batch + 1)]
        table.append(spark.createDataFrame([(99,)], "n bigint"), batch)
    assert len(table.version(spark).parts) < 8


def test_a_merge_that_comes_late_is_dropped(spark, scratch):
    first, second = (MergedBatches(f"{scratch}/t", "n bigint") for _ in range(2))
    for batch in range(4):
        first.append(spark.createDataFrame([(batch,)], "n bigint"), batch)
    publish = first._publish

    def overtaken(*args):
        first._publish = publish
        second.merge(spark, 4)
        return publish(*args)

    first._publish = overtaken
    first.merge(spark, 4)
    assert rows_of(first.read(spark)) == [(n,) for n in range(4)] and len(first.version(spark).parts) == 1


def test_seen_offsets_in_any_order(spark, scratch):
    rng = random.Random(8)
    # Made-up deliveries: two partitions with missing offsets, repeats within and across batches.
    sent = [(p, o) for p in (0, 1) for o in [*range(100), *range(150, 180), 2**20 - 1, 2**20, 2**20 + 1] if o % 37]
    sent += rng.choices(sent, k=40)
    rng.shuffle(sent)
    seen, passed = SeenOffsets(f"{scratch}/s"), []
    for batch in range(6):
        part = spark.createDataFrame(sent[batch::6], "partition int, offset bigint")
        with seen.fresh(part, batch) as fresh:
            new = rows_of(fresh)
        with seen.fresh(part, batch) as again:
            assert rows_of(again) == new
        passed += new
    assert sorted(passed) == sorted(set(sent))
    expected = []
    for p in (0, 1):
        last = None
        for o in sorted({o for q, o in sent if q == p}):
            if last is None or o > last + 1:
                expected.append([p, o, o, 0, None if last is None else o - last - 1])
            last = expected[-1][2] = o
            expected[-1][3] += sent.count((p, o)) - 1
    got = seen.runs(spark).select("partition", "first_offset", "last_offset", "redelivered", "missing_before")
    assert rows_of(got) == sorted(map(tuple, expected))


def billed(records):
    """Clicks and blocked clicks per day and ad, click by click in the order of arrival."""
    slots, counts, bans, out = {}, {}, {}, {}
    for arrival, click, user, ad in records:
        slots.setdefault(arrival // 3, []).append((user, ad, (click + 86_400_000 * 10) // 86_400_000))
    for slot in sorted(slots):
        for user, ad, day in slots[slot]:
            total = out.setdefault((day, ad), [0, 0])
            total[0] += 1
            total[1] += bans.get(user, slot) < slot
            counts[user, ad, day] = counts.get((user, ad, day), 0) + 1
        for (user, _, _), n in counts.items():
            if n >= 30:
                bans.setdefault(user, slot)
    return sorted((clicks, blocked, clicks - blocked) for clicks, blocked in out.values())


def test_billing_in_any_order_of_delivery(spark, scratch):
    rng = random.Random(3)
    # Made-up clicks: users 1 and 2 go over the threshold, user 3 stays below it on each of two days.
    clicks = [(rng.randrange(60), rng.randrange(10**6), user, ad) for user, ad, n in
              ((1, 1, 70), (1, 2, 20), (2, 1, 45), (2, 3, 5), (4, 2, 10)) for _ in range(n)]
    clicks += [(rng.randrange(60), rng.choice((-5000, 5000)), 3, 1) for _ in range(40)]
    records = [(i, 0, DAY + dt.timedelta(seconds=a), f"{MS + t} North C1 {u} {ad}") for i, (a, t, u, ad) in enumerate(clicks)]
    for order, key in (("arrival", lambda r: r[2]), ("late", lambda r: -r[0] % 7)):
        folder = f"{scratch}/{order}"
        ordered = sorted(records, key=key)
        for i in range(3):
            part = ordered[i * 65:(i + 1) * 65] + ordered[:3]
            spark.createDataFrame(part, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/s{i}")
            # Each file is a run of its own, which resumes from the checkpoint.
            stream = sources.record_files(spark, f"{folder}/topic/*", 1)
            ad_jobs.run_to_end(billing.start_billing(stream, f"{folder}/bills", f"{folder}/ckpt"))
        got = billing.read_billable_clicks(spark, f"{folder}/bills")
        assert got.count() == got.select("dt", "adid").distinct().count()
        assert sorted(tuple(r)[2:] for r in got.collect()) == billed(clicks)


def test_click_store_merges_while_it_grows(spark, scratch):
    for i in range(5):
        rows = [(i * 10 + j, 0, DAY, f"{MS + i} North C1 {j} 1") for j in range(10)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/s{i}")
    stream = sources.record_files(spark, f"{scratch}/topic/*", 1)
    ad_jobs.run_to_end(click_store.start_click_store(stream, f"{scratch}/t", f"{scratch}/c", merge_at=2))
    got = click_store.clicks_by_day(click_store.read_clicks(spark, f"{scratch}/t")).collect()
    assert [tuple(r) for r in got] == [("2026-03-02", 50, 10)]


def test_a_long_batch_of_one_partition_is_dealt_to_several_tasks(spark):
    records = spark.range(600_000).selectExpr("0 as partition", "id as offset")
    marked = mark_seen(records, spark.createDataFrame([], RANGES))
    tasks = [r["count"] for r in marked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 600_000 and max(tasks) <= 400_000
