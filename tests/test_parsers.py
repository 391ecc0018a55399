"""Readers: good rows, bad lines set aside, and lenient warehouse parsing."""

import datetime as dt


from shoplens.sources.access_log import hits_per_hour, parse_access_lines, total_bytes
from shoplens.sources.ad_clicks import parse_click_records, read_ad_clicks
from shoplens.sources.profiles import parse_profile_lines, profile_tags

GOOD = "2026-03-02_7_s1_3_2026-03-02 01:00:00_null_5_12_null_null_null_null_4"


def test_click_records(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1)
    recs = [(0, 1, t, "1772409647507 A B 12 3"), (0, 1, t, "1772409647507 A B 12 3"),
            (0, 2, t, "1772409647507 A B 12 3 "), (0, 3, t, "1772409647507  A B 12 3"),
            (0, 4, t, None), (0, 5, t, "x A B 12 3"), (0, 6, t, "1 A B 12")]
    df = spark.createDataFrame(recs, "partition int, offset bigint, arrival_time timestamp, value string")
    got = read_ad_clicks(df).orderBy("offset").collect()
    assert [r["offset"] for r in got] == [1, 2]
    assert got[0]["event_time"] == dt.datetime(2026, 3, 2, 0, 0, 47, 507000)
    assert parse_click_records(df).bad.count() == 4


def test_access_lines(spark):
    lines = ["1.2.3.4 - - 02/03/2026:05:06:07 +0000 GET /a 200 10",
             "1.2.3.4 - - 31/02/2026:05:06:07 +0000 GET /b 200 10",
             "1.2.3.4  - - 02/03/2026:05:06:07 +0000 GET /c 200 10",
             "1.2.3.4 - - 02/03/2026:23:00:00", "", "1.2.3.4"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_access_lines(df)
    good = parsed.good.collect()
    assert [(r["request_time"], r["url"]) for r in good] == [(dt.datetime(2026, 3, 2, 5, 6, 7), "/a")]
    assert parsed.bad.count() == 5
    # The hour needs only a real time field; the URL may be missing.
    assert sorted(tuple(r) for r in hits_per_hour(df).collect()) == [("05", 1), ("23", 1)]
    # Bytes need nine pieces only; the impossible date still counts.
    assert total_bytes(df).first().asDict() == {"total_bytes": 20, "lines": 2}


def test_profiles(spark):
    # Made-up profile lines for the test.
    lines = ['{"user_id": 1, "username": "a b", "age": 30, "tags": ["x", "x", 3]}',
             '{"age": "31", "user_id": 2, "tags": "solo"}',
             '{"user_id": 3, "age": 2.5, "username": null, "tags": []}',
             '{"user_id": 4, "age": -1}', '{"user_id": 5', '', '[1, 2]']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_profile_lines(df)
    got = [tuple(r) for r in parsed.good.collect()]
    assert got == [(1, "a b", 30), (2, None, None), (3, None, None), (4, None, -1)]
    assert parsed.bad.count() == 2
    assert [tuple(r) for r in profile_tags(df).collect()] == [(1, "x"), (1, "x"), (2, "solo")]


def test_parsed_write_stores_both_halves_in_one_folder(spark, scratch):
    from shoplens.sources.access_log import parse_hours

    lines = ["1.2.3.4 - - 02/03/2026:05:06:07 +0000 GET /a 200 10", "broken"]
    parsed = parse_hours(spark.createDataFrame([(x,) for x in lines], "line string"))
    parsed.write(f"{scratch}/out")
    good = spark.read.parquet(f"{scratch}/out/part=good").select("hour").collect()
    bad = spark.read.parquet(f"{scratch}/out/part=quarantine").select("raw_line").collect()
    assert [r[0] for r in good] == ["05"] and [r[0] for r in bad] == ["broken"]
