"""Odd inputs of the parsers, and samples that don't depend on the split."""

from shoplens.operators.sampling import sample_bernoulli, sample_poisson
from shoplens.plans.actions import distinct_rows, explode_order_products
from shoplens.sources.ad_clicks import parse_click_records
from shoplens.sources.profiles import parse_profile_lines


def test_click_times_beyond_timestamps_are_bad(spark):
    # Made-up records: milliseconds, two far beyond the year 9999, the first time that is too late, and later ones.
    rows = [(0, i, None, f"{ts} North C1 1 1") for i, ts in enumerate(
        (1772409600000, 1772409600000000, 9223372036854775, 9223372036854776, 1772409600000000000, 99999999999999999999))]
    parsed = parse_click_records(spark.createDataFrame(
        rows, "partition int, offset long, arrival_time timestamp, value string"))
    assert [r["offset"] for r in parsed.good.select("offset").collect()] == [0, 1, 2]
    assert parsed.bad.count() == 3


def test_profile_lines_hold_one_object(spark):
    lines = ['{"user_id":1}', ' {"user_id":2} ', '{"user_id":3} trailing', '{"user_id":4}{"user_id":5}',
             '{"user_id":6},{"user_id":7}', '{"user_id":8', '[{"user_id":9}]', "7", '{"user_id":0,"user_id":10}']
    good = parse_profile_lines(spark.createDataFrame([(x,) for x in lines], "line string")).good
    assert sorted(r["user_id"] for r in good.collect()) == [1, 2, 10]


def test_order_pieces_must_be_plain_integers(spark):
    df = spark.createDataFrame([(1, "s", "t", "5, 12,+7,x,8", "1,2,3,4, 5")],
                               "user_id long, session_id string, action_time string, order_product_ids string, "
                               "order_category_ids string")
    got = [(r["product_id"], r["category_id"]) for r in explode_order_products(df).orderBy("position").collect()]
    assert got == [(5, 1), (None, 2), (None, 3), (None, 4), (8, None)]


def test_samples_are_the_same_for_any_split(spark, scratch):
    spark.range(50_000).coalesce(1).write.parquet(f"{scratch}/t")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for split in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        df = spark.read.parquet(f"{scratch}/t")
        found.append([sorted(r["id"] for r in s.collect()) for s in (sample_bernoulli(df, 0.1, 3), sample_poisson(df, 2.0, 3))])
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] == found[1] and 4_500 < len(found[0][0]) < 5_500 and 98_000 < len(found[0][1]) < 102_000


def test_distinct_rows_take_more_tasks_for_more_rows(spark):
    rows = spark.createDataFrame([(i % 50, None if i % 2 else "a") for i in range(200)] + [(1, "A"), (1, "a ")], "n long, s string")
    found = distinct_rows(rows, rows_per_task=20)
    assert found.rdd.getNumPartitions() == 11
    assert sorted(map(str, found.collect())) == sorted(map(str, set(rows.collect())))
