"""Analyses of customers, with stated results on small made-up tables."""

import random

from shoplens.plans.attribution import last_clicks
from shoplens.plans.baskets import product_pairs, products_bought_together
from shoplens.plans.customers import unpaid_orders, user_retention
from shoplens.plans.keywords import keyword_conversion, search_products
from shoplens.plans.recommendations import most_clicked, recommend_products, recommendation_quality, user_clicks
from shoplens.plans.visits import access_visits

HOUR = 3_600_000


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_visits(spark):
    line = lambda client, time, url: (f"{client} - - 02/03/2026:{time} +0000 GET {url} 200 5",)
    lines = [line("a", "10:00:00", "/b"), line("a", "10:00:00", "/a"), line("a", "10:30:00", "/c"), line("a", "11:00:01", "/d"),
             line("b", "10:29:59", "/x"), line("b", "10:59:58", "/y"), line("b", "10:59:58", "/x"), ("a bad line",)]
    got = access_visits(spark.createDataFrame(lines, "line string"))
    assert [(r[0], f"{r[1]:%H:%M:%S}", f"{r[2]:%H:%M:%S}", *r[3:]) for r in map(tuple, got.orderBy("client", "visit_start").collect())] == [
        ("a", "10:00:00", "10:30:00", 3, "/a", "/c"), ("a", "11:00:01", "11:00:01", 1, "/d", "/d"),
        ("b", "10:29:59", "10:59:58", 3, "/x", "/x")]


def test_last_click_before_an_order(spark):
    # Ties go to the smallest ad as text; both ends of the 24 hours count; other users' clicks don't.
    clicks = [("1", 0, "9"), ("1", 0, "10"), ("1", 5 * HOUR, "7"), ("2", 1, "3")]
    times = [0, 5 * HOUR - 1, 5 * HOUR, 29 * HOUR, 29 * HOUR + 1, -1]
    orders = spark.createDataFrame([("1", t, 1) for t in times], "userid string, ts_ms bigint, items int")
    got = last_clicks(orders, spark.createDataFrame(clicks, "userid string, ts_ms bigint, adid string"))
    assert {r["ts_ms"]: r["adid"] for r in got.collect()} == dict(zip(times, ["10", "10", "7", "7", None, None], strict=True))


def test_last_clicks_of_a_busy_user(spark):
    rng = random.Random(1)
    clicks = [("7", rng.randrange(100 * HOUR), str(rng.randrange(9))) for _ in range(300)]
    times = [rng.randrange(130 * HOUR) for _ in range(200)]
    got = last_clicks(spark.createDataFrame([("7", t, 1) for t in times], "userid string, ts_ms bigint, items int"),
                      spark.createDataFrame(clicks, "userid string, ts_ms bigint, adid string"))
    def last(t):
        found = [(-c, ad) for _, c, ad in clicks if t - 24 * HOUR <= c <= t]
        return min(found)[1] if found else None
    assert rows_of(got.select("ts_ms", "adid").na.fill("-")) == sorted((t, last(t) or "-") for t in times)


def test_products_bought_together(spark):
    lists = ["1,2,2", "2,1", "1", "3,x,1", "null", None, "y", "2,3"]
    got = products_bought_together(spark.createDataFrame([(x,) for x in lists], "order_product_ids string"))
    # Six baskets: product 1 is in four, 2 in three, 3 in two.
    assert rows_of(got) == [(1, 2, 2, 2 / 4, 2 / 3, 2 / 4 / (3 / 6)), (1, 3, 1, 1 / 4, 1 / 2, 1 / 4 / (2 / 6)),
                            (2, 3, 1, 1 / 3, 1 / 2, 1 / 3 / (2 / 6))]


def test_a_huge_basket_is_paired_in_chunks(spark):
    baskets = spark.createDataFrame([(list(range(25)), 2), ([1, 3], 1)], "products array<bigint>, baskets bigint")
    expected = [(a, b, 3 if (a, b) == (1, 3) else 2) for a in range(25) for b in range(a + 1, 25)]
    assert rows_of(product_pairs(baskets, chunk=4)) == rows_of(product_pairs(baskets)) == expected


ACTIONS = ("user_id bigint, session_id string, action_time string, search_keyword string, click_category_id bigint, "
           "click_product_id bigint, order_product_ids string, pay_product_ids string")


def action(user, time, keyword="null", product=-1, ordered="null", paid="null", session="s"):
    return user, session, f"2026-03-{time}", keyword, product, product, ordered, paid


def test_keywords(spark):
    rows = [action(1, "02 10:00:00", "tea"), action(1, "02 10:00:00", "Tea"), action(1, "02 10:00:00", product=5),
            action(1, "02 10:01:00", "tea"), action(1, "02 10:02:00", product=5), action(1, "02 10:02:00", product=6),
            action(1, "02 10:02:00", product=6), action(1, "02 09:00:00", ordered="5", product=9),
            action(2, "02 10:00:00", "tea", session="t"), action(2, "02 10:00:00", paid="5", session="t")]
    df = spark.createDataFrame(rows, ACTIONS)
    assert rows_of(keyword_conversion(df)) == [("Tea", 1, 1, 0, 0, 0.0), ("tea", 2, 1, 0, 1, 0.0)]
    assert rows_of(search_products(df)) == [("Tea", 5, 1, 1.0, 1), ("tea", 5, 1, 1 / 3, 2), ("tea", 6, 2, 2 / 3, 1)]


def test_retention_has_days_without_users(spark):
    rows = [action(1, "02 10:00:00"), action(1, "04 10:00:00"), action(2, "02 10:00:00"), action(3, "04 10:00:00"), action(3, "04 11:00:00")]
    assert rows_of(user_retention(spark.createDataFrame(rows, ACTIONS))) == [
        ("2026-03-02", 0, 2, 2, 1.0), ("2026-03-02", 1, 2, 0, 0.0), ("2026-03-02", 2, 2, 1, 0.5), ("2026-03-04", 0, 1, 1, 1.0)]


def test_unpaid_orders_settle_the_earliest_first(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(600):
        items = ",".join(rng.choice("123x") for _ in range(rng.randint(1, 3)))
        kind = rng.choice(("ordered", "ordered", "paid"))
        rows.append(action(rng.randint(1, 3), f"02 10:{rng.randint(10, 59)}:00", **{kind: items}))
    open_items = {}
    for _, kind, r in sorted((r[2], r[6] == "null", r) for r in rows):
        for item in (r[7] if kind else r[6]).replace("x", "").split(","):
            own = open_items.setdefault((r[0], item), [])
            if item and not kind:
                own.append(r[2])
            elif item and own:
                own.pop(0)
    expected = sorted((user, int(item), len(times), times[0]) for (user, item), times in open_items.items() if item and times)
    assert rows_of(unpaid_orders(spark.createDataFrame(rows, ACTIONS))) == expected


def test_recommendations(spark):
    rng = random.Random(2)
    # Made-up users of two tastes: even users click even products, odd users odd ones.
    clicks = [(str(rng.randint(2, 5)), user, 2 * rng.randrange(20) + user % 2) for user in range(300) for _ in range(12)]
    clicks += [("2", 999, p) for p in range(35)]
    actions = spark.createDataFrame(clicks, "date string, user_id bigint, click_product_id bigint")
    products = spark.createDataFrame([(p,) for p in range(42)], "product_id bigint")
    seen = {(u, p) for _, u, p in clicks}
    got = recommend_products(user_clicks(actions, products), products).collect()
    by_user = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_user.setdefault(r["user_id"], []).append(r)
    assert {u: [r["rank"] for r in own] for u, own in by_user.items()} == {
        **{u: list(range(1, 11)) for u in range(300)}, 999: list(range(1, 8))}
    for user, own in by_user.items():
        assert all((user, r["product_id"]) not in seen for r in own) and len({r["product_id"] for r in own}) == len(own)
        assert [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)
        assert user == 999 or all(r["product_id"] % 2 == user % 2 for r in own[:5])
    quality = recommendation_quality(actions, products).first()
    assert quality["hits"] > 1.3 * quality["popular_hits"] > 0


def test_recommending_keeps_the_rows_of_a_user_together(spark):
    clicks = spark.createDataFrame([(u, p, 1) for u in range(4) for p in range(u + 1)], "user_id bigint, product_id bigint, clicks bigint")
    found = recommend_products(clicks, spark.range(9).toDF("product_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Scored products are many times the clicks, so they are not dealt anew.
    assert "hashpartitioning(user_id" in plan and "L, product_id" not in "".join(x for x in plan.splitlines() if "Exchange hash" in x)
    assert found.groupBy("user_id").count().orderBy("user_id").collect() == [(u, 8 - u) for u in range(4)]


def test_most_clicked_products_move_only_clicks(spark):
    clicks = spark.createDataFrame([(u, p, 9 - p) for u in range(4) for p in range(u, 6)], "user_id bigint, product_id bigint, clicks bigint")
    found = most_clicked(clicks, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and "L, product_id" not in "".join(x for x in plan.splitlines() if "Exchange hash" in x)
    # By all clicks, product 3 comes first, then 2, 4, 1, 5 and 0.
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 0), (2, 1), (3, 1), (3, 2)]
