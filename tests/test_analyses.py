"""Semantics of the analyses on small tables built by the tests, odd rows included."""

import pytest

from shoplens.plans.categories import category_counts, hot_categories
from shoplens.plans.pages import page_conversion, page_transition_counts, session_page_lists
from shoplens.plans.regional_products import area_top_products_remark, register_city_remark
from shoplens.plans.words import word_count
from shoplens.schemas import ACTION_SCHEMA


def action(session="s", time="2026-03-02 00:00:00", page=1, click=-1, product=-1,
           orders=None, pays=None, city=1, user=1):
    return ("2026-03-02", user, session, page, time, "null", click, product, orders,
            "null" if orders is None else orders, pays, "null" if pays is None else pays, city)


def frame(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_word_count_recorded_case(spark):
    lines = spark.createDataFrame([("hello world",), ("hello scala",), ("hello spark",),
                                   ("hello world",)], "value string")
    got = {r["word"]: r["count"] for r in word_count(lines).collect()}
    assert got == {"hello": 4, "world": 2, "scala": 1, "spark": 1}


def test_word_count_blanks_and_unicode(spark):
    lines = spark.createDataFrame([("a  b  ",), ("",), ("   ",), ("café café",)],
                                  "value string")
    got = {r["word"]: r["count"] for r in word_count(lines).collect()}
    assert got == {"a": 1, "": 2, "b": 1, "café": 1, "café": 1}


def test_click_takes_precedence_over_orders(spark):
    df = frame(spark, [action(click=1, orders="2,2")])
    exclusive = {r["category_id"]: tuple(r)[1:] for r in category_counts(df).collect()}
    assert exclusive == {"1": (1, 0, 0)}
    both = {r["category_id"]: tuple(r)[1:] for r in category_counts(df, exclusive=False).collect()}
    assert both == {"1": (1, 0, 0), "2": (0, 2, 0)}


def test_hot_categories_ties_by_id_text_and_null_click(spark):
    rows = [action(click=c) for c in (10, 9, 9, 10)] + [action(click=None, pays="3")]
    got = [tuple(r) for r in hot_categories(frame(spark, rows), k=2).collect()]
    assert got == [("10", 2, 0, 0, 1), ("9", 2, 0, 0, 2)]


def test_page_conversion_counts_unfiltered_pairs(spark):
    rows = [action("a", "t1", 1), action("a", "t2", 2),
            action("b", "t1", 1), action("b", "t2", 9), action("b", "t3", 2),
            action("c", "t1", 1)]
    got = [tuple(r) for r in page_conversion(frame(spark, rows)).collect()]
    assert got == [(1, 2, 1, 3, pytest.approx(1 / 3))]


def test_transitions_tie_break_by_page(spark):
    rows = [action("a", "t1", 5), action("a", "t1", 3), action("a", "t1", 3)]
    got = sorted(tuple(r) for r in page_transition_counts(frame(spark, rows)).collect())
    assert got == [(3, 3, 1), (3, 5, 1)]
    assert session_page_lists(frame(spark, rows)).first()["pages"] == [3, 3, 5]


def test_city_remark_shares(spark):
    register_city_remark(spark)
    df = spark.createDataFrame(
        [("g1", "A", 4), ("g2", "A", 2), ("g2", "B", 1), ("g3", "A", 1), ("g3", "B", 1),
         ("g3", "C", 1)], "g string, city string, n bigint")
    df.createOrReplaceTempView("remark_input")
    got = {r[0]: r[1] for r in spark.sql(
        "SELECT g, cityRemark(city, n) FROM remark_input GROUP BY g").collect()}
    assert got == {"g1": "A 100%", "g2": "A 66%, B 33%", "g3": "A 33%, B 33%, 其他 34%"}


def test_area_top_products_keeps_ties_and_drops_unmatched(spark):
    rows = ([action(product=p, city=1) for p in (1, 1, 1, 2, 2, 3, 3, 4, 4)]
            + [action(product=99, city=1), action(product=1, city=77), action(product=None)])
    frame(spark, rows).createOrReplaceTempView("t_actions")
    spark.createDataFrame([(1, "p1", "x"), (2, "p2", "x"), (3, "p3", "x"), (4, "p4", "x")],
                          "product_id bigint, product_name string, extend_info string") \
        .createOrReplaceTempView("t_products")
    spark.createDataFrame([(1, "C1", "North")], "city_id bigint, city_name string, area string") \
        .createOrReplaceTempView("t_cities")
    got = sorted(tuple(r) for r in area_top_products_remark(
        spark, actions="t_actions", products="t_products", cities="t_cities").collect())
    assert got == [("North", "p1", 3, 1, "C1 100%"), ("North", "p2", 2, 2, "C1 100%"),
                   ("North", "p3", 2, 2, "C1 100%"), ("North", "p4", 2, 2, "C1 100%")]
