"""Plan properties: no Python in the core analyses, pushdown to the scan, and results that do
not depend on how the input is partitioned."""

import pytest

from oracle import data_dir, rows_of_spark
from shoplens.plans import access, ads, categories, pages, regional_products, words
from shoplens.plans.categories import hot_categories, hot_category_sessions
from shoplens.plans.pages import page_conversion
from shoplens.sources.tables import load_table

CORE = {
    "word_count": words.run_word_count,
    "hits_per_hour": access.run_hits_per_hour,
    "top_ads_per_area": ads.run_top_ads_per_area,
    "hot_categories": categories.run_hot_categories,
    "hot_category_sessions": categories.run_hot_category_sessions,
    "page_conversion": pages.run_page_conversion,
    "area_top_products": regional_products.run_area_top_products,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CORE))
def test_core_plans_stay_in_the_jvm(spark, name):
    text = plan_text(CORE[name](spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_filters_and_columns_reach_the_scan(spark):
    df = hot_category_sessions(load_table(spark, data_dir("sf0.001"), "user_visit_action"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(click_category_id), Not(EqualTo(click_category_id,-1))]" in text
    assert "ReadSchema: struct<session_id:string,click_category_id:bigint>" in text


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_results_do_not_depend_on_partitioning(spark, parts):
    actions = load_table(spark, data_dir("odd"), "user_visit_action")
    shuffled = actions.repartition(parts)
    for fn in (hot_categories, hot_category_sessions, page_conversion):
        assert rows_of_spark(fn(shuffled)) == rows_of_spark(fn(actions))
