"""Analyses and operators over the site's action table and its raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import code_point_initial, is_long_text, list_items, usable_list
from shoplens.operators.aggregates import fold_by_bucket
from shoplens.operators.joins import cogroup_sorted, lookup, sized_broadcast, zip_by_position
from shoplens.operators.ordering import take_ordered, with_row_index
from shoplens.operators.sampling import sample_bernoulli, sample_poisson
from shoplens.operators.setops import intersect_distinct, subtract_values, union_all
from shoplens.plans.categories import is_click
from shoplens.schemas import ACTION_NAMES
from shoplens.session import new_work_dir
from shoplens.sources import actions as action_source
from shoplens.sources.ad_clicks import read_ad_clicks
from shoplens.sources.parsed import OK
from shoplens.sources.tables import INPUT_TABLES, load_table

# Rows whose copies one task removes, about.
ROWS_PER_TASK = 250_000


def _actions(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, "user_visit_action")


def _items(c: str):
    return F.coalesce(F.size(list_items(c)), F.lit(0))


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per user: rows, clicks, ordered and paid items (pieces of usable lists), first and last action time as text."""
    return actions.groupBy("user_id").agg(
        F.count("*").alias("actions"),
        F.count_if(is_click()).alias("clicks"),
        F.sum(_items("order_product_ids")).cast("bigint").alias("ordered_items"),
        F.sum(_items("pay_product_ids")).cast("bigint").alias("paid_items"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )


def city_ordered_items(actions: DataFrame) -> DataFrame:
    """Ordered items per city id, NULL city its own group, 0 when none."""
    return actions.groupBy("city_id").agg(
        F.sum(_items("order_product_ids")).cast("bigint").alias("ordered_items"))


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches per exact keyword text; the text 'null' and NULL are no search."""
    kw = F.col("search_keyword")
    return (actions.where(kw.isNotNull() & (kw != "null"))
            .groupBy(kw.alias("keyword")).agg(F.count("*").alias("searches")))


def top_search_keywords(actions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most searched keywords, ties by keyword in code point order, ranked 1 to n."""
    top = take_ordered(search_keyword_counts(actions), [F.desc("searches"), F.asc("keyword")],
                       n, rank_col="rank")
    return top.select(F.col("rank").cast("int"), "keyword", "searches")


def fold_all_pages(actions: DataFrame, zero: int = 10) -> DataFrame:
    """Sum of page ids plus ``zero`` once per log day (the buckets) and once more."""
    return fold_by_bucket(actions, "page_id", F.col("date"), zero)


def _product_items(actions: DataFrame, ids: str, time_name: str) -> DataFrame:
    items = F.filter(list_items(ids), lambda x: x.rlike(r"\A[0-9]+\z"))
    return actions.where(usable_list(ids)).select(
        "session_id", F.explode(items).alias("_p"), F.col("action_time").alias(time_name)
    ).select("session_id", F.col("_p").cast("bigint").alias("product_id"), time_name)


def order_pay_match(actions: DataFrame) -> DataFrame:
    """Every ordered product paired with every payment of it in the same session; keys
    repeated on both sides multiply."""
    orders = _product_items(actions, "order_product_ids", "order_time")
    pays = _product_items(actions, "pay_product_ids", "pay_time")
    return orders.join(pays, ["session_id", "product_id"]).select(
        "session_id", "product_id", "order_time", "pay_time")


def city_actions_right_join(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Right outer join of actions to cities: every matched action, plus one row with NULL
    action fields for each city no action names.

    Written as a broadcast inner join plus the unmatched cities, so the large action side
    is never shuffled on its few city ids (a plain right join could not broadcast the city
    side and would pile each city's actions into one task).
    """
    a = actions.select("city_id", "session_id", "action_time", "page_id")
    c = sized_broadcast(cities.select("city_id", "city_name"))
    matched = a.join(c, "city_id")
    present = a.where(F.col("city_id").isNotNull()).select("city_id").distinct()
    unmatched = cities.select("city_id", "city_name").join(present, "city_id", "left_anti")
    columns = ["city_id", "city_name", "session_id", "action_time", "page_id"]
    return matched.select(*columns).unionByName(unmatched.select(
        "city_id", "city_name", F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("string").alias("action_time"), F.lit(None).cast("bigint").alias("page_id")))


def lookup_city_area(actions: DataFrame, cities: DataFrame, default: str = "unknown") -> DataFrame:
    """Each action with its city's area, ``default`` for a NULL or unknown city; rows are never dropped or repeated."""
    base = actions.select("session_id", "action_time", "page_id", "city_id")
    return lookup(base, cities, "city_id", "area", default)


def unknown_city_rows(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """City ids of action rows absent from the city table, one per row, NULL kept."""
    return subtract_values(actions.select("city_id"),
                           sized_broadcast(cities.select("city_id").distinct()))


def union_actions(actions: DataFrame, parsed: DataFrame) -> DataFrame:
    """The warehouse action rows followed by the parsed raw-log rows, by column name, duplicates kept."""
    return union_all(actions.select(*ACTION_NAMES), parsed.select(*ACTION_NAMES))


def users_in_both(actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct user ids found both in the action table and among the ad clicks."""
    return intersect_distinct(actions.select("user_id"),
                              clicks.select(F.col("userid").try_cast("bigint").alias("user_id")))


def whole_number(piece):
    """The piece as an integer if it is written as plain digits, else NULL."""
    return F.when(is_long_text(piece), piece.try_cast("bigint"))


def explode_order_products(actions: DataFrame) -> DataFrame:
    """One row per ordered product with the category at the same list position."""
    products = F.split(F.col("order_product_ids"), ",", -1)
    cats = list_items("order_category_ids")
    rows = actions.where(usable_list("order_product_ids")).select(
        "user_id", "session_id", "action_time", cats.alias("_c"),
        F.posexplode(products).alias("_i", "_p"))
    return rows.select(
        "user_id", "session_id", "action_time", (F.col("_i") + 1).cast("int").alias("position"),
        whole_number(F.col("_p")).alias("product_id"),
        whole_number(F.get(F.col("_c"), F.col("_i"))).alias("category_id"),
    )


def cogroup_user_activity(actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per user id (text), the sorted ad ids of their clicks and page ids of their actions, side by side."""
    ads = clicks.select(F.col("userid").alias("user_id"), F.col("adid").cast("bigint").alias("v"))
    pages = actions.select(F.col("user_id").cast("string").alias("user_id"),
                           F.col("page_id").alias("v"))
    return cogroup_sorted([(ads, "v", "ad_ids"), (pages, "v", "page_ids")], "user_id")


def products_by_initial(products: DataFrame) -> DataFrame:
    """Product ids grouped by the first code point of the product name, sorted ascending."""
    return products.groupBy(code_point_initial("product_name").alias("initial")).agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"))


def products_by_name_number(products: DataFrame) -> DataFrame:
    """Products ordered by the number after the last '_' of the name, largest first (NULL
    last), ties by id; numbered from 1."""
    tail = F.substring_index("product_name", "_", -1)
    key = F.when(tail.rlike(r"\A[0-9]+\z"), tail.try_cast("bigint"))
    keyed = products.select("product_id", "product_name", key.alias("_k"))
    numbered = with_row_index(keyed, [F.desc_nulls_last("_k"), F.asc("product_id")], "position")
    return numbered.select("position", "product_id", "product_name")


def zip_products(products: DataFrame) -> DataFrame:
    """Products by id paired position by position with products by name (code point order,
    then id)."""
    by_id = with_row_index(products.select("product_id"), ["product_id"], "position")
    by_name = with_row_index(
        products.select("product_name", F.col("product_id").alias("name_order_product_id")),
        ["product_name", "name_order_product_id"], "position").drop("product_name")
    return zip_by_position(by_id, by_name).select("position", "product_id",
                                                  "name_order_product_id")


def distinct_rows(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One copy of each row, equal in all columns.

    Rows are dealt to more tasks the more there are, so the memory of a task stays the same. Copies meet
    there: gathering them before would keep nearly all rows of an input split in memory.
    """
    tasks = -(-rows.count() // rows_per_task)
    return rows.repartition(max(1, tasks), *rows.columns).distinct()


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored rows of every input table."""
    counts = [load_table(spark, input_dir, t).agg(F.count("*").alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in INPUT_TABLES]
    return union_all(*counts)


def write_parsed_actions(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict:
    """Parse the raw log and write good rows and bad lines in one pass.

    Good rows go to ``<out_dir>/part=good``, bad lines to ``<out_dir>/part=quarantine``. Side totals
    are observed on the same pass: good_lines, bad_lines and click_rows. Observed metrics
    come from successful task attempts only, so a retried task is not counted twice.
    """
    parsed = action_source.parse_action_lines(lines)
    obs = Observation("action_metrics")
    tagged = parsed.tagged.observe(
        obs,
        F.count_if(F.col(OK)).alias("good_lines"),
        F.count_if(~F.col(OK)).alias("bad_lines"),
        F.count_if(F.col(OK) & is_click()).alias("click_rows"),
    )
    parsed.write(out_dir, tagged)
    return obs.get


def observed_action_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and write the raw action log, and return the side totals observed on that pass."""
    out_dir = new_work_dir(spark, "parsed-actions")
    m = write_parsed_actions(spark, load_table(spark, input_dir, "action_log"), out_dir)
    return spark.createDataFrame(
        [(int(m["good_lines"]), int(m["bad_lines"]), int(m["click_rows"]))],
        "good_lines bigint, bad_lines bigint, click_rows bigint")


def run_read_actions(spark, input_dir):
    """Good action rows; all lines are stored, bad ones with their text."""
    lines = load_table(spark, input_dir, "action_log")
    return action_source.parse_action_lines(lines).stored(new_work_dir(spark, "action-log"))


def run_load_action_table(spark, input_dir):
    """Loads the raw log into a new catalog table below the shared work folder."""
    location = new_work_dir(spark, "action-table")
    name = "default.action_log_" + location.rsplit("-", 1)[-1]
    return action_source.load_action_table(spark, load_table(spark, input_dir, "action_log"),
                                           name, location)


def run_user_activity_summary(spark, input_dir):
    return user_activity_summary(_actions(spark, input_dir))


def run_city_ordered_items(spark, input_dir):
    return city_ordered_items(_actions(spark, input_dir))


def run_search_keyword_counts(spark, input_dir):
    return search_keyword_counts(_actions(spark, input_dir))


def run_top_search_keywords(spark, input_dir):
    return top_search_keywords(_actions(spark, input_dir))


def run_fold_all_pages(spark, input_dir):
    return fold_all_pages(_actions(spark, input_dir))


def run_order_pay_match(spark, input_dir):
    return order_pay_match(_actions(spark, input_dir))


def run_city_actions_right_join(spark, input_dir):
    return city_actions_right_join(_actions(spark, input_dir),
                                   load_table(spark, input_dir, "city_info"))


def run_lookup_city_area(spark, input_dir):
    return lookup_city_area(_actions(spark, input_dir), load_table(spark, input_dir, "city_info"))


def run_unknown_city_rows(spark, input_dir):
    return unknown_city_rows(_actions(spark, input_dir), load_table(spark, input_dir, "city_info"))


def run_union_actions(spark, input_dir):
    return union_actions(_actions(spark, input_dir),
                         action_source.read_actions(load_table(spark, input_dir, "action_log")))


def run_users_in_both(spark, input_dir):
    return users_in_both(_actions(spark, input_dir),
                         read_ad_clicks(load_table(spark, input_dir, "ad_click_stream")))


def run_explode_order_products(spark, input_dir):
    return explode_order_products(_actions(spark, input_dir))


def run_cogroup_user_activity(spark, input_dir):
    return cogroup_user_activity(_actions(spark, input_dir),
                                 read_ad_clicks(load_table(spark, input_dir, "ad_click_stream")))


def run_products_by_initial(spark, input_dir):
    return products_by_initial(load_table(spark, input_dir, "product_info"))


def run_products_by_name_number(spark, input_dir):
    return products_by_name_number(load_table(spark, input_dir, "product_info"))


def run_zip_rows(spark, input_dir):
    return zip_products(load_table(spark, input_dir, "product_info"))


def run_table_row_counts(spark, input_dir):
    return table_row_counts(spark, input_dir)


def run_distinct_rows(spark, input_dir):
    return distinct_rows(_actions(spark, input_dir).select(*ACTION_NAMES))


def run_sample_actions_bernoulli(spark, input_dir, fraction=0.1, seed=42):
    return sample_bernoulli(_actions(spark, input_dir), fraction, seed).select(*ACTION_NAMES)


def run_sample_actions_poisson(spark, input_dir, rate=2.0, seed=42):
    return sample_poisson(_actions(spark, input_dir), rate, seed).select(*ACTION_NAMES)


def run_observed_action_metrics(spark, input_dir):
    return observed_action_metrics(spark, input_dir)


def daily_activity(actions: DataFrame) -> DataFrame:
    """Per log day: action rows, distinct users and distinct sessions (exact counts; each
    distinct count is a partially aggregated shuffle on (day, id))."""
    return actions.groupBy("date").agg(
        F.count("*").alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def run_daily_activity(spark, input_dir):
    return daily_activity(_actions(spark, input_dir))
