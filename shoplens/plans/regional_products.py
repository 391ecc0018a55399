"""Most clicked product names per area, optionally with the leading cities' click shares.

The analysis is written in SQL over catalog views, as an analyst would query the
warehouse; Catalyst broadcasts the two small dimension tables when their size allows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from shoplens.sources.tables import load_table

# Label of the remainder in a city remark ("other").
OTHER_LABEL = "其他"

CLICKS_SQL = """
SELECT c.area, p.product_name, c.city_name
FROM {actions} a
JOIN {products} p ON a.click_product_id = p.product_id
JOIN {cities} c ON a.city_id = c.city_id
WHERE a.click_product_id > -1
"""

TOP_PRODUCTS_SQL = """
WITH clicks AS ({clicks}),
counts AS (
  SELECT area, product_name, count(*) AS click_count FROM clicks GROUP BY area, product_name
),
ranked AS (
  SELECT area, product_name, click_count,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank
  FROM counts
)
SELECT area, product_name, click_count, CAST(rank AS INT) AS rank FROM ranked WHERE rank <= {n}
"""

REMARK_SQL = """
WITH clicks AS ({clicks}),
city_counts AS (
  SELECT area, product_name, city_name, count(*) AS n
  FROM clicks GROUP BY area, product_name, city_name
),
counts AS (
  SELECT area, product_name, sum(n) AS click_count FROM city_counts GROUP BY area, product_name
),
ranked AS (
  SELECT area, product_name, click_count,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank
  FROM counts
),
top AS (
  SELECT area, product_name, click_count, CAST(rank AS INT) AS rank FROM ranked WHERE rank <= {n}
),
remarks AS (
  SELECT k.area, k.product_name, cityRemark(k.city_name, k.n) AS city_remark
  FROM city_counts k LEFT SEMI JOIN top t ON k.area = t.area AND k.product_name = t.product_name
  GROUP BY k.area, k.product_name
)
SELECT t.area, t.product_name, t.click_count, t.rank, r.city_remark
FROM top t JOIN remarks r ON t.area = r.area AND t.product_name = r.product_name
"""


def make_city_remark(shown: int = 2, other: str = OTHER_LABEL):
    """A grouped-aggregate function of (city name, click count) pairs giving
    'A 66%, B 33%': the ``shown`` leading names (count desc, name asc; equal names merged),
    each count*100 div total, plus '<other> r%' with the rest of 100 when more names exist.

    The function is built in a closure so that it ships to Python workers by value.
    """

    def city_remark(city_name: pd.Series, n: pd.Series) -> str:
        per_name = n.groupby(city_name.values).sum()
        ordered = sorted(per_name.items(), key=lambda kv: (-kv[1], kv[0]))
        total = int(per_name.sum())
        parts, used = [], 0
        for name, count in ordered[:shown]:
            pct = int(count) * 100 // total
            used += pct
            parts.append(f"{name} {pct}%")
        if len(ordered) > shown:
            parts.append(f"{other} {100 - used}%")
        return ", ".join(parts)

    return pandas_udf(city_remark, "string")


def register_views(spark: SparkSession, input_dir: str) -> None:
    """Register the action, product and city tables as catalog views."""
    for name in ("user_visit_action", "product_info", "city_info"):
        load_table(spark, input_dir, name).createOrReplaceTempView(name)


def register_city_remark(spark: SparkSession) -> None:
    """Make ``cityRemark(city_name, count)`` callable from SQL.

    It is a grouped-aggregate pandas function, which Spark cannot aggregate partially, so
    callers feed it per-city counts: a group then holds at most one row per city name.
    """
    spark.udf.register("cityRemark", make_city_remark())


def _clicks_sql(actions: str, products: str, cities: str) -> str:
    return CLICKS_SQL.format(actions=actions, products=products, cities=cities)


def area_top_products(spark: SparkSession, n: int = 3, actions: str = "user_visit_action",
                      products: str = "product_info", cities: str = "city_info") -> DataFrame:
    """Top ``n`` product names per area by clicks, competition rank, ties kept."""
    return spark.sql(TOP_PRODUCTS_SQL.format(clicks=_clicks_sql(actions, products, cities), n=n))


def area_top_products_remark(spark: SparkSession, n: int = 3,
                             actions: str = "user_visit_action",
                             products: str = "product_info",
                             cities: str = "city_info") -> DataFrame:
    """``area_top_products`` with a remark on the leading cities' shares of the clicks."""
    register_city_remark(spark)
    return spark.sql(REMARK_SQL.format(clicks=_clicks_sql(actions, products, cities), n=n))


def run_area_top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    register_views(spark, input_dir)
    return area_top_products(spark)


def run_area_top_products_remark(spark: SparkSession, input_dir: str) -> DataFrame:
    register_views(spark, input_dir)
    return area_top_products_remark(spark)
