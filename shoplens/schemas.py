"""Declared schemas of the inputs and of the parsed tables."""

from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The 13 columns of an action row, in log order.
ACTION_COLUMNS = [
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
]
ACTION_SCHEMA = StructType([StructField(n, t, True) for n, t in ACTION_COLUMNS])
ACTION_NAMES = [n for n, _ in ACTION_COLUMNS]

CITY_SCHEMA = StructType([
    StructField("city_id", LongType()), StructField("city_name", StringType()),
    StructField("area", StringType()),
])
PRODUCT_SCHEMA = StructType([
    StructField("product_id", LongType()), StructField("product_name", StringType()),
    StructField("extend_info", StringType()),
])

# Records of the ad-click topic as a broker delivers them.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("offset", LongType()), StructField("partition", IntegerType()),
    StructField("arrival_time", TimestampType()), StructField("value", StringType()),
])

# A parsed, valid ad click.
AD_CLICK_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("arrival_time", TimestampType()), StructField("ts_ms", LongType()),
    StructField("event_time", TimestampType()), StructField("area", StringType()),
    StructField("city", StringType()), StructField("userid", StringType()),
    StructField("adid", StringType()),
])
AD_CLICK_NAMES = [f.name for f in AD_CLICK_SCHEMA.fields]

PROFILE_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("username", StringType()),
    StructField("age", LongType()),
])

TEXT_LINE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])

SESSION_RECORD_SCHEMA = StructType([
    StructField("session_id", StringType()), StructField("user_id", LongType()),
    StructField("actions", ArrayType(StructType([
        StructField("action_time", StringType()), StructField("page_id", LongType()),
    ]))),
])
