"""Command-line entry point: run one analysis over an input folder and write its result.

    python -m shoplens JOB --input DIR --output DIR [--format parquet] [--master local[8]]

``DIR`` for input holds one Parquet dataset per table (``<table>.parquet``); raw logs can also be text
(``<table>.txt``). The output folder must not exist yet; nothing is overwritten.

    python -m shoplens stream_billable_clicks --input TOPIC --output DIR --checkpoint DIR [--every 3]

runs a streaming job on a folder of topic records and keeps its table in the output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.plans import access, actions, ads, attribution, baskets, categories, customers, keywords, pages
from shoplens.plans import profiles, recommendations, regional_products, text_files, visits, words
from shoplens.plans.landing import land_raw_logs
from shoplens.session import get_session
from shoplens.streaming import ad_jobs, billing, click_store
from shoplens.streaming.sources import record_files

JOBS = {
    "word_count": words.run_word_count,
    "word_count_map": words.run_word_count_map,
    "hits_per_hour": access.run_hits_per_hour,
    "access_url_hits": access.run_access_url_hits,
    "access_total_bytes": access.run_access_total_bytes,
    "top_ads_per_area": ads.run_top_ads_per_area,
    "ad_click_summaries": ads.run_ad_click_summaries,
    "ad_peak_user_clicks": ads.run_ad_peak_user_clicks,
    "ad_mean_delay_ms": ads.run_ad_mean_delay_ms,
    "hot_categories": categories.run_hot_categories,
    "hot_categories_independent": categories.run_hot_categories_independent,
    "hot_category_sessions": categories.run_hot_category_sessions,
    "page_conversion": pages.run_page_conversion,
    "page_transition_counts": pages.run_page_transition_counts,
    "session_page_lists": pages.run_session_page_lists,
    "area_top_products": regional_products.run_area_top_products,
    "area_top_products_remark": regional_products.run_area_top_products_remark,
    "user_activity_summary": actions.run_user_activity_summary,
    "search_keyword_counts": actions.run_search_keyword_counts,
    "top_search_keywords": actions.run_top_search_keywords,
    "read_actions": actions.run_read_actions,
    "read_ad_clicks": ads.run_read_ad_clicks,
    "read_access_log": access.run_read_access_log,
    "read_user_json": profiles.run_read_user_json,
    "file_max_line_length": text_files.run_file_max_line_length,
    "category_funnel": categories.run_category_funnel,
    "hourly_ad_clicks": ads.run_hourly_ad_clicks,
    "daily_activity": actions.run_daily_activity,
    "access_visits": visits.run_access_visits,
    "ad_order_attribution": attribution.run_ad_order_attribution,
    "products_bought_together": baskets.run_products_bought_together,
    "recommend_products": recommendations.run_recommend_products,
    "recommendation_quality": recommendations.run_recommendation_quality,
    "keyword_conversion": keywords.run_keyword_conversion,
    "search_products": keywords.run_search_products,
    "user_retention": customers.run_user_retention,
    "unpaid_orders": customers.run_unpaid_orders,
}


# Streaming jobs: how each is started on topic records, and how its table is read.
STREAMS = {
    "stream_daily_ad_counts": (ad_jobs.start_daily_ad_counts, ad_jobs.read_daily_ad_counts),
    "stream_ad_blacklist": (ad_jobs.start_blacklist, ad_jobs.read_blacklist),
    "stream_billable_clicks": (billing.start_billing, billing.read_billable_clicks),
    "stream_topic_ingest": (ad_jobs.start_topic_ingest, ad_jobs.read_landed),
    "stream_click_store": (click_store.start_click_store, click_store.read_clicks),
}


def run_stream(spark: SparkSession, job: str, args: argparse.Namespace) -> None:
    """Run a streaming job on topic records that arrive as Parquet files below the input folder.

    Without ``--every``, it takes what has arrived and ends; started again, it goes on from there.
    """
    if not args.checkpoint:
        raise SystemExit(f"{job} needs --checkpoint")
    start, read = STREAMS[job]
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    ad_jobs.run_to_end(start(record_files(spark, args.input), args.output, args.checkpoint, trigger=trigger))
    read(spark, args.output).show()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS, "land_raw_logs"]))
    parser.add_argument("--input", required=True, help="folder of <table>.parquet or, for raw logs, <table>.txt inputs")
    parser.add_argument("--output", required=True, help="new folder for the result table; a streaming job's own table")
    parser.add_argument("--checkpoint", help="folder where a streaming job keeps its place")
    parser.add_argument("--every", type=float, help="seconds between a streaming job's batches; it then runs on")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = get_session(f"shoplens-{args.job}", master=args.master)
    if args.job in STREAMS:
        run_stream(spark, args.job, args)
    elif args.job == "land_raw_logs":
        land_raw_logs(spark, args.input, args.output).write.format(args.format).save(f"{args.output}/report")
    else:
        JOBS[args.job](spark, args.input).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
