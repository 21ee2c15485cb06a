"""Check that each query expressible in SQL exactly matches its reference SQL in a second engine."""

from functools import partial

import pytest

from tests.support import assert_matches_statement, collect_tuples
from tillhouse.functions.times import utc_now
from tillhouse.plans import (
    analytics,
    evolution,
    flows,
    fraud,
    gold,
    history,
    incremental,
    ingest,
    lake,
    landing,
    order_lines,
)
from tillhouse.quality import audits, feeds, freshness
from tillhouse.reports import (
    adhoc,
    browsing,
    currency,
    customers,
    dashboard,
    products,
    restatements,
    risk,
)
from tillhouse.session import run_concurrently
from tillhouse.statements import statement
from tillhouse.streaming import buffer, carts, sales
from tillhouse.streaming import clicks as click_streams
from tillhouse.streaming import fraud as fraud_streams
from tillhouse.streaming import orders as order_streams

# Each query has a reference SQL statement with the same name.
QUERIES = (
    ingest.ingest_api_sources,
    ingest.customers_merge,
    ingest.products_replace,
    ingest.exchange_rates_append,
    evolution.customers_schema_evolution,
    landing.backfill_order_history,
    lake.build_silver_orders,
    lake.restore_lost_orders,
    gold.build_gold_from_lake,
    gold.build_gold_layer,
    gold.gold_daily_sales,
    gold.gold_category_sales,
    analytics.build_marts,
    analytics.run_quality_checks,
    analytics.stg_orders,
    analytics.stg_customers,
    analytics.stg_products,
    analytics.dim_customers,
    analytics.dim_products,
    analytics.fct_daily_sales,
    analytics.fct_fraud_monitoring,
    fraud.fraud_alert_summary,
    incremental.incremental_daily_sales,
    order_lines.fct_order_lines,
    order_lines.reprice_orders,
    history.order_change_log,
    history.customer_history,
    history.catalog_changes,
    flows.consume_and_alert,
    flows.run_end_to_end,
    buffer.land_buffer_orders,
    buffer.drain_buffer,
    click_streams.land_topic_clicks,
    freshness.mart_freshness,
    restatements.sales_restatements,
    order_streams.land_topic_orders,
    order_streams.stream_dedup_orders,
    order_streams.stream_enrich_orders,
    click_streams.land_clickstream,
    click_streams.stream_clicks_hourly,
    click_streams.stream_session_summary,
    fraud_streams.stream_high_value_alerts,
    fraud_streams.stream_velocity_windows,
    fraud_streams.stream_cross_border,
    sales.stream_hourly_sales,
    carts.stream_cart_conversion,
    audits.dq_duplicate_keys,
    audits.dq_null_profile,
    audits.dq_nonpositive_orders,
    audits.dq_orphan_buyers,
    audits.dq_order_rules,
    audits.reconcile_lake_warehouse,
    feeds.quarantine_buffer_lines,
    feeds.payload_schema_drift,
    feeds.arrival_lag_report,
    feeds.reconcile_order_feeds,
    browsing.clickstream_by_type,
    browsing.page_url_audit,
    browsing.session_funnel,
    browsing.order_last_click,
    currency.preferred_currency,
    currency.fx_daily_revenue,
    currency.fx_orders_asof,
    customers.cohort_retention,
    customers.rfm_segment_migration,
    customers.revenue_by_tier_at_order,
    customers.customer_activity_profile,
    dashboard.kpi_summary,
    dashboard.daily_trend,
    dashboard.top_countries,
    dashboard.rfm_distribution,
    dashboard.category_revenue,
    dashboard.latest_orders,
    dashboard.customer_preview,
    dashboard.catalog_listing,
    dashboard.sales_cube,
    products.product_margin_sales,
    products.top_products_per_category,
    products.inventory_cover,
    products.product_pairs,
    risk.velocity_trailing_hour,
    risk.unusual_order_amounts,
    risk.fraud_rings,
    risk.fraud_threshold_backtest,
)

# These queries add a run timestamp column that the reference SQL omits.
TIMESTAMPED_QUERIES = {
    "gold_segments": (gold.gold_customer_rfm, "calculated_at"),
    "mart_segments": (analytics.fct_customer_rfm, "snapshot_timestamp"),
    "raised_alerts": (fraud.detect_fraud, "detected_at"),
    "newest_alerts": (dashboard.latest_alerts, "detected_at"),
}


@pytest.fixture
def in_every_folder(spark, shop_dir, edge_dir, empty_dir):
    """Run a check concurrently on the typical, edge-case and empty datasets."""
    data_dirs = (shop_dir, edge_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, *(partial(check, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, in_every_folder, query):
    def check(data_dir):
        assert_matches_statement(query(spark, data_dir), data_dir, query.__name__)

    in_every_folder(check)


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_timestamped_query_matches_reference_sql_and_has_one_run_timestamp(
    spark, in_every_folder, name
):
    query, timestamp_col = TIMESTAMPED_QUERIES[name]
    started_at = utc_now()

    def check(data_dir):
        df = query(spark, data_dir)
        assert_matches_statement(df.drop(timestamp_col), data_dir, name)
        timestamps = set(collect_tuples(df, timestamp_col))
        assert len(timestamps) <= 1
        assert all(started_at <= timestamp <= utc_now() for (timestamp,) in timestamps)

    in_every_folder(check)


def test_partition_stats_match_reference_sql_and_every_partition_has_files(
    spark, in_every_folder
):
    def check(data_dir):
        stats_df = lake.lake_partition_census(spark, data_dir)
        assert_matches_statement(stats_df.drop("file_count"), data_dir, "lake_days")
        assert stats_df.filter("file_count < 1").isEmpty()

    in_every_folder(check)


def test_default_adhoc_query_matches_reference_sql(
    spark, shop_dir, edge_dir, empty_dir
):
    for data_dir in (shop_dir, edge_dir, empty_dir):
        df = adhoc.adhoc_warehouse_query(spark, data_dir)
        assert_matches_statement(df, data_dir, "adhoc_warehouse_query")


def test_unknown_statement_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_report"):
        statement("no_such_report")
