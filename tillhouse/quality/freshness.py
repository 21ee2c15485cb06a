"""Detect dates for which the sales mart is stale because of orders ingested since its build."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.plans import analytics, ingest, landing
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_tables, stream_table
from tillhouse.storage import catalog, files
from tillhouse.storage.lakehouse import ANALYTICS_SCHEMA, Lakehouse
from tillhouse.streaming.orders import topic_landing
from tillhouse.streaming.runner import run_until_caught_up

_COMPARED_MODELS = ("stg_orders", "fct_daily_sales")


def compare_daily_totals(lakehouse: Lakehouse) -> DataFrame:
    """Compare daily order counts and revenue in the staging view and the mart. Writes no data."""
    spark = lakehouse.spark
    files.require(
        spark,
        *(lakehouse.table_path(ANALYTICS_SCHEMA, name) for name in _COMPARED_MODELS)
    )
    view, mart = map(
        spark.table,
        catalog.register_schema_tables(lakehouse, ANALYTICS_SCHEMA, _COMPARED_MODELS),
    )
    live_df = view.selectExpr(
        "order_date", "1 AS live_orders", "total_amount_usd AS live_revenue"
    )
    mart_df = mart.selectExpr(
        "order_date", "total_orders AS mart_orders", "net_revenue"
    )
    by_date = live_df.unionByName(mart_df, allowMissingColumns=True).groupBy(
        "order_date"
    )
    return by_date.agg(
        F.count("live_orders").alias("live_orders"),
        money.total_or_zero("live_revenue").alias("live_revenue"),
        F.zeroifnull(F.sum("mart_orders")).alias("mart_orders"),
        money.total_or_zero("net_revenue").alias("mart_revenue"),
    ).withColumn(
        "is_stale", F.expr("live_orders != mart_orders OR live_revenue != mart_revenue")
    )


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marts from `data_dir`, ingest its order topic, and check freshness in a new session."""
    orders, customers, products = read_tables(
        spark, data_dir, "raw_orders", "api_customers", "api_products"
    )
    topic = stream_table(spark, data_dir, "order_topic")
    lakehouse = Lakehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: landing.import_orders(lakehouse, orders),
        lambda: ingest.CUSTOMERS.load(lakehouse, customers),
        lambda: ingest.PRODUCTS.load(lakehouse, products),
    )
    analytics.rebuild_analytics(lakehouse)
    run_until_caught_up(topic_landing(lakehouse, topic))
    return compare_daily_totals(replace(lakehouse, spark=spark.newSession()))
