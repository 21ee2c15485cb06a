"""Dashboard queries. Each result is small regardless of the size of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.ranking import top_n
from tillhouse.plans import fraud, gold, ingest
from tillhouse.plans.landing import order_lake, order_table
from tillhouse.plans.migration import with_default_category
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import CATEGORY
from tillhouse.storage import commits, files
from tillhouse.storage.inventory import get_file_stats_by_table
from tillhouse.storage.lakehouse import MAIN_SCHEMA, Lakehouse

TOP_COUNTRIES = 8
RECENT_ORDERS_LIMIT = 10


def summary_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of order, revenue, fraud and customer KPIs, with zeros for empty input."""
    sales = orders.agg(
        F.count("*").alias("total_orders"),
        money.total("total_amount").alias("total_revenue"),
        money.mean("total_amount").alias("avg_order_value"),
        F.count_if("is_fraud_suspect").alias("fraud_suspects"),
    )
    customer_count = customers.agg(F.count_distinct("customer_id")).scalar()
    return sales.fillna(0).withColumn("customers", customer_count)


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Return daily revenue, order count and average order value, sorted by date with nulls last."""
    daily_sales = orders.groupBy(
        times.to_utc_date("created_at").alias("order_date")
    ).agg(
        money.total("total_amount").alias("revenue"),
        F.count("*").alias("orders"),
        money.mean("total_amount").alias("aov"),
    )
    return daily_sales.orderBy(F.asc_nulls_last("order_date"))


def top_countries_by_revenue(
    orders: DataFrame, limit: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top `limit` countries by revenue."""
    country_revenue = orders.groupBy("country").agg(
        money.total("total_amount").alias("revenue")
    )
    return top_n(country_revenue, limit, F.desc("revenue"), F.asc_nulls_last("country"))


def segment_sizes(buyers: DataFrame) -> DataFrame:
    """Count the customers in each segment of the gold RFM table."""
    return buyers.groupBy("customer_segment").agg(F.count("*").alias("customers"))


def category_revenues(categories: DataFrame) -> DataFrame:
    """Return revenue per category from the gold category table, highest first."""
    return categories.select("category", "total_revenue").orderBy(
        F.desc("total_revenue")
    )


def newest_alerts(alerts: DataFrame, limit: int = RECENT_ORDERS_LIMIT) -> DataFrame:
    """Return the most recently detected alerts, with the latest orders first within a run."""
    sort_order = F.desc("detected_at"), F.desc("created_at"), F.asc("alert_id")
    return (
        top_n(alerts, limit, *sort_order)
        .select("rank_number", *fraud.ALERT_SCHEMA)
        .drop("risk_score")
    )


def recent_orders(orders: DataFrame, limit: int = RECENT_ORDERS_LIMIT) -> DataFrame:
    """Return the `limit` most recent orders."""
    order_summaries = orders.select(
        "order_id",
        "customer_id",
        CATEGORY,
        "total_amount",
        "payment_method",
        "city",
        "country",
        "is_fraud_suspect",
        "created_at",
    )
    return top_n(order_summaries, limit, F.desc("created_at"), F.asc("order_id"))


def preview_customers(
    customers: DataFrame, limit: int = RECENT_ORDERS_LIMIT
) -> DataFrame:
    """Return the first `limit` merged customers, sorted by ID for a deterministic preview."""
    columns = (
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "tier",
        "loyalty_points",
    )
    return customers.select(*columns).orderBy("customer_id").limit(limit)


def catalog_prices(products: DataFrame) -> DataFrame:
    """Return every product in the stored catalog with its prices and stock."""
    return products.drop("supplier", "load_id")


def drill_down(orders: DataFrame) -> DataFrame:
    """Build a sales cube over country, payment method and category.

    `rolled_up` is the grouping ID bitmask: 4, 2 and 1 mark the respective dimensions as rolled up.
    The cube expands each input row eight times, so orders are pre-aggregated to the finest grain.
    """
    pre_aggregated = (
        with_default_category(orders)
        .groupBy(
            "country",
            F.lower("payment_method").alias("payment_method"),
            F.col(CATEGORY).alias("category"),
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.count("total_amount").alias("amounts"),
            *money.partial_sums("total_amount", "revenue"),
            F.count_if("is_fraud_suspect").alias("fraud_count"),
        )
    )
    dimensions = pre_aggregated.columns[:3]
    measures = pre_aggregated.columns[3:]
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "total_orders",
        money.finalize_partial_sums("revenue", count="least(amounts, 1)").alias(
            "revenue"
        ),
        money.finalize_partial_sums("revenue", count="amounts").alias(
            "avg_order_value"
        ),
        "fraud_count",
    )


def build_panels(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Build panels from the stored tables, keyed by title. Skip those with no batch output yet."""
    spark = lakehouse.spark
    orders = order_table(lakehouse).read()
    customers = ingest.customer_table(lakehouse).read()
    panels = {
        "Headline figures": summary_kpis(orders, customers),
        "Revenue by day": revenue_by_day(orders),
        "Strongest countries": top_countries_by_revenue(orders),
        "Newest alerts": newest_alerts(fraud.alert_table(lakehouse).read()),
        "Newest orders": recent_orders(orders),
        "Customers": preview_customers(customers),
        "Catalog": catalog_prices(ingest.product_table(lakehouse).read()),
    }
    gold_panel_specs = {
        "Buyers by segment": (gold.CUSTOMER_RFM, segment_sizes),
        "Revenue by category": (gold.CATEGORY_SALES, category_revenues),
    }
    for title, (table, build_panel) in gold_panel_specs.items():
        path = lakehouse.table_path(MAIN_SCHEMA, table.name)
        commits.finish(spark, path)
        if files.exists(spark, path):
            panels[title] = build_panel(spark.read.parquet(path))
    if order_lake(lakehouse).exists():
        panels["Lake files"] = get_file_stats_by_table(spark, lakehouse.lake_root)
    return panels


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary KPIs from `data_dir`."""
    return summary_kpis(*read_tables(spark, data_dir, "raw_orders", "api_customers"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue from `data_dir`."""
    return revenue_by_day(read_table(spark, data_dir, "raw_orders"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top eight countries by revenue from `data_dir`."""
    return top_countries_by_revenue(read_table(spark, data_dir, "raw_orders"))


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts per gold RFM segment from `data_dir`."""
    return segment_sizes(
        gold.customer_segments(read_table(spark, data_dir, "raw_orders"))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per category from `data_dir`, highest first."""
    return category_revenues(
        gold.category_sales(read_table(spark, data_dir, "raw_orders"))
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most recent fraud alerts for the orders in `data_dir`."""
    return newest_alerts(
        fraud.generate_alerts(read_table(spark, data_dir, "raw_orders"))
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most recent orders from `data_dir`."""
    return recent_orders(read_table(spark, data_dir, "raw_orders"))


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten merged customers from `data_dir`."""
    return preview_customers(
        ingest.current_customers(read_table(spark, data_dir, "api_customers"))
    )


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current catalog with prices and stock from `data_dir`."""
    return catalog_prices(
        ingest.current_catalog(read_table(spark, data_dir, "api_products"))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales cube with all subtotals from `data_dir`."""
    return drill_down(read_table(spark, data_dir, "raw_orders"))
