"""Product reports: best sellers, margins, market basket analysis and inventory cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.ingest import current_catalog
from tillhouse.plans.order_lines import (
    get_current_baskets,
    get_current_orders,
    select_line_item_fields,
    order_lines,
)
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import DEFAULT_CATEGORY
from tillhouse.storage.scratch import checkpoint

BEST_SELLERS = 5
COVER_PERIOD_DAYS = 28
MIN_SHARED_BASKETS = 3


def margins_by_product(order_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute units, revenue and gross profit per product sold, using the current catalog cost."""
    lines = order_lines(order_events, "product_id", "quantity", "line_total")
    sales = (
        filter_not_null(lines, "product_id", "line_total")
        .filter("quantity > 0")
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            money.total("line_total").alias("revenue"),
        )
    )
    flagged_catalog = catalog.withColumn("in_catalog", F.lit(True))
    return (
        sales.join(flagged_catalog, "product_id", "left")
        .fillna({"in_catalog": False})
        .withColumn("cost", money.product("cost_price", "units"))
        .select(
            "product_id",
            "in_catalog",
            "category",
            "supplier",
            *sales.columns[1:],
            "cost",
        )
        .withColumn("gross_profit", money.difference("revenue", "cost"))
    )


def best_sellers(order_events: DataFrame, limit: int = BEST_SELLERS) -> DataFrame:
    """Return the top `limit` products by revenue in each line item category."""
    lines = order_lines(order_events, "product_id", "category", "line_total")
    sales = (
        filter_not_null(lines, "product_id", "line_total")
        .fillna({"category": DEFAULT_CATEGORY})
        .groupBy("category", "product_id")
        .agg(
            money.total("line_total").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    top_products = top_n_per_group(
        sales, "category", limit, F.desc("revenue"), F.asc("product_id")
    )
    return top_products.select(
        "category", "rank_number", "product_id", "revenue", "orders"
    )


def days_of_cover(
    catalog: DataFrame, order_events: DataFrame, lookback_days: int = COVER_PERIOD_DAYS
) -> DataFrame:
    """Estimate days of cover per product from `lookback_days` of sales up to the latest order."""
    orders = get_current_orders(
        order_events, "created_at", select_line_item_fields("product_id", "quantity")
    )
    # Keep orders without line items, since they may determine the latest order date.
    daily_units = checkpoint(
        orders.select(
            times.to_utc_date("created_at").alias("day"), F.inline_outer("line_items")
        )
        .groupBy("product_id", "day")
        .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("units"))
    )
    latest_date = daily_units.agg(F.max("day")).scalar()
    recent_sales = (
        daily_units.filter(F.datediff(latest_date, "day") < lookback_days)
        .groupBy("product_id")
        .agg(F.sum("units").alias("units_sold"))
    )
    stock = F.when(F.col("stock_quantity") < 0, 0).otherwise(F.col("stock_quantity"))
    return (
        catalog.select("product_id", "stock_quantity")
        .join(recent_sales, "product_id", "left")
        .fillna({"units_sold": 0})
        .withColumn(
            "days_of_cover", F.try_divide(stock * float(lookback_days), "units_sold")
        )
    )


def frequently_bought_together(
    order_events: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence and lift."""
    baskets = checkpoint(get_current_baskets(order_events))
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    pairs = find_frequent_pairs(baskets, min_baskets)
    for side in "ab":
        pairs = join_dimension(
            pairs, item_counts.toDF(f"item_{side}", f"holding_{side}"), f"item_{side}"
        )

    pair_count = F.col("baskets").cast("double")
    total_baskets = baskets.agg(F.count("*")).scalar()
    item_count_product = F.col("holding_a").cast("double") * F.col("holding_b")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets",
        (pair_count / F.col("holding_a")).alias("confidence_a"),
        (pair_count / F.col("holding_b")).alias("confidence_b"),
        (pair_count * total_baskets / item_count_product).alias("lift"),
    )


def product_margin_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margins per product sold from `data_dir`."""
    order_events, product_records = read_tables(
        spark, data_dir, "order_events", "api_products"
    )
    return margins_by_product(order_events, current_catalog(product_records))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best sellers per category from `data_dir`."""
    return best_sellers(read_table(spark, data_dir, "order_events"))


def inventory_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of inventory cover from `data_dir`, based on the last four weeks of sales."""
    order_events, product_records = read_tables(
        spark, data_dir, "order_events", "api_products"
    )
    return days_of_cover(current_catalog(product_records), order_events)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs frequently bought together from `data_dir`."""
    return frequently_bought_together(read_table(spark, data_dir, "order_events"))
