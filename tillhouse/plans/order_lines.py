"""Extract order line items, which ingestion drops, and recompute order totals from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.versions import latest
from tillhouse.sources.datasets import read_table
from tillhouse.storage.lakehouse import ANALYTICS_SCHEMA, Lakehouse
from tillhouse.storage.table import replace_table

# The shop's pricing rules. Amounts are in dollars.
TAX_RATE = 0.10
SHIPPING_FEE = 9.99
FREE_SHIPPING_ABOVE = 100
MINIMUM_TOTAL = 5.0


def get_current_orders(deliveries: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `order_id` and the given columns from the latest version of each order."""
    return latest(deliveries.select("order_id", "seq", *columns), "order_id").drop(
        "seq"
    )


def get_current_baskets(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return each current order with at least one product ID as a `basket` of distinct `items`."""
    items = F.array_distinct(F.array_compact("line_items.product_id")).alias("items")
    orders = get_current_orders(deliveries, items, *columns)
    return orders.filter("size(items) > 0").withColumnRenamed("order_id", "basket")


def select_line_item_fields(*fields: str) -> Column:
    """Prune `line_items` to the given fields to avoid reading or shuffling the others."""
    arrays = (F.col(f"line_items.{name}").alias(name) for name in fields)
    return F.arrays_zip(*arrays).alias("line_items")


def order_lines(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Explode current orders into one row per line item, with the given fields (default: all)."""
    line_items = select_line_item_fields(*fields) if fields else "line_items"
    orders = get_current_orders(deliveries, "customer_id", "created_at", line_items)
    return orders.select(
        "*", F.posexplode("line_items").alias("position", "line")
    ).select(
        "order_id",
        (F.col("position") + 1).alias("line_number"),
        "customer_id",
        times.to_utc_date("created_at").alias("order_date"),
        "line.*",
    )


def rebuild_order_lines(lakehouse: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Overwrite the order lines fact table and return it."""
    path = lakehouse.table_path(ANALYTICS_SCHEMA, "fct_order_lines")
    return replace_table(order_lines(deliveries), path)


def price_orders(deliveries: DataFrame) -> DataFrame:
    """Recompute the total of each current order with line items and compare it to the stated total.

    The producer overwrites the totals of suspected fraud orders, so they never count as mismatches.
    """

    def add_line_total(subtotal: Column, line: Column) -> Column:
        line_total = money.product(line["unit_price"], line["quantity"])
        return money.round_to_cents(subtotal + F.coalesce(line_total, F.lit(0.0)))

    # Aggregate line items before deduplicating to avoid shuffling the arrays.
    orders = get_current_orders(
        deliveries,
        F.array_size("line_items").alias("item_count"),
        F.aggregate("line_items", F.lit(0.0), add_line_total).alias("subtotal"),
        F.coalesce("discount", F.lit(0.0)).alias("discount"),
        money.fast_round_to_cents("total_amount").alias("stated_total"),
        F.coalesce("is_fraud_suspect", F.lit(False)).alias("is_suspect"),
    ).filter("item_count > 0")

    tax = money.product("subtotal", F.lit(TAX_RATE))
    shipping = F.when(F.col("subtotal") > FREE_SHIPPING_ABOVE, 0.0).otherwise(
        SHIPPING_FEE
    )
    gross_total = "round(subtotal + tax + shipping, 2)"
    priced_total = F.greatest(
        money.difference(gross_total, "discount"), F.lit(MINIMUM_TOTAL)
    )
    totals_match = F.col("stated_total").eqNullSafe(F.col("priced_total"))
    return (
        orders.withColumns({"tax": tax, "shipping": shipping})
        .withColumn("priced_total", priced_total)
        .select(
            "order_id",
            "item_count",
            "subtotal",
            "tax",
            "shipping",
            "priced_total",
            "stated_total",
            (~(totals_match | F.col("is_suspect"))).alias("is_mismatch"),
        )
    )


def fct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order lines fact table from the order events in `data_dir`."""
    deliveries = read_table(spark, data_dir, "order_events")
    return rebuild_order_lines(Lakehouse.scratch(spark), deliveries)


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals for the orders in `data_dir` from their line items."""
    return price_orders(read_table(spark, data_dir, "order_events"))
