"""Data marts: two dimension tables and three fact tables built from the staging views."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.functions.columns import first_match
from tillhouse.plans import rfm
from tillhouse.plans.fraud import HIGH_VALUE_USD

# Inclusive business thresholds per label: upper bounds for stock, lower bounds for the rest.
MIN_SPEND_BY_LIFECYCLE = {"VIP Tier": 1500, "High Value": 500}
MAX_STOCK_BY_HEALTH = {"Low Stock": 30, "Optimal": 100}
MIN_PRICE_BY_TIER = {"Premium / Luxury": 500, "Mid-Range": 100}
MIN_AMOUNT_BY_SEVERITY = {"CRITICAL": 4000, "HIGH": HIGH_VALUE_USD}

# Maps each daily sales total to its source column. Gross sales are before discount, tax and
# shipping; net revenue is what the buyers paid.
_DAILY_SUMS = {
    "gross_sales": "subtotal_usd",
    "total_discounts": "discount_usd",
    "total_tax": "tax_usd",
    "total_shipping": "shipping_usd",
    "net_revenue": "total_amount_usd",
}


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer dimension with lifetime metrics and a lifecycle stage.

    Buyers without a customer record are excluded.
    """
    lifetime_metrics = orders.groupBy("customer_id").agg(
        F.count("*").alias("lifetime_orders"),
        money.total("total_amount_usd").alias("lifetime_spend_usd"),
        money.mean("total_amount_usd").alias("avg_spend_per_order"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("last_order_date"),
    )
    stages = _min_threshold_conditions("lifetime_spend_usd", MIN_SPEND_BY_LIFECYCLE)
    stages["Active Buyer"] = F.col("lifetime_orders") > 0
    return (
        customers.drop("first_name", "last_name", "registered_at")
        .join(lifetime_metrics, "customer_id", "left")
        .fillna(0, ["lifetime_orders", "lifetime_spend_usd", "avg_spend_per_order"])
        .withColumn(
            "customer_lifecycle_stage", first_match(stages, otherwise="Prospect")
        )
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Add inventory health and price tier to each product. Nulls get the fallback label."""
    health = {
        label: F.col("stock_quantity") <= cap
        for label, cap in MAX_STOCK_BY_HEALTH.items()
    }
    tiers = _min_threshold_conditions("retail_price", MIN_PRICE_BY_TIER)
    return products.withColumns(
        {
            "inventory_health": first_match(health, otherwise="Surplus"),
            "price_tier": first_match(tiers, otherwise="Budget"),
        }
    )


def daily_sales_fact(orders: DataFrame) -> DataFrame:
    """Aggregate sales by date, country and payment method."""
    return orders.groupBy("order_date", "country", "payment_method").agg(
        F.count("*").alias("total_orders"),
        *(
            money.total(amount_col).alias(name)
            for name, amount_col in _DAILY_SUMS.items()
        ),
        money.mean("total_amount_usd").alias("avg_order_value"),
        F.count_if("is_fraud_suspect").alias("flagged_fraud_orders"),
    )


def customer_rfm_fact(orders: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Assign RFM segments using the mart thresholds, with `run_time` as the snapshot timestamp."""
    return rfm.segment_buyers(orders, rfm.MART_SEGMENTS, "total_amount_usd").select(
        "customer_id",
        "frequency",
        "monetary_value",
        "recency_days",
        F.col("customer_segment").alias("rfm_segment"),
        times.time_literal(run_time or times.utc_now()).alias("snapshot_timestamp"),
    )


def fraud_monitoring_fact(orders: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Return producer-flagged or high-value orders with a fraud reason and risk severity.

    Ingestion stores a missing reason as an empty string, which is preserved unless `blank_as_null`
    is set.
    """
    reason = (
        F.nullif("fraud_reason", F.lit("")) if blank_as_null else F.col("fraud_reason")
    )
    severities = _min_threshold_conditions("total_amount_usd", MIN_AMOUNT_BY_SEVERITY)
    return orders.filter(F.col("is_fraud_suspect") | severities["HIGH"]).select(
        "order_id",
        "customer_id",
        "total_amount_usd",
        "payment_method",
        "country",
        "city",
        "ip_address",
        "device",
        F.coalesce(reason, F.lit("HIGH_VALUE_THRESHOLD")).alias("fraud_reason"),
        first_match(severities, otherwise="MEDIUM").alias("risk_severity"),
        F.col("created_at").alias("incident_time"),
    )


def _min_threshold_conditions(column: str, thresholds: dict[str, int]) -> dict:
    return {label: F.col(column) >= minimum for label, minimum in thresholds.items()}
