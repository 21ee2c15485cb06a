"""Customer reports: cohort retention, segment transitions, revenue by tier and activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.filters import filter_not_null
from tillhouse.plans import rfm
from tillhouse.plans.ingest import current_customers
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import PRODUCT_VIEW

MIGRATION_DAYS = 28


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    weekly_orders = (
        filter_not_null(orders, "customer_id", "created_at")
        .groupBy("customer_id", times.truncate_to_week("created_at").alias("week"))
        .agg(F.count("*").alias("orders"))
    )
    # Both windows have at most one row per week in each partition, regardless of order volume.
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_orders.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week", "week_number", "cohort_size", "active_customers", "orders"
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def count_segment_transitions(
    orders: DataFrame, lookback_days: int = MIGRATION_DAYS
) -> DataFrame:
    """Count customers per gold RFM segment transition over the last `lookback_days` of orders."""
    orders_with_age = rfm.with_age_days(orders).withColumn(
        "age_then", F.col("age_days") - lookback_days
    )
    placed_by_cutoff = F.col("age_then") >= 0
    orders_with_age = orders_with_age.withColumns(
        {
            "age_then": F.when(placed_by_cutoff, F.col("age_then")),
            "amount_then": F.when(placed_by_cutoff, F.col("total_amount")),
        }
    )

    def assign_segment(age_col: str, amount_col: str) -> Column:
        label = rfm.segment_label(
            rfm.GOLD_SEGMENTS,
            F.min(age_col),
            F.count(age_col),
            money.total_or_zero(amount_col),
        )
        return F.when(F.count(age_col) > 0, label).otherwise("Prospect")

    transitions = orders_with_age.groupBy("customer_id").agg(
        assign_segment("age_then", "amount_then").alias("from_segment"),
        assign_segment("age_days", "total_amount").alias("to_segment"),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customers")
    )


def revenue_by_tier(orders: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the tier in the customer's API record as of order time."""
    dated_orders = filter_not_null(orders, "created_at").select(
        "customer_id", "created_at", "total_amount"
    )
    tier_history = customer_records.select("customer_id", "loaded_at", "seq", "tier")
    return (
        as_of_join(
            dated_orders, tier_history, ["customer_id"], "created_at", "loaded_at"
        )
        .groupBy(
            F.trunc(times.to_utc_date("created_at"), "month").alias("order_month"),
            F.coalesce("match.tier", F.lit("Unknown")).alias("tier"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            money.total("total_amount").alias("revenue"),
        )
    )


def activity_profiles(
    customers: DataFrame, orders: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row of order and browsing metrics per merged customer."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if("is_fraud_suspect").alias("suspect_orders"),
        F.max("created_at").alias("last_order_at"),
    )
    return (
        customers.select("customer_id", "tier")
        .join(order_stats, "customer_id", "left")
        .join(_browsing_profiles(clicks), "customer_id", "left")
        .fillna(0, ["orders", "suspect_orders", "events", "sessions"])
    )


def _browsing_profiles(clicks: DataFrame) -> DataFrame:
    """Aggregate browsing metrics per customer.

    Grouping sets deduplicate events and sessions together, so the clicks are shuffled only once.
    """
    viewed_category = F.when(F.col("event_type") == PRODUCT_VIEW, F.col("category"))
    event_keys = ["customer_id", "viewed", "event_id"]
    session_keys = ["customer_id", "session_id"]
    category_stats = (
        filter_not_null(clicks, "customer_id")
        .withColumn("viewed", viewed_category)
        .groupingSets([event_keys, session_keys], *event_keys, "session_id")
        .agg(F.max("event_time").alias("last_click_at"))
        .groupBy("customer_id", "viewed")
        .agg(
            F.count("event_id").alias("events"),
            F.count("session_id").alias("sessions"),
            F.max("last_click_at").alias("last_click_at"),
        )
    )
    category_sort_key = F.when(
        F.isnotnull("viewed"), F.struct(-F.col("events"), "viewed")
    )
    return category_stats.groupBy("customer_id").agg(
        F.sum("events").alias("events"),
        F.sum("sessions").alias("sessions"),
        F.max("last_click_at").alias("last_click_at"),
        F.min(category_sort_key)["viewed"].alias("top_category"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention from `data_dir`."""
    return weekly_retention(read_table(spark, data_dir, "raw_orders"))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RFM segment transitions over the last four weeks of orders in `data_dir`."""
    return count_segment_transitions(read_table(spark, data_dir, "raw_orders"))


def revenue_by_tier_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from `data_dir` by customer tier as of order time."""
    return revenue_by_tier(*read_tables(spark, data_dir, "raw_orders", "api_customers"))


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer activity profiles from `data_dir`."""
    customer_records, orders, clicks = read_tables(
        spark, data_dir, "api_customers", "raw_orders", "click_events"
    )
    return activity_profiles(current_customers(customer_records), orders, clicks)
