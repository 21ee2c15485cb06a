"""Score new orders with a model trained on upstream fraud flags.

The model is meant to catch fraud that the high-value rule misses.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.learning.classifier import with_probability
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.fraud import HIGH_VALUE_USD
from tillhouse.plans.order_lines import MINIMUM_TOTAL
from tillhouse.plans.rfm import days_before_latest_order
from tillhouse.reports.risk import trailing_hour_totals
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import checkpoint

HOLDOUT_DAYS = 28

_NUMERIC_FEATURES = (
    "log_amount",
    "log_orders_in_hour",
    "is_high_value",
    "is_inflated",
    "is_new_country",
)
_CATEGORICAL_FEATURES = (
    "payment_method",
    "country",
    "device",
    "time_of_day",
    "orders_in_hour",
)


def build_order_features(orders: DataFrame) -> DataFrame:
    """Build point-in-time features for each order with a non-null `created_at`.

    The fraud reason and status are excluded to avoid target leakage: the producer derives them
    from the fraud flag.
    """
    dated_orders = filter_not_null(orders, "created_at").withColumn(
        "country", F.upper(F.trim("country"))
    )
    bursts = (
        trailing_hour_totals(dated_orders)
        .filter("window_orders > 1")
        .drop("window_amount")
    )
    first_order_at = F.min("created_at").over(Window.partitionBy("customer_id"))
    new_countries = (
        dated_orders.groupBy("customer_id", "country")
        .agg(F.min("created_at").alias("created_at"))
        .withColumn("is_new_country", F.col("created_at") > first_order_at)
        .filter("is_new_country")
    )
    enriched_orders = join_dimension(
        join_dimension(dated_orders, bursts, "customer_id", "created_at"),
        new_countries,
        "customer_id",
        "country",
        "created_at",
    )
    amount = F.col("total_amount")
    expected_total = F.greatest(
        F.expr("subtotal - discount + tax + shipping"), F.lit(MINIMUM_TOTAL)
    )
    orders_in_hour = F.coalesce("window_orders", F.lit(1))
    features = enriched_orders.select(
        "order_id",
        "created_at",
        "is_fraud_suspect",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.log(orders_in_hour).alias("log_orders_in_hour"),
        (amount >= HIGH_VALUE_USD).alias("is_high_value"),
        (amount > expected_total + 1).alias("is_inflated"),
        "is_new_country",
        F.lower(F.trim("payment_method")).alias("payment_method"),
        "country",
        "device",
        F.floor(F.hour("created_at") / 2).cast("string").alias("time_of_day"),
        orders_in_hour.cast("string").alias("orders_in_hour"),
    )
    return features.fillna(False, _NUMERIC_FEATURES)


def score_recent_orders(
    orders: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on older labelled orders and score those from the last `holdout_days` days."""
    labelled_df = checkpoint(
        filter_not_null(build_order_features(orders), "is_fraud_suspect")
    )
    is_recent = days_before_latest_order(labelled_df, "created_at") < holdout_days
    scored_df = with_probability(
        labelled_df.filter(is_recent),
        labelled_df.filter(~is_recent),
        "is_fraud_suspect",
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    )
    return scored_df.select(
        "order_id", "is_fraud_suspect", F.col("probability").alias("fraud_probability")
    )


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud scores and labels for the last four weeks of orders in `data_dir`."""
    return score_recent_orders(read_table(spark, data_dir, "raw_orders"))
