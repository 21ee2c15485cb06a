"""Predict which buyers will order again soon, to identify those at risk of churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning.classifier import with_probability
from tillhouse.plans.rfm import with_age_days
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import checkpoint

HORIZON_DAYS = 28

_FEATURE_COLUMNS = ("log_order_days", "days_idle", "log_tenure", "log_momentum")


def build_features_at_cutoff(
    daily_orders: DataFrame, cutoff_age: int, horizon: int
) -> DataFrame:
    """Build point-in-time features for each buyer as of `cutoff_age` days ago.

    The label is whether they ordered again within `horizon` days. `daily_orders` holds the number
    of `orders` per customer and `age_days`.
    """
    days_before_cutoff = F.col("age_days") - cutoff_age
    is_observed = days_before_cutoff >= 0
    observed_age = F.when(is_observed, days_before_cutoff)
    features = daily_orders.groupBy("customer_id").agg(
        F.sum(F.when(is_observed, F.col("orders"))).alias("earlier_orders"),
        F.bool_or(days_before_cutoff.between(-horizon, -1)).alias("ordered_again"),
        F.log(F.count(observed_age)).alias("log_order_days"),
        F.min(observed_age).alias("days_idle"),
        F.log(F.max(observed_age) + 7).alias("log_tenure"),
        F.log1p(F.sum(F.col("orders") * F.exp(-observed_age / horizon))).alias(
            "log_momentum"
        ),
    )
    return features.filter("earlier_orders > 0")


def predict_repeat_purchases(
    orders: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's repeat purchase probability alongside the actual outcome.

    The cutoff is `horizon` days before the latest order. The model is trained on a snapshot one
    horizon earlier, so all training labels were known by the cutoff.
    """
    daily_orders = checkpoint(
        with_age_days(orders)
        .groupBy("customer_id", "age_days")
        .agg(F.count("*").alias("orders"))
    )
    train_df = build_features_at_cutoff(daily_orders, 2 * horizon, horizon)
    test_df = build_features_at_cutoff(daily_orders, horizon, horizon)
    return with_probability(
        test_df, train_df, "ordered_again", _FEATURE_COLUMNS
    ).select(
        "customer_id",
        "earlier_orders",
        "ordered_again",
        F.col("probability").alias("repeat_probability"),
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases for the last four weeks of the dataset in `data_dir`."""
    return predict_repeat_purchases(read_table(spark, data_dir, "raw_orders"))
