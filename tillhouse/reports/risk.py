"""Fraud signals beyond the two alert rules, and a backtest of the high-value rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.components import connected_components
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.running import trailing_sums, with_preceding_aggregates
from tillhouse.operators.slices import Slices
from tillhouse.plans.fraud import BURST_ORDERS
from tillhouse.sources.datasets import read_table
from tillhouse.sources.schemas import MISSING_TEXT
from tillhouse.storage.scratch import checkpoint

MIN_HISTORY = 3
SPIKE_FACTOR = 5
CANDIDATE_THRESHOLDS_USD = range(250, 5001, 250)

# Orders with the same customer and timestamp share a history, so aggregate them before windowing.
_CUSTOMER_TIME_KEYS = ("customer_id", "created_at")


def trailing_hour_totals(orders: DataFrame) -> DataFrame:
    """Compute the trailing one-hour order count and amount per customer and order timestamp."""
    timestamp_totals = (
        filter_not_null(orders, *_CUSTOMER_TIME_KEYS)
        .groupBy(*_CUSTOMER_TIME_KEYS)
        .agg(
            F.count("*").alias("window_orders"),
            *money.partial_sums("total_amount", "amount"),
        )
    )
    measures = timestamp_totals.columns[len(_CUSTOMER_TIME_KEYS) :]
    sums = trailing_sums(
        timestamp_totals, ["customer_id"], "created_at", times.HOUR, measures
    )
    return sums.select(
        *_CUSTOMER_TIME_KEYS,
        "window_orders",
        money.finalize_partial_sums("amount").alias("window_amount"),
    )


def find_burst_orders(orders: DataFrame, min_orders: int = BURST_ORDERS) -> DataFrame:
    """Return orders whose customer placed at least `min_orders` orders in the trailing hour."""
    bursts = trailing_hour_totals(orders).filter(F.col("window_orders") >= min_orders)
    burst_orders = join_dimension(
        orders.select("order_id", *_CUSTOMER_TIME_KEYS),
        bursts,
        *_CUSTOMER_TIME_KEYS,
        how="inner",
    )
    return burst_orders.select("order_id", *bursts.columns)


def find_spending_spikes(orders: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Return orders worth at least `factor` times the mean of their customer's earlier orders."""
    positive_orders = (
        filter_not_null(orders, *_CUSTOMER_TIME_KEYS)
        .select(
            "order_id",
            *_CUSTOMER_TIME_KEYS,
            money.fast_round_to_cents("total_amount").alias("total_amount_usd"),
        )
        .filter("total_amount_usd > 0")
    )
    timestamp_totals = positive_orders.groupBy(*_CUSTOMER_TIME_KEYS).agg(
        F.count("*").alias("earlier_orders"),
        *money.partial_sums("total_amount_usd", "spend"),
        F.max("total_amount_usd").alias("largest"),
    )
    slices = Slices.plan(
        positive_orders, ["customer_id"], times.epoch_micros("created_at")
    )
    aggregates = {
        name: (F.sum, name) for name in ("earlier_orders", "spend_exact", "spend_huge")
    }
    prior_totals = with_preceding_aggregates(
        slices.assign(timestamp_totals), ["customer_id"], ["created_at"], **aggregates
    )
    return (
        join_dimension(
            positive_orders,
            prior_totals.filter(_is_spike("largest", factor)),
            *_CUSTOMER_TIME_KEYS,
            how="inner",
        )
        .filter(_is_spike("total_amount_usd", factor))
        .withColumn(
            "earlier_mean", money.finalize_partial_sums("spend", count="earlier_orders")
        )
        .select(
            "order_id",
            "customer_id",
            "total_amount_usd",
            "earlier_orders",
            "earlier_mean",
        )
    )


def _is_spike(amount_col: str, factor: int) -> Column:
    """Check whether the amount reaches `factor` times the mean of `MIN_HISTORY` or more prior orders.

    Both sides are multiplied by the prior order count to avoid rounding the mean.
    """
    prior_count = F.col("earlier_orders")
    spend_exact = F.col("spend_exact")
    spend_huge = F.col("spend_huge")
    decimal_type = "decimal(24,2)"
    exact_check = (
        F.col(amount_col).try_cast(decimal_type) * prior_count
        >= spend_exact.cast(decimal_type) * factor
    )
    approx_check = (
        F.col(amount_col) * prior_count >= (spend_huge + spend_exact) * factor
    )
    return (prior_count >= MIN_HISTORY) & F.coalesce(
        F.when(spend_huge == 0, exact_check), approx_check
    )


def find_shared_ip_rings(orders: DataFrame) -> DataFrame:
    """Return customers transitively linked by shared IP addresses, with their ring's totals."""
    customer_orders = orders.filter(~F.col("customer_id").isin(*MISSING_TEXT))
    orders_with_ip = customer_orders.filter(~F.col("ip_address").isin(*MISSING_TEXT))
    order_stats = customer_orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if("is_fraud_suspect").alias("suspect_orders"),
    )
    members = checkpoint(
        connected_components(orders_with_ip, "customer_id", "ip_address").join(
            order_stats, "customer_id"
        )
    )
    rings = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("orders").alias("ring_orders"),
        F.sum("suspect_orders").alias("ring_suspect_orders"),
    )
    return join_dimension(
        members.select("customer_id", "component"), rings, "component"
    ).drop("component")


def evaluate_thresholds(
    orders: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS_USD
) -> DataFrame:
    """Backtest the high-value rule at each threshold against the upstream `is_fraud_suspect` flag.

    `precision` is the fraction of alerted orders that are flagged, and `recall` is the fraction of
    flagged orders that raise an alert. All thresholds are evaluated in a single scan.
    """

    def build_counts_expr(threshold: int) -> str:
        return f"""struct(
            {threshold:d} AS threshold_usd,
            count_if(total_amount >= {threshold:d}) AS alerts,
            count_if(total_amount >= {threshold:d} AND is_fraud_suspect) AS caught_suspects)"""

    counts = orders.selectExpr(
        f"array({', '.join(map(build_counts_expr, thresholds))}) AS outcomes",
        "count_if(is_fraud_suspect) AS suspects",
    )
    return counts.select(F.inline("outcomes"), "suspects").withColumns(
        {
            "precision": F.try_divide("caught_suspects", "alerts"),
            "recall": F.try_divide("caught_suspects", "suspects"),
        }
    )


def velocity_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders from `data_dir` that are at least their customer's third within an hour."""
    return find_burst_orders(read_table(spark, data_dir, "raw_orders"))


def unusual_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders from `data_dir` that far exceed their customer's prior average order value."""
    return find_spending_spikes(read_table(spark, data_dir, "raw_orders"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rings of customers linked by shared IP addresses from `data_dir`."""
    return find_shared_ip_rings(read_table(spark, data_dir, "raw_orders"))


def fraud_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate thresholds for the high-value rule on the orders in `data_dir`."""
    return evaluate_thresholds(read_table(spark, data_dir, "raw_orders"))
