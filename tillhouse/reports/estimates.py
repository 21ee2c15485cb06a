"""Fixed-size sketch approximations for metrics that are expensive to compute exactly."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.filters import filter_not_null
from tillhouse.reports.browsing import deduplicate_clicks
from tillhouse.sources.datasets import read_table
from tillhouse.sources.schemas import PRODUCT_VIEW
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import partition_by_period
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error under 1%.
VISITOR_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The frequent-items sketch's error is below 3.5 / TRACKED_PRODUCTS of the week's views.
TRACKED_PRODUCTS = 10_000
TRENDING_SHARE = 0.005

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_VISITORS = {"customers": "customer_id", "sessions": "session_id"}


def visitor_sketch_table(lakehouse: Lakehouse) -> Table:
    """Return the table of mergeable daily HyperLogLog sketches of customers and sessions."""
    return Table(
        lakehouse.spark,
        lakehouse.lake_path("gold", "daily_visitor_sketches"),
        {"day": "date", **dict.fromkeys(_VISITORS, "binary")},
        key=("day",),
        partitioning=partition_by_period("day", "month"),
    )


def update_visitor_sketches(lakehouse: Lakehouse, clicks: DataFrame) -> DataFrame:
    """Idempotently merge clicks into the stored daily sketches and return the updated table."""

    def build_sketch(column: str) -> Column:
        # Hash the IDs first because HLL sketches ignore empty strings.
        hashed_id = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed_id, VISITOR_SKETCH_BITS)

    table = visitor_sketch_table(lakehouse)
    sketches = (
        filter_not_null(clicks, "event_time")
        .groupBy(times.to_utc_date("event_time").alias("day"))
        .agg(*(build_sketch(column).alias(name) for name, column in _VISITORS.items()))
    )
    if table.exists():
        sketches = checkpoint(sketches)
        combined = table.read().join(sketches, "day", "left_semi").union(sketches)
        sketches = combined.groupBy("day").agg(
            *(F.hll_union_agg(name).alias(name) for name in _VISITORS)
        )
    table.upsert(sketches)
    return table.read()


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and sessions per day, week and month from the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    period_sketches = sketches.withColumns(period_starts).unpivot(
        list(_VISITORS), list(period_starts), "grain", "period_start"
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _VISITORS
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per country and payment method."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(orders, "total_amount")
        .groupBy("country", F.lower("payment_method").alias("payment_method"))
        .agg(
            F.count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def trending_products(
    clicks: DataFrame, min_share: float = TRENDING_SHARE
) -> DataFrame:
    """Estimate view counts for products with roughly `min_share` or more of a week's views.

    The cutoff is 10% below `min_share`. This margin exceeds the sketch's error, so there are no
    false negatives.
    """
    cutoff = 0.9 * min_share
    view_events = filter_not_null(clicks, "product_id", "event_time").filter(
        F.col("event_type") == PRODUCT_VIEW
    )
    unique_views = deduplicate_clicks(
        view_events,
        "product_id",
        times.truncate_to_week("event_time").alias("week_start"),
    )
    top_products = F.expr(
        f"approx_top_k(product_id, {math.ceil(2 / cutoff)}, {TRACKED_PRODUCTS})"
    )
    return (
        unique_views.groupBy("week_start")
        .agg(top_products.alias("leaders"), F.count("*").alias("week_views"))
        .select(
            "week_start", F.inline("leaders").alias("product_id", "views"), "week_views"
        )
        .filter(F.col("views") >= F.col("week_views") * cutoff)
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the clicks in `data_dir` and estimate unique visitors from them."""
    clicks = read_table(spark, data_dir, "click_events")
    return visitors_by_period(update_visitor_sketches(Lakehouse.scratch(spark), clicks))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate order value quantiles from `data_dir` for tuning fraud thresholds."""
    return order_value_quantiles(read_table(spark, data_dir, "raw_orders"))


def approx_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most viewed products per week from `data_dir`."""
    return trending_products(read_table(spark, data_dir, "click_events"))
