"""Recency, frequency and monetary value (RFM) metrics and customer segmentation.

The nightly batch, the lake batch and the mart use the same metrics with different thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.functions.columns import ColumnOrName, as_column, first_match
from tillhouse.operators.filters import filter_not_null


@dataclass(frozen=True)
class Segment:
    """A label for buyers who meet all of the given thresholds."""

    label: str
    min_orders: int | None = None
    min_value: float | None = None
    max_recency_days: int | None = None

    def holds(
        self, recency_days: Column, frequency: Column, monetary_value: Column
    ) -> Column:
        """Return the segment's membership condition. Nulls never satisfy a threshold."""
        condition = F.lit(True)
        if self.min_orders is not None:
            condition &= frequency >= self.min_orders
        if self.min_value is not None:
            condition &= monetary_value >= self.min_value
        if self.max_recency_days is not None:
            condition &= recency_days <= self.max_recency_days
        return condition


# Segment definitions in priority order. The first match wins; unmatched buyers are Standard.
GOLD_SEGMENTS = (
    Segment("Champions", min_orders=4, min_value=1500),
    Segment("Loyal Customers", min_orders=2, min_value=500),
    Segment("New Active", max_recency_days=5),
    Segment("Big Spenders", min_value=1000),
)
LAKE_SEGMENTS = (
    Segment("Champions", min_orders=4, min_value=1500),
    Segment("Loyal Customers", min_orders=2, min_value=500),
    Segment("New Active", max_recency_days=7),
)
MART_SEGMENTS = (
    Segment("Champions", min_orders=3, min_value=1200),
    Segment("Loyal Customers", min_orders=2, min_value=500),
    Segment("New Active", max_recency_days=3),
    Segment("High Value", min_value=800),
)
STANDARD = "Standard"


def segment_label(
    segments: Sequence[Segment],
    recency_days: ColumnOrName = "recency_days",
    frequency: ColumnOrName = "frequency",
    monetary_value: ColumnOrName = "monetary_value",
) -> Column:
    """Return the label of the first segment that a buyer matches."""
    metrics = [
        as_column(metric) for metric in (recency_days, frequency, monetary_value)
    ]
    return first_match(
        {segment.label: segment.holds(*metrics) for segment in segments}, STANDARD
    )


def segment_buyers(
    orders: DataFrame, segments: Sequence[Segment], amount_col: str
) -> DataFrame:
    """Compute RFM metrics and `customer_segment` for each `customer_id`, including null.

    Recency is measured in calendar days relative to the latest order in the dataset rather than the
    current time, so reruns are deterministic.
    """
    buyers = orders.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count("order_id").alias("frequency"),
        money.total(amount_col).alias("monetary_value"),
    )
    recency_days = days_before_latest_order(orders, "last_order_at")
    return buyers.select(
        "customer_id", recency_days.alias("recency_days"), "frequency", "monetary_value"
    ).withColumn("customer_segment", segment_label(segments))


def with_age_days(orders: DataFrame) -> DataFrame:
    """Keep orders with a customer ID and timestamp, and add `age_days` relative to the latest."""
    valid_orders = filter_not_null(orders, "customer_id", "created_at")
    return valid_orders.withColumn(
        "age_days", days_before_latest_order(valid_orders, "created_at")
    )


def days_before_latest_order(orders: DataFrame, timestamp: ColumnOrName) -> Column:
    """Count calendar days from `timestamp` to the latest order; 23:59 to 00:01 counts as one."""
    latest_date = orders.agg(times.to_utc_date(F.max("created_at"))).scalar()
    return F.datediff(latest_date, times.to_utc_date(timestamp)).cast("bigint")
