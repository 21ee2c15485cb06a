"""Fraud rules on the order stream: high-value orders, order bursts and cross-border activity.

The windowed rules evaluate events as they were sent: a correction is counted with its own values
and does not retract earlier events, and a replayed event has no effect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.versions import latest
from tillhouse.plans.fraud import ALERT_SCHEMA, BURST_ORDERS, high_value_alerts
from tillhouse.sources.datasets import stream_table
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.table import HIGHEST_SEQ_WINS, Table
from tillhouse.streaming.runner import StreamJob, run_until_caught_up, for_each_batch
from tillhouse.streaming.windows import HourlyWindowAggregation, monotonic_merge_policy

# An order that takes longer than this to arrive is too late to act on.
MAX_DELAY = times.HOUR
BURST_SLIDE = timedelta(minutes=10)


def live_alert_table(lakehouse: Lakehouse) -> Table:
    """Return the table of high-value alerts, each from the latest delivery that raised it."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "high_value_alerts"),
        {**ALERT_SCHEMA, "seq": "bigint"},
        key=("alert_id",),
        partitioning=lakehouse.layout.dated("detected_at"),
        precedence=HIGHEST_SEQ_WINS,
    )


def high_value_alerting(lakehouse: Lakehouse, deliveries: DataFrame) -> StreamJob:
    """Build a job that raises an alert as soon as a high-value order arrives.

    A later correction to a lower amount does not retract the alert.
    """
    table = live_alert_table(lakehouse)
    alerts = high_value_alerts(deliveries.filter("order_id IS NOT NULL"))
    return for_each_batch(
        lakehouse,
        "high_value_alerts",
        alerts.withColumnRenamed("arrived_at", "detected_at").select(*table.schema),
        lambda batch, _: table.upsert(latest(batch, "alert_id")),
    )


def burst_table(lakehouse: Lakehouse) -> Table:
    """Return the table of one-hour sliding windows in which a customer placed a burst of orders."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "order_bursts"),
        {
            "customer_id": "string",
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
            "orders": "bigint",
        },
        key=("customer_id", "window_start"),
        partitioning=lakehouse.layout.dated("window_start"),
        precedence=monotonic_merge_policy("orders"),
    )


def burst_detection(
    lakehouse: Lakehouse, deliveries: DataFrame, retention: str | None = None
) -> StreamJob:
    """Build a job that detects bursts of orders.

    Each customer's distinct orders are counted in one-hour windows that slide every ten minutes.
    """

    def aggregate_bursts(grouped: GroupedData) -> DataFrame:
        return grouped.agg(F.count("*").alias("orders")).filter(
            F.col("orders") >= BURST_ORDERS
        )

    orders = _drop_late_deliveries(deliveries).select(
        "customer_id", "order_id", "happened_at"
    )
    aggregation = HourlyWindowAggregation(
        "customer_id", aggregate_bursts, start="window_start", slide=BURST_SLIDE
    )
    return aggregation.job(lakehouse, orders, burst_table(lakehouse), retention)


def cross_border_table(lakehouse: Lakehouse) -> Table:
    """Return the table of hourly windows in which a customer ordered from multiple countries."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "cross_border_flags"),
        {
            "customer_id": "string",
            "hour_start": "timestamp_ntz",
            "country_count": "bigint",
            "countries": "string",
            "orders": "bigint",
        },
        key=("customer_id", "hour_start"),
        partitioning=lakehouse.layout.dated("hour_start"),
        precedence=monotonic_merge_policy("orders", "country_count"),
    )


def cross_border_detection(
    lakehouse: Lakehouse, deliveries: DataFrame, retention: str | None = None
) -> StreamJob:
    """Build a job that flags the hours in which a customer ordered from two or more countries.

    Structured Streaming does not support distinct aggregates, so each delivery is unpivoted into a
    country row and an order row, which are deduplicated independently. Even for a high-volume
    customer, the hourly aggregate holds only counts and a few country codes, not a list of orders.
    """

    def aggregate_cross_border(grouped: GroupedData) -> DataFrame:
        is_country = F.col("kind") == "country"
        countries = F.sort_array(F.collect_list(F.when(is_country, F.col("value"))))
        return grouped.agg(
            F.count_if(is_country).alias("country_count"),
            F.array_join(countries, ",").alias("countries"),
            F.count_if(~is_country).alias("orders"),
        ).filter("country_count >= 2")

    normalized = _drop_late_deliveries(deliveries).withColumn(
        "country", F.upper(F.trim("country"))
    )
    unpivoted = normalized.filter("country != ''").unpivot(
        ["customer_id", "happened_at"], ["country", "order_id"], "kind", "value"
    )
    aggregation = HourlyWindowAggregation("customer_id", aggregate_cross_border)
    return aggregation.job(
        lakehouse, unpivoted, cross_border_table(lakehouse), retention
    )


def _drop_late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop incomplete or late deliveries and rename `created_at` to `happened_at`.

    Lateness depends only on each row's own timestamps, so batch boundaries cannot affect it.
    """
    valid = filter_not_null(deliveries, "order_id", "customer_id", "created_at")
    on_time = valid.filter(
        F.col("arrived_at") - F.col("created_at") <= F.lit(MAX_DELAY)
    )
    return on_time.withColumnRenamed("created_at", "happened_at")


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream in `data_dir` and return the high-value alerts."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        high_value_alerting(lakehouse, stream_table(spark, data_dir, "order_events"))
    )
    return live_alert_table(lakehouse).read().select(*ALERT_SCHEMA)


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream in `data_dir` and return the windows with order bursts."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        burst_detection(lakehouse, stream_table(spark, data_dir, "order_events"))
    )
    return burst_table(lakehouse).read()


def stream_cross_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream in `data_dir` and return the cross-border flags."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        cross_border_detection(lakehouse, stream_table(spark, data_dir, "order_events"))
    )
    return cross_border_table(lakehouse).read()
