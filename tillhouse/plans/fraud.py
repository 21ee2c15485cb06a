"""Raise fraud alerts on warehouse orders.

There are two rules, and an order may match both. Alerts are upserted and never deleted: an order
that is corrected later keeps its alert, with the timestamp of the last run that raised it.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.datasets import read_table
from tillhouse.storage.lakehouse import MAIN_SCHEMA, Lakehouse
from tillhouse.storage.table import Table

logger = logging.getLogger(__name__)

ALERT_SCHEMA = {
    "alert_id": "string",
    "order_id": "string",
    "customer_id": "string",
    "total_amount": "double",
    "alert_type": "string",
    "risk_score": "double",
    "severity": "string",
    "detected_at": "timestamp_ntz",
}

# Identifies the topic message that first triggered an alert; null if a batch run raised it.
FIRST_MESSAGE_SCHEMA = {"first_seq": "bigint", "first_raised_at": "timestamp_ntz"}


@dataclass(frozen=True)
class AlertKind:
    """The id prefix, type, risk score and severity of a rule's alerts."""

    id_prefix: str
    alert_type: str
    risk_score: float
    severity: str

    def raise_for(self, orders: DataFrame) -> DataFrame:
        """Return one alert per order, preserving the order's columns."""
        return orders.withColumns(
            {
                "alert_id": F.concat(F.lit(self.id_prefix), "order_id"),
                "alert_type": F.lit(self.alert_type),
                "risk_score": F.lit(self.risk_score),
                "severity": F.lit(self.severity),
            }
        )


# Thresholds and alert definitions for the two fraud rules.
HIGH_VALUE_USD = 2000
BURST_ORDERS = 3
HIGH_VALUE = AlertKind("ALT-HIGH-", "HIGH_TRANSACTION_VALUE", 0.85, "HIGH")
VELOCITY = AlertKind("ALT-VELO-", "VELOCITY_BURST", 0.75, "MEDIUM")


def alert_table(lakehouse: Lakehouse) -> Table:
    """Return the table of all alerts ever raised, including each order's creation time."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(MAIN_SCHEMA, "fraud_alerts"),
        {**ALERT_SCHEMA, "created_at": "timestamp_ntz", **FIRST_MESSAGE_SCHEMA},
        key=("alert_id",),
        partitioning=lakehouse.layout.hashed("alert_id"),
    )


def high_value_alerts(orders: DataFrame) -> DataFrame:
    """Return alerts for orders with a high unrounded amount. Stateless, so usable on streams."""
    return HIGH_VALUE.raise_for(orders.filter(F.col("total_amount") >= HIGH_VALUE_USD))


def velocity_alerts(orders: DataFrame) -> DataFrame:
    """Return alerts for suspect orders from repeat buyers. No time window is applied."""
    repeat_buyers = (
        orders.groupBy("customer_id").count().filter(F.col("count") >= BURST_ORDERS)
    )
    suspect_orders = orders.filter("is_fraud_suspect")
    return VELOCITY.raise_for(
        join_dimension(suspect_orders, repeat_buyers, "customer_id", how="left_semi")
    )


def generate_alerts(orders: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return the alerts from both rules, with `detected_at` set to the run time."""
    alerts = high_value_alerts(orders).unionByName(velocity_alerts(orders))
    detected_at = times.time_literal(run_time or times.utc_now())
    null_columns = (
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in FIRST_MESSAGE_SCHEMA.items()
    )
    return alerts.withColumn("detected_at", detected_at).select(
        *ALERT_SCHEMA, "created_at", *null_columns
    )


def preserve_first_message(alerts: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Carry over the `FIRST_MESSAGE_SCHEMA` columns from `stored_alerts` to matching `alerts`."""
    stored_messages = stored_alerts.select(
        "alert_id", F.struct(*FIRST_MESSAGE_SCHEMA).alias("first")
    )
    first_message = F.coalesce("first", F.struct(*FIRST_MESSAGE_SCHEMA))
    joined = alerts.join(stored_messages, "alert_id", "left")
    return joined.withColumns(
        {name: first_message[name] for name in FIRST_MESSAGE_SCHEMA}
    ).drop("first")


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Return one row with counts of all alerts, high-severity alerts and distinct alerted orders."""
    return alerts.agg(
        F.count("*").alias("total_alerts"),
        F.count_if(F.col("severity") == HIGH_VALUE.severity).alias(
            "high_severity_alerts"
        ),
        F.count_distinct("order_id").alias("alerted_orders"),
    )


def run_detection(
    lakehouse: Lakehouse,
    orders: DataFrame,
    run_time: datetime | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Upsert the alerts for `orders`, log the alert counts, and return the alert table.

    With `rebuild`, the table is overwritten, which drops alerts that no longer apply.
    """
    table = alert_table(lakehouse)
    write = table.replace if rebuild else table.upsert
    topic_alerts = table.read().filter("first_seq IS NOT NULL")
    write(preserve_first_message(generate_alerts(orders, run_time), topic_alerts))
    alerts = table.read().select(*ALERT_SCHEMA)
    counts = count_alerts(alerts).first()
    logger.info("%d fraud alerts, %d of high severity", counts[0], counts[1])
    return alerts


def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fraud detection once on the orders in `data_dir` and return the alert table."""
    orders = read_table(spark, data_dir, "raw_orders")
    return run_detection(Lakehouse.scratch(spark), orders)


def fraud_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert counts for the orders in `data_dir`."""
    return count_alerts(generate_alerts(read_table(spark, data_dir, "raw_orders")))
