"""Live sales per hour and country.

A streaming aggregate cannot retract rows, but a corrected order must be removed from its previous
hour and country. The job therefore keeps each order's latest values in a narrow table and
re-aggregates the periods affected by each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.versions import latest
from tillhouse.plans.landing import with_order_defaults
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.schemas import ORDER_EVENT, select_fields
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.summaries import SummaryTable
from tillhouse.storage.table import HIGHEST_SEQ_WINS, Table
from tillhouse.streaming.runner import StreamJob, run_until_caught_up, for_each_batch

COUNTED_ORDER_SCHEMA = select_fields(
    ORDER_EVENT,
    "order_id",
    "seq",
    "created_at",
    "country",
    "total_amount",
    "is_fraud_suspect",
)

HOURLY_SALES_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "country": "string",
    "total_orders": "bigint",
    "revenue": "double",
    "avg_order_value": "double",
    "fraud_count": "bigint",
}


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, revenue and suspected fraud by hour and country."""
    return orders.groupBy(
        times.hour_start("created_at").alias("hour_start"), "country"
    ).agg(
        F.count("*").alias("total_orders"),
        money.total("total_amount").alias("revenue"),
        money.mean("total_amount").alias("avg_order_value"),
        F.count_if("is_fraud_suspect").alias("fraud_count"),
    )


def hourly_sales_summary(lakehouse: Lakehouse) -> SummaryTable:
    """Return the hourly sales summary, backed by a table of the latest order versions."""
    orders_table = Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "counted_orders"),
        COUNTED_ORDER_SCHEMA,
        key=("order_id",),
        partitioning=lakehouse.layout.dated("created_at"),
        precedence=HIGHEST_SEQ_WINS,
    )
    hourly_table = Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "hourly_sales"),
        HOURLY_SALES_SCHEMA,
        key=("hour_start", "country"),
        partitioning=lakehouse.layout.dated("hour_start"),
    )
    return SummaryTable(orders_table, hourly_table, hourly_sales)


def sales_tracking(lakehouse: Lakehouse, deliveries: DataFrame) -> StreamJob:
    """Build a job that maintains hourly sales from each order's latest version, however late."""
    summary = hourly_sales_summary(lakehouse)
    return for_each_batch(
        lakehouse,
        "hourly_sales",
        with_order_defaults(deliveries).select(*COUNTED_ORDER_SCHEMA),
        lambda batch, _: summary.apply(latest(batch, "order_id")),
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream in `data_dir` and return the hourly sales."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        sales_tracking(lakehouse, stream_table(spark, data_dir, "order_events"))
    )
    return hourly_sales_summary(lakehouse).table.read()
