"""Incrementally update daily sales between nightly batches, rewriting only the affected dates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.versions import latest
from tillhouse.plans import gold
from tillhouse.plans.landing import TOPIC, flatten_orders, import_orders, order_table
from tillhouse.sources.datasets import read_tables
from tillhouse.sources.messages import parse_accepted_orders, decode_topic
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.summaries import SummaryTable
from tillhouse.storage.table import Table

DAILY_SALES_SCHEMA = {
    "order_date": "date",
    "country": "string",
    "total_orders": "bigint",
    "gross_revenue": "double",
}


def daily_sales_summary(lakehouse: Lakehouse) -> SummaryTable:
    """Return the summary of orders and revenue by date and country, partitioned like the orders."""
    table = Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "daily_sales"),
        DAILY_SALES_SCHEMA,
        key=("order_date", "country"),
        partitioning=lakehouse.layout.dated("order_date"),
        has_small_folders=True,
    )
    return SummaryTable(order_table(lakehouse), table, gold.daily_sales)


def apply_messages(
    lakehouse: Lakehouse, messages: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Apply topic messages to the order and daily sales tables, and return the daily sales.

    On the first call, or with `rebuild`, daily sales are fully refreshed from the stored orders
    before messages are applied. Later calls also pick up other jobs' changes to the order table.
    """
    summary = daily_sales_summary(lakehouse)
    if rebuild or not summary.table.exists():
        summary.refresh(rebuild=True)
    orders = flatten_orders(parse_accepted_orders(decode_topic(messages)), TOPIC)
    summary.apply(latest(orders, "order_id"))
    return summary.table.read()


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the orders in `data_dir` after applying its topic messages."""
    orders, messages = read_tables(spark, data_dir, "raw_orders", "order_topic")
    lakehouse = Lakehouse.scratch(spark)
    import_orders(lakehouse, orders)
    return apply_messages(lakehouse, messages)
