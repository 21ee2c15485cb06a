"""Raw lake jobs: compute partition stats, deduplicate into silver, and backfill the warehouse."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.versions import get_latest_with_aggregates
from tillhouse.plans.landing import (
    feed_precedence,
    import_orders,
    order_lake,
    order_table,
)
from tillhouse.plans.migration import with_default_category
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import (
    LAKE_ORDER_SCHEMA,
    MISSING_TEXT,
    ORDER,
    select_fields,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import partition_by_period
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table

SILVER_ORDER_SCHEMA = {
    **ORDER,
    "order_date": "date",
    "versions": "bigint",
    "first_arrived_at": "timestamp_ntz",
}


def import_lake(lakehouse: Lakehouse, lake_orders: DataFrame) -> Table:
    """Import rows from an existing lake, partitioned by arrival date. Stored rows are unchanged.

    Columns missing from the input are omitted from the files, so that a migration can detect them.
    """
    lake = order_lake(lakehouse)
    df = lake_orders.withColumn("feed", F.lit(None).cast("string"))
    write_schema = select_fields(
        lake.schema, *(name for name in lake.schema if name in df.columns)
    )
    replace(lake, schema=write_schema).insert_new(df)
    return lake


def compute_partition_stats(lake: Table) -> DataFrame:
    """Return revenue and row, order, late-arriving row and file counts for each daily partition."""
    partition_columns = list(lake.partitioning.columns)
    is_late = times.to_utc_date(times.parse_iso("created_at")) < F.make_date(
        *partition_columns
    )
    return (
        lake.scan()
        .withColumn("file_path", F.col("_metadata.file_path"))
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            money.total("total_amount").alias("revenue"),
            F.count_if(is_late).alias("late_rows"),
            F.count_distinct("file_path").alias("file_count"),
        )
    )


def silver_table(lakehouse: Lakehouse) -> Table:
    """Return the table holding the latest version of each lake order, partitioned by order date."""
    return Table(
        lakehouse.spark,
        lakehouse.lake_path("silver", "orders"),
        SILVER_ORDER_SCHEMA,
        key=("order_id",),
        partitioning=partition_by_period("order_date", "day"),
    )


def get_latest_deliveries(lake_orders: DataFrame) -> DataFrame:
    """Return the latest lake row for each order, with its version count and first arrival time.

    If the `feed` column is present, `seq` is only compared within each feed.
    """
    aggregates = {"versions": F.count("*"), "first_arrived_at": F.min("arrived_at")}
    if "feed" not in lake_orders.columns:
        return get_latest_with_aggregates(lake_orders, ["order_id"], **aggregates)
    return get_latest_with_aggregates(
        get_latest_with_aggregates(lake_orders, ["order_id", "feed"], **aggregates),
        ["order_id"],
        feed_precedence(),
        versions=F.sum("versions"),
        first_arrived_at=F.min("first_arrived_at"),
    )


def compact_orders(lake_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order with a valid id, conformed to the silver types."""
    latest_orders = get_latest_deliveries(lake_orders.filter(~_is_order_id_missing()))
    return (
        with_default_category(latest_orders)
        .withColumn("created_at", times.parse_iso("created_at"))
        .withColumn("order_date", times.to_utc_date("created_at"))
    )


def rebuild_silver(lakehouse: Lakehouse, lake_orders: DataFrame) -> DataFrame:
    """Overwrite the silver table and return it. Rows without a valid order id are quarantined."""
    missing_key_rows = lake_orders.filter(_is_order_id_missing()).withColumn(
        "reason", F.lit("no_key")
    )
    silver = silver_table(lakehouse)
    run_concurrently(
        lakehouse.spark,
        lambda: lakehouse.quarantine("lake_orders", LAKE_ORDER_SCHEMA).insert_new(
            missing_key_rows
        ),
        lambda: silver.replace(compact_orders(lake_orders)),
    )
    return silver.read()


def backfill_missing_orders(lakehouse: Lakehouse, lake_orders: DataFrame) -> DataFrame:
    """Insert the lake orders that are missing from the order table, and return them.

    Existing orders are not overwritten, since they may have been edited intentionally.
    """
    table = order_table(lakehouse)
    missing_orders = checkpoint(
        compact_orders(lake_orders).join(table.read(), "order_id", "left_anti")
    )
    import_orders(lakehouse, missing_orders)
    return missing_orders.select(*ORDER)


def _is_order_id_missing() -> Column:
    return F.isnull("order_id") | F.col("order_id").isin(*MISSING_TEXT)


def lake_partition_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the lake orders in `data_dir` into a scratch lakehouse and return partition stats."""
    lake_orders = read_table(spark, data_dir, "lake_orders")
    return compute_partition_stats(import_lake(Lakehouse.scratch(spark), lake_orders))


def build_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the lake orders in `data_dir`."""
    lake_orders = read_table(spark, data_dir, "lake_orders")
    return rebuild_silver(Lakehouse.scratch(spark), lake_orders)


def restore_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the orders in `data_dir` from its lake, and return the restored orders."""
    orders, lake_orders = read_tables(spark, data_dir, "raw_orders", "lake_orders")
    lakehouse = Lakehouse.scratch(spark)
    import_orders(lakehouse, orders)
    return backfill_missing_orders(lakehouse, lake_orders)
