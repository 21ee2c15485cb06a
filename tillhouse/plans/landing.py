"""Ingest orders: flatten each delivery, append it to the lake and upsert it into the warehouse.

This is the shared write path for the backfill, topic and buffer feeds. The lake stores every
delivery, the order table only the current version. Both writes are keyed, so they are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.versions import latest
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_tables
from tillhouse.sources.schemas import (
    AMOUNTS,
    CATEGORY,
    DEFAULT_CATEGORY,
    DELIVERY,
    LAKE_ORDER_SCHEMA,
    ORDER,
    ORDER_EVENT,
)
from tillhouse.storage.lakehouse import MAIN_SCHEMA, Lakehouse
from tillhouse.storage.table import MergePolicy, Table

# Default values for order fields that are missing, null or unparseable.
ORDER_DEFAULTS = {
    "item_count": 1,
    **dict.fromkeys(AMOUNTS, 0.0),
    "payment_method": "credit_card",
    "currency": "USD",
    **dict.fromkeys(("city", "country", "device", "ip_address"), ""),
    "is_fraud_suspect": False,
    "fraud_reason": "",
    "order_status": "COMPLETED",
}

# Source feeds for orders. Imported rows have a null feed.
BACKLOG = "backlog"
TOPIC = "topic"
BUFFER = "buffer"

# `seq` only orders deliveries within a feed. Across feeds, backfilled data never overwrites live
# data, and the later arrival wins between live feeds. Any delivery replaces an imported row.
_LATEST_DELIVERY_PRECEDENCE = MergePolicy(f"""CASE
        WHEN old.feed = new.feed THEN old.seq >= new.seq
        WHEN old.feed IS NULL OR old.feed = '{BACKLOG}' THEN false
        ELSE new.feed = '{BACKLOG}' OR old.arrived_at > new.arrived_at
    END""")


def feed_precedence() -> Column:
    """Return a sort key for ranking an order's latest deliveries across feeds.

    The highest key wins, matching the order table's merge policy.
    """
    return F.struct(F.isnotnull("feed"), F.col("feed") != BACKLOG, "arrived_at", "feed")


def order_table(lakehouse: Lakehouse) -> Table:
    """Return the table holding the current version of each order and its delivery metadata.

    It is partitioned by order time because corrections affect recent orders, so a batch rewrites
    few partitions. Files that predate the category column are read with the default category.
    """
    return Table(
        lakehouse.spark,
        lakehouse.table_path(MAIN_SCHEMA, "raw_orders"),
        {**ORDER, "feed": "string", **DELIVERY},
        key=("order_id",),
        partitioning=lakehouse.layout.dated("created_at"),
        precedence=_LATEST_DELIVERY_PRECEDENCE,
        defaults={CATEGORY: DEFAULT_CATEGORY},
    )


def order_lake(lakehouse: Lakehouse) -> Table:
    """Return the lake table of all accepted deliveries, partitioned by arrival date.

    Replays and corrections are included.
    """
    return Table(
        lakehouse.spark,
        lakehouse.lake_path("raw", "orders"),
        {**LAKE_ORDER_SCHEMA, "feed": "string"},
        key=("feed", *DELIVERY),
        partitioning=lakehouse.layout.by_arrival(),
    )


def read_stored_orders(lakehouse: Lakehouse) -> DataFrame:
    """Read the warehouse orders. Raises `MissingTableError` if none have been ingested."""
    return order_table(lakehouse).require().selectExpr(*ORDER)


def import_orders(lakehouse: Lakehouse, orders: DataFrame) -> None:
    """Seed the order table with existing orders as is, skipping those already stored."""
    table = order_table(lakehouse)
    missing = {
        name: dtype
        for name, dtype in table.schema.items()
        if name not in orders.columns
    }
    fills = {
        name: F.lit(table.defaults.get(name)).cast(dtype)
        for name, dtype in missing.items()
    }
    table.insert_new(orders.withColumns(fills))


def with_order_defaults(deliveries: DataFrame) -> DataFrame:
    """Apply defaults to typed deliveries, preserving whitespace, case and null IDs."""
    first_line = F.get("line_items", 0)
    category = F.coalesce(
        F.nullif(CATEGORY, F.lit("")), first_line["category"], F.lit(DEFAULT_CATEGORY)
    )
    created_at = F.coalesce("created_at", times.truncate_to_second("arrived_at"))
    filled = deliveries.fillna(ORDER_DEFAULTS)
    return filled.withColumns({CATEGORY: category, "created_at": created_at})


def flatten_orders(deliveries: DataFrame, feed: str) -> DataFrame:
    """Flatten a feed's typed deliveries to the order table schema."""
    orders = with_order_defaults(deliveries).withColumn("feed", F.lit(feed))
    return orders.selectExpr(*ORDER, "feed", *DELIVERY)


def land_orders(lakehouse: Lakehouse, deliveries: DataFrame, feed: str) -> None:
    """Write typed deliveries to the lake and the order table. Each must have an `order_id`."""
    orders = flatten_orders(deliveries, feed)
    lake_orders = orders.withColumn("created_at", F.col("created_at").cast("string"))
    run_concurrently(
        lakehouse.spark,
        lambda: order_lake(lakehouse).insert_new(lake_orders),
        lambda: order_table(lakehouse).upsert(latest(orders, "order_id")),
    )


def backfill(lakehouse: Lakehouse, backlog: DataFrame) -> None:
    """Ingest a backlog of decoded orders in one batch, quarantining those with a null ID."""
    rejected = backlog.filter("order_id IS NULL").withColumn("reason", F.lit("no_key"))
    run_concurrently(
        lakehouse.spark,
        lambda: lakehouse.quarantine("order_events", ORDER_EVENT).insert_new(rejected),
        lambda: land_orders(lakehouse, backlog.filter("order_id IS NOT NULL"), BACKLOG),
    )


def backfill_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the orders in `data_dir` and return each with its merge `action`."""
    orders, backlog = read_tables(spark, data_dir, "raw_orders", "order_events")
    lakehouse = Lakehouse.scratch(spark)
    import_orders(lakehouse, orders)
    backfill(lakehouse, backlog)

    merged = order_table(lakehouse).read()
    unchanged = merged.filter("feed IS NULL").withColumn("action", F.lit("kept"))
    existing_keys = orders.select("order_id", F.lit("replaced").alias("action"))
    upserted = merged.filter("feed IS NOT NULL").join(existing_keys, "order_id", "left")
    return unchanged.unionByName(upserted.fillna({"action": "inserted"})).select(
        *ORDER, "action"
    )
