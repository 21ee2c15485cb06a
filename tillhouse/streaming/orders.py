"""Streaming jobs that land, deduplicate and enrich orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.versions import earliest
from tillhouse.plans import landing
from tillhouse.plans.ingest import current_customers
from tillhouse.session import run_concurrently
from tillhouse.sources import messages
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.sources.schemas import (
    ORDER,
    ORDER_EVENT,
    TOPIC_MESSAGE_SCHEMA,
    select_fields,
)
from tillhouse.storage.lakehouse import LIVE_SCHEMA, RAW_SCHEMA, Lakehouse
from tillhouse.storage.table import Table, replace_table
from tillhouse.streaming.runner import (
    ROWS_PER_STEP,
    StreamJob,
    run_until_caught_up,
    for_each_batch,
    split_batch_by_seq,
)

FIRST_DELIVERY_SCHEMA = select_fields(
    ORDER_EVENT,
    "order_id",
    "seq",
    "customer_id",
    "total_amount",
    "order_status",
    "created_at",
    "arrived_at",
)

ENRICHED_ORDER_SCHEMA = {
    **select_fields(ORDER_EVENT, "seq", "order_id", "customer_id", "total_amount"),
    "is_known": "boolean",
    "tier": "string",
    "loyalty_points": "int",
    "customer_country": "string",
}


def topic_landing(
    lakehouse: Lakehouse,
    source: DataFrame,
    feed: str = landing.TOPIC,
    land: Callable[[Lakehouse, DataFrame, str], None] = landing.land_orders,
) -> StreamJob:
    """Build a job that lands topic messages and quarantines invalid ones.

    `source` is a message stream such as `kafka.stream_topic`. Sources with independent sequence
    numbers must each use a different `feed` name.
    """
    quarantine = lakehouse.quarantine(f"{feed}_messages", TOPIC_MESSAGE_SCHEMA)

    def land_batch(batch: DataFrame, _: int) -> None:
        with messages.decoded_once(batch, feed) as decoded:
            deliveries = messages.parse_accepted_orders(decoded)
            run_concurrently(
                lakehouse.spark,
                lambda: quarantine.insert_new(messages.filter_rejected(decoded)),
                lambda: land(lakehouse, deliveries, feed),
            )

    return for_each_batch(
        lakehouse, f"{feed}_orders", messages.decode_topic(source), land_batch
    )


def first_delivery_table(lakehouse: Lakehouse) -> Table:
    """Return the append-only table that stores the first delivery of each order."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "first_deliveries"),
        FIRST_DELIVERY_SCHEMA,
        key=("order_id",),
        partitioning=lakehouse.layout.dated("arrived_at"),
    )


def build_deduplication_job(
    lakehouse: Lakehouse, data_dir: str, rows_per_step: int = ROWS_PER_STEP
) -> StreamJob:
    """Build a job that deduplicates the order stream in `data_dir`, however late duplicates arrive.

    The sink's key index tracks which orders have been written. Appended rows cannot be retracted,
    so pending deliveries are processed in `seq` order, regardless of which files they are in.
    """
    sink = first_delivery_table(lakehouse)

    def deduplicate_batch(batch: DataFrame, _: int) -> None:
        for chunk in split_batch_by_seq(batch, rows_per_step):
            sink.insert_new(earliest(chunk, "order_id"))

    deliveries = stream_table(
        lakehouse.spark, data_dir, "order_events", bytes_per_batch=None
    )
    return for_each_batch(
        lakehouse,
        "first_deliveries",
        deliveries.select(*FIRST_DELIVERY_SCHEMA),
        deduplicate_batch,
    )


def enriched_order_table(lakehouse: Lakehouse) -> Table:
    """Return the table of deliveries enriched with the customer's profile as of processing time."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "enriched_orders"),
        {**ENRICHED_ORDER_SCHEMA, "arrived_at": "timestamp_ntz"},
        key=("seq", "arrived_at"),
        partitioning=lakehouse.layout.dated("arrived_at"),
    )


def enrichment(
    lakehouse: Lakehouse, deliveries: DataFrame, read_customers: Callable[[], DataFrame]
) -> StreamJob:
    """Build a job that joins each order to its customer profile and flags unknown customers.

    The merged customers are reloaded for every batch, so the stream picks up new API loads.
    """
    sink = enriched_order_table(lakehouse)

    def enrich_batch(batch: DataFrame, _: int) -> None:
        profiles = read_customers().select(
            "customer_id",
            F.lit(True).alias("is_known"),
            "tier",
            "loyalty_points",
            F.col("country").alias("customer_country"),
        )
        sink.insert_new(
            join_dimension(batch, profiles, "customer_id").fillna({"is_known": False})
        )

    orders = deliveries.filter("order_id IS NOT NULL").select(
        "seq", "arrived_at", "order_id", "customer_id", "total_amount"
    )
    return for_each_batch(lakehouse, "enriched_orders", orders, enrich_batch)


def land_topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in `data_dir` on a copy of its orders and return the order lake's contents."""
    source = stream_table(spark, data_dir, "order_topic")
    lakehouse = Lakehouse.scratch(spark)
    landing.import_orders(lakehouse, read_table(spark, data_dir, "raw_orders"))
    run_until_caught_up(topic_landing(lakehouse, source))
    lake = landing.order_lake(lakehouse)
    typed = lake.scan().withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz")
    )
    return typed.select("seq", *ORDER, *lake.partitioning.columns)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream in `data_dir` and return the first delivery of each order."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(build_deduplication_job(lakehouse, data_dir))
    return first_delivery_table(lakehouse).read()


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order stream in `data_dir` using a single snapshot of merged customer profiles."""
    merged = current_customers(read_table(spark, data_dir, "api_customers"))
    lakehouse = Lakehouse.scratch(spark)
    customers = replace_table(merged, lakehouse.table_path(RAW_SCHEMA, "customers"))
    run_until_caught_up(
        enrichment(
            lakehouse, stream_table(spark, data_dir, "order_events"), lambda: customers
        )
    )
    return enriched_order_table(lakehouse).read().select(*ENRICHED_ORDER_SCHEMA)
