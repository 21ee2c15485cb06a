"""Orchestrate jobs as sequential flows. A failed stage raises, and downstream stages do not run.

Every stage is idempotent, so an interrupted flow is rerun from the beginning.
"""

import logging
import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.plans import analytics, fraud, gold, ingest, landing
from tillhouse.session import run_concurrently
from tillhouse.sources.buffer import BufferFolder, restore_buffer
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.storage.compaction import TARGET_FILE_BYTES, compact
from tillhouse.storage.lakehouse import (
    ANALYTICS_SCHEMA,
    MAIN_SCHEMA,
    RAW_SCHEMA,
    Lakehouse,
)
from tillhouse.streaming.buffer import consume_buffer
from tillhouse.streaming.clicks import click_lake, session_table
from tillhouse.streaming.fraud import live_alert_table
from tillhouse.streaming.orders import enriched_order_table, first_delivery_table
from tillhouse.streaming.sales import hourly_sales_summary

logger = logging.getLogger(__name__)

_STREAMING_TABLES = (
    landing.order_lake,
    landing.order_table,
    fraud.alert_table,
    click_lake,
    session_table,
    first_delivery_table,
    enriched_order_table,
    live_alert_table,
    lambda lakehouse: hourly_sales_summary(lakehouse).facts,
)


def land_orders_and_detect_fraud(
    lakehouse: Lakehouse, buffer: BufferFolder
) -> DataFrame:
    """Run the recurring flow: land new orders from the buffer, then detect fraud on all orders.

    Returns all alerts. `is_stale` flags those that this run did not raise again.
    """
    consume_buffer(lakehouse, buffer)
    run_time = times.utc_now()
    alerts = fraud.run_detection(
        lakehouse, landing.read_stored_orders(lakehouse), run_time
    )
    return alerts.withColumn(
        "is_stale", F.col("detected_at") != times.time_literal(run_time)
    )


def run_all(
    lakehouse: Lakehouse,
    api_records: Mapping[str, DataFrame],
    backlog: DataFrame,
    buffer: BufferFolder,
) -> DataFrame:
    """Run the full pipeline, log the elapsed time, and return the control totals."""
    stages = {
        "API ingest": lambda: ingest.ingest(lakehouse, api_records),
        "backfill": lambda: landing.backfill(lakehouse, backlog),
        "buffer landing": lambda: consume_buffer(lakehouse, buffer),
        "gold batch": lambda: gold.rebuild_gold(
            lakehouse, landing.read_stored_orders(lakehouse)
        ),
        "marts": lambda: analytics.rebuild_analytics(lakehouse),
        "fraud detection": lambda: fraud.run_detection(
            lakehouse, landing.read_stored_orders(lakehouse)
        ),
    }
    start_time = time.monotonic()
    for name, stage in stages.items():
        stage()
        logger.info("%s done; %.1f s elapsed", name, time.monotonic() - start_time)
    return control_totals(lakehouse)


def compact_landed_tables(
    lakehouse: Lakehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files that micro-batches write to the streaming sink tables."""
    for get_table in _STREAMING_TABLES:
        table = get_table(lakehouse)
        logger.info(
            "%s: %d folders compacted", table.path, len(compact(table, target_bytes))
        )


def control_totals(lakehouse: Lakehouse) -> DataFrame:
    """Return the row count and monetary total, if any, of each table that a full run writes."""
    amount_columns = {
        **{(RAW_SCHEMA, resource.name): None for resource in ingest.RESOURCES},
        (MAIN_SCHEMA, "raw_orders"): "total_amount",
        **{
            (MAIN_SCHEMA, table.name): table.revenue_column
            for table in gold.GOLD_TABLES
        },
        **{
            (ANALYTICS_SCHEMA, name): model.control_column
            for name, model in analytics.MODELS.items()
            if model.materialization == analytics.TABLE
        },
        (MAIN_SCHEMA, "fraud_alerts"): "total_amount",
    }

    def compute_totals(schema: str, name: str, column: str | None) -> DataFrame:
        reader = lakehouse.spark.read.schema(
            f"{column} double" if column else "load_id bigint"
        )
        total = money.total_or_zero(column) if column else F.lit(None).cast("double")
        return reader.parquet(lakehouse.table_path(schema, name)).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.alias("control_total"),
        )

    totals = (
        compute_totals(*table, column) for table, column in amount_columns.items()
    )
    return reduce(DataFrame.union, totals)


def consume_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud on the orders in `data_dir`, then run the recurring flow on its buffer."""
    orders, buffer_lines = read_tables(spark, data_dir, "raw_orders", "stream_buffer")
    lakehouse = Lakehouse.scratch(spark)
    buffer, *_ = run_concurrently(
        spark,
        lambda: restore_buffer(buffer_lines, lakehouse.buffer_path),
        lambda: landing.import_orders(lakehouse, orders),
        lambda: fraud.run_detection(lakehouse, orders),
    )
    return land_orders_and_detect_fraud(lakehouse, buffer).drop("detected_at")


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on `data_dir`, in a scratch lakehouse seeded with its orders."""
    orders, buffer_lines = read_tables(spark, data_dir, "raw_orders", "stream_buffer")
    api_records = ingest.read_api_records(spark, data_dir)
    backlog = read_table(spark, data_dir, "order_events")
    lakehouse = Lakehouse.scratch(spark)
    buffer, _ = run_concurrently(
        spark,
        lambda: restore_buffer(buffer_lines, lakehouse.buffer_path),
        lambda: landing.import_orders(lakehouse, orders),
    )
    return run_all(lakehouse, api_records, backlog, buffer)
