"""Batch commands for ingestion, table builds, data quality checks and maintenance."""

from pyspark.sql import functions as F

from tillhouse.cli.options import (
    BUFFER_OPTIONS,
    Arguments,
    CommandGroup,
    Result,
    get_buffer_folder,
)
from tillhouse.plans import (
    analytics,
    evolution,
    flows,
    fraud,
    gold,
    history,
    incremental,
    ingest,
    lake,
    landing,
    migration,
    order_lines,
)
from tillhouse.reports import estimates
from tillhouse.sources import api, buffer, envelopes, kafka
from tillhouse.sources.datasets import read_lake_orders, read_table, read_tables
from tillhouse.storage.lakehouse import Lakehouse

commands = CommandGroup()


@commands.add("run-all", "--data", *BUFFER_OPTIONS)
def _run_all(house: Lakehouse, args: Arguments) -> Result:
    """Run ingest, backfill, land-buffer, gold, marts and fraud."""
    records = ingest.read_api_records(house.spark, args.data)
    backlog = read_table(house.spark, args.data, "order_events")
    return flows.run_all(house, records, backlog, get_buffer_folder(house, args))


@commands.add("consume", *BUFFER_OPTIONS)
def _consume(house: Lakehouse, args: Arguments) -> None:
    """Ingest all pending buffer files, then run fraud detection."""
    flows.land_orders_and_detect_fraud(house, get_buffer_folder(house, args))


@commands.add("ingest", "--data")
def _ingest(house: Lakehouse, args: Arguments) -> Result:
    """Load tables of API records: customers, products and exchange rates."""
    return ingest.ingest(house, ingest.read_api_records(house.spark, args.data))


@commands.add("ingest-dumps", "--dumps", "--fetched-at")
def _ingest_dumps(house: Lakehouse, args: Arguments) -> Result:
    """Ingest one JSONL dump of the API."""
    records = {
        resource.name: api.read_dump(
            house.spark,
            f"{args.dumps}/{resource.name}",
            resource.schema,
            args.fetched_at,
        )
        for resource in ingest.RESOURCES
    }
    return ingest.ingest(house, records)


@commands.add("backfill", "--data")
def _backfill(house: Lakehouse, args: Arguments) -> None:
    """Backfill historical orders."""
    landing.backfill(house, read_table(house.spark, args.data, "order_events"))


@commands.add("silver")
def _silver(house: Lakehouse, _: Arguments) -> None:
    """Compact the raw lake into the silver table."""
    lake.rebuild_silver(house, landing.order_lake(house).require())


@commands.add("gold")
def _gold(house: Lakehouse, _: Arguments) -> Result:
    """Rebuild the gold tables from the warehouse."""
    return gold.rebuild_gold(house, landing.read_stored_orders(house))


@commands.add("gold-from-lake")
def _gold_from_lake(house: Lakehouse, _: Arguments) -> None:
    """Rebuild the gold folders from the raw lake."""
    gold.rebuild_gold_from_lake(house)


@commands.add("marts")
def _marts(house: Lakehouse, _: Arguments) -> Result:
    """Build and test the analytics schema."""
    return analytics.rebuild_analytics(house)


@commands.add("check", "--strict")
def _check(house: Lakehouse, args: Arguments) -> Result:
    """Run all declared data quality checks."""
    return analytics.check_quality(
        house, analytics.read_stored_sources(house), args.strict
    )


@commands.add("fraud", "--rebuild")
def _fraud(house: Lakehouse, args: Arguments) -> None:
    """Apply the fraud rules to all orders."""
    fraud.run_detection(house, landing.read_stored_orders(house), rebuild=args.rebuild)


@commands.add("daily-sales", "--data", "--rebuild")
def _daily_sales(house: Lakehouse, args: Arguments) -> None:
    """Incrementally update orders and daily sales from captured topic messages."""
    messages = read_table(house.spark, args.data, "order_topic")
    incremental.apply_messages(house, messages, args.rebuild)


@commands.add("order-lines", "--data")
def _order_lines(house: Lakehouse, args: Arguments) -> None:
    """Rebuild the order lines fact table."""
    order_lines.rebuild_order_lines(
        house, read_table(house.spark, args.data, "order_events")
    )


@commands.add("customer-history", "--data")
def _customer_history(house: Lakehouse, args: Arguments) -> None:
    """Rebuild the SCD Type 2 history of each customer's tier, country and email."""
    history.rebuild_customer_history(
        house, read_table(house.spark, args.data, "api_customers")
    )


@commands.add("widen-customers", "--data")
def _widen_customers(house: Lakehouse, args: Arguments) -> Result:
    """Evolve the customer schema by adding typed columns for new API fields."""
    return evolution.evolve_customers(
        house, read_table(house.spark, args.data, "api_customers")
    )


@commands.add("count-visitors", "--data", "--output")
def _count_visitors(house: Lakehouse, args: Arguments) -> Result:
    """Merge clicks into the daily visitor sketches and estimate distinct visitors per period."""
    clicks = read_table(house.spark, args.data, "click_events")
    return estimates.visitors_by_period(
        estimates.update_visitor_sketches(house, clicks)
    )


@commands.add("publish", "--data", "--to")
def _publish(house: Lakehouse, args: Arguments) -> None:
    """Write stored orders and clicks as buffer files."""
    order_events, clicks = read_tables(
        house.spark, args.data, "order_events", "click_events"
    )
    orders = envelopes.order_envelopes(order_events)
    events = envelopes.click_envelopes(clicks)
    envelopes.write_buffer(orders, events, args.to)


@commands.add("publish-kafka", "--data", "--servers")
def _publish_kafka(house: Lakehouse, args: Arguments) -> None:
    """Publish stored orders and clicks to their Kafka topics."""
    order_events, clicks = read_tables(
        house.spark, args.data, "order_events", "click_events"
    )
    for envelope_df in (
        envelopes.order_envelopes(order_events),
        envelopes.click_envelopes(clicks),
    ):
        kafka.publish(envelopes.to_kafka_records(envelope_df), args.servers)


@commands.add("restore-buffer", "--data", "--to")
def _restore_buffer(house: Lakehouse, args: Arguments) -> None:
    """Restore captured buffer lines to files that can be replayed with --captured."""
    buffer.restore_buffer(read_table(house.spark, args.data, "stream_buffer"), args.to)


@commands.add("import-orders", "--data")
def _import_orders(house: Lakehouse, args: Arguments) -> None:
    """Initialize the order table from an existing raw_orders table."""
    landing.import_orders(house, read_table(house.spark, args.data, "raw_orders"))


@commands.add("import-lake", "--data")
def _import_lake(house: Lakehouse, args: Arguments) -> None:
    """Initialize the raw lake from an existing lake_orders table."""
    lake.import_lake(house, read_lake_orders(house.spark, args.data))


@commands.add("migrate-lake")
def _migrate_lake(house: Lakehouse, _: Arguments) -> Result:
    """Add the category column to lake files that predate it."""
    migrated = migration.migrate_orders(house.spark, landing.order_lake(house).path)
    return migrated.agg(F.count_if("was_migrated").alias("migrated_rows"))


@commands.add("repair", "--output")
def _repair(house: Lakehouse, _: Arguments) -> Result:
    """Backfill orders that are in the lake but missing from the order table."""
    return lake.backfill_missing_orders(house, landing.order_lake(house).require())


@commands.add("compact", "--target-mib")
def _compact(house: Lakehouse, args: Arguments) -> None:
    """Compact the small files left by ingestion. Must not run concurrently with ingestion."""
    flows.compact_landed_tables(house, args.target_mib << 20)
