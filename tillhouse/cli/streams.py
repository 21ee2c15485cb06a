"""Streaming commands that process available data and stop, or keep running with `--every`."""

from pyspark.sql import DataFrame

from tillhouse.cli.options import (
    BUFFER_OPTIONS,
    Arguments,
    CommandGroup,
    Result,
    get_buffer_folder,
)
from tillhouse.plans.ingest import customer_table
from tillhouse.sources import kafka
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.messages import parse_accepted_orders, decode_topic
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming import buffer, carts, clicks, fraud, orders, sales, topic_fraud
from tillhouse.streaming.runner import StreamJob

commands = CommandGroup()


def _read_order_stream(house: Lakehouse, args: Arguments) -> DataFrame:
    """Stream typed order events from `--source`. A job's source is fixed after its first run."""
    if args.source.startswith("kafka://"):
        servers, _, topic = args.source.removeprefix("kafka://").partition("/")
        stream = kafka.stream_topic(house.spark, servers, topic or kafka.ORDER_TOPIC)
    else:
        stream = stream_table(house.spark, args.data, args.source)
    return (
        parse_accepted_orders(decode_topic(stream))
        if "message" in stream.columns
        else stream
    )


def _read_click_stream(house: Lakehouse, args: Arguments) -> DataFrame:
    return stream_table(house.spark, args.data, "click_events")


@commands.add("land-buffer", *BUFFER_OPTIONS, "--every", "--report")
def _land_buffer(house: Lakehouse, args: Arguments) -> Result:
    """Ingest orders, clicks and rejected records from the buffer, then archive its files."""
    folder = get_buffer_folder(house, args)
    if args.every:
        return buffer.build_buffer_ingestion_job(house, folder)
    buffer.consume_buffer(house, folder)
    return buffer.reconcile_line_counts(house, folder) if args.report else None


@commands.add("land-clicks", "--data", "--every")
def _land_clicks(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest clicks from captured buffer lines."""
    return clicks.click_landing(
        house, stream_table(house.spark, args.data, "stream_buffer")
    )


@commands.add("land-topic-clicks", "--data", "--every")
def _land_topic_clicks(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest clicks from a captured topic."""
    return clicks.build_topic_click_ingestion_job(
        house, stream_table(house.spark, args.data, "event_topic")
    )


@commands.add("land-topic", "--data", "--every")
def _land_topic(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest orders from a captured topic."""
    return orders.topic_landing(
        house, stream_table(house.spark, args.data, "order_topic")
    )


@commands.add("land-kafka", "--servers", "--topic", "--every")
def _land_kafka(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest orders from a Kafka topic."""
    topic = args.topic or kafka.ORDER_TOPIC
    return orders.topic_landing(
        house, kafka.stream_topic(house.spark, args.servers, topic), topic
    )


@commands.add("land-kafka-clicks", "--servers", "--topic", "--every")
def _land_kafka_clicks(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest clicks from a Kafka topic."""
    topic = args.topic or kafka.EVENT_TOPIC
    source = kafka.stream_topic(house.spark, args.servers, topic)
    return clicks.build_topic_click_ingestion_job(house, source, topic)


@commands.add("watch-topic", "--data", "--every")
def _watch_topic(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest orders like land-topic and evaluate both fraud rules after each message."""
    source = stream_table(house.spark, args.data, "order_topic", bytes_per_batch=None)
    return topic_fraud.build_topic_fraud_job(house, source)


@commands.add("watch-kafka", "--servers", "--topic", "--every")
def _watch_kafka(house: Lakehouse, args: Arguments) -> StreamJob:
    """Ingest orders like land-kafka and evaluate both fraud rules after each message."""
    topic = args.topic or kafka.ORDER_TOPIC
    source = kafka.stream_topic(house.spark, args.servers, topic)
    return topic_fraud.build_topic_fraud_job(house, source, topic)


@commands.add("stream-alerts", "--data", "--source", "--every")
def _stream_alerts(house: Lakehouse, args: Arguments) -> StreamJob:
    """Raise high-value alerts as orders arrive."""
    return fraud.high_value_alerting(house, _read_order_stream(house, args))


@commands.add("stream-bursts", "--data", "--source", "--every", "--retention")
def _stream_bursts(house: Lakehouse, args: Arguments) -> StreamJob:
    """Detect bursts of orders."""
    return fraud.burst_detection(house, _read_order_stream(house, args), args.retention)


@commands.add("stream-borders", "--data", "--source", "--every", "--retention")
def _stream_borders(house: Lakehouse, args: Arguments) -> StreamJob:
    """Flag orders placed from multiple countries within an hour."""
    return fraud.cross_border_detection(
        house, _read_order_stream(house, args), args.retention
    )


@commands.add("stream-dedup", "--data", "--every")
def _stream_dedup(house: Lakehouse, args: Arguments) -> StreamJob:
    """Deduplicate the order stream so that each order is emitted exactly once."""
    return orders.build_deduplication_job(house, args.data)


@commands.add("stream-enrich", "--data", "--source", "--every")
def _stream_enrich(house: Lakehouse, args: Arguments) -> StreamJob:
    """Enrich each order with the stored customer profile."""
    return orders.enrichment(
        house, _read_order_stream(house, args), customer_table(house).read
    )


@commands.add("stream-sales", "--data", "--source", "--every")
def _stream_sales(house: Lakehouse, args: Arguments) -> StreamJob:
    """Maintain hourly sales aggregates."""
    return sales.sales_tracking(house, _read_order_stream(house, args))


@commands.add("stream-clicks", "--data", "--every", "--retention")
def _stream_clicks(house: Lakehouse, args: Arguments) -> StreamJob:
    """Maintain hourly click counts."""
    return clicks.click_counting(house, _read_click_stream(house, args), args.retention)


@commands.add("stream-sessions", "--data", "--every", "--retention")
def _stream_sessions(house: Lakehouse, args: Arguments) -> StreamJob:
    """Maintain a summary of each session."""
    return clicks.session_tracking(
        house, _read_click_stream(house, args), args.retention
    )


@commands.add("stream-carts", "--data", "--every")
def _stream_carts(house: Lakehouse, args: Arguments) -> StreamJob:
    """Track the conversion outcome of each add-to-cart event."""
    order_events = stream_table(house.spark, args.data, "order_events")
    return carts.conversion_tracking(
        house, _read_click_stream(house, args), order_events
    )
