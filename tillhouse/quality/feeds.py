"""Audit the feeds for invalid records, schema drift, and missing or late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.columns import first_match
from tillhouse.functions.documents import json_type, with_json_document
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.operators.slices import Slices
from tillhouse.operators.versions import get_latest_with_aggregates
from tillhouse.sources import messages
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import BUFFER_LINE_SCHEMA
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import Table


def quarantine_lines(lakehouse: Lakehouse, decoded: DataFrame) -> Table:
    """Idempotently insert the rejected buffer lines in `decoded` into their quarantine table."""
    quarantine = lakehouse.quarantine("buffer_lines", BUFFER_LINE_SCHEMA)
    quarantine.insert_new(messages.filter_rejected(decoded))
    return quarantine


def profile_payload_fields(lines: DataFrame) -> DataFrame:
    """Profile buffer payloads by field and JSON type, with counts and first and last seen times."""
    envelopes = with_json_document(
        lines, "raw_line", "struct<type string, payload map<string, variant>>"
    ).filter(F.col("document.type").isin(messages.ORDER_TYPE, messages.EVENT_TYPE))
    fields = envelopes.select(
        F.col("document.type").alias("record_type"),
        "arrived_at",
        F.explode("document.payload").alias("field_name", "value"),
    )
    return fields.groupBy(
        "record_type", "field_name", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("line_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def arrival_lags(deliveries: DataFrame) -> DataFrame:
    """Summarize delivery lag by arrival date.

    `out_of_order` counts deliveries that a stream with a one-hour watermark would have dropped.
    """
    timestamps = deliveries.select("seq", "arrived_at", "created_at")
    sliced = Slices.plan(timestamps, [], F.col("seq")).assign(timestamps)
    windowed = with_preceding_aggregates(
        sliced, [], ["seq"], newest_so_far=(F.max, "created_at")
    )
    arrival_lag = F.col("arrived_at") - F.col("created_at")
    event_time_lag = F.col("newest_so_far") - F.col("created_at")
    return windowed.groupBy(times.to_utc_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.isnull("created_at")).alias("untimed"),
        F.count_if(arrival_lag > F.lit(times.HOUR)).alias("over_hour"),
        F.count_if(arrival_lag > F.lit(times.DAY)).alias("over_day"),
        F.floor(F.max(arrival_lag).cast("decimal(20,6)"))
        .cast("bigint")
        .alias("max_lag_seconds"),
        F.count_if(event_time_lag > F.lit(times.HOUR)).alias("out_of_order"),
    )


def reconcile_feeds(topic: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that are missing from the topic or the buffer, or whose latest totals differ.

    Every order is published to both feeds, so each finding indicates a lost or corrupted message.
    """

    def get_latest_totals(decoded: DataFrame, feed: str) -> DataFrame:
        amount = F.col("total_amount").alias(f"{feed}_amount")
        totals = messages.parse_accepted_orders(decoded).select(
            "order_id", "seq", amount
        )
        return get_latest_with_aggregates(
            totals, ["order_id"], **{f"{feed}_deliveries": F.count("*")}
        ).drop("seq")

    topic_totals = get_latest_totals(messages.decode_topic(topic), "topic")
    buffer_totals = get_latest_totals(
        messages.decode_buffer(lines, messages.ORDER_TYPE), "buffer"
    )
    joined = topic_totals.join(buffer_totals, "order_id", "full")
    finding = first_match(
        {
            "topic_only": F.isnull("buffer_deliveries"),
            "buffer_only": F.isnull("topic_deliveries"),
            "differs": F.expr("NOT topic_amount <=> buffer_amount"),
        }
    )
    return (
        joined.select("order_id", finding.alias("finding"), *joined.columns[1:])
        .filter("finding IS NOT NULL")
        .fillna(0, ["topic_deliveries", "buffer_deliveries"])
    )


def quarantine_buffer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid buffer lines from `data_dir` and return them with the rejection reason."""
    decoded = messages.decode_buffer(read_table(spark, data_dir, "stream_buffer"))
    quarantine = quarantine_lines(Lakehouse.scratch(spark), decoded)
    return quarantine.read().drop("arrived_at")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed in the buffer in `data_dir`."""
    return profile_payload_fields(read_table(spark, data_dir, "stream_buffer"))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag for the orders in `data_dir`, to help tune a stream's `retention`."""
    return arrival_lags(read_table(spark, data_dir, "order_events"))


def reconcile_order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order discrepancies between the topic and buffer in `data_dir`."""
    return reconcile_feeds(
        *read_tables(spark, data_dir, "order_topic", "stream_buffer")
    )
