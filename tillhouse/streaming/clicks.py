"""Clickstream jobs: ingestion from the buffer or topic, hourly counts and live session summaries.

Clicks can be duplicated and arrive days late. Each event is counted once, whenever it arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.versions import earliest
from tillhouse.plans.landing import BUFFER, TOPIC
from tillhouse.session import run_concurrently
from tillhouse.sources import messages
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.schemas import (
    ADD_TO_CART,
    BUFFER_LINE_SCHEMA,
    CLICK_SCHEMA,
    DELIVERY,
    PRODUCT_VIEW,
    TOPIC_MESSAGE_SCHEMA,
)
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.table import MergePolicy, Table
from tillhouse.streaming.ledger import build_incremental_merge_job
from tillhouse.streaming.runner import (
    StreamJob,
    run_until_caught_up,
    for_each_batch,
    build_upsert_job,
)
from tillhouse.streaming.windows import HourlyWindowAggregation, monotonic_merge_policy

_SESSION_SUM_COLUMNS = ("events", "views", "cart_adds", "active_seconds")

SESSION_SCHEMA = {
    "session_id": "string",
    "customer_id": "string",
    "entry_url": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    **dict.fromkeys(_SESSION_SUM_COLUMNS, "bigint"),
}

# `seq` is only comparable within a feed. Across feeds, the existing row wins.
_FIRST_DELIVERY_WINS = MergePolicy(
    "old.feed IS DISTINCT FROM new.feed OR old.seq <= new.seq"
)


def click_lake(lakehouse: Lakehouse) -> Table:
    """Return the raw click table, partitioned by arrival date.

    It stores the first delivery of each click, with its feed and buffer file name.
    """
    return Table(
        lakehouse.spark,
        lakehouse.lake_path("raw", "clicks"),
        {**CLICK_SCHEMA, **DELIVERY, "feed": "string", "file_name": "string"},
        key=("event_id",),
        partitioning=lakehouse.layout.by_arrival(),
        precedence=_FIRST_DELIVERY_WINS,
    )


def land_clicks(lakehouse: Lakehouse, decoded: DataFrame, feed: str) -> None:
    """Deduplicate and upsert a feed's clicks into the lake. `decoded` must have a `file_name`."""
    clicks = messages.parse_accepted_clicks(decoded, "file_name").withColumn(
        "feed", F.lit(feed)
    )
    click_lake(lakehouse).upsert(earliest(clicks, "event_id"))


def click_landing(lakehouse: Lakehouse, lines: DataFrame) -> StreamJob:
    """Build a job that ingests clicks from streamed buffer lines and quarantines invalid ones."""
    decoded = messages.decode_buffer(lines, messages.EVENT_TYPE)
    events = decoded.filter(F.col("record_type") == messages.EVENT_TYPE)
    return _build_ingestion_job(
        lakehouse,
        events,
        BUFFER,
        lakehouse.quarantine("click_lines", BUFFER_LINE_SCHEMA),
    )


def build_topic_click_ingestion_job(
    lakehouse: Lakehouse, source: DataFrame, feed: str = TOPIC
) -> StreamJob:
    """Build a job that ingests event topic messages and quarantines invalid ones.

    Sources with independent sequence numbers must each use a distinct `feed` name.
    """
    decoded = messages.decode_topic(source, messages.EVENT_TYPE)
    events = decoded.withColumn("file_name", F.lit(None).cast("string"))
    quarantine = lakehouse.quarantine(f"{feed}_click_messages", TOPIC_MESSAGE_SCHEMA)
    return _build_ingestion_job(lakehouse, events, feed, quarantine)


def _build_ingestion_job(
    lakehouse: Lakehouse, events: DataFrame, feed: str, quarantine: Table
) -> StreamJob:
    def ingest_batch(batch: DataFrame, _: int) -> None:
        with messages.decoded_once(batch, feed) as decoded:
            run_concurrently(
                lakehouse.spark,
                lambda: quarantine.insert_new(messages.filter_rejected(decoded)),
                lambda: land_clicks(lakehouse, decoded, feed),
            )

    return for_each_batch(lakehouse, f"{feed}_clicks", events, ingest_batch)


def hourly_click_table(lakehouse: Lakehouse) -> Table:
    """Return the table of event counts by hour and event type."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "hourly_clicks"),
        {"hour_start": "timestamp_ntz", "event_type": "string", "events": "bigint"},
        key=("hour_start", "event_type"),
        partitioning=lakehouse.layout.dated("hour_start"),
        precedence=monotonic_merge_policy("events"),
    )


def click_counting(
    lakehouse: Lakehouse, clicks: DataFrame, retention: str | None = None
) -> StreamJob:
    """Build a job that counts events by hour and type, excluding those with a null `event_time`."""
    events = filter_not_null(clicks, "event_time").select(
        "event_id", "event_type", F.col("event_time").alias("happened_at")
    )
    aggregation = HourlyWindowAggregation(
        "event_type", lambda grouped: grouped.agg(F.count("*").alias("events"))
    )
    return aggregation.job(lakehouse, events, hourly_click_table(lakehouse), retention)


def session_table(lakehouse: Lakehouse) -> Table:
    """Return the session table, with one row per session.

    It is partitioned by start time so that active sessions are in the most recent partitions.
    """
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "sessions"),
        {**SESSION_SCHEMA, "entry_event_id": "string"},
        key=("session_id",),
        partitioning=lakehouse.layout.dated("started_at"),
    )


def to_single_click_sessions(clicks: DataFrame) -> DataFrame:
    """Convert each click with a session ID and event time to a single-event session summary."""

    def event_type_indicator(event_type: str) -> Column:
        return F.col("event_type").eqNullSafe(event_type).cast("bigint")

    return filter_not_null(clicks, "session_id", "event_time").select(
        "session_id",
        "customer_id",
        F.col("event_id").alias("entry_event_id"),
        F.col("page_url").alias("entry_url"),
        F.col("event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        F.lit(1).cast("bigint").alias("events"),
        event_type_indicator(PRODUCT_VIEW).alias("views"),
        event_type_indicator(ADD_TO_CART).alias("cart_adds"),
        F.greatest("duration_seconds", F.lit(0)).cast("bigint").alias("active_seconds"),
    )


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial summaries by session, taking the customer and entry page from the earliest."""
    entry_event = F.min(
        F.struct("started_at", "entry_event_id", "customer_id", "entry_url")
    )
    merged = parts.groupBy("session_id").agg(
        entry_event.alias("entry"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _SESSION_SUM_COLUMNS),
    )
    return merged.select("session_id", "entry.*", "ended_at", *_SESSION_SUM_COLUMNS)


def session_tracking(
    lakehouse: Lakehouse, clicks: DataFrame, retention: str | None = None
) -> StreamJob:
    """Build a job that maintains a summary of every session, regardless of its duration.

    If `retention` is set (e.g. "7 days"), it is the watermark delay, and Spark's state store holds
    the sessions and their event IDs. IDs behind the watermark are evicted, and events that arrive
    behind it are dropped.
    """
    partial_sessions = to_single_click_sessions(clicks)
    table = session_table(lakehouse)
    if not retention:
        return build_incremental_merge_job(
            lakehouse,
            partial_sessions,
            merge_sessions,
            table,
            "entry_event_id",
            "started_at",
        )
    deduplicated = (
        partial_sessions.withColumn("instant", times.to_instant("started_at"))
        .withWatermark("instant", retention)
        .dropDuplicates(["entry_event_id", "instant"])
    )
    return build_upsert_job(
        lakehouse, f"{table.name}_watermarked", merge_sessions(deduplicated), table
    )


def _read_ingested_clicks(lakehouse: Lakehouse) -> DataFrame:
    arrival_date = times.to_utc_date("arrived_at").alias("arrival_date")
    return click_lake(lakehouse).read().select(*CLICK_SCHEMA, arrival_date, "feed")


def land_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clicks from the buffer in `data_dir` and return them with their arrival date."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        click_landing(lakehouse, stream_table(spark, data_dir, "stream_buffer"))
    )
    return _read_ingested_clicks(lakehouse).drop("feed")


def land_topic_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the buffer and then the event topic in `data_dir`, and return all stored clicks."""
    lakehouse = Lakehouse.scratch(spark)
    topic = stream_table(spark, data_dir, "event_topic")
    run_until_caught_up(
        click_landing(lakehouse, stream_table(spark, data_dir, "stream_buffer"))
    )
    run_until_caught_up(build_topic_click_ingestion_job(lakehouse, topic))
    return _read_ingested_clicks(lakehouse)


def stream_clicks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the clickstream in `data_dir` and return the hourly event counts."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        click_counting(lakehouse, stream_table(spark, data_dir, "click_events"))
    )
    return hourly_click_table(lakehouse).read()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the clickstream in `data_dir` and return the session summaries."""
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(
        session_tracking(lakehouse, stream_table(spark, data_dir, "click_events"))
    )
    return session_table(lakehouse).read().select(*SESSION_SCHEMA)
