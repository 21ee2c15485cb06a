"""Serialize stored orders and clicks as messages for replay through a topic or a buffer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_tables
from tillhouse.sources.kafka import EVENT_TOPIC, ORDER_TOPIC
from tillhouse.sources.messages import EVENT_TYPE, ORDER_TYPE, WIRE_NAMES
from tillhouse.sources.schemas import DELIVERY
from tillhouse.storage.scratch import make_scratch_path

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def order_envelopes(deliveries: DataFrame) -> DataFrame:
    """Build one envelope per order message delivery, using `seq` as the record ID."""
    orders = deliveries.withColumn("created_at", F.col("created_at").cast("string"))
    return _wrap_in_envelopes(
        orders, ORDER_TYPE, ORDER_TOPIC, F.col("seq").cast("string"), key="order_id"
    )


def click_envelopes(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks and build one envelope for each."""
    return _wrap_in_envelopes(
        clicks.distinct(), EVENT_TYPE, EVENT_TOPIC, F.col("event_id"), key="event_id"
    )


def to_json_lines(envelopes: DataFrame) -> DataFrame:
    """Serialize each envelope to the same JSON line that `write_buffer` produces."""
    line = F.to_json("envelope", _JSON_OPTIONS).alias("envelope")
    return envelopes.select("record_type", "record_id", "topic", line)


def to_kafka_records(envelopes: DataFrame) -> DataFrame:
    """Build records for `kafka.publish`. Topics contain unwrapped payloads, keyed by their ID."""
    value = F.to_json("envelope.payload", _JSON_OPTIONS).alias("value")
    return envelopes.select("topic", "key", value)


def write_buffer(orders: DataFrame, clicks: DataFrame, path: str) -> None:
    """Write order and click envelopes as UTF-8 JSONL files under the new folder `path`."""
    run_concurrently(
        orders.sparkSession,
        lambda: orders.select("envelope.*")
        .write.options(**_JSON_OPTIONS)
        .json(f"{path}/orders"),
        lambda: clicks.select("envelope.*")
        .write.options(**_JSON_OPTIONS)
        .json(f"{path}/events"),
    )


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data folder's orders and clicks as buffer files and return the JSON lines."""
    deliveries, events = read_tables(spark, data_dir, "order_events", "click_events")
    orders = order_envelopes(deliveries)
    path = make_scratch_path(spark, "envelopes")
    write_buffer(orders, click_envelopes(events), path)
    return to_json_lines(orders).union(_read_written_clicks(spark, path))


def _read_written_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read back click lines and extract their IDs, avoiding a second shuffle of all clicks."""
    # Fall back to the JSON parser only for IDs that contain escape sequences.
    plain_id = F.nullif(
        F.regexp_extract("value", r'"event_id":"([^"\\]+)"', 1), F.lit("")
    )
    event_id = F.coalesce(plain_id, F.get_json_object("value", "$.payload.event_id"))
    lines = spark.read.text(f"{path}/events")
    return lines.select(F.lit(EVENT_TYPE), event_id, F.lit(EVENT_TOPIC), "value")


def _wrap_in_envelopes(
    df: DataFrame, record_type: str, topic: str, record_id: Column, key: str
) -> DataFrame:
    payload_columns = [name for name in df.columns if name not in DELIVERY]
    payload = F.struct(
        *(F.col(name).alias(WIRE_NAMES.get(name, name)) for name in payload_columns)
    )
    return df.select(
        F.lit(record_type).alias("record_type"),
        record_id.alias("record_id"),
        F.lit(topic).alias("topic"),
        F.col(key).alias("key"),
        F.struct(F.lit(record_type).alias("type"), payload.alias("payload")).alias(
            "envelope"
        ),
    )
