"""Decode the shop's JSON messages: unwrapped records from topics, envelopes from the buffer.

An envelope is `{"type": "order" or "event", "payload": {...}}`. Decoding drops only blank lines.
Valid records get a `payload` of string fields in place of their raw text. Invalid records keep
their raw text and get a rejection `reason`.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.functions.documents import parse_as_type, with_json_record
from tillhouse.session import cached
from tillhouse.sources.schemas import (
    CLICK_SCHEMA,
    DELIVERY,
    ORDER,
    Schema,
    to_struct_ddl,
)

logger = logging.getLogger(__name__)

ORDER_TYPE = "order"
EVENT_TYPE = "event"
RECORD_TYPES = (ORDER_TYPE, EVENT_TYPE)

# Maps column names to message field names where they differ.
WIRE_NAMES = {"line_items": "items", "event_time": "timestamp"}

_KEYS = {ORDER_TYPE: "order_id", EVENT_TYPE: "event_id"}
_PAYLOAD_SCHEMAS = {
    # Ingestion only needs the category of each line item.
    ORDER_TYPE: {
        **dict.fromkeys(ORDER, "string"),
        "items": "array<struct<category string>>",
    },
    EVENT_TYPE: {WIRE_NAMES.get(name, name): "string" for name in CLICK_SCHEMA},
}


def decode_topic(messages: DataFrame, record_type: str = ORDER_TYPE) -> DataFrame:
    """Decode messages from the order or event topic, adding `payload` and `reason`."""
    decoded = with_json_record(
        messages, "message", to_struct_ddl(_PAYLOAD_SCHEMAS[record_type])
    )
    key = F.col("document")[_KEYS[record_type]]
    rejection_rules = {"malformed": F.isnull("document"), "no_key": key.isNull()}
    return _with_rejection_reason(
        decoded, "message", first_match(rejection_rules)
    ).withColumnRenamed("document", "payload")


def decode_buffer(
    lines: DataFrame, *selected_types: str, keep_blank: bool = False
) -> DataFrame:
    """Decode buffer lines, adding `record_type`, `reason` and, for `selected_types`, `payload`.

    Blank lines are dropped unless `keep_blank` is set, which gives them a null type and reason.
    """
    fields = dict.fromkeys(_KEYS.values(), "string")
    for selected_type in selected_types:
        fields.update(_PAYLOAD_SCHEMAS[selected_type])
    envelope_ddl = to_struct_ddl({"type": "string", "payload": to_struct_ddl(fields)})
    is_non_blank = F.col("raw_line").rlike(r"[^ \t]")
    decoded = with_json_record(
        lines if keep_blank else lines.filter(is_non_blank), "raw_line", envelope_ddl
    )
    record_type = F.col("document.type")
    payload = F.col("document.payload")
    key = F.coalesce(
        *(F.when(record_type == kind, payload[name]) for kind, name in _KEYS.items())
    )
    rejection_rules = {
        "malformed": F.isnull("document"),
        "unknown_type": record_type.isNull() | ~record_type.isin(*_KEYS),
        "no_payload": payload.isNull(),
        "no_key": key.isNull(),
    }
    validated = _with_rejection_reason(
        decoded, "raw_line", F.when(is_non_blank, first_match(rejection_rules))
    )
    selected_payload = F.when(record_type.isin(*selected_types), payload)
    envelope_columns = {"record_type": record_type, "payload": selected_payload}
    return validated.withColumns(envelope_columns).drop("document")


def _with_rejection_reason(
    decoded: DataFrame, text_column: str, reason: Column
) -> DataFrame:
    validated = decoded.withColumn("reason", reason)
    return validated.withColumn(
        text_column, F.when(F.isnotnull("reason"), F.col(text_column))
    )


@contextmanager
def decoded_once(decoded: DataFrame, feed: str) -> Iterator[DataFrame]:
    """Cache a decoded batch for multiple writes and log its total and rejected record counts.

    Counting materializes the cache first. Otherwise, concurrent writes would each parse the batch.
    """
    with cached(decoded):
        total_count, rejected_count = decoded.agg(
            F.count("*"), F.count("reason")
        ).first()
        logger.info(
            "%s: %d records read, %d of them unusable",
            feed,
            total_count,
            rejected_count,
        )
        yield decoded


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return decoded.filter("reason IS NOT NULL")


def parse_accepted_orders(decoded: DataFrame) -> DataFrame:
    """Parse accepted orders into typed deliveries. Missing or unparseable fields become null."""
    line_items = F.col("payload.items").alias("line_items")
    return _filter_accepted(decoded).select(
        *DELIVERY, *_cast_payload_fields(ORDER), line_items
    )


def parse_accepted_clicks(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse accepted clicks into typed deliveries with `extra_columns`. Invalid fields are null."""
    return _filter_accepted(decoded).select(
        *DELIVERY, *_cast_payload_fields(CLICK_SCHEMA), *extra_columns
    )


def _filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL AND payload IS NOT NULL")


def _cast_payload_fields(schema: Schema) -> list[Column]:
    return [
        parse_as_type(f"payload.{WIRE_NAMES.get(name, name)}", data_type).alias(name)
        for name, data_type in schema.items()
    ]
