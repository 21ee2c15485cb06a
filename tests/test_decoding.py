"""Tests for decoding timestamps, typed fields and message envelopes.

All messages, including the malformed ones, are synthetic test data.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, configured, make_df, collect_tuples, write_lines
from tillhouse.functions import times
from tillhouse.functions.documents import parse_as_type
from tillhouse.sources import kafka, messages
from tillhouse.sources.lines import BLOCK_COLUMNS, number_lines
from tillhouse.sources.schemas import BUFFER_LINE_SCHEMA, TOPIC_MESSAGE_SCHEMA

# 02:30 does not exist on this day in the session time zone because of the DST transition.
DST_GAP_TIME = at(days=1, hours=2, minutes=30)

INVALID_JSON_VALUES = ("NaN", "01", "[1,]", "tru", '"\\x"', '"\t"')

# JSON injection attempts that try to close any wrapper the parser adds around the input.
INJECTION_SUFFIXES = (
    '],"x":[1',
    ',"end of document"] junk',
    '],"is_whole":true}',
    ',{}],"x":[1',
    "}",
)


def convert_texts(spark, texts, data_type):
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return dict(collect_tuples(df, "text", parse_as_type("text", data_type)))


def test_iso_timestamps_parse_to_utc_and_invalid_ones_to_null(spark):
    expected = {
        "2026-03-08 02:30:00": DST_GAP_TIME,
        "2026-03-08T02:30:00Z": DST_GAP_TIME,
        "2026-03-08T08:00:00+05:30": DST_GAP_TIME,
        "2026-03-07 18:30:00.000001-08:00": DST_GAP_TIME.replace(microsecond=1),
        "0001-01-01 00:00:00": datetime.min,
        **dict.fromkeys(("2026-03-08", "2026-02-30 00:00:00", "now", "", None)),
    }
    assert convert_texts(spark, expected, "timestamp_ntz") == expected


def test_parses_numbers_and_booleans_from_strings(spark):
    expected = {
        "int": {"3": 3, "3.9": 3, "-1.5": -1, "1e2": 100, "3e10": None, "n/a": None},
        "double": {
            "12.5": 12.5,
            ".5": 0.5,
            "NaN": None,
            "1e999": None,
            "1d": None,
            "": None,
        },
        "boolean": {"true": True, "False": False, "yes": None, "1": None},
    }
    assert {
        dtype: convert_texts(spark, cases, dtype) for dtype, cases in expected.items()
    } == expected


def test_timestamp_truncation_ignores_session_time_zone(spark):
    timestamps = [DST_GAP_TIME, datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    df = make_df(
        spark, {"moment": "timestamp_ntz"}, [{"moment": ts} for ts in timestamps]
    )
    round_trip = times.from_instant(times.to_instant("moment"))
    actual = collect_tuples(
        df, times.hour_start("moment"), times.truncate_to_second("moment"), round_trip
    )
    assert actual == [
        (ts.replace(minute=0, second=0, microsecond=0), ts.replace(microsecond=0), ts)
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "wanted_types", [(), (messages.ORDER_TYPE,), messages.RECORD_TYPES]
)
def test_every_non_blank_line_is_accepted_or_rejected_with_reason(spark, wanted_types):
    valid = '{"type": "order", "payload": {"order_id": "A"}}'
    expected = {
        valid: None,
        f" {valid}\t": None,
        '{"payload": {"event_id": 7, "items": 1, "new": []}, "type": "event"}': None,
        '{"type": "event", "type": "order", "payload": {"order_id": "A", "items": "?"}}': None,
        **dict.fromkeys(
            (valid[:-1], valid * 2, f"{valid},{valid}", f"{valid}]"), "malformed"
        ),
        **dict.fromkeys(
            (f"[{valid}]", valid.replace('"', "'"), "null", "7", "hello"), "malformed"
        ),
        **{valid + suffix: "malformed" for suffix in INJECTION_SUFFIXES},
        **{
            valid.replace('"A"', f'"A", "new": {invalid}'): "malformed"
            for invalid in INVALID_JSON_VALUES
        },
        **dict.fromkeys(("{}", valid.replace('"order"', '"ORDER"')), "unknown_type"),
        '{"type": "order"}': "no_payload",
        '{"type": "order", "payload": [{"order_id": "A"}]}': "no_payload",
        '{"type": "order", "payload": ""}': "no_payload",
        '{"type": "order", "payload": {"order_id": null}}': "no_key",
        '{"type": "event", "payload": {"order_id": "A"}}': "no_key",
    }
    lines = make_df(
        spark,
        BUFFER_LINE_SCHEMA,
        [{"raw_line": line} for line in (*expected, "", " \t")],
    )
    decoded = messages.decode_buffer(
        lines.withColumn("sent", F.col("raw_line")), *wanted_types
    )
    assert dict(collect_tuples(decoded, "sent", "reason")) == expected


@pytest.mark.parametrize("record_type", messages.RECORD_TYPES)
def test_json_injection_is_rejected_as_malformed(spark, record_type):
    records = [
        {"message": '{"order_id": "A", "event_id": "E"}' + suffix}
        for suffix in INJECTION_SUFFIXES
    ]
    decoded = messages.decode_topic(
        make_df(spark, TOPIC_MESSAGE_SCHEMA, records), record_type
    )
    assert set(collect_tuples(decoded, "reason")) == {("malformed",)}


def test_type_mismatch_does_not_affect_other_fields(spark):
    message = '{"items": "none", "tax": [1], "order_id": "A", "total_amount": "12.5"}'
    decoded = messages.decode_topic(
        make_df(spark, TOPIC_MESSAGE_SCHEMA, [{"message": message}])
    )
    actual = collect_tuples(
        messages.parse_accepted_orders(decoded), "order_id", "tax", "total_amount"
    )
    assert actual == [("A", None, 12.5)]


def test_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {number}" for number in range(300)]
    write_lines(tmp_path / "b.jsonl", *lines[100:])
    write_lines(tmp_path / "a.jsonl", *lines[:100])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines_df = spark.read.text(str(tmp_path)).select("value", *BLOCK_COLUMNS)
        actual = sorted(collect_tuples(number_lines(lines_df, first=5), "seq", "value"))
    assert actual == list(enumerate(lines, start=5))


def test_kafka_records_get_unique_sequence_numbers_in_offset_order(spark):
    records = spark.range(6).select(
        (F.col("id") % 2).cast("int").alias("partition"),
        F.expr("id div 2").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"),
        F.encode(F.lit("é"), "UTF-8").alias("value"),
    )
    seq_numbers, arrival_times, texts = zip(
        *collect_tuples(kafka.from_kafka_records(records))
    )
    assert list(seq_numbers) == sorted(set(seq_numbers))
    assert (arrival_times[5], set(texts)) == (datetime(1970, 1, 1, 0, 0, 5), {"é"})
