"""Round-trip tests: encoded envelopes decode to exactly their source rows."""

import json
from datetime import datetime, timezone

from tests.edge_cases import generate_edge_tables
from tests.support import collect_multiset, collect_tuples, write_tables
from tillhouse.plans import landing
from tillhouse.sources import envelopes, messages
from tillhouse.sources.buffer import BufferFolder
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import CLICK_SCHEMA, DELIVERY, ORDER
from tillhouse.streaming.buffer import consume_buffer
from tillhouse.streaming.clicks import click_lake


def without_nulls(value):
    if isinstance(value, dict):
        return {
            name: without_nulls(field)
            for name, field in value.items()
            if field is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value


def parse_source_row(line):
    envelope = json.loads(line)
    row = envelope["payload"]
    row["line_items"] = row.pop("items", None)
    if "timestamp" in row:
        event_time = datetime.strptime(row.pop("timestamp"), "%Y-%m-%dT%H:%M:%S.%f%z")
        row["event_time"] = event_time.astimezone(timezone.utc).replace(tzinfo=None)
    if "created_at" in row:
        row["created_at"] = datetime.strptime(row["created_at"], "%Y-%m-%d %H:%M:%S")
    return envelope["type"], without_nulls(row)


def test_round_trip_preserves_order_events_and_distinct_clicks(spark, edge_dir):
    tables = generate_edge_tables()
    expected = {
        ("order", str(row["seq"]), "ecommerce.orders"): {
            **row,
            **dict.fromkeys(DELIVERY),
        }
        for row in tables["order_events"]
    } | {
        ("event", row["event_id"], "ecommerce.events"): row
        for row in tables["click_events"]
    }

    lines = collect_tuples(envelopes.encode_envelopes(spark, edge_dir))
    assert len(lines) == len(expected)
    assert {line[:3]: parse_source_row(line[3]) for line in lines} == {
        key: (key[0], without_nulls(row)) for key, row in expected.items()
    }


def test_record_ids_that_need_json_escaping_are_preserved(spark, tmp_path):
    ids = {"", "null", 'a"b', "back\\slash", "two\nlines", "東京"}
    clicks = [
        {"event_id": event_id, "page_url": '"event_id":"decoy"'} for event_id in ids
    ]
    lines = envelopes.encode_envelopes(
        spark, write_tables(tmp_path, click_events=clicks)
    )
    assert {record_id for (record_id,) in collect_tuples(lines, "record_id")} == ids


def test_empty_tables_produce_no_envelopes(spark, empty_dir):
    assert envelopes.encode_envelopes(spark, empty_dir).isEmpty()


def test_ingested_buffer_files_match_source_rows(spark, lakehouse, edge_dir):
    order_events, clicks = read_tables(spark, edge_dir, "order_events", "click_events")
    buffer = BufferFolder(lakehouse.buffer_path)
    envelopes.write_buffer(
        envelopes.order_envelopes(order_events),
        envelopes.click_envelopes(clicks),
        buffer.path,
    )
    consume_buffer(lakehouse, buffer)

    columns = [name for name in ORDER if name != "created_at"]
    expected = landing.with_order_defaults(order_events.filter("order_id IS NOT NULL"))
    assert collect_multiset(
        landing.order_lake(lakehouse).read(), *columns
    ) == collect_multiset(expected, *columns)
    assert collect_multiset(
        click_lake(lakehouse).read(), *CLICK_SCHEMA
    ) == collect_multiset(clicks.distinct())


def test_kafka_records_decode_to_source_orders(spark, edge_dir):
    order_events = read_table(spark, edge_dir, "order_events").filter(
        "order_id IS NOT NULL"
    )
    records = envelopes.to_kafka_records(envelopes.order_envelopes(order_events))
    received = records.selectExpr("0 AS seq", "NULL AS arrived_at", "value AS message")
    decoded = messages.parse_accepted_orders(messages.decode_topic(received))
    assert collect_multiset(decoded, *ORDER) == collect_multiset(order_events, *ORDER)
    assert collect_multiset(records, "key") == collect_multiset(
        order_events, "order_id"
    )
