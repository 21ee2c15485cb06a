"""Tests for exactly-once ingestion of orders and clicks into the lake and warehouse.

Covers every feed and recovery from interruptions. All messages, valid or malformed, are synthetic.
"""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    at,
    collect_multiset,
    append_table_file,
    make_df,
    stopped_at,
    stopped_while_switching,
    collect_tuples,
    write_lines,
)
from tillhouse.plans import lake, landing
from tillhouse.quality.audits import reconcile_lake_and_warehouse
from tillhouse.sources.buffer import BufferFolder
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.sources.schemas import (
    BUFFER_LINE_SCHEMA,
    ORDER,
    ORDER_EVENT,
    TOPIC_MESSAGE_SCHEMA,
)
from tillhouse.storage.files import MissingTableError
from tillhouse.streaming import clicks
from tillhouse.streaming.buffer import (
    build_buffer_ingestion_job,
    consume_buffer,
    reconcile_line_counts,
)
from tillhouse.streaming.runner import run_until_caught_up, start


def envelope(record_type="order", **payload):
    return json.dumps({"type": record_type, "payload": payload})


def amounts(lakehouse):
    return dict(
        collect_tuples(
            landing.read_stored_orders(lakehouse), "order_id", "total_amount"
        )
    )


@pytest.fixture
def buffer(lakehouse):
    """Create a buffer of three files, modified one day apart and consumed two per batch."""
    contents = [
        [envelope(order_id="A", total_amount=1), "", envelope("event", event_id="E")],
        [
            envelope(order_id="B", total_amount=2),
            envelope(order_id="B", total_amount="3"),
            '{"ty',
        ],
        [
            envelope(order_id="A", total_amount=4),
            envelope(tax=1),
            envelope("event", event_id="E"),
        ],
    ]
    for index, lines in enumerate(contents):
        path = f"{lakehouse.buffer_path}/{index}.jsonl"
        write_lines(path, *lines)
        os.utime(path, (1e9 + index * 86_400,) * 2)
    return BufferFolder(lakehouse.buffer_path, files_per_pass=2)


def test_missing_order_fields_get_defaults(spark):
    minimal_order = make_df(
        spark, ORDER_EVENT, [{"order_id": "A", "arrived_at": at(seconds=1.9)}]
    )
    assert landing.flatten_orders(minimal_order, landing.TOPIC).select(
        *ORDER
    ).first().asDict() == {
        **dict.fromkeys(
            ("city", "country", "device", "ip_address", "fraud_reason"), ""
        ),
        **dict.fromkeys(
            ("subtotal", "discount", "tax", "shipping", "total_amount"), 0.0
        ),
        "order_id": "A",
        "customer_id": None,
        "item_count": 1,
        "primary_category": "General",
        "payment_method": "credit_card",
        "currency": "USD",
        "is_fraud_suspect": False,
        "order_status": "COMPLETED",
        "created_at": at(seconds=1),
    }


def test_rerunning_interrupted_backfill_creates_no_duplicates(
    spark, lakehouse, edge_dir
):
    backlog = read_table(spark, edge_dir, "order_events")
    with stopped_at(landing.order_table(lakehouse).path):
        landing.backfill(lakehouse, backlog)
    landing.backfill(lakehouse, backlog)
    expected = collect_multiset(landing.read_stored_orders(lakehouse))
    landing.backfill(lakehouse, backlog)

    assert collect_multiset(landing.read_stored_orders(lakehouse)) == expected
    landed = collect_multiset(landing.order_lake(lakehouse).read(), "seq")
    quarantined = collect_multiset(
        lakehouse.quarantine("order_events", ORDER_EVENT).read(), "seq"
    )
    assert quarantined and landed + quarantined == collect_multiset(backlog, "seq")


def test_sequence_numbers_are_compared_only_within_a_feed(spark, lakehouse):
    def land_events(feed, *events):
        columns = ("order_id", "seq", "arrived_at", "total_amount")
        df = make_df(
            spark, ORDER_EVENT, [dict(zip(columns, event)) for event in events]
        )
        landing.land_orders(lakehouse, df, feed)

    land_events(
        landing.TOPIC, ("A", 1, at(), 1), ("B", 3, at(), 1), ("B", 2, at(days=5), 0)
    )
    land_events(landing.BUFFER, ("A", 0, at(days=1), 2), ("B", 9, at(days=-1), 2))
    land_events(landing.BACKLOG, ("A", 99, at(days=9), 3), ("C", 98, at(), 3))

    lake_orders = landing.order_lake(lakehouse).read()
    assert reconcile_lake_and_warehouse(
        lake_orders, landing.read_stored_orders(lakehouse)
    ).isEmpty()
    silver = lake.rebuild_silver(lakehouse, lake_orders)
    assert amounts(lakehouse) == {"A": 2, "B": 1, "C": 3}
    assert sorted(
        collect_tuples(
            silver, "order_id", "total_amount", "versions", "first_arrived_at"
        )
    ) == [
        ("A", 2, 3, at()),
        ("B", 1, 3, at(days=-1)),
        ("C", 3, 1, at()),
    ]


def test_buffer_files_are_ingested_once_and_archived_only_after_all_writes(
    spark, lakehouse, buffer
):
    with stopped_at(landing.order_table(lakehouse).path):
        consume_buffer(lakehouse, buffer)
    assert len(buffer.waiting(spark)) == 3
    with stopped_while_switching(after_moves=1):
        consume_buffer(lakehouse, replace(buffer, files_per_pass=1))
    consume_buffer(lakehouse, buffer)

    assert amounts(lakehouse) == {"A": 4, "B": 3}
    lake_orders = landing.order_lake(lakehouse).scan().orderBy("seq")
    assert collect_tuples(lake_orders, "total_amount", "year", "month", "day") == [
        (1, "2001", "09", "09"),
        (2, "2001", "09", "10"),
        (3, "2001", "09", "10"),
        (4, "2001", "09", "11"),
    ]
    rejected = lakehouse.quarantine("buffer_lines", BUFFER_LINE_SCHEMA).read()
    assert sorted(collect_tuples(rejected, "file_name", "reason")) == [
        ("1.jsonl", "malformed"),
        ("2.jsonl", "no_key"),
    ]
    assert sorted(collect_tuples(reconcile_line_counts(lakehouse, buffer))) == [
        ("0.jsonl", 3, 1, 0, 1, 1, 0, False),
        ("1.jsonl", 3, 0, 1, 2, 0, 0, False),
        ("2.jsonl", 3, 0, 1, 1, 0, 1, False),
    ]
    assert (
        not os.listdir(buffer.path)
        and len(list(Path(buffer.archive).rglob("*.jsonl"))) == 3
    )

    paths_before = set(Path(lakehouse.root).rglob("*"))
    consume_buffer(lakehouse, buffer)
    assert set(Path(lakehouse.root).rglob("*")) == paths_before


@pytest.mark.parametrize("files_per_pass", [1, 3])
def test_plain_files_are_ordered_by_name_not_modification_time(
    lakehouse, files_per_pass
):
    write_lines(f"{lakehouse.buffer_path}/0 empty.jsonl")
    for amount, name in enumerate(["a [1].jsonl", "b=2/100%.jsonl"], start=1):
        write_lines(
            f"{lakehouse.buffer_path}/{name}",
            envelope(order_id="A", total_amount=amount),
        )
        os.utime(f"{lakehouse.buffer_path}/{name}", (2e9 - amount,) * 2)
    consume_buffer(
        lakehouse, BufferFolder(lakehouse.buffer_path, files_per_pass=files_per_pass)
    )
    assert collect_tuples(
        landing.order_table(lakehouse).read(), "seq", "total_amount"
    ) == [(1, 2)]


def test_streaming_consumer_drains_buffer(spark, lakehouse, buffer):
    query = start(
        build_buffer_ingestion_job(lakehouse, replace(buffer, files_per_pass=3)),
        interval="1 hour",
    )
    try:
        deadline = time.monotonic() + 120
        while query.isActive and not query.lastProgress and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert (buffer.waiting(spark), amounts(lakehouse)) == ([], {"A": 4, "B": 3})


def test_missing_buffer_raises_missing_table_error(lakehouse):
    with pytest.raises(MissingTableError, match="stream_buffer"):
        consume_buffer(lakehouse, BufferFolder(lakehouse.buffer_path))


def test_stored_click_is_not_overwritten_by_duplicate_from_another_feed(
    spark, lakehouse, buffer, tmp_path
):
    texts = [
        '{"event_id": "E"}',
        '{"event_id": "F", "duration_seconds": "7.9"}',
        "{}",
        None,
    ]
    records = [
        {"seq": seq, "arrived_at": at(), "message": text}
        for seq, text in enumerate(texts)
    ]
    append_table_file(tmp_path, "event_topic", records)
    consume_buffer(lakehouse, replace(buffer, files_per_pass=3))
    run_until_caught_up(
        clicks.build_topic_click_ingestion_job(
            lakehouse, stream_table(spark, str(tmp_path), "event_topic")
        )
    )

    landed = clicks.click_lake(lakehouse).scan()
    assert sorted(
        collect_tuples(landed, "event_id", "duration_seconds", "day", "feed")
    ) == [
        ("E", None, "09", "buffer"),
        ("F", 7, "07", "topic"),
    ]
    rejected = lakehouse.quarantine("topic_click_messages", TOPIC_MESSAGE_SCHEMA).read()
    assert sorted(collect_tuples(rejected, "reason")) == [("malformed",), ("no_key",)]
