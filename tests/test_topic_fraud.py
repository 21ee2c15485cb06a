"""Check that batch fraud detection yields the same alerts as evaluating both rules per message.

All messages in these tests are synthetic.
"""

import json
import random
from collections import Counter

import pytest

from tests.support import (
    at,
    append_table_file,
    make_df,
    stopped_at,
    collect_tuples,
    write_tables,
)
from tillhouse.plans import fraud, landing
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.schemas import ORDER
from tillhouse.streaming.runner import run_until_caught_up
from tillhouse.streaming.topic_fraud import detect_fraud_on_topic, build_topic_fraud_job

COMPARED_COLUMNS = (
    "alert_id",
    "customer_id",
    "total_amount",
    "first_seq",
    "first_raised_at",
)


@pytest.fixture(scope="module")
def history():
    """Return initial orders and updates that reassign them among customers with about 3 orders each."""
    rng = random.Random(11)

    def make_order(order_id):
        return {
            "order_id": f"{order_id}",
            "customer_id": rng.choice([None, *["shared"] * 20, *map(str, range(70))]),
            "total_amount": rng.choice([5.0, 6.0, 7.0, 1999.999, 2000.0, 2500.0]),
            "is_fraud_suspect": rng.choice([True, False, None]),
        }

    initial_orders = [make_order(order_id) for order_id in range(150)]
    return initial_orders, [
        make_order(rng.choice([0, *[rng.randrange(220)] * 4])) for _ in range(500)
    ]


def to_messages(updates):
    return [
        {"seq": 2**40 + n, "arrived_at": at(minutes=-n), "message": json.dumps(order)}
        for n, order in enumerate(updates)
    ]


def replay_alerts(initial_orders, updates):
    orders_by_id = {order["order_id"]: order for order in initial_orders}
    alerts = {}
    for order, message in [
        (initial_orders[0], {}),
        *zip(updates, to_messages(updates)),
    ]:
        orders_by_id[order["order_id"]] = order
        order_counts = Counter(
            row["customer_id"] for row in orders_by_id.values() if row["customer_id"]
        )
        for order_id, (_, customer_id, amount, is_suspect) in (
            (k, v.values()) for k, v in orders_by_id.items()
        ):
            rules = {
                "HIGH": amount >= 2000,
                "VELO": is_suspect and order_counts[customer_id] >= 3,
            }
            for alert_id in (
                f"ALT-{rule}-{order_id}"
                for rule, triggered in rules.items()
                if triggered
            ):
                first_raised = alerts.get(
                    alert_id, (message.get("seq"), message.get("arrived_at"))
                )[-2:]
                alerts[alert_id] = (alert_id, customer_id, amount, *first_raised)
    return sorted(alerts.values())


def test_single_batch_matches_per_message_replay(spark, history, tmp_path, empty_dir):
    initial_orders, updates = history
    data_dir = write_tables(
        tmp_path, raw_orders=initial_orders, order_topic=to_messages(updates)
    )
    assert sorted(
        collect_tuples(detect_fraud_on_topic(spark, data_dir), *COMPARED_COLUMNS)
    ) == replay_alerts(*history)
    assert detect_fraud_on_topic(spark, empty_dir).isEmpty()


def test_alerts_are_unaffected_by_chunking_unsorted_files_and_restarts(
    spark, lakehouse, history, tmp_path
):
    def run_stream():
        source_df = stream_table(
            spark, str(tmp_path), "order_topic", bytes_per_batch=None
        )
        run_until_caught_up(
            build_topic_fraud_job(lakehouse, source_df, rows_per_step=170)
        )

    initial_orders, updates = history
    landing.import_orders(lakehouse, make_df(spark, ORDER, initial_orders))
    for part in range(2):
        append_table_file(tmp_path, "order_topic", to_messages(updates)[part::2])
    for after_writing in (False, True):
        with stopped_at(landing.order_table(lakehouse).path, after_writing):
            run_stream()
    run_stream()
    assert sorted(
        collect_tuples(fraud.alert_table(lakehouse).read(), *COMPARED_COLUMNS)
    ) == replay_alerts(*history)
