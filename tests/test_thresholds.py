"""Boundary tests for every business rule threshold, with hand-computed expected values."""

from collections import Counter

import pytest

from tests.support import at, make_df, collect_tuples
from tillhouse.plans import fraud, marts, order_lines, rfm, staging
from tillhouse.plans.ingest import CUSTOMER_SCHEMA
from tillhouse.reports.browsing import funnel
from tillhouse.reports.restatements import restated_days
from tillhouse.sources.schemas import (
    CLICK_SCHEMA,
    LAKE_ORDER_SCHEMA,
    ORDER,
    ORDER_EVENT,
    PRODUCT_SCHEMA,
)

CHAMPION = "Champions"
LOYAL = "Loyal Customers"
NEW = "New Active"
STANDARD = "Standard"
BIG, HIGH = "Big Spenders", "High Value"

# (order count, spend, days since last order) -> expected (gold, lake, mart) segments.
SEGMENT_CASES = {
    (4, 1500.0, 30): (CHAMPION, CHAMPION, CHAMPION),
    (4, 1499.99, 30): (LOYAL, LOYAL, CHAMPION),
    (3, 1500.0, 30): (LOYAL, LOYAL, CHAMPION),
    (3, 1200.0, 30): (LOYAL, LOYAL, CHAMPION),
    (3, 1199.99, 30): (LOYAL, LOYAL, LOYAL),
    (2, 1200.0, 30): (LOYAL, LOYAL, LOYAL),
    (2, 500.0, 0): (LOYAL, LOYAL, LOYAL),
    (2, 499.99, 30): (STANDARD, STANDARD, STANDARD),
    (1, 1000.0, 3): (NEW, NEW, NEW),
    (1, 500.0, 4): (NEW, NEW, STANDARD),
    (1, 500.0, 5): (NEW, NEW, STANDARD),
    (1, 500.0, 6): (STANDARD, NEW, STANDARD),
    (1, 500.0, 7): (STANDARD, NEW, STANDARD),
    (1, 500.0, 8): (STANDARD, STANDARD, STANDARD),
    (1, 1000.0, 30): (BIG, STANDARD, HIGH),
    (1, 999.99, 30): (STANDARD, STANDARD, HIGH),
    (1, 800.0, 30): (STANDARD, STANDARD, HIGH),
    (1, 799.99, 30): (STANDARD, STANDARD, STANDARD),
}


def make_customer_orders(customer_id, count, spend, recency_days=0, **fields):
    """Build `count` orders for a customer, assigning the entire spend to the first order."""
    common_fields = {
        "customer_id": customer_id,
        "created_at": at(days=-recency_days),
        **fields,
    }
    return [
        {
            "order_id": f"{customer_id}-{i}",
            "total_amount": 0.0 if i else spend,
            **common_fields,
        }
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("column", "segments"),
    [(0, rfm.GOLD_SEGMENTS), (1, rfm.LAKE_SEGMENTS), (2, rfm.MART_SEGMENTS)],
)
def test_rfm_segments(spark, column, segments):
    orders_df = make_df(
        spark,
        ORDER,
        [
            row
            for case in SEGMENT_CASES
            for row in make_customer_orders(f"{case}", *case)
        ],
    )
    segmented_df = rfm.segment_buyers(orders_df, segments, "total_amount")
    expected = {f"{case}": labels[column] for case, labels in SEGMENT_CASES.items()}
    assert (
        dict(collect_tuples(segmented_df, "customer_id", "customer_segment"))
        == expected
    )


def test_lifecycle_stages(spark):
    stages = {
        (1, 1500.0): "VIP Tier",
        (1, 1499.995): "VIP Tier",
        (1, 1499.99): "High Value",
        (1, 500.0): "High Value",
        (1, 499.99): "Active Buyer",
        (1, 0.0): "Active Buyer",
        (0, 0.0): "Prospect",
    }
    orders_df = make_df(
        spark,
        ORDER,
        [row for case in stages for row in make_customer_orders(f"{case}", *case)],
    )
    customers_df = make_df(
        spark, CUSTOMER_SCHEMA, [{"customer_id": f"{case}"} for case in stages]
    )
    dimension_df = marts.customer_dimension(
        staging.stage_customers(customers_df), staging.stage_orders(orders_df)
    )
    expected = {f"{case}": stage for case, stage in stages.items()}
    assert (
        dict(collect_tuples(dimension_df, "customer_id", "customer_lifecycle_stage"))
        == expected
    )


def test_stock_and_price_bands(spark):
    bands = [
        (30, 99.99, "Low Stock", "Budget"),
        (31, 100.0, "Optimal", "Mid-Range"),
        (100, 499.99, "Optimal", "Mid-Range"),
        (101, 500.0, "Surplus", "Premium / Luxury"),
        (None, None, "Surplus", "Budget"),
    ]
    columns = ("stock_quantity", "retail_price", "inventory_health", "price_tier")
    products_df = make_df(
        spark,
        PRODUCT_SCHEMA,
        [dict(zip(columns, band), product_id="P") for band in bands],
    )
    assert (
        collect_tuples(
            marts.product_dimension(staging.stage_products(products_df)), *columns
        )
        == bands
    )


def test_fraud_monitoring_severity_levels(spark):
    cases = [
        (1999.99, False),
        (1999.98, True),
        (2000.0, False),
        (3999.99, None),
        (4000.0, False),
    ]
    rows = [
        make_customer_orders("C", 1, amount, is_fraud_suspect=flag)[0]
        for amount, flag in cases
    ]
    incidents_df = marts.fraud_monitoring_fact(
        staging.stage_orders(make_df(spark, ORDER, rows))
    )
    assert dict(collect_tuples(incidents_df, "total_amount_usd", "risk_severity")) == {
        1999.98: "MEDIUM",
        2000.0: "HIGH",
        3999.99: "HIGH",
        4000.0: "CRITICAL",
    }


def test_high_value_and_velocity_fraud_rules(spark):
    rows = [
        *make_customer_orders("at the amount", 1, 2000.0),
        *make_customer_orders("just below", 1, 1999.999),
        *make_customer_orders("three suspects", 3, 1.0, is_fraud_suspect=True),
        *make_customer_orders("two suspects", 2, 1.0, is_fraud_suspect=True),
        *make_customer_orders("three clean", 3, 1.0, is_fraud_suspect=False),
        *make_customer_orders(None, 3, 1.0, is_fraud_suspect=True),
    ]
    alerts_df = fraud.generate_alerts(make_df(spark, ORDER, rows))
    assert Counter(
        collect_tuples(alerts_df, "customer_id", "alert_type", "risk_score", "severity")
    ) == {
        ("at the amount", "HIGH_TRANSACTION_VALUE", 0.85, "HIGH"): 1,
        ("three suspects", "VELOCITY_BURST", 0.75, "MEDIUM"): 3,
    }


def test_free_shipping_and_minimum_total(spark):
    cases = {
        (100.0, 0.0): (10.0, 9.99, 119.99),
        (100.01, 0.0): (10.0, 0.0, 110.01),
        (10.05, 16.04): (1.01, 9.99, 5.01),
        (10.05, 16.06): (1.01, 9.99, 5.0),
    }
    rows = [
        {
            "order_id": f"{i}",
            "discount": discount,
            "line_items": [{"unit_price": price, "quantity": 1}],
        }
        for i, (price, discount) in enumerate(cases)
    ]
    priced_df = order_lines.price_orders(make_df(spark, ORDER_EVENT, rows)).orderBy(
        "order_id"
    )
    assert collect_tuples(priced_df, "tax", "shipping", "priced_total") == list(
        cases.values()
    )


def test_funnel_stages_and_24_hour_conversion_window(spark):
    # (view, add-to-cart, order) offsets in seconds -> expected (viewed, carted, ordered) counts.
    cases = {
        (0, 0, 0): (1, 1, 1),
        (0, 1, 86_401): (1, 1, 1),
        (0, 1, 86_402): (1, 1, 0),
        (0, 1, 0): (1, 1, 0),
        (2, 1, 5): (1, 0, 0),
    }
    clicks, orders = [], []
    for case in cases:
        ids = dict.fromkeys(
            ("session_id", "customer_id", "device", "order_id"), f"{case}"
        )
        for event_type, offset in zip(("product_view", "add_to_cart"), case):
            clicks.append(
                {**ids, "event_type": event_type, "event_time": at(seconds=offset)}
            )
        orders.append({**ids, "created_at": at(seconds=case[2])})
    funnel_df = funnel(
        make_df(spark, CLICK_SCHEMA, clicks), make_df(spark, ORDER_EVENT, orders)
    )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(funnel_df, "device", "viewed", "carted", "ordered")
    }
    assert actual == {f"{case}": expected for case, expected in cases.items()}


def test_restatements_for_late_redated_and_replayed_orders(spark):
    # (order ID, seq, arrival day, order day, amount)
    order_events = [
        ("A", 1, 0, 0, 1.004),
        ("B", 2, 1, 0, 1.004),
        ("A", 9, 2, 1, 5.0),
        ("A", 3, 3, 0, 7.0),
    ]
    rows = [
        {
            "order_id": order_id,
            "seq": seq,
            "arrived_at": at(days=arrival_day),
            "created_at": f"{at(days=order_day)}",
            "total_amount": amount,
        }
        for order_id, seq, arrival_day, order_day, amount in order_events
    ]
    dates = [at(days=offset).date() for offset in range(3)]
    assert sorted(
        collect_tuples(restated_days(make_df(spark, LAKE_ORDER_SCHEMA, rows)))
    ) == [
        (dates[1], dates[0], 2, 2.01, 1, 1.01),
        (dates[2], dates[0], 1, 1.0, -1, -1.01),
        (dates[2], dates[1], 1, 5.0, 1, 5.0),
    ]
