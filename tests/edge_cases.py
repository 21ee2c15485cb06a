"""A small edge-case dataset: thresholds, ties, nulls, half cents and one hot customer key.

All data, including the addresses and the malformed JSON, is synthetic. Values are sampled from
short lists so that every boundary is hit many times and in many combinations. Unlike in real
feeds, arrival time, load ID and row order are all independent of `seq`.
"""

import json
import random
from datetime import timedelta

from tests.support import at, write_tables

EDGE_AMOUNTS = (
    *(
        None,
        0.0,
        0.004,
        0.005,
        -0.004,
        1.005,
        -1.005,
        1.255,
        2.675,
        0.125,
        20.0,
        100.0,
        100.01,
    ),
    *(
        499.99,
        499.995,
        500.0,
        800.0,
        1000.0,
        1999.99,
        1999.995,
        2000.0,
        3999.99,
        4000.0,
        2.5e7,
    ),
)
CUSTOMER_IDS = (
    *["CUST-1"] * 20,
    *(f"CUST-{number}" for number in range(2, 40)),
    *(None, "", "None", "cust-2", "CUST-3 ", "CUST-4\n", "CUST-Ａ", "CUST-\U0001f600"),
)
PRODUCT_IDS = (*["PROD-1"] * 5, *(f"PROD-{number}" for number in range(2, 9)), None, "")
COUNTRIES = (None, "", " ", "FR", "fr", "FR ", "US", "MA", "DE", "JP", "None")
CATEGORIES = (None, "", "General", "Café & Tea", "CAFÉ & TEA", "Board  Games ")
TIME_GAPS = (0, 0, 0, 0, 1, 599, 600, 3599)


class _ShopDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def time(self):
        """Return a timestamp on or near the hour, from a ten-week range that spans a DST gap."""
        day = self.one_of(0, 1, 1, 1, 2, 40, 41, 63, 65, 68)
        hour = self.one_of(0, 1, 2, 2, 3, 23)
        return at(days=day, hours=hour, seconds=self.one_of(*TIME_GAPS))

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def time_text(self):
        ts = self.time()
        valid = (f"{ts}", f"{ts:%FT%T}Z", f"{ts:%FT%T}.25+05:30", f"{ts}-08:00")
        invalid = (None, "", "unknown", "2026-13-41 25:61:00", f"{ts:%F}", f" {ts}")
        return self.one_of(*valid * 4, *invalid)

    def line(self):
        return {
            "product_id": self.one_of(*PRODUCT_IDS),
            "product_name": self.one_of(None, 'A "quoted"\nname', " \U0001f600\\"),
            "category": self.one_of(*CATEGORIES),
            "unit_price": self.one_of(*EDGE_AMOUNTS[:13]),
            "quantity": self.one_of(None, -1, 0, 1, 1, 1, 3),
            "line_total": self.one_of(*EDGE_AMOUNTS),
        }

    def lines(self):
        if self.random.random() < 0.03:
            numbers = self.random.sample(range(70), 40)
            return [
                {**self.line(), "product_id": f"PROD-{number}"} for number in numbers
            ]
        return self.maybe(
            [self.maybe(self.line()) for _ in range(self.one_of(0, 1, 1, 2, 5))]
        )

    def order(self):
        number = self.random.randrange(200, 400)
        return {
            "order_id": self.one_of(
                *[f"ORD-{number:010X}"] * 9, "ORD-hot", None, "", "None"
            ),
            "customer_id": self.one_of(*CUSTOMER_IDS),
            "item_count": self.one_of(None, 0, 1, 3),
            "primary_category": self.one_of(*CATEGORIES),
            **{
                name: self.one_of(*EDGE_AMOUNTS)
                for name in ("subtotal", "tax", "total_amount")
            },
            **{
                name: self.one_of(*EDGE_AMOUNTS[:12])
                for name in ("discount", "shipping")
            },
            "payment_method": self.one_of(
                None, "wallet", "WALLET", "wallet ", "CHÈQUE"
            ),
            "currency": self.maybe("USD"),
            "city": self.one_of(None, "", "  ", "\t", "東京"),
            "country": self.one_of(*COUNTRIES),
            "device": self.one_of(None, "phone_app", "None"),
            "ip_address": self.one_of(
                None, "", "None", f"240.0.0.{self.random.randrange(99)}"
            ),
            "is_fraud_suspect": self.one_of(None, True, False, False),
            "fraud_reason": self.one_of(None, "", "VELOCITY_BURST", "other"),
            "order_status": self.one_of(
                None, "COMPLETED", "PROCESSING", "FLAGGED", "flagged"
            ),
            "created_at": self.maybe(self.time()),
        }

    def click(self, event_number):
        product_id = self.one_of(*PRODUCT_IDS)
        return {
            "event_id": f"EVT-{event_number}",
            "session_id": self.maybe(
                f"SES-{self.one_of(0, self.random.randrange(60))}"
            ),
            "customer_id": self.one_of(*CUSTOMER_IDS),
            "event_type": self.one_of(
                *["product_view", "add_to_cart"] * 4, "ADD_TO_CART", None
            ),
            "product_id": product_id,
            "category": self.one_of(*CATEGORIES),
            "page_url": self.one_of(None, "/old", f"/shop/café-&-tea/{product_id}"),
            "duration_seconds": self.one_of(None, -1, 0, 7, 86400),
            "device": self.one_of(None, "phone_app", "desktop_web"),
            "country": self.one_of(*COUNTRIES),
            "event_time": self.maybe(
                self.time() + timedelta(microseconds=self.one_of(0, 0, 1))
            ),
        }

    def customer(self):
        preferences = {
            "preferred_category": self.one_of(*CATEGORIES),
            "newsletter_subscribed": self.one_of(None, True),
            "preferred_currency": self.one_of(
                None, "", "USD", "eur", "EUR", "MAD", "XXX"
            ),
        }
        extras = {
            "credit": self.one_of(None, 5, 2.5),
            "visits": 3,
            "ratio": 3.0,
            "zone": self.one_of(4, "Z4"),
            "verified": True,
            "referral": self.one_of(
                {}, "none", {"reward": {"points": 7}, "tags": [{"a": 1}]}
            ),
            "closed_at": None,
        }
        return {
            "customer_id": self.one_of(*CUSTOMER_IDS[:45], *CUSTOMER_IDS[-8:]),
            "first_name": self.one_of(None, "", " Ana"),
            "last_name": self.one_of(None, "Ito"),
            "email": self.maybe("someone@post.example"),
            "country": self.one_of(
                *["France"] * 6, "Morocco", "morocco", "Spain ", None
            ),
            "tier": self.one_of("Gold", "Gold", "Gold", "Unknown", None),
            "loyalty_points": self.one_of(None, 0, 2_000_000_000),
            "preferences": self.maybe(preferences),
            "registered_at": self.time_text(),
            "extra_json": self.one_of(
                None, "[1]", '{"cut', *[json.dumps(self.some(extras))] * 4
            ),
        }

    def product(self):
        return {
            "product_id": self.one_of(
                *PRODUCT_IDS, *(f"PROD-{number}" for number in range(40))
            ),
            "name": self.maybe("Mat"),
            "category": self.one_of(*CATEGORIES),
            "cost_price": self.one_of(None, 1.005, 87.75, 87.75, 112.25),
            "retail_price": self.one_of(
                None, 0.0, -4.0, 99.99, 100.0, 100.0, 499.99, 500.0
            ),
            "stock_quantity": self.one_of(None, -5, 30, 31, 100, 101),
            "supplier": self.maybe("Works"),
        }

    def quote(self):
        return {
            "load_id": self.one_of(1, 2),
            "base_currency": self.one_of("USD", "USD", "USD", "EUR", None),
            "target_currency": self.one_of("EUR", "EUR", "MAD", "eur", None),
            "rate": self.one_of(None, 0.0, -1.0, 0.5, 0.8715, 9.4124),
            "updated_at": self.time_text(),
        }

    def some(self, fields):
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def order_payload(self):
        payload = {
            **self.order(),
            "items": self.lines(),
            "created_at": self.time_text(),
        }
        payload["item_count"] = self.one_of(2, 3.0, "2.9", -1.5, "n/a", None)
        payload["tax"] = self.one_of(payload["tax"], "12.5", "1e2", "n/a", [1])
        payload["is_fraud_suspect"] = self.one_of(
            True, False, "true", "false", "n/a", None
        )
        payload["items"] = self.one_of(
            *[payload["items"]] * 5, "none", ["text"], {"a": 1}
        )
        return self.some(payload)

    def click_payload(self):
        payload = self.click(self.random.randrange(60))
        del payload["event_time"]
        duration = self.one_of(5, "7", 7.9, "n/a")
        return self.some(
            {**payload, "timestamp": self.time_text(), "duration_seconds": duration}
        )

    def damaged(self, record):
        text = json.dumps(record)
        return self.one_of(
            *[text] * 20, f" {text}\t", text[:-9], text * 2, "null", "[]", "", " \t"
        )

    def envelope(self):
        message_type, payload = self.one_of(
            ("order", self.order_payload()), ("event", self.click_payload())
        )
        envelope = {
            "type": self.one_of(*[message_type] * 20, message_type.upper(), None),
            "payload": self.one_of(
                *[payload] * 20, None, json.dumps(payload), [payload]
            ),
        }
        return self.damaged(envelope)

    def numbered(self, count, row_factory):
        sequence_numbers = self.random.sample(range(2**40), count)
        return [{"seq": seq, **row_factory()} for seq in sequence_numbers]

    def delivered(self, count, row_factory):
        def make_row_with_arrival_time():
            row = row_factory()
            sent_at = row.get("event_time") or self.time()
            delay = self.one_of(0, 0, 0.5, 3600, 3600.000001, 86400, 86401, -1.5)
            return {**row, "arrived_at": sent_at + timedelta(seconds=delay)}

        return self.numbered(count, make_row_with_arrival_time)

    def loaded(self, count, row_factory):
        return self.numbered(
            count,
            lambda: {
                **row_factory(),
                "load_id": self.one_of(1, 2, 5),
                "loaded_at": self.time(),
            },
        )

    def order_event(self):
        order = self.order()
        return {**order, "line_items": self.lines(), "event_time": order["created_at"]}


def generate_edge_tables(seed=7):
    """Return the generated rows for every table, keyed by table name."""
    gen = _ShopDataGenerator(seed)
    clicks = [gen.click(number) for number in range(600)]
    exchange_rates = [gen.quote() for _ in range(120)]
    base_orders = [
        {**gen.order(), "order_id": f"ORD-{number:010X}"} for number in range(300)
    ]
    infrequent_customer_orders = [
        {
            **gen.order(),
            "order_id": f"ord-{number}",
            "customer_id": f"CUST-{100 + number % 70}",
        }
        for number in range(100)
    ]
    null_key_row = {"seq": 2**41, "load_id": 5, "loaded_at": at()}
    return {
        "raw_orders": base_orders + infrequent_customer_orders,
        "lake_orders": gen.delivered(
            200, lambda: {**gen.order(), "created_at": gen.time_text()}
        )
        + gen.delivered(40, lambda: {**gen.one_of(*base_orders), "created_at": None}),
        "order_events": gen.delivered(400, gen.order_event),
        "order_topic": gen.delivered(
            120, lambda: {"message": gen.maybe(gen.damaged(gen.order_payload()))}
        ),
        "stream_buffer": gen.delivered(
            300,
            lambda: {
                "file_name": gen.one_of("a.jsonl", "b c"),
                "raw_line": gen.envelope(),
            },
        ),
        "click_events": clicks + clicks[:40] + clicks[:1] * 50,
        "api_customers": [*gen.loaded(200, gen.customer), null_key_row],
        "api_products": gen.loaded(200, gen.product),
        "api_exchange_rates": exchange_rates + exchange_rates[:20],
        "event_topic": gen.delivered(
            200, lambda: {"message": gen.maybe(gen.damaged(gen.click_payload()))}
        ),
    }


def write_edge_tables(output_dir, seed=7):
    return write_tables(output_dir, **generate_edge_tables(seed))
