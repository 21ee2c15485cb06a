"""Classify cart additions as converted within an hour or abandoned.

Spark's stream-stream join can emit abandoned carts only by dropping rows behind a watermark, and it
matches every addition to every order for the same customer and product. Instead, both streams are
written to one ledger, and each micro-batch recomputes only the additions it can affect. An addition
counts as abandoned until its order arrives, however late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.filters import filter_not_null
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.schemas import ADD_TO_CART
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.table import MergePolicy, Table
from tillhouse.streaming.ledger import build_recompute_job
from tillhouse.streaming.runner import StreamJob, run_until_caught_up

CONVERSION_WINDOW_HOURS = 1

CART_OUTCOME_SCHEMA = {
    "event_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "added_at": "timestamp_ntz",
    "order_id": "string",
    "ordered_at": "timestamp_ntz",
    "is_abandoned": "boolean",
}

_CART_KEY = ["customer_id", "product_id"]

# New data can only convert an abandoned addition or match an addition to an earlier order.
_EARLIEST_ORDER_WINS = MergePolicy(
    """new.is_abandoned OR old.ordered_at < new.ordered_at
    OR (old.ordered_at = new.ordered_at AND old.seq <= new.seq)"""
)


def outcome_table(lakehouse: Lakehouse) -> Table:
    """Return the table of current cart addition outcomes, with the matching delivery's `seq`."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "cart_outcomes"),
        {**CART_OUTCOME_SCHEMA, "seq": "bigint"},
        key=("event_id", "added_at"),
        partitioning=lakehouse.layout.dated("added_at"),
        precedence=_EARLIEST_ORDER_WINS,
    )


def build_cart_activity(clicks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union cart additions, which have an `event_id`, with purchases from every order version."""
    additions = clicks.filter(F.col("event_type") == ADD_TO_CART).select(
        *_CART_KEY, F.col("event_time").alias("happened_at"), "event_id"
    )
    purchases = deliveries.filter("order_id IS NOT NULL").select(
        "customer_id",
        F.explode("line_items.product_id").alias("product_id"),
        F.col("created_at").alias("happened_at"),
        "seq",
        "order_id",
    )
    activity = additions.unionByName(purchases, allowMissingColumns=True)
    return filter_not_null(activity, *_CART_KEY, "happened_at")


def decide_additions(activity: DataFrame) -> DataFrame:
    """Match each addition to the customer's next purchase of that product within the window."""
    purchases = activity.filter("order_id IS NOT NULL").select(
        *_CART_KEY, F.col("happened_at").alias("ordered_at"), "seq", "order_id"
    )
    additions = activity.filter("event_id IS NOT NULL").select(
        "event_id", *_CART_KEY, F.col("happened_at").alias("added_at")
    )
    conversion_window = times.HOUR * CONVERSION_WINDOW_HOURS
    matched = as_of_join(
        additions,
        purchases,
        _CART_KEY,
        "added_at",
        "ordered_at",
        forward=True,
        within=conversion_window,
    )
    return matched.select(
        *additions.columns, "match.*", F.isnull("match").alias("is_abandoned")
    )


def conversion_tracking(
    lakehouse: Lakehouse, clicks: DataFrame, deliveries: DataFrame
) -> StreamJob:
    """Build a job that maintains cart addition outcomes from the click and order streams."""
    return build_recompute_job(
        lakehouse,
        build_cart_activity(clicks, deliveries),
        decide_additions,
        outcome_table(lakehouse),
        scope=_CART_KEY,
        reach_hours=CONVERSION_WINDOW_HOURS,
    )


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the streams in `data_dir` and return the outcome of every cart addition."""
    clicks = stream_table(spark, data_dir, "click_events")
    deliveries = stream_table(spark, data_dir, "order_events")
    lakehouse = Lakehouse.scratch(spark)
    run_until_caught_up(conversion_tracking(lakehouse, clicks, deliveries))
    return outcome_table(lakehouse).read().select(*CART_OUTCOME_SCHEMA)
