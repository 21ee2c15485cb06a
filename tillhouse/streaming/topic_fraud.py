"""Evaluate both fraud rules directly on the order topic, against all orders in the warehouse.

Each batch is evaluated as a whole, but yields the same alerts as running the rules after every
message. An order version is valid from its message until the order's next message. It adds one to
the customer's order count for that interval, so a running sum shows when each customer reaches the
velocity threshold.

Batches do not scan the order table. A state index, rebuilt from that table after each start or
failure, stores each customer's order count and the suspect orders pending until the threshold is
reached.

Alerts are written before their messages are applied, so a retried batch either produces the same
alerts or finds its messages already applied and is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.operators.sizes import total_bytes
from tillhouse.operators.slices import Slices
from tillhouse.operators.versions import get_latest_with_aggregates
from tillhouse.plans import fraud, landing
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.sources.schemas import ORDER, select_fields, to_struct_ddl
from tillhouse.storage.commits import committing
from tillhouse.storage.key_index import KeyIndex
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table
from tillhouse.streaming.orders import topic_landing
from tillhouse.streaming.runner import (
    ROWS_PER_STEP,
    StreamJob,
    run_until_caught_up,
    split_batch_by_seq,
)

_FRAUD_CHECK_COLUMNS = (
    "order_id",
    "customer_id",
    "total_amount",
    "is_fraud_suspect",
    "created_at",
)
_CUSTOMER_STATE_SCHEMA = {
    "orders": "bigint",
    "waiting": f"array<{to_struct_ddl(select_fields(ORDER, *_FRAUD_CHECK_COLUMNS))}>",
}

# Sentinel `seq` that sorts already stored versions before any message.
_MIN_SEQ = -(2**63) + 1


def build_topic_fraud_job(
    lakehouse: Lakehouse,
    source: DataFrame,
    feed: str = landing.TOPIC,
    rows_per_step: int = ROWS_PER_STEP,
) -> StreamJob:
    """Check stored orders for fraud now, then return a job that checks and lands topic messages."""
    fraud.run_detection(lakehouse, landing.order_table(lakehouse).read())
    state_is_current = False

    def detect_and_land(_: Lakehouse, deliveries: DataFrame, feed: str) -> None:
        nonlocal state_is_current
        if not state_is_current:
            _save_customer_state(
                lakehouse,
                _build_customer_state(landing.order_table(lakehouse).read()),
                afresh=True,
            )
        state_is_current = False
        for chunk in split_batch_by_seq(deliveries, rows_per_step):
            _detect_fraud_in_batch(lakehouse, landing.flatten_orders(chunk, feed))
            landing.land_orders(lakehouse, chunk, feed)
        state_is_current = True

    return topic_landing(lakehouse, source, feed, detect_and_land)


def _customer_state_index(lakehouse: Lakehouse) -> KeyIndex:
    path = lakehouse.checkpoint_path("buyers")
    return KeyIndex(
        lakehouse.spark,
        path,
        ["customer_id"],
        _CUSTOMER_STATE_SCHEMA,
        lakehouse.layout.buckets,
    )


def _save_customer_state(
    lakehouse: Lakehouse, customer_state: DataFrame, afresh: bool = False
) -> None:
    index = _customer_state_index(lakehouse)
    with committing(lakehouse.spark, index.path) as commit:
        index.add(commit, customer_state, afresh)


def _build_customer_state(orders: DataFrame) -> DataFrame:
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return _with_pending_suspects(
        order_counts.filter("customer_id IS NOT NULL"),
        orders.filter("is_fraud_suspect"),
    )


def _with_pending_suspects(order_counts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Add a `waiting` array of suspect orders for customers below the velocity threshold.

    These customers have few orders, which bounds the size of the array.
    """
    below_threshold = order_counts.filter(F.col("orders") < fraud.BURST_ORDERS)
    grouped = join_dimension(
        suspects, below_threshold, "customer_id", how="left_semi"
    ).groupBy("customer_id")
    pending = grouped.agg(
        F.collect_list(F.struct(*_FRAUD_CHECK_COLUMNS)).alias("waiting")
    )
    return order_counts.join(pending, "customer_id", "left")


def _detect_fraud_in_batch(lakehouse: Lakehouse, batch: DataFrame) -> None:
    """Upsert the alerts raised by a batch of messages and update the affected customers' state."""
    versions = checkpoint(_get_order_versions(landing.order_table(lakehouse), batch))
    customer_versions = versions.filter("customer_id IS NOT NULL")
    deltas = checkpoint(_compute_order_count_deltas(customer_versions))
    net_deltas = deltas.groupBy("customer_id").agg(F.sum("change").alias("gain"))
    key_bytes = net_deltas.agg(total_bytes("customer_id")).first()[0]
    stored_state = _customer_state_index(lakehouse).matches(
        net_deltas, key_bytes, "customer_id", *_CUSTOMER_STATE_SCHEMA
    )
    customer_state = checkpoint(
        net_deltas.join(stored_state, "customer_id", "left").fillna({"orders": 0})
    )

    suspects = checkpoint(
        _get_suspect_versions(
            customer_versions,
            customer_state,
            _find_seqs_meeting_threshold(deltas, customer_state),
        )
    )
    new_versions = versions.filter("since IS NOT NULL").withColumn(
        "raised", F.col("since")
    )
    bursts = suspects.filter("coalesce(raised < until, raised IS NOT NULL)")
    candidate_alerts = fraud.high_value_alerts(new_versions).unionByName(
        fraud.VELOCITY.raise_for(bursts)
    )
    alerts = get_latest_with_aggregates(
        candidate_alerts, ["alert_id"], raised=F.min("raised")
    ).withColumns(
        {
            "first_seq": F.col("raised.seq"),
            "first_raised_at": F.col("raised.arrived_at"),
            "detected_at": times.time_literal(times.utc_now()),
        }
    )
    alerts, table = checkpoint(alerts), fraud.alert_table(lakehouse)
    order_counts = customer_state.selectExpr("customer_id", "orders + gain AS orders")
    run_concurrently(
        lakehouse.spark,
        lambda: table.upsert(
            fraud.preserve_first_message(alerts, table.find(alerts.select("alert_id")))
        ),
        lambda: _save_customer_state(
            lakehouse,
            _with_pending_suspects(order_counts, suspects.filter("until IS NULL")),
        ),
    )


def _get_order_versions(orders_table: Table, batch: DataFrame) -> DataFrame:
    """Return the stored and new versions of the orders in `batch`, with their validity intervals.

    `since` is the message that created a version (null if already stored), and `until` is the
    message that superseded it (null if still current).
    """
    stored = orders_table.find(batch.select("order_id").distinct())
    stored = checkpoint(
        stored.select(*_FRAUD_CHECK_COLUMNS, "feed", "seq", "arrived_at")
    )
    joined = join_dimension(
        batch.select("order_id", F.struct(*stored.columns).alias("new")),
        stored.select("order_id", F.struct("*").alias("old")),
        "order_id",
    )
    accepted = joined.filter(
        f"({orders_table.precedence.keeps_old}) IS NOT TRUE"
    ).select("new.*")
    new_versions = accepted.select(
        *_FRAUD_CHECK_COLUMNS, "seq", F.struct("seq", "arrived_at").alias("since")
    )
    stored_versions = stored.select(*_FRAUD_CHECK_COLUMNS, F.lit(_MIN_SEQ).alias("seq"))
    return _with_next_seq(
        new_versions.unionByName(stored_versions, True), "order_id", "since", "until"
    )


def _compute_order_count_deltas(versions: DataFrame) -> DataFrame:
    """Compute the net change in each customer's order count at each message (`moment`)."""
    boundary_deltas = F.array(
        F.struct(F.col("since").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change")),
    )
    return (
        versions.select("customer_id", F.inline(boundary_deltas))
        .filter("moment IS NOT NULL")
        .groupBy("customer_id", "moment", F.col("moment.seq").alias("seq"))
        .agg(F.sum("change").alias("change"))
    )


def _find_seqs_meeting_threshold(
    deltas: DataFrame, customer_state: DataFrame
) -> DataFrame:
    """Return the messages after which a customer's order count meets the velocity threshold."""
    sliced = Slices.plan(deltas, ["customer_id"], F.col("seq")).assign(deltas)
    running_sums = with_preceding_aggregates(
        sliced, ["customer_id"], ["seq"], earlier=(F.sum, "change")
    )
    order_count = F.col("orders") + F.zeroifnull("earlier") + F.col("change")
    threshold_hits = join_dimension(running_sums, customer_state, "customer_id").filter(
        order_count >= fraud.BURST_ORDERS
    )
    return threshold_hits.select("customer_id", "seq", "moment")


def _get_suspect_versions(
    versions: DataFrame, customer_state: DataFrame, threshold_hits: DataFrame
) -> DataFrame:
    """Return pending and new suspect versions, with the next threshold hit as `raised`."""
    stored_versions = versions.filter("since IS NULL").select("order_id", "until")
    pending = customer_state.select(F.inline("waiting"), F.lit(_MIN_SEQ).alias("seq"))
    suspects = versions.filter("is_fraud_suspect AND since IS NOT NULL").unionByName(
        pending.join(stored_versions, "order_id", "left"), allowMissingColumns=True
    )
    timeline = checkpoint(
        suspects.unionByName(threshold_hits, allowMissingColumns=True)
    )
    with_next_hit = _with_next_seq(timeline, "customer_id", "moment", "raised")
    return with_next_hit.filter("order_id IS NOT NULL").drop("moment")


def _with_next_seq(
    df: DataFrame, key_col: str, message_col: str, output_col: str
) -> DataFrame:
    """Add the next message for each row's key as `output_col`.

    This is the earliest `message_col` value among the key's other rows at or after this `seq`.
    """
    sliced = Slices.plan(df, [key_col], -F.col("seq")).assign(df)
    descending_order = [F.desc("seq"), F.desc(message_col)]
    return with_preceding_aggregates(
        sliced, [key_col], descending_order, **{output_col: (F.min, message_col)}
    )


def detect_fraud_on_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the topic in `data_dir` to a copy of its orders and return the fraud alerts."""
    lakehouse = Lakehouse.scratch(spark)
    source = stream_table(spark, data_dir, "order_topic", bytes_per_batch=None)
    landing.import_orders(lakehouse, read_table(spark, data_dir, "raw_orders"))
    run_until_caught_up(build_topic_fraud_job(lakehouse, source))
    return fraud.alert_table(lakehouse).read().drop("detected_at", "created_at")
