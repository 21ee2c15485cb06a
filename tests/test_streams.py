"""Check that streaming results are unaffected by batch boundaries, late data, stops and restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from unittest.mock import patch

import pytest

from tests.edge_cases import generate_edge_tables
from tests.support import (
    assert_matches_statement,
    at,
    configured,
    list_data_files,
    append_table_file,
    get_executed_plan,
    run_sql,
    stopped_at,
    collect_tuples,
)
from tillhouse.plans import landing
from tillhouse.plans.ingest import current_customers
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.statements import statement
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import PartitionLayout
from tillhouse.streaming import carts, clicks, fraud, orders, sales
from tillhouse.streaming.runner import run_until_caught_up

ORDERS = ("order_events",)
CLICKS = ("click_events",)


@dataclass(frozen=True)
class StreamCase:
    sources: tuple[str, ...]
    job: Callable
    table: Callable


# Keyed by the name of the reference SQL statement for the stream's final output.
STREAM_CASES = {
    "stream_high_value_alerts": StreamCase(
        ORDERS, fraud.high_value_alerting, fraud.live_alert_table
    ),
    "stream_velocity_windows": StreamCase(
        ORDERS, fraud.burst_detection, fraud.burst_table
    ),
    "stream_cross_border": StreamCase(
        ORDERS, fraud.cross_border_detection, fraud.cross_border_table
    ),
    "stream_hourly_sales": StreamCase(
        ORDERS,
        sales.sales_tracking,
        lambda lakehouse: sales.hourly_sales_summary(lakehouse).table,
    ),
    "stream_clicks_hourly": StreamCase(
        CLICKS, clicks.click_counting, clicks.hourly_click_table
    ),
    "stream_session_summary": StreamCase(
        CLICKS, clicks.session_tracking, clicks.session_table
    ),
    "stream_cart_conversion": StreamCase(
        CLICKS + ORDERS, carts.conversion_tracking, carts.outcome_table
    ),
}
WATERMARKED_STREAMS = (
    "stream_velocity_windows",
    "stream_cross_border",
    "stream_clicks_hourly",
    "stream_session_summary",
)


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions, as opening a state store for each dominates the test runtime."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(
        spark, str(tmp_path / "lakehouse"), PartitionLayout("week", buckets=2)
    )


@pytest.fixture
def run_in_parts(spark, lakehouse, tmp_path):
    """Stream the edge-case data in two halves, interrupt the second after its write, and restart."""

    def run(case, *job_args):
        def run_stream():
            sources = (
                stream_table(spark, str(tmp_path), name) for name in case.sources
            )
            run_until_caught_up(case.job(lakehouse, *sources, *job_args))

        def append_half(is_first):
            for name in case.sources:
                rows = sorted(
                    generate_edge_tables()[name], key=lambda row: row.get("seq", 0)
                )
                midpoint = len(rows) // 2
                append_table_file(
                    tmp_path, name, rows[:midpoint] if is_first else rows[midpoint:]
                )

        append_half(is_first=True)
        run_stream()
        append_half(is_first=False)
        with stopped_at(case.table(lakehouse).path, after_writing=True):
            run_stream()
        run_stream()
        return case.table(lakehouse).scan()

    return run


def assert_final_output_matches(df, data_dir, name):
    columns, expected = run_sql(data_dir, statement(name))
    assert expected
    assert_matches_statement(df.select(*columns), data_dir, name)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_incremental_stream_matches_reference_sql(run_in_parts, edge_dir, name):
    assert_final_output_matches(run_in_parts(STREAM_CASES[name]), edge_dir, name)


@pytest.mark.parametrize("name", WATERMARKED_STREAMS)
def test_long_watermark_delay_does_not_change_result(run_in_parts, edge_dir, name):
    assert_final_output_matches(
        run_in_parts(STREAM_CASES[name], "100 days"), edge_dir, name
    )


def test_incremental_deduplication_matches_reference_sql(
    run_in_parts, edge_dir, tmp_path
):
    def build_job(lakehouse, _):
        return orders.build_deduplication_job(lakehouse, str(tmp_path))

    deduplicated_df = run_in_parts(
        StreamCase(ORDERS, build_job, orders.first_delivery_table)
    )
    assert_final_output_matches(deduplicated_df, edge_dir, "stream_dedup_orders")


@pytest.mark.parametrize("rows_per_step", [150, 1000])
def test_deduplication_of_unsorted_files_is_append_only(
    lakehouse, edge_dir, tmp_path, rows_per_step
):
    for part in range(3):
        append_table_file(
            tmp_path, *ORDERS, generate_edge_tables()["order_events"][part::3]
        )
    run_until_caught_up(
        orders.build_deduplication_job(lakehouse, str(tmp_path), rows_per_step)
    )
    assert_final_output_matches(
        orders.first_delivery_table(lakehouse).read(), edge_dir, "stream_dedup_orders"
    )
    assert not any("superseded" in name for name in list_data_files(lakehouse.root))


def test_incremental_enrichment_matches_reference_sql(spark, run_in_parts, edge_dir):
    customers_df = current_customers(read_table(spark, edge_dir, "api_customers"))
    case = StreamCase(ORDERS, orders.enrichment, orders.enriched_order_table)
    assert_final_output_matches(
        run_in_parts(case, lambda: customers_df), edge_dir, "stream_enrich_orders"
    )


def test_enrichment_from_data_dir_reuses_materialized_customers(spark, edge_dir):
    with patch.object(orders, "enrichment", wraps=orders.enrichment) as enrichment_spy:
        orders.stream_enrich_orders(spark, edge_dir)
    *_, read_customers = enrichment_spy.call_args.args
    first_df = read_customers()
    second_df = read_customers()
    assert first_df.inputFiles() == second_df.inputFiles()
    assert not any("api_customers" in name for name in first_df.inputFiles())
    assert "Exchange" not in get_executed_plan(first_df)


def test_incremental_click_landing_matches_reference_sql(run_in_parts, edge_dir):
    landed_df = run_in_parts(
        StreamCase(("stream_buffer",), clicks.click_landing, clicks.click_lake)
    )
    with_date_df = landed_df.selectExpr("*", "date(arrived_at) AS arrival_date")
    assert_final_output_matches(with_date_df, edge_dir, "land_clickstream")


def test_incremental_topic_landing_keeps_lake_and_table_consistent(
    lakehouse, run_in_parts, edge_dir
):
    landed_df = run_in_parts(
        StreamCase(("order_topic",), orders.topic_landing, landing.order_lake)
    )
    typed_df = landed_df.withColumn(
        "created_at", landed_df["created_at"].cast("timestamp_ntz")
    )
    assert_final_output_matches(typed_df, edge_dir, "land_topic_orders")
    stored_df = landing.order_table(lakehouse).read()
    assert sorted(collect_tuples(stored_df, "order_id", "seq")) == sorted(
        collect_tuples(landed_df.groupBy("order_id").max("seq"))
    )


def test_interruption_before_session_write_loses_no_clicks(spark, lakehouse, tmp_path):
    def run_stream():
        run_until_caught_up(
            clicks.session_tracking(
                lakehouse, stream_table(spark, str(tmp_path), *CLICKS)
            )
        )

    append_table_file(
        tmp_path,
        *CLICKS,
        [{"event_id": "E", "session_id": "S", "event_time": at()}] * 2
    )
    with stopped_at(clicks.session_table(lakehouse).path):
        run_stream()
    run_stream()
    assert collect_tuples(
        clicks.session_table(lakehouse).read(), "session_id", "events"
    ) == [("S", 1)]


@pytest.mark.parametrize(("retention", "events"), [(None, 2), ("1 day", 1)])
def test_late_rows_are_dropped_only_with_watermark(
    spark, lakehouse, tmp_path, retention, events
):
    for batch in ({"early": at(), "newest": at(days=9)}, {"late": at()}):
        rows = [
            {"event_id": event_id, "event_time": time}
            for event_id, time in batch.items()
        ]
        append_table_file(tmp_path, "click_events", rows)
        source_df = stream_table(spark, str(tmp_path), "click_events")
        run_until_caught_up(clicks.click_counting(lakehouse, source_df, retention))
    counts_df = clicks.hourly_click_table(lakehouse).read()
    assert dict(collect_tuples(counts_df, "hour_start", "events")) == {
        at(): events,
        at(days=9): 1,
    }
