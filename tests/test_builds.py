"""Tests for batch job outputs, preservation of unaffected data, and failure handling."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    make_df,
    stopped_at,
    stopped_while_switching,
    collect_tuples,
    write_tables,
)
from tillhouse.plans import (
    analytics,
    fraud,
    gold,
    incremental,
    ingest,
    lake,
    landing,
    marts,
    staging,
)
from tillhouse.plans.migration import migrate_orders
from tillhouse.quality.freshness import compare_daily_totals
from tillhouse.reports import dashboard
from tillhouse.sources.datasets import read_table, read_tables, table_path
from tillhouse.sources.schemas import (
    CATEGORY,
    LAKE_ORDER_SCHEMA,
    ORDER,
    ORDER_EVENT,
    TOPIC_MESSAGE_SCHEMA,
)
from tillhouse.storage.catalog import register_tables
from tillhouse.storage.files import MissingTableError
from tillhouse.storage.inventory import build_inventory
from tillhouse.storage.lakehouse import ANALYTICS_SCHEMA
from tillhouse.streaming.buffer import land_buffer_orders


@pytest.fixture
def orders(spark):
    return lambda *rows: make_df(spark, ORDER, rows)


@pytest.mark.parametrize(
    "job", [gold.build_gold_layer, analytics.build_marts, fraud.detect_fraud]
)
def test_missing_table_error_includes_table_name(spark, tmp_path, job):
    with pytest.raises(MissingTableError, match="raw_orders"):
        job(spark, str(tmp_path))


def test_mart_build_writes_nothing_when_source_is_missing(lakehouse, edge_dir):
    with pytest.raises(MissingTableError, match="customers, products"):
        analytics.rebuild_analytics(
            lakehouse, {"raw_orders": table_path(edge_dir, "raw_orders")}
        )
    assert not Path(lakehouse.root).exists()


def test_build_order_is_topologically_sorted():
    build_order = analytics.resolve_build_order(reversed(analytics.MODELS))
    for name, model in analytics.MODELS.items():
        assert all(
            build_order.index(dep) < build_order.index(name) for dep in model.depends_on
        )


def test_rebuild_overwrites_marts_and_failed_checks_only_warn(
    spark, lakehouse, edge_dir, caplog
):
    landing.import_orders(lakehouse, read_table(spark, edge_dir, "raw_orders"))
    ingest.ingest(lakehouse, ingest.read_api_records(spark, edge_dir))
    first_report = collect_multiset(analytics.rebuild_analytics(lakehouse))
    assert collect_multiset(analytics.rebuild_analytics(lakehouse)) == first_report
    assert "stg_orders.total_amount_usd fails positive" in caplog.text
    assert spark.newSession().table("analytics.stg_orders").count() == 400

    # Simulate a new Spark application, which starts with an empty catalog.
    spark.sql(f"DROP SCHEMA {ANALYTICS_SCHEMA} CASCADE")
    reopened_lakehouse = replace(lakehouse, spark=spark.newSession())
    original_paths = set(Path(lakehouse.root).rglob("*"))
    register_tables(reopened_lakehouse)
    for name, _, row_count, *_ in first_report:
        assert reopened_lakehouse.spark.table(f"analytics.{name}").count() == row_count
    assert set(
        collect_tuples(compare_daily_totals(reopened_lakehouse), "is_stale")
    ) == {(False,)}
    assert set(Path(lakehouse.root).rglob("*")) == original_paths


def test_gold_overwrites_tables_and_exports_and_adds_missing_category(
    spark, lakehouse, orders
):
    gold.rebuild_gold(
        lakehouse, orders({"order_id": "A", CATEGORY: "Tea", "total_amount": 9.0})
    )
    report_df = gold.rebuild_gold(
        lakehouse, orders({"order_id": "B", "total_amount": 1.005}).drop(CATEGORY)
    )
    assert collect_multiset(report_df.drop("table_name")) == {(1, 1, 1, 1.01): 3}
    export_df = spark.read.parquet(lakehouse.lake_path("gold", "gold_category_sales"))
    assert collect_tuples(export_df) == [("General", 1, 1.01, 1.01)]


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (gold.gold_daily_sales, ("order_date", "gross_revenue"), True),
        (gold.gold_category_sales, ("total_revenue",), True),
        (analytics.fct_daily_sales, ("order_date", "net_revenue"), True),
        (analytics.fct_fraud_monitoring, ("total_amount_usd",), True),
        (dashboard.daily_trend, ("order_date",), False),
    ],
)
def test_results_are_sorted_with_nulls_last(
    spark, edge_dir, query, columns, descending
):
    rows = query(spark, edge_dir).collect()
    keys = [
        [((row[name] is None) != descending, row[name]) for name in columns]
        for row in rows
    ]
    assert keys == sorted(keys, reverse=descending)


def test_blank_fraud_reason_uses_default_when_treated_as_null(orders):
    order = {"order_id": "A", "total_amount": 4000.0, "fraud_reason": ""}
    staged_df = staging.stage_orders(orders(order))
    for blank_as_null, reason in ((False, ""), (True, "HIGH_VALUE_THRESHOLD")):
        incidents_df = marts.fraud_monitoring_fact(staged_df, blank_as_null)
        assert collect_tuples(incidents_df, "fraud_reason", "risk_severity") == [
            (reason, "CRITICAL")
        ]


def test_corrected_order_retains_alert_unless_alerts_are_rebuilt(lakehouse, orders):
    def detect_alerts(day, amount, **options):
        orders_df = orders(
            {"order_id": "A", "total_amount": amount},
            {"order_id": "B", "total_amount": 2000.0},
        )
        alerts_df = fraud.run_detection(lakehouse, orders_df, at(days=day), **options)
        return dict(collect_tuples(alerts_df, "alert_id", "detected_at"))

    assert detect_alerts(1, 2000.0) == {
        "ALT-HIGH-A": at(days=1),
        "ALT-HIGH-B": at(days=1),
    }
    assert detect_alerts(2, 1999.999) == {
        "ALT-HIGH-A": at(days=1),
        "ALT-HIGH-B": at(days=2),
    }
    assert detect_alerts(3, 1999.999, rebuild=True) == {"ALT-HIGH-B": at(days=3)}


def test_daily_sales_rewrites_only_changed_date_partitions(spark, lakehouse, orders):
    initial_orders = [
        {"order_id": f"{day}", "created_at": at(days=day)} for day in (0, 1)
    ]
    landing.import_orders(lakehouse, orders(*initial_orders))
    incremental.apply_messages(lakehouse, make_df(spark, TOPIC_MESSAGE_SCHEMA, []))
    path = incremental.daily_sales_summary(lakehouse).table.path
    unaffected_files = {name for name in list_data_files(path) if f"{at():%F}" in name}

    date_update = (
        '{"order_id": "1", "total_amount": "5", "created_at": "2026-03-10 12:00:00"}'
    )
    messages_df = make_df(
        spark,
        TOPIC_MESSAGE_SCHEMA,
        [{"seq": 1, "arrived_at": at(), "message": date_update}],
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(incremental.apply_messages(lakehouse, messages_df))
        ) == [
            (at().date(), None, 1, None),
            (at(days=3).date(), "", 1, 5.0),
        ]
    assert unaffected_files and unaffected_files <= list_data_files(path)


def test_warehouse_backfill_is_idempotent(spark, lakehouse, edge_dir):
    raw_orders_df, lake_orders_df = read_tables(
        spark, edge_dir, "raw_orders", "lake_orders"
    )
    landing.import_orders(lakehouse, raw_orders_df)
    backfilled = collect_multiset(
        lake.backfill_missing_orders(lakehouse, lake_orders_df)
    )
    assert lake.backfill_missing_orders(lakehouse, lake_orders_df).isEmpty()
    assert (
        backfilled
        and collect_multiset(landing.read_stored_orders(lakehouse))
        == collect_multiset(raw_orders_df) + backfilled
    )


def test_silver_row_counts_reconcile_and_raw_files_are_unchanged(
    spark, lakehouse, edge_dir
):
    raw_table = lake.import_lake(lakehouse, read_table(spark, edge_dir, "lake_orders"))
    raw_files = list_data_files(raw_table.path)
    for _ in range(2):
        silver_df = lake.rebuild_silver(lakehouse, raw_table.read())
    num_rejected = lakehouse.quarantine("lake_orders", LAKE_ORDER_SCHEMA).read().count()
    assert (
        silver_df.agg(F.sum("versions")).first()[0] + num_rejected
        == raw_table.read().count()
    )
    assert list_data_files(raw_table.path) == raw_files


@pytest.fixture
def old_lake(spark, lakehouse):
    """Create a lake with one file whose legacy schema lacks the category column."""
    path = landing.order_lake(lakehouse).path
    df = make_df(
        spark,
        LAKE_ORDER_SCHEMA,
        [{"order_id": "old", "country": "FR", "total_amount": 2.0}],
    )
    df.drop(CATEGORY).write.parquet(f"{path}/year=2026/month=01/day=01")
    return path


def test_sales_are_grouped_by_country_when_category_column_is_missing(
    lakehouse, old_lake
):
    sales_df = gold.rebuild_gold_from_lake(lakehouse)["fct_category_sales"]
    assert collect_tuples(sales_df, "country", "total_revenue") == [("FR", 2.0)]


def test_migration_rewrites_only_legacy_partitions_and_is_idempotent(spark, old_lake):
    new_partition = f"{old_lake}/year=2026/month=01/day=02"
    make_df(spark, LAKE_ORDER_SCHEMA, [{"order_id": "null"}]).write.parquet(
        new_partition
    )
    new_files = list_data_files(new_partition)
    columns = ("order_id", CATEGORY, "day", "was_migrated")

    first_run = sorted(collect_tuples(migrate_orders(spark, old_lake), *columns))
    migrated_files = list_data_files(old_lake)
    second_run = sorted(collect_tuples(migrate_orders(spark, old_lake), *columns))

    assert first_run == [("null", None, "02", False), ("old", "General", "01", True)]
    assert second_run == [("null", None, "02", False), ("old", "General", "01", False)]
    assert (list_data_files(new_partition), list_data_files(old_lake)) == (
        new_files,
        migrated_files,
    )


def test_interrupted_migration_of_unpartitioned_lake_resumes_without_data_loss(
    spark, tmp_path
):
    path = str(tmp_path / "flat lake")
    make_df(
        spark, LAKE_ORDER_SCHEMA, [{"order_id": "new", CATEGORY: "Tea"}]
    ).write.parquet(path)
    new_files = list_data_files(path)
    make_df(spark, LAKE_ORDER_SCHEMA, [{"order_id": "old"}]).drop(
        CATEGORY
    ).write.parquet(path, "append")
    for injected_failure in (stopped_at(path), stopped_while_switching(after_moves=1)):
        with injected_failure:
            migrate_orders(spark, path)
        assert set(collect_tuples(spark.read.parquet(path), "order_id")) == {
            ("old",),
            ("new",),
        }
    migrated = sorted(collect_tuples(migrate_orders(spark, path), "order_id", CATEGORY))
    assert migrated == [
        ("new", "Tea"),
        ("old", "General"),
    ] and new_files < list_data_files(path)


def test_jobs_detect_missing_category_column(spark, tmp_path):
    legacy_order = {
        "order_id": "A",
        "country": "FR",
        "total_amount": 2.0,
        "seq": 1,
        "arrived_at": at(),
    }
    data_dir = write_tables(
        tmp_path, raw_orders=[legacy_order], lake_orders=[legacy_order]
    )
    for path in (table_path(data_dir, name) for name in ("raw_orders", "lake_orders")):
        pq.write_table(pq.read_table(path).drop_columns(CATEGORY), path)
    assert collect_tuples(land_buffer_orders(spark, data_dir), CATEGORY) == [
        ("General",)
    ]
    sales_df = gold.build_gold_from_lake(spark, data_dir).filter(
        "gold_table = 'fct_category_sales'"
    )
    assert collect_tuples(sales_df, "group_key", "revenue") == [("FR", 2.0)]
    assert analytics.build_marts(spark, data_dir).count() == len(analytics.MODELS)


def test_daily_sales_reflects_orders_upserted_by_other_jobs(spark, lakehouse, orders):
    empty_df = make_df(spark, TOPIC_MESSAGE_SCHEMA, [])
    landing.import_orders(lakehouse, orders({"order_id": "A", "created_at": at()}))
    incremental.apply_messages(lakehouse, empty_df)
    updated_order = {
        "order_id": "A",
        "seq": 1,
        "arrived_at": at(),
        "created_at": at(days=3),
    }
    landing.land_orders(
        lakehouse, make_df(spark, ORDER_EVENT, [updated_order]), landing.TOPIC
    )
    sales_df = incremental.apply_messages(lakehouse, empty_df)
    assert collect_tuples(sales_df, "order_date", "total_orders") == [
        (at(days=3).date(), 1)
    ]


def test_lake_inventory_matches_files_on_disk(spark, lakehouse, edge_dir):
    def collect_inventory():
        rows = build_inventory(spark, lakehouse.lake_root, gold.LAKE_TABLES).collect()
        return {f"{row.layer}/{row.table_name}": row[2:] for row in rows}

    assert set(collect_inventory().values()) == {(0, 0, 0, 0), (0, 0, None, 0)}
    lake.import_lake(lakehouse, read_table(spark, edge_dir, "lake_orders"))
    for _ in range(2):
        gold.rebuild_gold_from_lake(lakehouse)
    inventory = collect_inventory()
    total_files = len(list_data_files(lakehouse.lake_root))
    for table in gold.LAKE_TABLES:
        paths = list(Path(lakehouse.lake_root, table).rglob("*.parquet"))
        size_bytes = sum(path.stat().st_size for path in paths)
        num_rows = sum(pq.read_metadata(path).num_rows for path in paths)
        assert inventory[table] == (len(paths), size_bytes, num_rows, total_files)
    assert (
        inventory["other/other"][0] >= 3
        and sum(row[0] for row in inventory.values()) == total_files
    )

    non_empty_tables_df = gold.lake_files(spark, edge_dir).filter(
        "file_count > 0 AND total_bytes > 0"
    )
    assert non_empty_tables_df.count() == 6
