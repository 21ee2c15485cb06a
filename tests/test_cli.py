"""Tests for CLI commands as invoked by a scheduler. All records are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_statement,
    collect_multiset,
    list_data_files,
    stopped_at,
    collect_tuples,
    write_lines,
)
from tillhouse.cli.main import main
from tillhouse.plans import flows, fraud, ingest, lake, landing
from tillhouse.sources.schemas import ORDER
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import PartitionLayout


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(
        spark, str(tmp_path / "lakehouse"), PartitionLayout("month", buckets=2)
    )


@pytest.fixture
def run(spark, lakehouse):
    options = ["--root", lakehouse.root, "--period", "month", "--buckets", "2"]
    return lambda *command: main([*options, *map(str, command)], spark)


def test_full_pipeline_recovers_from_interruption_and_is_queryable(
    spark, lakehouse, run, edge_dir, tmp_path, caplog, capsys
):
    run("restore-buffer", "--data", edge_dir, "--to", lakehouse.buffer_path)
    run("import-orders", "--data", edge_dir)
    with stopped_at(lakehouse.lake_path("gold", "gold_daily_sales")):
        run("run-all", "--data", edge_dir, "--captured")
    assert not fraud.alert_table(lakehouse).exists()

    assert run("run-all", "--data", edge_dir, "--captured") == 0
    assert_matches_statement(
        flows.control_totals(lakehouse), edge_dir, "run_end_to_end"
    )
    assert set(
        collect_multiset(landing.order_lake(lakehouse).read(), "feed", "seq").values()
    ) == {1}
    assert "s elapsed" in caplog.text and "of high severity" in caplog.text
    assert run("check", "--strict") == 1

    uncompacted_files = list_data_files(landing.order_table(lakehouse).path)
    assert run("compact") == 0
    assert len(list_data_files(landing.order_table(lakehouse).path)) < len(
        uncompacted_files
    )

    sql = """SELECT (SELECT sum(total_orders) FROM analytics.fct_daily_sales) = count(*) AS agree,
                    :note AS note
             FROM stg_orders"""
    run("sql", sql, "--param", "note=a=b", "--output", tmp_path / "answer")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        (True, "a=b")
    ]

    assert (
        run("freshness") == run("lake-files") == run("land-buffer", "--captured") == 0
    )
    capsys.readouterr()
    run("dashboard")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Champions", "ALT-HIGH-", "gold_customer_rfm")
    )


@pytest.mark.parametrize(
    "command",
    [
        "gold",
        "gold-from-lake",
        "silver",
        "marts",
        "check",
        "fraud",
        "consume",
        "repair",
    ],
)
def test_command_with_missing_input_fails_and_writes_nothing(
    lakehouse, run, caplog, command
):
    assert run(command) == 1
    assert "missing table" in caplog.text and not Path(lakehouse.root).exists()


def test_dashboard_shows_zeros_for_empty_lakehouse(run, capsys):
    assert run("dashboard") == 0
    assert "|0|0.0|0.0|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_newer_dump_upserts_customers_and_overwrites_products(lakehouse, run, tmp_path):
    for day, label in (("2026-03-01", "first"), ("2026-03-02", "second")):
        dumps = {
            "customers": [
                {"customer_id": "both", "tier": label},
                {"customer_id": label},
            ],
            "products": [{"product_id": label}],
            "exchange_rates": [{"target_currency": "EUR", "rate": 0.9}],
        }
        for resource, records in dumps.items():
            write_lines(
                tmp_path / day / resource / "page.jsonl", *map(json.dumps, records)
            )
        assert run("ingest-dumps", "--dumps", tmp_path / day, "--fetched-at", day) == 0

    tiers = dict(
        collect_tuples(ingest.customer_table(lakehouse).read(), "customer_id", "tier")
    )
    assert tiers == {"both": "second", "first": None, "second": None}
    assert collect_tuples(ingest.product_table(lakehouse).read(), "product_id") == [
        ("second",)
    ]
    assert ingest.rate_table(lakehouse).read().count() == 2


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("order-lines", "analytics/fct_order_lines"),
        ("customer-history", "analytics/customer_history"),
        ("widen-customers", "ecommerce_raw/customers_wide"),
        ("daily-sales", "live/daily_sales"),
        ("land-topic", "main/raw_orders"),
        ("stream-alerts", "live/high_value_alerts"),
        ("stream-alerts --source order_topic", "live/high_value_alerts"),
        ("watch-topic", "main/fraud_alerts"),
        ("stream-enrich", "live/enriched_orders"),
        ("stream-sessions", "live/sessions"),
    ],
)
def test_command_populates_table_and_terminates(
    spark, lakehouse, run, edge_dir, command, table
):
    assert run(*command.split(), "--data", edge_dir) == 0
    assert (
        list_data_files(f"{lakehouse.root}/warehouse/{table}")
        and not spark.streams.active
    )


def test_builds_silver_gold_and_order_tables_from_imported_lake(
    lakehouse, run, edge_dir
):
    assert run("import-lake", "--data", edge_dir) == 0
    for command in ("migrate-lake", "silver", "gold-from-lake", "repair"):
        assert run(command) == 0
    silver_df = lake.silver_table(lakehouse).read()
    assert_matches_statement(silver_df, edge_dir, "build_silver_orders")
    assert collect_multiset(landing.read_stored_orders(lakehouse)) == collect_multiset(
        silver_df, *ORDER
    )
    assert list_data_files(lakehouse.lake_path("gold", "fct_customer_rfm"))


def test_runs_query_by_name(spark, run, edge_dir, tmp_path):
    run(
        "query",
        "reports.dashboard.daily_trend",
        "--data",
        edge_dir,
        "--output",
        tmp_path / "out",
    )
    assert_matches_statement(
        spark.read.parquet(str(tmp_path / "out")), edge_dir, "daily_trend"
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query", "reports.dashboard.weather", "--data", edge_dir)
