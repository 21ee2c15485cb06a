"""Tests for idempotent API ingestion in merge, replace and append modes.

The customer records and malformed JSON are synthetic test data.
"""

import json
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_statement,
    at,
    collect_multiset,
    list_data_files,
    make_df,
    collect_tuples,
    write_lines,
)
from tillhouse.plans import evolution, ingest
from tillhouse.sources import schemas
from tillhouse.sources.api import read_dump
from tillhouse.storage.lakehouse import RAW_SCHEMA


def test_incremental_out_of_order_loads_match_single_run(spark, lakehouse, edge_dir):
    records = ingest.read_api_records(spark, edge_dir)
    for load_filter in ("load_id = 1", "load_id >= 2", "load_id <= 2"):
        ingest.ingest(
            lakehouse, {name: df.filter(load_filter) for name, df in records.items()}
        )

    stored = {
        "customers_merge": ingest.customer_table(lakehouse)
        .read()
        .select(*ingest.CUSTOMER_SCHEMA),
        "products_replace": ingest.product_table(lakehouse).read(),
        "exchange_rates_append": ingest.rate_table(lakehouse)
        .read()
        .drop("updated_at_text"),
    }
    for name, df in stored.items():
        assert_matches_statement(df, edge_dir, name)


@pytest.mark.parametrize("resource", [ingest.CUSTOMERS, ingest.PRODUCTS])
def test_record_with_null_key_is_quarantined_once(spark, lakehouse, resource):
    records = make_df(
        spark, resource.schema, [{"seq": 1, "load_id": 1, "loaded_at": at()}]
    )
    for _ in range(2):
        assert resource.load(lakehouse, records).isEmpty()
    quarantined = lakehouse.quarantine(
        resource.name, resource.schema, time="loaded_at"
    ).read()
    assert collect_multiset(quarantined) == collect_multiset(
        records.selectExpr("*", "'no_key'")
    )


def test_exchange_rate_load_is_idempotent(spark, lakehouse, edge_dir):
    rates = ingest.read_api_records(spark, edge_dir)["exchange_rates"]
    initial_rows = collect_multiset(ingest.EXCHANGE_RATES.load(lakehouse, rates))
    initial_files = list_data_files(lakehouse.root)
    assert (
        collect_multiset(ingest.EXCHANGE_RATES.load(lakehouse, rates)) == initial_rows
    )
    assert initial_files <= list_data_files(lakehouse.root)


def test_empty_load_does_not_overwrite_products(spark, lakehouse, edge_dir):
    records = ingest.read_api_records(spark, edge_dir)["products"]
    ingest.PRODUCTS.load(lakehouse, records)
    stored = ingest.PRODUCTS.load(lakehouse, records.filter("false"))
    assert_matches_statement(stored, edge_dir, "products_replace")


def test_read_dump_applies_schema_and_preserves_unknown_fields(spark, tmp_path):
    record = {
        "customer_id": "CUST-1",
        "loyalty_points": "12",
        "preferences": {"preferred_currency": "EUR"},
        "referral": {"code": 7},
    }
    write_lines(tmp_path / "page.jsonl", json.dumps(record), "", '{"customer_id": "CUS')
    fetched_at = datetime.fromisoformat("2026-03-07T01:00:00+01:00")
    dump = read_dump(
        spark, str(tmp_path), schemas.API_CUSTOMER_SCHEMA, fetched_at
    ).orderBy("seq")
    columns = (
        "customer_id",
        "loyalty_points",
        "preferences.preferred_currency",
        "extra_json",
    )
    assert collect_tuples(dump, "loaded_at", *columns) == [
        (at(), "CUST-1", 12, "EUR", '{"referral":{"code":7}}'),
        (at(), None, None, None, None),
    ]


def test_schema_evolution_adds_typed_columns_to_latest_records(spark, lakehouse):
    extra_fields = [
        ("A", {"score": 1, "gone": True}),
        (
            "A",
            {
                "score": 2.5,
                "home": {"floor": 3, "tags": ["x", 1]},
                "a.b": "c",
                "TIER": 1,
            },
        ),
        ("B", {"score": 7, "never": None}),
        ("C", None),
    ]
    records = [
        {
            "seq": seq,
            "load_id": seq,
            "customer_id": key,
            "extra_json": extra and json.dumps(extra),
        }
        for seq, (key, extra) in enumerate(extra_fields)
    ]
    evolution.evolve_customers(
        lakehouse, make_df(spark, schemas.API_CUSTOMER_SCHEMA, records)
    )
    wide_df = spark.read.parquet(
        lakehouse.table_path(RAW_SCHEMA, "customers_wide")
    ).orderBy("customer_id")
    new_columns_df = wide_df.drop(*ingest.STORED_CUSTOMER_SCHEMA)
    assert dict(zip(new_columns_df.dtypes, zip(*collect_tuples(new_columns_df)))) == {
        ("TIER_", "bigint"): (1, None, None),
        ("a.b", "string"): ("c", None, None),
        ("gone", "boolean"): (None, None, None),
        ("home__floor", "bigint"): (3, None, None),
        ("home__tags", "string"): ('["x",1]', None, None),
        ("score", "double"): (2.5, 7.0, None),
    }


@pytest.mark.parametrize(
    "resource", ingest.RESOURCES, ids=lambda resource: resource.name
)
def test_malformed_dump_line_is_quarantined_with_raw_text(
    spark, lakehouse, tmp_path, resource
):
    write_lines(tmp_path / "dump" / "page.jsonl", '{"cut off')
    dump = read_dump(spark, str(tmp_path / "dump"), resource.schema, at())
    assert resource.load(lakehouse, dump).isEmpty()
    quarantined = resource.broken_lines(lakehouse).read()
    assert collect_tuples(quarantined, "raw_line", "reason") == [
        ('{"cut off', "malformed")
    ]


def test_schema_evolution_preserves_large_integers_and_fields_over_column_limit(
    spark, lakehouse
):
    extra_fields = [{"code": 10**19 + 1, "rare": True}, {"code": 1, "rarer": "x"}]
    records = [
        {
            "seq": seq,
            "load_id": 1,
            "customer_id": f"{seq}",
            "extra_json": json.dumps(extra),
        }
        for seq, extra in enumerate(extra_fields)
    ]
    report = evolution.evolve_customers(
        lakehouse, make_df(spark, schemas.API_CUSTOMER_SCHEMA, records), 1
    )
    types = dict(collect_tuples(report, "column_name", "data_type"))
    assert types == {"code": "bigint", "rare": "boolean", "rarer": "string"}
    wide_df = spark.read.parquet(
        lakehouse.table_path(RAW_SCHEMA, "customers_wide")
    ).orderBy("customer_id")
    assert collect_tuples(wide_df, "code", evolution.OTHER_FIELDS) == [
        (10**19 + 1, {"rare": "true"}),
        (1, {"rarer": "x"}),
    ]
