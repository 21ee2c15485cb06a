"""Scalability tests for scan pruning, broadcast size checks and skew handling."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import configured, get_executed_plan, collect_tuples
from tillhouse.operators import pairs
from tillhouse.operators.asof import with_value_as_of
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.sizes import is_broadcastable
from tillhouse.operators.slices import Slices
from tillhouse.operators.versions import latest
from tillhouse.plans import fraud
from tillhouse.reports import currency, dashboard, products
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import checkpoint, get_checkpoint_dir

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), F.col("id").alias("seq")
    )


def test_latest_partially_deduplicates_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(latest(skewed, "key")).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_hot_key_is_split_across_slices(skewed):
    sliced_df = Slices.plan(skewed, ["key"], F.col("seq")).assign(skewed)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 25
    )


def test_rows_with_tied_sort_values_are_spread_across_slices(skewed):
    slices = Slices.plan(skewed, ["key"], F.col("key"))
    sliced_df = slices.assign(skewed, spread=F.col("seq") % 100 / 100)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 25
    )


def test_join_to_aggregated_dimension_uses_aqe_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_dimension(skewed, skewed.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum("seq"), F.sum("count"))
        )


@pytest.mark.parametrize(
    ("limit", "fits"), [("10MB", True), ("1m", False), ("-1", False)]
)
def test_broadcast_depends_on_measured_size(spark, skewed, limit, fits):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert is_broadcastable(skewed) is fits


def test_large_baskets_of_frequent_items_are_not_exploded_into_pairs(spark):
    large_baskets_df = spark.range(2).selectExpr(
        "id AS basket", "sequence(0L, 2999L) AS items"
    )
    small_baskets_df = spark.range(2, 77).selectExpr(
        "id", "sequence((id - 2) * 40, (id - 2) * 40 + 39)"
    )
    row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(pairs, "checkpoint", checkpoint_and_count):
        assert (
            pairs.find_frequent_pairs(
                large_baskets_df.union(small_baskets_df), 3
            ).count()
            == 75 * 780
        )
    assert row_counts == [9000, 75 * 780]


def test_far_future_rate_does_not_explode_rows(spark):
    rates_df = spark.sql(
        """VALUES ('EUR', TIMESTAMP_NTZ '2026-01-01', 1), ('EUR', TIMESTAMP_NTZ '9999-12-31', 2)
           AS rates (currency, since, rate)"""
    )
    orders_df = spark.sql(
        "SELECT 'EUR' AS currency, TIMESTAMP_NTZ '5000-01-01' AS placed"
    )
    joined_df = with_value_as_of(
        orders_df, rates_df, "currency", "placed", "since", "rate"
    )
    assert collect_tuples(joined_df, "rate") == [
        (1,)
    ] and "Generate" not in get_executed_plan(joined_df)


def test_amount_filter_is_pushed_down(spark, shop_dir):
    plan = get_executed_plan(fraud.fraud_alert_summary(spark, shop_dir))
    assert "GreaterThanOrEqual(total_amount,2000.0)" in plan


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (dashboard.daily_trend, "customer_id"),
        (currency.preferred_currency, "newsletter_subscribed"),
        (products.top_products_per_category, "product_name"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(spark, shop_dir, query, unused):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        schemas = re.findall(
            r"ReadSchema: (.*)", get_executed_plan(query(spark, shop_dir))
        )
    assert schemas and not any(unused in schema for schema in schemas)


@pytest.mark.parametrize(
    "query",
    [dashboard.rfm_distribution, currency.fx_daily_revenue, currency.fx_orders_asof],
)
def test_reference_date_and_rate_lookups_avoid_cross_joins(spark, shop_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, shop_dir))
    )


def test_checkpoint_is_reliable_and_uses_configured_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    df = checkpoint(spark.range(3))
    assert "ReliableCheckpointRDD" in df._jdf.rdd().toDebugString()
    assert collect_tuples(df) == [(0,), (1,), (2,)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
