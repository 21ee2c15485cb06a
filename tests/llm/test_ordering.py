"""Tests that range-partitioned prefix sums match a window function and handle data skew."""

from bisect import bisect_right

from pyspark.sql import functions as F

from tests.support import collect_multiset, collect_tuples
from tillhouse.llm.ordering import Ranges, count_at_most, with_exclusive_prefix_sum


def test_binary_search_matches_bisect_right(spark):
    arrays_df = spark.range(20).selectExpr(
        "slice(sequence(0, 38, 2), 1, int(id)) AS evens"
    )
    cases_df = arrays_df.selectExpr("evens", "explode(sequence(-1, 40)) AS value")
    actual_df = cases_df.withColumn(
        "count", count_at_most(F.col("evens"), F.col("value"))
    )
    assert all(
        count == bisect_right(evens, value)
        for evens, value, count in collect_tuples(actual_df)
    )


def test_prefix_sums_match_window_function_and_split_skewed_group(spark):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 41) AS owner",
        "hash(id) AS lot",
        "id % 7 AS amount",
    )
    actual_df = with_exclusive_prefix_sum(
        df, "before", F.col("amount"), ["lot", "id"], by=["owner"]
    )
    window_expr = "sum(amount) OVER (PARTITION BY owner ORDER BY lot, id) - amount"
    assert collect_multiset(actual_df) == collect_multiset(
        df.withColumn("before", F.expr(window_expr))
    )
    partition_counts = actual_df.groupBy(F.spark_partition_id()).agg(F.count("before"))
    assert max(count for _, count in collect_tuples(partition_counts)) < 1500


def test_ranges_balance_rows_and_bytes_when_wide_rows_sort_last(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 18000, 0, 16384) AS payload")
    ranges = Ranges.of(df, F.struct("id"), F.col("payload"))
    range_stats = df.groupBy(ranges.number(F.struct("id"))).agg(
        F.count("*"), F.sum("payload")
    )
    for _, count, size in collect_tuples(range_stats):
        assert count < 20_000 / 3 and size < 2000 * 16384 / 3


def test_range_count_scales_with_data_size_regardless_of_session_config(spark):
    terabyte_ranges = Ranges.of(spark.range(1 << 20), F.struct("id"), payload=1 << 20)
    assert 8000 < terabyte_ranges.count < 8400
    assert Ranges.of(spark.range(0), F.struct("id")).count == 1
