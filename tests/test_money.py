"""Tests that money arithmetic matches Python's exact Decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.edge_cases import EDGE_AMOUNTS
from tests.support import make_df, collect_tuples
from tillhouse.functions import money

PAIR_SCHEMA = {"a": "double", "b": "double"}


def exact(amount):
    return Decimal(repr(amount))


def round_half_up(value, unit="0.01"):
    return float(value.quantize(Decimal(unit), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(1)
    samples = [
        round(rng.uniform(-50, 3000), rng.choice((2, 2, 3, 5))) for _ in range(400)
    ]
    return samples + [amount for amount in EDGE_AMOUNTS if amount is not None] * 10


def test_row_arithmetic_rounds_half_away_from_zero(spark, amounts):
    pairs = list(zip(amounts, random.Random(2).sample(amounts, len(amounts))))
    actual = collect_tuples(
        make_df(spark, PAIR_SCHEMA, [{"a": a, "b": b} for a, b in pairs]),
        money.fast_round_to_cents("a"),
        money.difference("a", "b"),
        money.product("a", "b"),
        F.expr(money.margin_percent_sql("a", "b")),
    )
    assert actual == [
        (
            round_half_up(a),
            round_half_up(a - b),
            round_half_up(a * b),
            round_half_up((a - b) * 100 / a, "0.1") if a else None,
        )
        for a, b in (map(exact, pair) for pair in pairs)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_are_exact_regardless_of_partitioning(
    spark, amounts, partitions
):
    groups = {group_id: amounts[group_id::100] for group_id in range(100)}
    rows = [
        {"a": amount, "b": group_id}
        for group_id, group in groups.items()
        for amount in group
    ]
    grouped = make_df(spark, PAIR_SCHEMA, rows).repartition(partitions).groupBy("b")
    expected_sums = {
        group_id: sum(map(exact, group)) for group_id, group in groups.items()
    }
    assert sorted(collect_tuples(grouped.agg(money.total("a"), money.mean("a")))) == [
        (group_id, round_half_up(total), round_half_up(total / len(groups[group_id])))
        for group_id, total in expected_sums.items()
    ]


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([None], None, None),
        ([None, 0.01, 0.02], 0.03, 0.02),
        ([-0.01, -0.02], -0.03, -0.02),
        ([0.004, 0.001], 0.01, 0.0),
        ([1e22, 1000000000000000.1, -1e22, -1e15], 0.1, 0.03),
        ([2e21, 1e21], 3e21, 1.5e21),
        ([1e300, 5.0], 1e300, 5e299),
        ([1e300, -1e300, 1.005], 1.01, 0.34),
    ],
)
def test_aggregates_handle_nulls_rounding_ties_and_extreme_values(
    spark, values, total, mean
):
    df = make_df(spark, PAIR_SCHEMA, [{"a": value} for value in values])
    assert collect_tuples(df, money.total("a"), money.mean("a")) == [(total, mean)]
