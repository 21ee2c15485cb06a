"""Check the operators against brute-force results on skewed data (one key has 1/3+ of the rows)."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import at, configured, make_df, collect_tuples
from tillhouse.functions import times
from tillhouse.operators.asof import as_of_join, with_value_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.running import (
    trailing_sums,
    with_preceding_aggregates,
    with_previous_row,
)
from tillhouse.operators.slices import Slices
from tillhouse.operators.versions import earliest, latest

EVENT_SCHEMA = {
    "seq": "bigint",
    "key": "string",
    "time": "timestamp_ntz",
    "value": "bigint",
}


def events(seed, count=600, with_nulls=False):
    """Generate skewed events: about half share one key and a third share one timestamp."""
    rng = random.Random(seed)
    nulls = [None] * with_nulls
    return [
        {
            "seq": seq,
            "key": rng.choice(["hot"] * 12 + list("abcdefghijkl") + nulls),
            "time": rng.choice(
                [at(days=1)] * 3 + [at(hours=rng.randrange(300) / 6)] * 6 + nulls
            ),
            "value": rng.choice([*range(9), *nulls]),
        }
        for seq in rng.sample(range(-(2**62), 2**62 - 1), count)
    ]


def filter_same_key(row, others):
    return [other for other in others if other["key"] == row["key"]]


def test_latest_and_earliest_select_whole_rows(spark):
    rows = events(1, with_nulls=True)
    sorted_rows = sorted(
        (row["seq"], row["key"], row["time"], row["value"]) for row in rows
    )
    for deduplicate, versions in (
        (latest, sorted_rows),
        (earliest, reversed(sorted_rows)),
    ):
        expected = {version[1]: version for version in versions if version[1]}
        assert set(
            collect_tuples(deduplicate(make_df(spark, EVENT_SCHEMA, rows), "key"))
        ) == set(expected.values())


def test_running_totals_and_previous_rows_span_slice_boundaries(spark):
    rows = events(2)
    events_df = make_df(spark, EVENT_SCHEMA, rows)
    sliced_df = Slices.plan(events_df, ["key"], F.col("seq")).assign(events_df)
    preceding_by_seq = {
        row["seq"]: [
            other for other in filter_same_key(row, rows) if other["seq"] < row["seq"]
        ]
        for row in rows
    }
    totals_df = with_preceding_aggregates(
        sliced_df, ["key"], ["seq"], total=(F.sum, "value")
    )
    assert dict(collect_tuples(totals_df, "seq", "total")) == {
        seq: sum(row["value"] for row in preceding) if preceding else None
        for seq, preceding in preceding_by_seq.items()
    }
    lagged_df = with_previous_row(sliced_df, ["key"], ["seq"], ["value"])
    assert dict(collect_tuples(lagged_df, "seq", "previous")) == {
        seq: max(((row["seq"], row["value"]) for row in preceding), default=None)
        for seq, preceding in preceding_by_seq.items()
    }


def test_trailing_sums_include_both_window_bounds(spark):
    rows = events(3)
    sums_df = trailing_sums(
        make_df(spark, EVENT_SCHEMA, rows), ["key"], "time", times.HOUR, ["value"]
    )
    assert dict(collect_tuples(sums_df, "seq", "value")) == {
        row["seq"]: sum(
            other["value"]
            for other in filter_same_key(row, rows)
            if row["time"] - times.HOUR <= other["time"] <= row["time"]
        )
        for row in rows
    }


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("within", [None, times.HOUR])
def test_as_of_join_finds_the_nearest_event(spark, forward, within):
    left_rows = events(4, with_nulls=True)
    right_rows = events(5, with_nulls=True)

    def find_nearest_seq(row):
        candidates = [
            (other["time"], other["seq"])
            for other in filter_same_key(row, right_rows)
            if row["key"] and row["time"] and other["time"]
            if timedelta(0) <= (other["time"] - row["time"]) * (1 if forward else -1)
            if abs(other["time"] - row["time"]) <= (within or timedelta.max)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(spark, EVENT_SCHEMA, left_rows),
        make_df(spark, EVENT_SCHEMA, right_rows).withColumnRenamed(
            "time", "event_time"
        ),
        ["key"],
        "time",
        "event_time",
        forward=forward,
        within=within,
    )
    assert sorted(collect_tuples(joined_df, "seq", "match.seq")) == sorted(
        (row["seq"], find_nearest_seq(row)) for row in left_rows
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_as_of_value_is_effective_until_next_change(spark, broadcast_limit):
    changes = [
        {"key": "a", "time": at(hours=1), "value": 1},
        {"key": "a", "time": at(hours=5), "value": 2},
        {"key": "a", "time": at(days=9, hours=5), "value": 3},
        {"key": "b", "time": at(), "value": 4},
    ]
    expected = {
        ("a", at()): None,
        ("a", at(hours=1)): 1,
        ("a", at(days=9, hours=4)): 2,
        ("a", at(days=900)): 3,
        ("a", None): None,
        ("b", at(days=900)): 4,
        ("b", at(days=-900)): None,
        ("c", at(days=1)): None,
    }
    events_df = make_df(
        spark, EVENT_SCHEMA, [{"key": key, "time": time} for key, time in expected]
    ).drop("value")
    history_df = make_df(spark, EVENT_SCHEMA, changes).withColumnRenamed(
        "time", "since"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_tuples(
            with_value_as_of(events_df, history_df, "key", "time", "since", "value")
        )
    assert {(key, time): value for _, key, time, value in actual} == expected


def test_connected_components_handles_long_chains_and_high_degree_hubs(spark):
    chain_edges = [
        (f"chain {n}", f"link {n + step}") for n in range(40) for step in (0, 1)
    ]
    star_edges = [(f"crowd {n}", "gateway") for n in range(500)]
    other_edges = [
        ("pair 1", "home"),
        ("pair 2", "home"),
        ("loner", "own"),
        ("loner", "own"),
    ]
    edges = [
        {"node": node, "hub": hub}
        for node, hub in chain_edges + star_edges + other_edges
    ]
    components_df = connected_components(
        make_df(spark, {"node": "string", "hub": "string"}, edges), "node", "hub"
    )
    component_sizes = Counter(
        (node.split()[0], component)
        for node, component in collect_tuples(components_df)
    )
    assert sorted(component_sizes.values()) == [2, 40, 500]
    assert len({component for _, component in component_sizes}) == 3


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_pairs_are_counted_exactly_across_small_and_large_baskets(spark, min_baskets):
    rng = random.Random(7)
    sizes = [rng.randint(1, 4) for _ in range(200)] + [5, 9, 20, 25]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, b in enumerate(baskets)
        for item in b
    ]
    by_basket = make_df(spark, {"basket": "int", "item": "int"}, rows).groupBy("basket")
    pairs_df = find_frequent_pairs(
        by_basket.agg(F.collect_list("item").alias("items")), min_baskets, small=4
    )
    assert sorted(collect_tuples(pairs_df)) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
