"""Tests that sketch-based estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_multiset, run_sql, collect_tuples
from tillhouse.reports import estimates
from tillhouse.sources.datasets import read_table


@pytest.fixture(params=["large", "edge", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def index_by_key(rows):
    return {row[:2]: row[2:] for row in rows}


def test_approx_unique_visitors_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT grain, date_trunc(grain, event_time)::DATE,
                  count(DISTINCT customer_id), count(DISTINCT session_id)
           FROM click_events, unnest(['day', 'week', 'month']) AS grains(grain)
           WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    actual = index_by_key(
        collect_tuples(estimates.approx_unique_visitors(spark, data_dir))
    )
    assert actual == {
        key: pytest.approx(counts, rel=0.05)
        for key, counts in index_by_key(exact).items()
    }


def test_merging_overlapping_sketches_does_not_double_count(spark, lakehouse, edge_dir):
    clicks = read_table(spark, edge_dir, "click_events")
    estimates.update_visitor_sketches(lakehouse, clicks.filter("event_id < 'EVT-4'"))
    sketches = estimates.update_visitor_sketches(
        lakehouse, clicks.filter("event_id > 'EVT-3'")
    )
    expected = estimates.approx_unique_visitors(spark, edge_dir)
    assert collect_multiset(estimates.visitors_by_period(sketches)) == collect_multiset(
        expected
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT country, lower(payment_method), list(total_amount ORDER BY total_amount)
           FROM raw_orders WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    actual = index_by_key(
        collect_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    )
    assert actual.keys() == index_by_key(exact).keys()
    for key, (amounts,) in index_by_key(exact).items():
        order_count, *values = actual[key]
        assert order_count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * order_count) <= 0.001 * order_count + 1
                for rank in ranks
            )


def test_trending_products_include_heavy_hitters_and_exclude_rare_products(
    spark, data_dir
):
    _, exact = run_sql(
        data_dir,
        """SELECT *, sum(views) OVER (PARTITION BY week) FROM (
               SELECT date_trunc('week', event_time)::DATE AS week, product_id,
                      count(DISTINCT event_id) AS views
               FROM click_events
               WHERE event_type = 'product_view' AND product_id IS NOT NULL AND week IS NOT NULL
               GROUP BY ALL)""",
    )
    exact = index_by_key(exact)
    actual = index_by_key(
        collect_tuples(estimates.approx_trending_products(spark, data_dir))
    )
    assert actual.keys() >= {
        key for key, (views, total) in exact.items() if views >= 0.005 * total
    }
    for key, (estimate, week_views) in actual.items():
        views, total = exact[key]
        assert week_views == total and views >= 0.004 * total
        assert abs(estimate - views) <= 0.001 * total
