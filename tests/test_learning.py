"""Each model beats its obvious rival on held-out data, and sees nothing that is held out."""

import random
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from itertools import islice
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import at, configured, make_df, run_sql, collect_tuples
from tillhouse.learning import clusters, fraud_scores, recommendations, repeat_purchases
from tillhouse.sources.datasets import read_table
from tillhouse.sources.schemas import ORDER
from tillhouse.statements import statement
from tillhouse.storage.scratch import checkpoint

# The newest of the edge orders are of day 68, so this starts their last four weeks.
EDGE_HOLDOUT_CUTOFF = f"TIMESTAMP_NTZ '{at(days=41)}'"


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_orders_with_age(data_dir, required):
    orders = pd.read_parquet(f"{data_dir}/raw_orders.parquet")
    orders = orders.dropna(subset=["created_at", required])
    dates = orders.created_at.dt.normalize()
    return orders.assign(age=(dates.max() - dates).dt.days)


def to_indexed_pandas(rows, key):
    return rows.toArrow().to_pandas().set_index(key).sort_index()


@pytest.mark.parametrize(
    "model",
    [
        clusters.rfm_clusters,
        fraud_scores.fraud_score_model,
        recommendations.product_recommendations,
        repeat_purchases.repeat_purchase_model,
    ],
)
def test_no_orders_give_no_scores(spark, empty_dir, model):
    assert collect_tuples(model(spark, empty_dir)) == []


def test_fraud_scores_beat_the_amount_and_are_calibrated(spark, large_dir):
    orders = read_orders_with_age(large_dir, "is_fraud_suspect")
    held_out = orders[orders.age < 28].set_index("order_id").sort_index()
    scored = to_indexed_pandas(
        fraud_scores.fraud_score_model(spark, large_dir), "order_id"
    )
    scores = scored.fraud_probability
    flags = held_out.is_fraud_suspect.astype(bool)
    amounts = held_out.total_amount.fillna(0)

    assert scored.is_fraud_suspect.equals(flags) and scores.between(0, 1).all()
    assert area_under_curve(scores, flags) > area_under_curve(amounts, flags)
    assert scores.mean() == pytest.approx(flags.mean(), abs=0.02)


def test_fraud_scores_ignore_reasons_statuses_and_held_out_flags(spark, edge_dir):
    orders = read_table(spark, edge_dir, "raw_orders")
    altered = orders.withColumns(
        {
            "is_fraud_suspect": F.expr(
                f"is_fraud_suspect != (created_at >= {EDGE_HOLDOUT_CUTOFF})"
            ),
            "fraud_reason": F.lit("other"),
            "order_status": F.lit("FLAGGED"),
        }
    )
    first, second = (
        dict(
            collect_tuples(
                fraud_scores.score_recent_orders(rows), "order_id", "fraud_probability"
            )
        )
        for rows in (orders, altered)
    )
    assert len(set(first.values())) > 1 and second == pytest.approx(first, abs=1e-6)


@pytest.mark.parametrize(
    ("old_flags", "score"), [((), 0.0), ((False,), 0.0), ((True, True), 1.0)]
)
def test_without_both_classes_the_score_is_the_share_of_suspects(
    spark, old_flags, score
):
    old = [{"created_at": at(), "is_fraud_suspect": flag} for flag in old_flags]
    new = {"order_id": "new", "created_at": at(days=28), "is_fraud_suspect": True}
    scored = fraud_scores.score_recent_orders(make_df(spark, ORDER, [*old, new]))
    assert collect_tuples(scored) == [("new", True, score)]


def test_repeat_purchases_are_predicted_better_than_by_frequency_or_recency(
    spark, large_dir
):
    orders = read_orders_with_age(large_dir, "customer_id")
    earlier = orders[orders.age >= 28].groupby("customer_id").age
    scored = to_indexed_pandas(
        repeat_purchases.repeat_purchase_model(spark, large_dir), "customer_id"
    )
    came_back = scored.ordered_again

    assert scored.earlier_orders.equals(earlier.size())
    assert list(came_back) == list(
        scored.index.isin(orders[orders.age < 28].customer_id)
    )
    assert area_under_curve(scored.repeat_probability, came_back) > max(
        area_under_curve(earlier.size(), came_back),
        area_under_curve(-earlier.min(), came_back),
    )


def test_orders_after_the_cutoff_change_no_prediction(spark, edge_dir):
    orders = read_table(spark, edge_dir, "raw_orders")
    buyer = F.expr(f"if(created_at >= {EDGE_HOLDOUT_CUTOFF}, 'CUST-2', customer_id)")
    first, second = (
        to_indexed_pandas(
            repeat_purchases.predict_repeat_purchases(rows), "customer_id"
        ).repeat_probability
        for rows in (orders, orders.withColumn("customer_id", buyer))
    )
    assert first.nunique() > 1 and second.to_dict() == pytest.approx(
        first.to_dict(), abs=1e-6
    )


def test_clusters_are_tight_and_numbered_by_spend(spark, large_dir):
    orders = read_orders_with_age(large_dir, "customer_id").groupby("customer_id")
    buyers = to_indexed_pandas(clusters.rfm_clusters(spark, large_dir), "customer_id")
    assert buyers.recency_days.equals(orders.age.min()) and buyers.frequency.equals(
        orders.size()
    )
    assert np.allclose(
        buyers.monetary_value, orders.total_amount.sum(), rtol=0, atol=0.0051
    )

    spend = np.log1p(buyers.monetary_value.clip(lower=0))
    points = pd.concat([buyers.recency_days, np.log1p(buyers.frequency), spend], axis=1)
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(buyers.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    to_own_centre = distances[np.arange(len(buyers)), buyers.cluster_id]

    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert buyers.groupby("cluster_id").monetary_value.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) == buyers.cluster_id).mean() >= 0.97
    assert to_own_centre.sum() <= 0.3 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("spends", [[7.0], [1.0, 2.0], [1.0, 2.0, 3.0, 4.0, 9000.0]])
def test_each_of_few_distinct_buyers_gets_a_cluster(spark, spends):
    rows = [
        {"customer_id": f"{number}", "created_at": at(), "total_amount": spend}
        for number, spend in enumerate(spends + spends[:1] * 50)
    ]
    buyers = clusters.cluster_buyers(make_df(spark, ORDER, rows))
    assert set(collect_tuples(buyers, "cluster_id", "monetary_value")) == set(
        enumerate(spends)
    )


def split_purchases(data_dir):
    """The products of each customer before the last two weeks, and within them."""
    _, lines = run_sql(
        data_dir,
        f"""FROM (SELECT customer_id, product_id, order_date FROM ({statement("fct_order_lines")}))
            WHERE COLUMNS(*) IS NOT NULL""",
    )
    cutoff = max(date for *_, date in lines) - timedelta(days=14)
    owned, later = defaultdict(set), defaultdict(set)
    for customer, product, date in lines:
        (owned if date <= cutoff else later)[customer].add(product)
    return owned, later


def get_validated_recommendations(spark, data_dir, owned):
    """Every buyer gets five known products that they lack, or all such, best first."""
    lists = defaultdict(list)
    known = set().union(*owned.values())
    recommended = recommendations.product_recommendations(spark, data_dir)
    for customer, *entry in sorted(collect_tuples(recommended)):
        lists[customer].append(entry)
    assert lists.keys() == {
        customer for customer, products in owned.items() if products != known
    }
    for customer, entries in lists.items():
        ranks, products, scores = zip(*entries)
        assert list(ranks) == list(
            range(1, min(5, len(known) - len(owned[customer])) + 1)
        )
        assert len((set(products) & known) - owned[customer]) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer: {entry[1] for entry in entries} for customer, entries in lists.items()
    }


def test_recommendations_hit_more_often_than_best_sellers(spark, large_dir):
    owned, later = split_purchases(large_dir)
    recommended = get_validated_recommendations(spark, large_dir, owned)
    buyers = Counter(product for products in owned.values() for product in products)
    chart = sorted(buyers, key=lambda product: (-buyers[product], product))

    def best_sellers(customer):
        return set(
            islice((product for product in chart if product not in owned[customer]), 5)
        )

    def hits(offer):
        return sum(len(offer(customer) & later[customer]) for customer in owned)

    assert hits(recommended.get) > hits(best_sellers)


def test_buyers_of_nearly_everything_get_what_is_left(spark, edge_dir):
    assert get_validated_recommendations(spark, edge_dir, split_purchases(edge_dir)[0])


def collect_recommendations(spark, rows, **options):
    baskets = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["customer_id", "items"])
    )
    return sorted(collect_tuples(recommendations.recommend(baskets, **options)))


def assert_matches_brute_force(recommended, rows):
    """The scores are those of a brute force over all pairs of every basket."""
    owned = defaultdict(Counter)
    shared = defaultdict(Counter)
    in_baskets = Counter()
    for customer, items in rows:
        owned[customer].update(items)
        in_baskets.update(items)
        for product in items:
            shared[product].update(items)
    buyers = Counter(product for products in owned.values() for product in products)

    def score(customer, other):
        votes = (
            n * shared[p][other] / (in_baskets[p] + 10)
            for p, n in owned[customer].items()
        )
        return sum(votes) + 0.3 * buyers[other] / len(owned)

    found = defaultdict(list)
    for customer, _, product, given in recommended:
        assert given == pytest.approx(score(customer, product))
        found[customer].append(given)
    for customer, products in owned.items():
        scores = [score(customer, other) for other in buyers.keys() - products]
        assert found[customer] == pytest.approx(sorted(scores, reverse=True)[:5])


@pytest.mark.parametrize("options", [{}, {"small": 4}])
def test_reading_votes_strongest_first_gives_the_scores_of_counting_them_all(
    spark, options
):
    draw = random.Random(3)
    weights = [1 / rank for rank in range(1, 301)]
    rows = [
        (
            draw.randrange(150),
            list(dict.fromkeys(draw.choices(range(300), weights, k=size))),
        )
        for size in [draw.randint(1, 9) for _ in range(500)] + [400]
    ]
    recommended = collect_recommendations(spark, rows, **options)
    assert_matches_brute_force(recommended, rows)

    shuffled = [(customer, draw.sample(items, len(items))) for customer, items in rows]
    assert collect_recommendations(spark, shuffled, **options) == recommended


def test_huge_baskets_vote_for_all_their_products_without_listing_pairs(spark):
    # The baskets share only 0 and their five worst sellers, which are read last and still win.
    left = range(1, 1201)
    right = range(1201, 2401)
    both = range(2401, 2406)
    rows = [(0, [0, *left, *both]), (0, [0, *right, *both]), (1, [*left, *right])]
    rows += [(2, [0])] * 30
    sizes = []

    def measured(rows):
        kept = checkpoint(rows)
        sizes.append(kept.count())
        return kept

    with patch.object(recommendations, "checkpoint", measured):
        recommended = collect_recommendations(spark, rows)
    assert [
        product for customer, _, product, _ in recommended if customer == 2
    ] == list(both)
    assert_matches_brute_force(recommended, rows)
    assert max(sizes) <= sum(len(items) for _, items in rows)


def test_close_contenders_do_not_store_a_best_sellers_votes_for_every_buyer(spark):
    # Each set is bought with best seller 0, whose weak votes decide between the set's products.
    sets = [range(first, first + 10) for first in range(1, 601, 10)]
    rows = [(number, [0, *products]) for number, products in enumerate(sets)]
    rows += [(number, [0, products[-1]]) for number, products in enumerate(sets)]
    rows += [
        (-products[0], [product]) for products in sets for product in (0, products[0])
    ]
    sizes = []

    def measured(rows):
        kept = checkpoint(rows)
        sizes.append(kept.count())
        return kept

    with patch.object(recommendations, "checkpoint", measured):
        recommended = collect_recommendations(spark, rows)
    assert_matches_brute_force(recommended, rows)
    assert max(sizes) <= sum(len(items) for _, items in rows)


def test_votes_counted_in_several_passes_and_slices_give_the_same_scores(spark):
    draw = random.Random(5)
    weights = [1 / rank for rank in range(1, 301)]
    rows = [
        (buyer, list(set(draw.choices(range(300), weights, k=draw.randint(1, 9)))))
        for buyer in [draw.randrange(150) for _ in range(400)] + [0] * 60
    ]
    with patch.multiple(recommendations, _SHORT_LIST=32, _VOTES_PER_TASK=512):
        assert_matches_brute_force(collect_recommendations(spark, rows), rows)


def test_learning_recommendations_leaves_no_shuffled_votes_on_disk(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffle_files():
        return {
            path
            for top in disk.localDirsString()
            for path in Path(top).glob("*/*.data")
        }

    draw = random.Random(7)
    rows = [(number % 500, draw.sample(range(1000), 4)) for number in range(2000)]
    as_on_large_tables = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    baskets = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["customer_id", "items"])
    )
    earlier, in_use = shuffle_files(), []

    def held(rows):
        in_use.append(rows)
        return checkpoint(rows)

    # The plans stay referenced, so that a garbage collection cannot free their shuffles instead.
    with configured(spark, as_on_large_tables), patch.object(
        recommendations, "checkpoint", held
    ):
        recommendations.recommend(baskets)
    left = 0
    for path in shuffle_files() - earlier:
        with suppress(FileNotFoundError):
            left += path.stat().st_size
    assert left < 50_000
