"""Browse rank scores match a direct solution of the PageRank equations within tolerance."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import configured, make_df, run_sql, collect_tuples
from tillhouse.operators.pagerank import pagerank
from tillhouse.reports.browsing import product_browse_rank
from tillhouse.statements import statement

LINK_SCHEMA = dict.fromkeys(("source", "target", "weight"), "bigint")


def reference_scores(nodes, links):
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        transitions[nodes.index(target), nodes.index(source)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.ones(len(nodes)))
    return pytest.approx(dict(zip(nodes, scores / scores.sum())), rel=0.001)


@pytest.mark.parametrize("folder", ["shop_dir", "edge_dir", "empty_dir"])
def test_computes_weight_and_score_for_every_viewed_product(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, transitions = run_sql(data_dir, statement("browsing_steps"))
    links = [transition for transition in transitions if transition[0] is not None]
    in_weights = {target: 0 for _, target, _ in transitions}
    for _, target, weight in links:
        in_weights[target] += weight

    ranks = collect_tuples(product_browse_rank(spark, data_dir))
    assert sorted(row[:2] for row in ranks) == sorted(in_weights.items())
    assert {row[0]: row[2] for row in ranks} == reference_scores(
        list(in_weights), links
    )


def test_handles_dangling_nodes_and_cycles_with_broadcast_disabled(spark):
    rng = random.Random(6)
    weights = Counter(
        (rng.randrange(30), rng.choice((0, rng.randrange(35)))) for _ in range(150)
    )
    links = [(*link, weight) for link, weight in weights.items()] + [
        (36, 37, 1),
        (37, 36, 1),
    ]
    links_df = make_df(
        spark, LINK_SCHEMA, [dict(zip(LINK_SCHEMA, link)) for link in links]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = dict(collect_tuples(pagerank(spark.range(40).toDF("node"), links_df)))
    assert scores == reference_scores(range(40), links)
