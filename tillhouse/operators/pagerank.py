"""Weighted PageRank with a guaranteed error bound on every score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.sizes import is_broadcastable
from tillhouse.session import cached
from tillhouse.storage.scratch import checkpoint

DAMPING = 0.85

_STEPS_PER_CHECK = 4


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute the `score` of every `node` from `links` with `source`, `target` and `weight`.

    The random walk follows a link with probability `damping`. Otherwise, or from a dangling node,
    it teleports to a random node. Scores sum to 1 and each is within the relative `tolerance`.

    Teleportation is uniform, so scores are proportional to the solution of
    x = 1 + damping * inflow(x). If one iteration changes no node by more than e, every node has a
    relative error of at most e. The sum of x would be the slowest to converge, so it is rescaled to
    its known value at every convergence check. Each iteration is a join and an aggregation. If the
    nodes fit in a broadcast, links are partitioned by target once and iterations need no shuffle.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = join_dimension(links, out_weights, "source").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("total") * damping).alias("share"),
    )
    # A zero-weight self-loop on each node keeps nodes without inbound links in the result.
    # `leak` is the fraction of a node's rank that it does not propagate.
    leak = F.when(F.isnull("total"), 1.0).otherwise(1 - damping)
    self_loops = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).select(
        "node",
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
        leak.alias("leak"),
    )
    edges = checkpoint(transitions.unionByName(self_loops, allowMissingColumns=True))
    ranks = checkpoint(nodes.withColumn("visits", F.lit(1 / (1 - damping))))
    can_broadcast = is_broadcastable(ranks)
    if can_broadcast:
        edges = edges.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "target"
        )
    with cached(edges):
        while True:
            for _ in range(_STEPS_PER_CHECK):
                ranks = _step(edges, F.broadcast(ranks) if can_broadcast else ranks)
            ranks = checkpoint(ranks)
            max_delta, total_rank, scale_factor = ranks.agg(
                F.max(F.abs(F.col("visits") - F.col("before"))),
                F.sum("visits"),
                F.count("*") / F.sum(F.col("visits") * F.col("leak")),
            ).first()
            # Normalizing by the total can at most double the error.
            if max_delta is None or max_delta <= tolerance / (2 + tolerance):
                return ranks.select(
                    "node", (F.col("visits") / F.lit(total_rank)).alias("score")
                )
            ranks = ranks.select(
                "node", (F.col("visits") * scale_factor).alias("visits")
            )


def _step(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    return (
        join_dimension(edges, ranks.select("node", "visits"), "node", how="inner")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("1 + sum(visits * share) AS visits"),
            F.expr("max(if(leak IS NULL, NULL, visits)) AS before"),
            F.expr("max(leak) AS leak"),
        )
    )
