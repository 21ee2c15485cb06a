"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), adapted
to nodes linked through hubs, so that the node pairs within a hub are never enumerated.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.storage.scratch import checkpoint


def connected_components(edges: DataFrame, node_col: str, hub_col: str) -> DataFrame:
    """Assign a `component` label to every node that shares a hub with another node.

    Nodes get the same label if and only if a chain of shared hubs connects them. Each iteration
    merges every node into the neighbour with the lowest hash. A hub of any size contracts at once
    and a chain halves, so the iteration count is logarithmic and the graph shrinks every time.
    """
    edges = edges.select(F.col(node_col).alias("node"), F.col(hub_col).alias("hub"))
    parent_mappings = []
    for iteration in count():
        active_edges = checkpoint(_with_hub_representative(edges.distinct(), iteration))
        if active_edges.isEmpty():
            break
        parents = active_edges.groupBy("node").agg(
            F.min("leader")["node"].alias("parent")
        )
        parent_mappings.append(parents)
        edges = join_dimension(active_edges, parents, "node").select(
            F.col("parent").alias("node"), "hub"
        )

    labels = active_edges.select("node", F.col("node").alias("component"))
    for parents in reversed(parent_mappings):
        labelled = join_dimension(
            parents, labels.withColumnRenamed("node", "parent"), "parent"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels.withColumnRenamed("node", node_col)


def _with_hub_representative(edges: DataFrame, seed: int) -> DataFrame:
    """Keep the edges of hubs with multiple nodes, adding each hub's lowest-hash node as `leader`."""
    priority = F.struct(F.xxhash64(F.lit(seed), "node").alias("lot"), "node")
    representatives = (
        edges.groupBy("hub")
        .agg(F.min(priority).alias("leader"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    return join_dimension(edges, representatives, "hub", how="inner")
