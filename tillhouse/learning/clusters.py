"""Segment buyers with k-means on recency, frequency and spend (RFM) instead of fixed thresholds."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.plans.rfm import with_age_days
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import checkpoint

NUM_CLUSTERS = 5

# K-means only finds a local optimum and may give a single outlier its own cluster, so fit with
# several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# The default solver fails when it finds fewer distinct points than centres.
_SOLVER_PARAMS = {"solver": "row", "maxIter": 60, "tol": 0.005}

Centre = Sequence[float]


def cluster_buyers(orders: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each buyer's RFM metrics and `cluster_id`, numbered from 0 by ascending mean spend."""
    buyers = checkpoint(
        with_age_days(orders)
        .groupBy("customer_id")
        .agg(
            F.min("age_days").alias("recency_days"),
            F.count("*").alias("frequency"),
            money.total_or_zero("total_amount").alias("monetary_value"),
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", F.lit(0))
    points = buyers.withColumn("point", _standardize_features(buyers))
    centres = _fill_missing_centres(
        points, _fit_best_centres(points, num_clusters), num_clusters
    )
    return points.select(
        *buyers.columns, _find_nearest_centre(centres)["index"].alias("cluster_id")
    )


def _standardize_features(buyers: DataFrame) -> Column:
    """Log-transform the two skewed RFM features, then scale all three to mean 0 and variance 1."""
    features = (
        F.col("recency_days"),
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary_value", F.lit(0.0))),
    )
    stats = buyers.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(features, stats)
        )
    )


def _fit_best_centres(points: DataFrame, num_clusters: int) -> list[Centre]:
    """Fit k-means on all buyers once per seed and return the lowest-cost model's centres.

    Buyers with identical features are collapsed into one weighted row.
    """
    weighted_df = checkpoint(points.groupBy("point").agg(F.count("*").alias("buyers")))
    training_df = weighted_df.withColumn("features", array_to_vector(F.col("point")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="buyers", seed=seed, **_SOLVER_PARAMS
        ).fit(training_df)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _fill_missing_centres(
    points: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Return the centres of non-empty clusters, sorted by ascending mean spend.

    With few distinct points, k-means can return too few clusters. In that case, the point farthest
    from its assigned centre is added as a new centre.
    """
    while True:
        assigned_df = points.withColumn("nearest", _find_nearest_centre(centres))
        cluster_stats = (
            assigned_df.groupBy(F.col("nearest.index").alias("centre"))
            .agg(
                F.avg("monetary_value").alias("spend"),
                F.max(F.struct("nearest.distance", "point")).alias("farthest"),
            )
            .collect()
        )
        centres = [
            centres[cluster.centre]
            for cluster in sorted(cluster_stats, key=lambda row: row.spend)
        ]
        distance, point = max(cluster.farthest for cluster in cluster_stats)
        if len(centres) == num_clusters or distance == 0:
            return centres
        centres.append(point)


def _find_nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and that centre's `index`."""

    def build_distance_sql(index: int, centre: Centre) -> str:
        squared_diffs = (
            f"pow(point[{dim}] - ({value!r}D), 2)" for dim, value in enumerate(centre)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {index} AS index)"

    return F.array_min(
        F.array(
            *(
                F.expr(build_distance_sql(*indexed_centre))
                for indexed_centre in enumerate(centres)
            )
        )
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers in `data_dir` into five RFM segments."""
    return cluster_buyers(read_table(spark, data_dir, "raw_orders"))
