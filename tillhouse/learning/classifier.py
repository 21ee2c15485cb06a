"""Logistic regression on named feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import checkpoint

# Hashing categorical features fixes the model size, and unseen values need no special handling.
CATEGORY_HASH_BUCKETS = 512

_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def with_probability(
    df: DataFrame,
    training_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit on `training_df` and add to `df` the `probability` that boolean `label_col` is true.

    `numeric_cols` must not contain nulls. Duplicate training rows are collapsed into one weighted
    row. If `training_df` lacks either class, no model is fitted and every row gets the training
    set's positive rate, or 0 if it is empty.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = checkpoint(
        training_df.groupBy(label, *numeric_cols, *categorical_cols).count()
    )
    positive_rate = (
        weighted_df.selectExpr("sum(label * count) / sum(count)").first()[0] or 0.0
    )
    if positive_rate in (0.0, 1.0):
        return df.withColumn("probability", F.lit(positive_rate))

    def with_features(input_df: DataFrame) -> DataFrame:
        feature_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=CATEGORY_HASH_BUCKETS, inputCols=list(categorical_cols)
            )
            input_df = hasher.setOutputCol("hashed").transform(input_df)
            feature_cols.append("hashed")
        return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            input_df
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    scored_df = estimator.fit(with_features(weighted_df)).transform(with_features(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
