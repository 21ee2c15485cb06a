"""A many-to-one join that lets adaptive query execution (AQE) split skewed partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed `facts` to a `dimension` with few rows per key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    A dimension just aggregated by the join key reuses that partitioning instead, so one task would
    receive all facts for a hot key. Adding the key's hash to the join keys forces a separate
    shuffle of the dimension. No broadcast hint is used: Spark broadcasts the dimension only if its
    size is below the session's threshold.
    """
    key_hash = F.hash(*keys)
    return (
        facts.withColumn("key_hash", key_hash)
        .join(dimension.withColumn("key_hash", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )
