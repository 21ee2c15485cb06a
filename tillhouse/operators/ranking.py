"""Top-N ranking, overall and per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with `rank_number` as the first column.

    Each task keeps only its local top rows, so the global window ranks at most `n` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_number"), "*")


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order_by`, with `rank_number`.

    Spark plans this as a partial `WindowGroupLimit`: each task keeps only its local top rows per
    group before the shuffle, so no task receives an entire large group.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank_number", rank).filter(F.col("rank_number") <= n)
