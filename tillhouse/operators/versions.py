"""Deduplicate records to one version per key.

Each task deduplicates locally before the shuffle, so a key with millions of versions shuffles only
one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.ranking import top_n_per_group


def latest(rows: DataFrame, key: str) -> DataFrame:
    """Return the full row with the highest `seq` for each non-null key."""
    return _first_per_key(rows, key, F.desc("seq"))


def earliest(rows: DataFrame, key: str) -> DataFrame:
    """Return the full row with the lowest `seq` for each non-null key."""
    return _first_per_key(rows, key, F.asc("seq"))


def get_latest_with_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName = "seq",
    **measures: Column
) -> DataFrame:
    """Return the row with the highest `order_by` per `keys` group, plus the group's aggregates.

    Spark cannot prune the columns of this row, so select only the required ones first.
    """
    payload = F.struct(
        *(name for name in rows.columns if name not in (*keys, *measures))
    )
    aggregated = rows.groupBy(*keys).agg(
        F.max_by(payload, order_by).alias("version"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return aggregated.select(*keys, "version.*", *measures)


def _first_per_key(rows: DataFrame, key: str, order_by: Column) -> DataFrame:
    return top_n_per_group(filter_not_null(rows, key), key, 1, order_by).drop(
        "rank_number"
    )
