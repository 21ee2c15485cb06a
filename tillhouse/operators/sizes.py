"""Broadcast based on measured size, for derived tables whose size Spark greatly overestimates.

Adaptive query execution also finds the actual size, but only after shuffling the large side.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_UNITS = ("", "k", "m", "g", "t", "p")
_BYTES_PER_FIELD = 16


def total_bytes(*columns: str) -> Column:
    """Return an aggregate expression estimating the in-memory size of non-nested `columns`."""
    lengths = (f"coalesce(octet_length(string({name})), 0)" for name in columns)
    return F.expr(
        f"coalesce(sum({' + '.join(lengths)} + {_BYTES_PER_FIELD * len(columns)}), 0)"
    )


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether `size_in_bytes` is within the session's broadcast threshold."""
    threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY).lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold).groups()
    return size_in_bytes <= int(number) * 1024 ** _UNITS.index(unit)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` fits in a broadcast. This scans `df`, so checkpoint or cache it first."""
    return fits_broadcast(df.sparkSession, df.agg(total_bytes(*df.columns)).first()[0])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df) else df
