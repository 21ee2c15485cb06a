"""Date-based and hash-based table partitioning schemes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month")
BUCKETS = 64


@dataclass(frozen=True)
class Partitioning:
    """Partition columns, each derived from the `source` column as a non-null string.

    `key_buckets` is the bucket count of the table's key index, if it needs one.
    """

    source: str
    columns: Mapping[str, str]
    key_buckets: int = BUCKETS

    def with_columns(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in self.columns.items()}
        )

    def folder(self) -> Column:
        """Return an expression for each row's partition path, relative to the table root."""
        path_segments = ", ".join(
            f"concat('{name}=', {sql})" for name, sql in self.columns.items()
        )
        return F.expr(f"concat_ws('/', {path_segments})")

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `rows`: at most one per date or bucket."""
        return sorted(
            partition
            for (partition,) in rows.select(self.folder()).distinct().collect()
        )


def partition_by_date(column: str) -> Partitioning:
    """Partition by zero-padded year=/month=/day=, the layout used by the lake."""
    date_formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    return Partitioning(
        column,
        {
            name: f"date_format(date({column}), '{fmt}')"
            for name, fmt in date_formats.items()
        },
    )


def partition_by_period(column: str, period: str) -> Partitioning:
    """Partition by day, week or month. Null timestamps go to the `unknown` partition."""
    period_start = (
        f"date({column})" if period == "day" else f"trunc(date({column}), '{period}')"
    )
    return Partitioning(
        column, {f"{column}_{period}": f"coalesce(string({period_start}), 'unknown')"}
    )


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash rows evenly into `num_buckets` partitions, for updates that do not cluster by date."""
    bucket_expr = f"string(pmod(xxhash64({column}), {num_buckets}))"
    return Partitioning(column, {f"bucket_of_{num_buckets}": bucket_expr})


@dataclass(frozen=True)
class PartitionLayout:
    """Partition granularity of mutable warehouse tables. Updates rewrite whole partitions."""

    period: str = "day"
    buckets: int = BUCKETS

    def __post_init__(self) -> None:
        if self.period not in PERIODS or self.buckets < 1:
            raise ValueError(
                f"need a period out of {PERIODS} and at least one bucket: {self}"
            )

    def dated(self, column: str) -> Partitioning:
        """Partition by a time column, truncated to the configured period."""
        return replace(
            partition_by_period(column, self.period), key_buckets=self.buckets
        )

    def by_arrival(self) -> Partitioning:
        """Partition raw lake tables by arrival date, regardless of the configured period."""
        return replace(partition_by_date("arrived_at"), key_buckets=self.buckets)

    def hashed(self, column: str) -> Partitioning:
        """Partition by the hash of a key column."""
        return partition_by_hash(column, self.buckets)
