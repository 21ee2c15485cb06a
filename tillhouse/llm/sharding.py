"""Shuffle rows uniformly into shards with equal row counts.

Based on Gustedt, "Efficient sampling of random permutations" (2008). Under a uniform permutation,
the row counts sent from partitions to shards follow a multivariate hypergeometric distribution.
Each partition permutes its rows, samples its own row of that communication matrix, and assigns rows
to shards accordingly. After one exchange, each shard permutes the rows it received. Tasks share
only the seed and one count per partition, so the matrix need not fit on a single machine.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tillhouse.llm.frames import numbered
from tillhouse.llm.ordering import with_exclusive_prefix_sum

# `serial` holds the partition id, followed by this many bits for the position in the partition.
_POSITION_BITS = 33

# NumPy's hypergeometric sampler only supports populations below this size.
_MAX_HYPERGEOMETRIC_POPULATION = 10**9


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a contiguous `slot` within that shard, both zero-based.

    Shard row counts differ by at most one. Assignment ignores row values, so nulls, ties and
    duplicates are shuffled like any other row. Existing `shard` or `slot` columns are replaced. The
    result is deterministic for a given seed and input partitioning. Each shard is sorted by a
    number of tasks that scales with its size in bytes, rather than by a single task.
    """
    if shards < 1:
        raise ValueError(f"need at least one shard, not {shards}")
    permuted = (
        rows.select(F.struct("*").alias("row"))
        .withColumn("lot", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("lot")
        .select("row", _approx_row_bytes(F.col("row"), rows.schema).alias("payload"))
    )
    numbered_rows = numbered(permuted, "permuted-rows")
    with_shards = numbered_rows.withColumns(
        {
            "shard": _target_shard(numbered_rows, shards, seed),
            "lot": F.xxhash64(F.lit(seed), F.lit("arrival"), "serial"),
        }
    )
    with_slots = with_exclusive_prefix_sum(
        with_shards,
        "slot",
        F.lit(1),
        ["lot", "serial"],
        by=["shard"],
        payload=F.col("payload"),
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return with_slots.select(output_row.alias("row")).select("row.*")


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the `assign_shards` output to a new directory `path` as Parquet partitioned by `shard`.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_rows = assign_shards(rows, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def sample_shard_counts(
    partition_sizes: Sequence[int], partition_id: int, shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows `partition_id` sends to each shard, given each partition's row count.

    Shard capacities are split between two halves of the partitions, then recursively within the
    half containing `partition_id`. Each split has its own seed, so all partitions sample from the
    same matrix.
    """
    base_size, remainder = divmod(int(np.sum(partition_sizes)), shards)
    capacities = base_size + (np.arange(shards) < remainder)
    start = 0
    end = len(partition_sizes)
    while end - start > 1:
        mid = (start + end) // 2
        left_counts = _sample_hypergeometric(
            np.random.default_rng([seed, start, end]),
            capacities,
            np.sum(partition_sizes[start:mid]),
        )
        if partition_id < mid:
            capacities, end = left_counts, mid
        else:
            capacities, start = capacities - left_counts, mid
    return capacities


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement, given per-category counts in `population`.

    A population too large for NumPy is split by assigning each item to a random half. Exhausting
    the first half before sampling from the second keeps every subset equally likely.
    """
    if population.sum() < _MAX_HYPERGEOMETRIC_POPULATION:
        return rng.multivariate_hypergeometric(population, sample_size)
    first_half = rng.binomial(population, 0.5)
    if sample_size <= first_half.sum():
        return _sample_hypergeometric(rng, first_half, sample_size)
    return first_half + _sample_hypergeometric(
        rng, population - first_half, sample_size - first_half.sum()
    )


def _approx_row_bytes(row: Column, schema: StructType) -> Column:
    """Estimate a row's size in bytes, measuring binary fields directly and the rest as strings."""
    size = F.lit(0).cast("long")
    for field in schema:
        value = row[field.name]
        serialised = (
            value if isinstance(field.dataType, BinaryType) else value.cast("string")
        )
        size += F.zeroifnull(F.octet_length(serialised))
    return size


def _target_shard(numbered_rows: DataFrame, shards: int, seed: int) -> Column:
    """Map each `serial` to a shard. Each partition fills shards in order, using its sampled counts."""
    counts = dict(
        numbered_rows.groupBy(F.shiftright("serial", _POSITION_BITS)).count().collect()
    )
    partition_sizes = [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=0) + 1)
    ]
    sizes_bc = numbered_rows.sparkSession.sparkContext.broadcast(
        np.array(partition_sizes, np.int64)
    )

    def compute_shard_ids(serials: pa.Array) -> pa.Array:
        partition_ids, positions = np.divmod(serials.to_numpy(), 1 << _POSITION_BITS)
        shard_ids = np.empty(len(serials), np.int32)
        for partition_id in np.unique(partition_ids):
            ends = sample_shard_counts(
                sizes_bc.value, partition_id, shards, seed
            ).cumsum()
            mask = partition_ids == partition_id
            shard_ids[mask] = ends.searchsorted(positions[mask], "right")
        return pa.array(shard_ids)

    return F.arrow_udf(compute_shard_ids, "int")("serial")
