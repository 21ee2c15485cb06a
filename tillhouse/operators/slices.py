"""Range-partition the rows of hot keys into slices that separate tasks can sort.

As in Spark's own range partitioning, boundaries come from a fixed-size random sample. Sampling only
affects load balancing: every row is processed, and any choice of boundaries gives the same result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_SLICE = 32
_SLICES_PER_CORE = 8
_MAX_SLICES = 16_384

# Boundaries are compared as doubles, which distinguish consecutive integers only below this value.
_MAX_SAFE_INTEGER = 2**53 - 1


@dataclass(frozen=True)
class Slices:
    """Slice boundaries along `position` (a non-null bigint) and the key hashes they apply to.

    `crowds` holds the hot positions: values frequent enough to fill an entire slice, such as the
    timestamp of a row that was delivered a million times.
    """

    keys: Sequence[str]
    position: Column
    hot_keys: Sequence[int] = ()
    cuts: Sequence[int] = ()
    crowds: Sequence[int] = ()

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], position: Column) -> "Slices":
        """Plan evenly sized slices for keys large enough to fill one. Scans a few columns twice."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        sample_size = _SAMPLES_PER_SLICE * min(_SLICES_PER_CORE * cores, _MAX_SLICES)
        fraction = sample_size / max(df.count(), sample_size)
        samples = df.sample(fraction, seed=0).select(_hash(keys), position).collect()

        hot_keys = _find_hot_values([key for key, _ in samples])
        positions = sorted(pos for key, pos in samples if key in hot_keys)
        hot_positions = {
            pos for pos in _find_hot_values(positions) if abs(pos) < _MAX_SAFE_INTEGER
        }
        boundaries = {
            *positions[::_SAMPLES_PER_SLICE],
            *hot_positions,
            *(pos + 1 for pos in hot_positions),
        }
        return cls(
            keys, position, sorted(hot_keys), sorted(boundaries), sorted(hot_positions)
        )

    def assign(self, df: DataFrame, spread: Column | None = None) -> DataFrame:
        """Add a `slice` column that increases with position for hot keys and is null otherwise.

        `spread` is a salt in [0, 1) that further splits hot positions, if their row order allows.
        """
        if not self.hot_keys:
            return df.withColumn("slice", F.lit(None).cast("double"))
        splits = sorted({float("-inf"), *map(float, self.cuts), float("inf")})
        bucketed = Bucketizer(
            splits=splits, inputCol="at", outputCol="slice"
        ).transform(df.withColumn("at", self.position))
        slice_id = F.col("slice")
        if spread is not None and self.crowds:
            slice_id += F.when(self._in_crowd(), spread).otherwise(0)
        is_hot = _hash(self.keys).isin(*self.hot_keys)
        return bucketed.withColumn("slice", F.when(is_hot, slice_id)).drop("at")

    def reduce_crowds(
        self, df: DataFrame, reducer: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate rows at hot positions with `reducer`; pass other rows through unshuffled."""
        if not self.crowds:
            return df
        return df.filter(~self._in_crowd()).unionByName(
            reducer(df.filter(self._in_crowd()))
        )

    def _in_crowd(self) -> Column:
        return self.position.isin(*self.crowds)


def _hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _find_hot_values(samples: Sequence[int]) -> set[int]:
    return {
        value
        for value, count in Counter(samples).items()
        if count >= _SAMPLES_PER_SLICE
    }
