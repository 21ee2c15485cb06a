"""Range partitioning with fixed bounds, for global sorts and prefix sums across partitions.

Spark's built-in range partitioning resamples its bounds for every job. Here they are sampled once
and embedded in the plan. Bounds affect only load balancing, not results. A range holds up to about
twice the average row count or byte size, and the number of ranges scales with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.frames import get_shuffle_partitions

_SAMPLES_PER_RANGE = 64
_MAX_RANGES = 1 << 16
_RANGE_BYTES = 128 << 20

# Approximate size, during a sort, of a row with a few key and numeric columns.
_NARROW_ROW_BYTES = 128


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    top_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(1)) + 0.5).cast("int")

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            acc
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)


@dataclass(frozen=True)
class Ranges:
    """`count` range partitions of roughly equal size, separated by `bounds`."""

    bounds: Column
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, position: Column, payload: Column | int = 0
    ) -> "Ranges":
        """Compute range bounds for the sort key struct `position` from a sample of bounded size.

        `payload` is the byte size of a row's wide columns. Sampling weights rows and bytes equally.
        """
        row_bytes = F.lit(payload).cast("long") + _NARROW_ROW_BYTES
        total_rows, total_bytes = rows.agg(
            F.count("*"), F.zeroifnull(F.sum(row_bytes))
        ).first()
        target_ranges = min(
            max(get_shuffle_partitions(rows), total_bytes // _RANGE_BYTES), _MAX_RANGES
        )
        sample_weight = (1 / max(total_rows, 1) + row_bytes / max(total_bytes, 1)) / 2
        samples = rows.select(
            position.alias("position"), sample_weight.alias("share")
        ).filter(F.rand(0) < F.col("share") * target_ranges * _SAMPLES_PER_RANGE)
        bounds = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, index: (index > 0) & (index % _SAMPLES_PER_RANGE == 0),
        )
        bounds_json, num_bounds = samples.agg(F.to_json(bounds), F.size(bounds)).first()
        bounds_literal = F.from_json(
            F.lit(bounds_json), ArrayType(samples.schema["position"].dataType)
        )
        return cls(F.sort_array(bounds_literal), num_bounds + 1)

    def number(self, position: Column) -> Column:
        """Return the zero-based partition id for the sort key `position`."""
        return count_at_most(self.bounds, position)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    payload: Column | int = 0,
) -> DataFrame:
    """Add column `name` with the sum of `amount` over preceding rows in the same `by` group.

    A large group spans many ranges, each sorted by its own task. Only the group crossing a range's
    lower bound needs a carry-over sum, so the broadcast has at most one row per range. `rows` is
    evaluated more than once and must be deterministic. Nulls sort first. For wide rows, pass their
    size in bytes as `payload`.
    """
    sort_key = F.struct(*by, *order_by)
    ranges = Ranges.of(rows, sort_key, payload)
    rows_with_range = rows.withColumn("range", ranges.number(sort_key))
    join_key = F.struct("range", *by).alias("part")

    preceding_ranges = _preceding_rows_window(by, ["range"])
    range_offsets = (
        rows_with_range.groupBy("range", *by)
        .agg(F.sum(amount).alias("total"))
        .select(join_key, F.sum("total").over(preceding_ranges).alias("carried"))
        .dropna()
    )
    local_prefix_sum = F.sum(amount).over(
        _preceding_rows_window(["range", *by], order_by)
    )
    return (
        rows_with_range.repartitionById(ranges.count, "range")
        .select("*", join_key, local_prefix_sum.alias(name))
        .join(F.broadcast(range_offsets), "part", "left")
        .withColumn(name, F.zeroifnull(name) + F.zeroifnull("carried"))
        .drop("part", "range", "carried")
    )


def _preceding_rows_window(by: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
