"""Running aggregates that avoid sorting all rows of a key in one task.

A window partitioned by customer sends the entire history of a hot key, such as a shared account,
to one task. These operators work on slices of that history, which are processed independently.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.columns import ColumnOrName, as_column

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[str], Column], ColumnOrName]

_SPANS_PER_SLICE = 8


def with_preceding_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over all preceding rows with the same keys in `order_by` order.

    `sliced` must have a `slice` column, as added by `Slices.assign`, that is either non-decreasing
    along `order_by` or null for all rows of a key. Measures are null for each key's first row.
    """
    df = _with_carried_totals(sliced, keys, measures)
    return _drop_carried_rows(
        df.withColumns(
            _aggregate_preceding_rows(measures, _slice_window(keys, order_by))
        )
    )


def with_previous_row(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the prior row's `order_by` and `columns`, or null if none."""
    df = _with_carried_totals(
        sliced, keys, {"previous": (F.max, F.struct(*order_by, *columns))}
    )
    previous = F.lag("previous").over(_slice_window(keys, order_by))
    return _drop_carried_rows(df.withColumn("previous", previous))


def _with_carried_totals(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Add a carry-forward row to each slice with the totals of all preceding slices.

    Each slice is first aggregated to one row, so the per-key window processes only those rows.
    """
    df = sliced.withColumns(
        {name: as_column(value) for name, (_, value) in measures.items()}
    )
    carried_totals = (
        df.filter("slice IS NOT NULL")
        .groupBy(*keys, "slice")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumns(
            _aggregate_preceding_rows(
                measures, Window.partitionBy(*keys).orderBy("slice")
            )
        )
        .withColumn("is_carried", F.lit(True))
    )
    input_rows = df.withColumn("is_carried", F.lit(False))
    return input_rows.unionByName(carried_totals, allowMissingColumns=True)


def _slice_window(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy(F.desc("is_carried"), *order_by)


def _aggregate_preceding_rows(
    measures: Mapping[str, Measure], window: WindowSpec
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg_func(name).over(frame) for name, (agg_func, _) in measures.items()
    }


def _drop_carried_rows(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_carried").drop("slice", "is_carried")


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Replace `columns` with their rolling sums over the `span` ending at each row's time.

    Columns must be non-null exact numerics, and both window bounds are inclusive. Rows near the end
    of a time slice are replicated to the next one, so slices are independent. Each sum is the
    difference of two cumulative sums, because Spark would recompute a sliding frame for every row.
    """
    slice_duration = span * _SPANS_PER_SLICE
    row_slice = times.period_index(time_col, slice_duration)
    end_slice = times.period_index(F.col(time_col) + F.lit(span), slice_duration)
    window = Window.partitionBy(*keys, "slice").orderBy("position")
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = window.rangeBetween(
        Window.unboundedPreceding, -times.duration_micros(span) - 1
    )
    sums = {
        name: F.sum(name).over(cumulative_frame)
        - F.coalesce(F.sum(name).over(expired_frame), F.lit(0))
        for name in columns
    }
    return (
        df.withColumn("slice", F.explode(F.sequence(row_slice, end_slice)))
        .withColumn("position", times.epoch_micros(time_col))
        .withColumns(sums)
        .filter(F.col("slice") == row_slice)
        .drop("slice", "position")
    )
