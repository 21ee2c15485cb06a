"""As-of joins that match each row to the nearest event in time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.operators.sizes import is_broadcastable
from tillhouse.operators.slices import Slices
from tillhouse.storage.scratch import checkpoint

_SLICES_PER_HOT_KEY = 4096


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    *,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Add a `match` struct with the latest event for the same keys at or before each row's time.

    With `forward`, match the earliest event at or after that time instead. `match` is null if there
    is no such event, or if it is outside the `within` tolerance. Ties on time are broken by the
    remaining event columns in order: a backward join takes the maximum, a forward join the minimum.

    Rows and events are unioned into one timeline per key, which is shuffled and sorted once. Each
    row is paired with at most one event, and a hot key's timeline is split across many tasks.
    Both inputs are read several times, so checkpoint them if they are expensive to compute.
    """
    agg_func, direction = (F.min, -1) if forward else (F.max, 1)
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    candidates = filter_not_null(events, *keys, event_time).select(
        *keys,
        (times.epoch_micros(event_time) * direction).alias("position"),
        F.struct(event_time, *payload_cols).alias("match"),
    )
    # Rows with a null time can take any position, since their match is discarded below.
    row_position = F.coalesce(times.epoch_micros(row_time) * direction, F.lit(0))
    probes = df.withColumns({"position": row_position, "is_probe": F.lit(True)})

    def build_timeline(events_df: DataFrame) -> DataFrame:
        return probes.unionByName(events_df, allowMissingColumns=True)

    def deduplicate_events(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*keys, "position").agg(
            agg_func("match").alias("match")
        )

    slices = Slices.plan(build_timeline(candidates), keys, F.col("position"))
    candidates = slices.reduce_crowds(candidates, deduplicate_events)
    # Salt only the probe rows: at a hot position the event sorts first, then probes in any order.
    salt = F.when(
        F.col("is_probe"), F.pmod(F.xxhash64(*df.columns), F.lit(_SLICES_PER_HOT_KEY))
    )
    sliced = slices.assign(
        build_timeline(candidates), spread=salt.otherwise(0) / _SLICES_PER_HOT_KEY
    )
    order_by = ["position", F.asc_nulls_first("is_probe")]
    matched = with_preceding_aggregates(
        sliced, keys, order_by, match=(agg_func, "match")
    )

    time_diff = F.abs(F.col(row_time) - F.col("match")[event_time])
    within_tolerance = (
        time_diff.isNotNull() if within is None else time_diff <= F.lit(within)
    )
    return matched.filter("is_probe").select(
        *df.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )


def with_value_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    row_time: str,
    change_time: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` as of each row's time for its key, or null before the first change.

    This is an as-of join for a history such as exchange rates, with one change per key and time.
    If the history's measured size is small enough, it is broadcast as validity intervals and `df`
    is not shuffled. Larger histories fall back to `as_of_join`.
    """
    changes = checkpoint(changes.select(key, change_time, value_col))
    if not is_broadcastable(changes):
        matched = as_of_join(df, changes, [key], row_time, change_time)
        return matched.select(*df.columns, f"match.{value_col}")
    valid_to = F.lead(change_time).over(Window.partitionBy(key).orderBy(change_time))
    intervals = changes.select(F.struct("*", valid_to.alias("until")).alias("held"))
    join_condition = f"""held.{key} = {key} AND held.{change_time} <= {row_time}
        AND (held.until IS NULL OR {row_time} < held.until)"""
    joined = df.join(F.broadcast(intervals), F.expr(join_condition), "left")
    return joined.select(*df.columns, f"held.{value_col}")
