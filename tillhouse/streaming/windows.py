"""Count distinct events in one-hour event-time windows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import MergePolicy, Table
from tillhouse.streaming.ledger import build_recompute_job
from tillhouse.streaming.runner import StreamJob, build_upsert_job


def monotonic_merge_policy(*count_cols: str) -> MergePolicy:
    """Return a policy for monotonic counts that keeps the stored row unless a count increased."""
    return MergePolicy(" AND ".join(f"old.{name} >= new.{name}" for name in count_cols))


@dataclass(frozen=True)
class HourlyWindowAggregation:
    """An aggregation by the `group` column over one-hour windows that start every `slide`.

    `count` receives the distinct events grouped by `group` and window. The window bounds are added
    to its result as the column named by `start` and as `window_end`.
    """

    group: str
    count: Callable[[GroupedData], DataFrame]
    start: str = "hour_start"
    slide: timedelta = times.HOUR

    def job(
        self,
        lakehouse: Lakehouse,
        events: DataFrame,
        table: Table,
        retention: str | None = None,
    ) -> StreamJob:
        """Build a job that keeps `table` up to date from `events`, including open windows.

        `events` is a stream with a `happened_at` column. Events that match on all other columns are
        counted once per window, however late they arrive. If `retention` is set, such as "7 days",
        counting uses Spark's state store instead of the ledger, which lowers latency. A watermark
        then closes windows that trail the latest event time by that duration, and late rows for
        those windows are dropped.
        """
        truncated = events.withColumn(
            "happened_at", times.truncate_time("happened_at", self.slide)
        )
        if retention:
            counts = self._counted(
                _with_event_time(truncated).withWatermark("instant", retention)
            )
            return build_upsert_job(
                lakehouse, f"{table.name}_watermarked", counts, table
            )
        return build_recompute_job(
            lakehouse,
            truncated,
            lambda stored_events: self._counted(_with_event_time(stored_events)),
            table,
            scope=[self.group],
            reach_hours=1 if self.slide < times.HOUR else 0,
        )

    def _counted(self, events: DataFrame) -> DataFrame:
        window = F.window("instant", "1 hour", f"{self.slide.seconds} seconds")
        windowed = events.withColumn("window", window).drop("instant", "happened_at")
        # Stored events are already deduplicated per slide, which is enough unless windows overlap.
        if events.isStreaming or self.slide < times.HOUR:
            windowed = windowed.dropDuplicates()
        return self.count(windowed.groupBy(self.group, "window")).withColumns(
            {
                self.start: times.from_instant("window.start"),
                "window_end": times.from_instant("window.end"),
            }
        )


def _with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("instant", times.to_instant("happened_at"))
