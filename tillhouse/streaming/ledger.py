"""Exact streaming results for arbitrarily late data, without keeping state on executors.

Without a watermark, Spark's state store would hold every row ever seen, and losing an executor
would mean reloading its state. Instead, distinct events are written to a ledger, a Parquet table
partitioned by event time, and each batch reads back only the range around its own events.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.sizes import broadcast_if_small
from tillhouse.session import cached, run_concurrently
from tillhouse.storage import files
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table
from tillhouse.streaming.runner import StreamJob, for_each_batch


def build_recompute_job(
    lakehouse: Lakehouse,
    events: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    target: Table,
    scope: Sequence[str],
    reach_hours: int,
) -> StreamJob:
    """Build a job that keeps `target` equal to `compute` applied to all distinct `events`.

    `events` is a stream with a `happened_at` column. Events may contribute to the same result only
    if they match on the `scope` columns and their clock hours are at most `reach_hours` apart.
    Results at the boundary of the range read back can be incomplete, so the merge policy of
    `target` must keep the row that was computed from more events.
    """
    ledger = _ledger_table(lakehouse, target.name, events, "happened_at")

    def process_batch(batch: DataFrame, _: int) -> None:
        is_first_batch = not ledger.has_folders()
        ledger.insert_new(batch.distinct())
        stored_events = (
            ledger.read()
            if is_first_batch
            else _read_facts_in_range(batch, ledger, scope, reach_hours)
        )
        target.upsert(compute(stored_events))

    return for_each_batch(lakehouse, target.name, events, process_batch)


def build_incremental_merge_job(
    lakehouse: Lakehouse,
    events: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    target: Table,
    id_col: str,
    time_col: str,
) -> StreamJob:
    """Build a job that merges each distinct event into `target` exactly once.

    Use this for results that span too much time to recompute. Events have the same columns as
    `target`, and `merge` reduces such rows to one per key. Merging is not idempotent, so each batch
    stages its merged rows before modifying any table, and a retry reuses the staged rows.
    """
    spark = lakehouse.spark
    key_cols = list(target.key)
    ledger = _ledger_table(
        lakehouse, target.name, events.select(id_col, time_col), time_col
    )
    changes_path = f"{lakehouse.checkpoint_path(target.name)}/changes"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        marker_path = f"{changes_path}/_batch_{batch_id}"
        with cached(batch.distinct()) as deduplicated:
            if not files.exists(spark, marker_path):
                existing = target.find(deduplicated.select(key_cols).distinct())
                merged = merge(ledger.unseen(deduplicated).unionByName(existing))
                merged.write.mode("overwrite").parquet(changes_path)
                files.create_folder(spark, marker_path)
            changes = spark.read.schema(events.schema).parquet(changes_path)
            run_concurrently(
                spark,
                lambda: ledger.insert_new(deduplicated),
                lambda: target.upsert(changes),
            )

    return for_each_batch(lakehouse, target.name, events, process_batch)


def _ledger_table(
    lakehouse: Lakehouse, name: str, events: DataFrame, time_col: str
) -> Table:
    return Table(
        lakehouse.spark,
        lakehouse.lake_path("ledger", name),
        dict(events.dtypes),
        key=events.columns,
        partitioning=lakehouse.layout.dated(time_col),
    )


def _read_facts_in_range(
    batch: DataFrame, ledger: Table, scope: Sequence[str], reach_hours: int
) -> DataFrame:
    """Read ledger events within `reach_hours` clock hours of a batch event with the same `scope`.

    Partitions outside that range are pruned without being listed.
    """
    hour = times.hour_start("happened_at")
    join_key = F.xxhash64(*scope, hour).alias("cell")
    offsets = range(-reach_hours, reach_hours + 1)
    hours = F.explode(
        F.array(*(hour + F.lit(times.HOUR * offset) for offset in offsets))
    )
    affected_hours = checkpoint(
        batch.select(*scope, hours.alias("happened_at")).distinct()
    )
    stored_events = ledger.read_folders(
        ledger.partitioning.folders_of(affected_hours)
    ).select("*", join_key)
    affected_keys = broadcast_if_small(affected_hours.select(join_key))
    return join_dimension(stored_events, affected_keys, "cell", how="left_semi").drop(
        "cell"
    )
