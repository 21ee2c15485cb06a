"""Run streaming jobs, either continuously or until all available data is processed.

A stream's offsets and state are stored in its checkpoint directory, and a batch is committed only
after its writes finish. An interrupted batch is therefore retried, so every sink is idempotent.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import Table

# A stream writer with its sink and checkpoint configured, but no trigger yet.
StreamJob = DataStreamWriter

ROWS_PER_STEP = 200_000_000


def for_each_batch(
    lakehouse: Lakehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that passes each micro-batch and its ID to `write_batch`.

    `write_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", lakehouse.checkpoint_path(name))


def build_upsert_job(
    lakehouse: Lakehouse, name: str, aggregates: DataFrame, table: Table
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into `table`, including groups not yet final.

    A merge reads its input several times, so the updated groups are staged to Parquet first. State
    is then updated only once per batch, and the merge can use adaptive query execution, which Spark
    disables in stateful streams.
    """
    changes_path = f"{lakehouse.checkpoint_path(name)}/changes"

    def upsert_batch(changes: DataFrame, _: int) -> None:
        if table.has_folders():
            changes.write.mode("overwrite").parquet(changes_path)
            changes = lakehouse.spark.read.schema(changes.schema).parquet(changes_path)
        table.upsert(changes)

    return for_each_batch(lakehouse, name, aggregates, upsert_batch, "update")


def split_batch_by_seq(
    batch: DataFrame, rows_per_step: int = ROWS_PER_STEP
) -> Iterator[DataFrame]:
    """Split a batch into ascending `seq` ranges, for jobs that must process rows in that order.

    Spark picks up files by modification time, not by content. Such jobs therefore read all pending
    files as one batch and process it in these bounded chunks.
    """
    num_chunks = -(-batch.count() // rows_per_step)
    bounds = []
    if num_chunks > 1:
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        bounds = batch.agg(
            F.percentile_approx("seq", quantiles, 100 * num_chunks)
        ).first()[0]
    for lower, upper in pairwise([None, *sorted(set(bounds)), None]):
        chunk = batch if lower is None else batch.filter(F.col("seq") > lower)
        yield chunk if upper is None else chunk.filter(F.col("seq") <= upper)


def start(job: StreamJob, interval: str | None = None) -> StreamingQuery:
    """Start a job that triggers every `interval`, or with `availableNow` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return job.trigger(**trigger).start()


def run_until_caught_up(job: StreamJob) -> None:
    """Process all data available since the last checkpoint, then stop."""
    query = start(job)
    try:
        query.awaitTermination()
    finally:
        query.stop()
