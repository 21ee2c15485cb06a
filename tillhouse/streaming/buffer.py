"""Consume the buffer: ingest orders, clicks and rejected records together, then archive the files.

Each batch takes the next files in name order and records them in a manifest before writing any
data. An interrupted batch is therefore retried with the same files and offsets, and its keyed
writes are idempotent. A line's offset is the number of lines consumed before it, regardless of
batch size.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import landing
from tillhouse.quality.feeds import quarantine_lines
from tillhouse.session import run_concurrently
from tillhouse.sources import messages
from tillhouse.sources.buffer import FILES_PER_PASS, BufferFolder, restore_buffer
from tillhouse.sources.datasets import read_tables
from tillhouse.storage import files
from tillhouse.storage.commits import Commit, committing
from tillhouse.storage.lakehouse import LIVE_SCHEMA, Lakehouse
from tillhouse.storage.table import Table
from tillhouse.streaming.clicks import click_lake, land_clicks
from tillhouse.streaming.runner import StreamJob, for_each_batch

_LINE_COUNT_COLUMNS = (
    "line_count",
    "blank_lines",
    "quarantined_lines",
    "order_lines",
    "event_lines",
)
_PENDING_BATCH_FILE = "open_pass.json"


def consumed_files_table(lakehouse: Lakehouse) -> Table:
    """Return the table of consumed files, with batch start offsets and line counts by type."""
    id_fields = {"first_seq": "bigint", "file_path": "string", "file_name": "string"}
    return Table(
        lakehouse.spark,
        lakehouse.table_path(LIVE_SCHEMA, "retired_buffer_files"),
        {
            **id_fields,
            "arrived_at": "timestamp_ntz",
            **dict.fromkeys(_LINE_COUNT_COLUMNS, "bigint"),
        },
        key=(*id_fields, "arrived_at"),
        partitioning=lakehouse.layout.dated("arrived_at"),
    )


def consume_buffer(lakehouse: Lakehouse, buffer: BufferFolder) -> None:
    """Ingest all pending files. Each file is archived only after all its writes succeed."""
    files.require(lakehouse.spark, buffer.path)
    while True:
        with committing(lakehouse.spark, lakehouse.checkpoint_path("buffer")) as commit:
            if not _process_next_batch(lakehouse, buffer, commit):
                return


def build_buffer_ingestion_job(lakehouse: Lakehouse, buffer: BufferFolder) -> StreamJob:
    """Build a job that consumes the buffer on every trigger."""
    trigger_stream = lakehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return for_each_batch(
        lakehouse,
        "buffer_ticks",
        trigger_stream,
        lambda *_: consume_buffer(lakehouse, buffer),
    )


def reconcile_line_counts(lakehouse: Lakehouse, buffer: BufferFolder) -> DataFrame:
    """Return each consumed file's line counts by outcome, and whether it is still buffered."""
    spark = lakehouse.spark
    by_file = consumed_files_table(lakehouse).read().groupBy("file_name")
    click_counts = (
        click_lake(lakehouse)
        .read()
        .groupBy("file_name")
        .agg(F.count("*").alias("stored"))
    )
    pending_counts = (
        buffer.read(spark, buffer.waiting(spark)).groupBy("file_name").count()
    )
    return (
        by_file.agg(*(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS))
        .join(click_counts, "file_name", "left")
        .join(pending_counts, "file_name", "left")
        .select(
            *(
                "file_name",
                "line_count",
                "blank_lines",
                "quarantined_lines",
                "order_lines",
            ),
            F.zeroifnull("stored").alias("click_lines"),
            (F.col("event_lines") - F.zeroifnull("stored")).alias("repeated_clicks"),
            F.isnotnull("count").alias("still_buffered"),
        )
    )


def _process_next_batch(
    lakehouse: Lakehouse, buffer: BufferFolder, commit: Commit
) -> bool:
    """Ingest the next files, if any. `commit` atomically archives them and advances the offset."""
    spark = lakehouse.spark
    manifest_path = f"{commit.path}/{_PENDING_BATCH_FILE}"
    if not files.exists(spark, manifest_path):
        if not (pending_files := buffer.waiting(spark)):
            return False
        files.write_text(
            spark, manifest_path, json.dumps(pending_files[: buffer.files_per_pass])
        )
    file_names = json.loads(files.read_text(spark, manifest_path))
    offset_files = files.glob_paths(spark, commit.path, "[0-9]*")
    first_seq = max(map(int, offset_files), default=0)

    line_count = _ingest_files(lakehouse, buffer, file_names, first_seq)
    archive_dir = f"{buffer.archive}/{first_seq}-{commit.name}"
    commit.going += [
        (f"{buffer.path}/{name}", f"{archive_dir}/{name}") for name in file_names
    ]
    if line_count:
        commit.coming.append((manifest_path, f"{commit.path}/{first_seq + line_count}"))
    commit.supersede(offset_files if line_count else [_PENDING_BATCH_FILE])
    return True


def _ingest_files(
    lakehouse: Lakehouse,
    buffer: BufferFolder,
    file_names: Sequence[str],
    first_seq: int,
) -> int:
    """Decode the files once, write each record type to its tables, and return the line count."""
    lines = buffer.read(lakehouse.spark, file_names, first_seq)
    classified_lines = messages.decode_buffer(
        lines, *messages.RECORD_TYPES, keep_blank=True
    )
    with messages.decoded_once(classified_lines, landing.BUFFER) as decoded:
        is_order, is_event = (
            F.col("record_type") == record_type for record_type in messages.RECORD_TYPES
        )
        is_accepted = F.isnull("reason")
        file_stats = decoded.groupBy("file_path", "file_name").agg(
            F.lit(first_seq).cast("bigint").alias("first_seq"),
            F.max("arrived_at").alias("arrived_at"),
            F.count("*").alias("line_count"),
            F.count_if(is_accepted & F.isnull("record_type")).alias("blank_lines"),
            F.count("reason").alias("quarantined_lines"),
            F.count_if(is_accepted & is_order).alias("order_lines"),
            F.count_if(is_accepted & is_event).alias("event_lines"),
        )
        deliveries = messages.parse_accepted_orders(decoded.filter(is_order))
        return run_concurrently(
            lakehouse.spark,
            decoded.count,
            lambda: landing.land_orders(lakehouse, deliveries, landing.BUFFER),
            lambda: land_clicks(lakehouse, decoded.filter(is_event), landing.BUFFER),
            lambda: quarantine_lines(lakehouse, decoded),
            lambda: consumed_files_table(lakehouse).insert_new(file_stats),
        )[0]


def _setup_and_consume_buffer(
    spark: SparkSession, data_dir: str, files_per_pass: int
) -> tuple[Lakehouse, BufferFolder]:
    orders, lines = read_tables(spark, data_dir, "raw_orders", "stream_buffer")
    lakehouse = Lakehouse.scratch(spark)
    buffer, _ = run_concurrently(
        spark,
        lambda: restore_buffer(lines, lakehouse.buffer_path, files_per_pass),
        lambda: landing.import_orders(lakehouse, orders),
    )
    consume_buffer(lakehouse, buffer)
    return lakehouse, buffer


def land_buffer_orders(
    spark: SparkSession, data_dir: str, files_per_pass: int = FILES_PER_PASS
) -> DataFrame:
    """Consume the buffer in `data_dir` into a copy of its orders and return the result."""
    return landing.read_stored_orders(
        _setup_and_consume_buffer(spark, data_dir, files_per_pass)[0]
    )


def drain_buffer(
    spark: SparkSession, data_dir: str, files_per_pass: int = FILES_PER_PASS
) -> DataFrame:
    """Consume the buffer in `data_dir` and return the reconciled line counts for each file."""
    return reconcile_line_counts(
        *_setup_and_consume_buffer(spark, data_dir, files_per_pass)
    )
