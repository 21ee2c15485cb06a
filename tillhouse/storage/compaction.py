"""Compact the small files written by micro-batches without changing the table's data."""

from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import broadcast_if_small
from tillhouse.storage.commits import committing
from tillhouse.storage.inventory import list_parquet_files
from tillhouse.storage.table import Table

TARGET_FILE_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact small files and return the affected partitions.

    Files are merged until no two in a partition total less than half of `target_bytes`. Larger
    files are not read. Merged files are smaller than their combined inputs, so compaction may take
    several passes, each committed separately.
    """
    compacted_partitions = set()
    while table.has_folders() and (
        file_groups := _plan_compaction_groups(table, target_bytes)
    ):
        _merge(table, file_groups)
        compacted_partitions.update(
            names[0].rpartition("/")[0] for names in file_groups
        )
    if table.index:
        with committing(table.spark, table.path) as commit:
            table.index.compact(commit)
    return sorted(compacted_partitions)


def list_table_files(table: Table) -> DataFrame:
    """Return the `name`, `length` and partition `folder` of each file in a table."""
    folder = F.substring_index("name", "/", len(table.partitioning.columns))
    return list_parquet_files(table.spark, table.path).withColumn("folder", folder)


def _plan_compaction_groups(table: Table, target_bytes: int) -> list[list[str]]:
    """Bin-pack each partition's small files into groups of roughly `target_bytes`."""
    size_window = Window.partitionBy("folder").orderBy("length", "name")
    cumulative_bytes = F.sum("length").over(size_window)
    pair_bytes = F.col("length") + F.lead("length").over(size_window)
    file_groups = (
        list_table_files(table)
        .filter(F.col("length") < target_bytes / 2)
        .withColumn(
            "bundle", F.floor((cumulative_bytes - F.col("length")) / target_bytes)
        )
        .withColumn("pair_bytes", pair_bytes)
        .groupBy("folder", "bundle")
        .agg(
            F.collect_list("name").alias("names"),
            F.min("pair_bytes").alias("pair_bytes"),
        )
        .filter((F.col("pair_bytes") < target_bytes / 2) & (F.size("names") > 1))
    )
    return [row.names for row in file_groups.collect()]


def _merge(table: Table, file_groups: list[list[str]]) -> None:
    """Rewrite each file group as a single file, using one task per group."""
    group_by_file = {
        name: group_id for group_id, names in enumerate(file_groups) for name in names
    }
    plan = table.spark.createDataFrame(
        pa.table(
            {
                "name": list(group_by_file),
                "bundle": pa.array(group_by_file.values(), pa.int32()),
            }
        )
    )
    partition_columns = list(table.partitioning.columns)
    encoded_name = F.substring_index(
        "_metadata.file_path", "/", -len(partition_columns) - 1
    )
    name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit(quote("+")))).alias(
        "name"
    )
    df = table.read_paths(group_by_file).select(name, F.struct("*").alias("row"))
    repartitioned_df = df.join(broadcast_if_small(plan), "name").repartitionById(
        len(file_groups), "bundle"
    )
    output_df = table.partitioning.with_columns(repartitioned_df.select("row.*"))
    with committing(table.spark, table.path) as commit:
        commit.supersede(group_by_file)
        commit.write(output_df.write.partitionBy(*partition_columns))
