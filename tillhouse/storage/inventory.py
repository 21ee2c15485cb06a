"""Read-only listings and statistics for stored Parquet files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.schemas import empty_frame
from tillhouse.storage import files

OTHER_TABLE_LABEL = "other"


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each Parquet file's relative `name` and `length` without opening it."""
    if not files.exists(spark, root):
        return empty_frame(spark, {"name": "string", "length": "bigint"})
    listing = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    relative_path = F.substr("path", F.lit(len(files.qualify_path(spark, root)) + 2))
    return listing.select(relative_path.alias("name"), "length")


def get_file_stats_by_table(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the Parquet file count and total size for each LAYER/TABLE folder in a lake."""
    path_parts = F.split("name", "/")
    table_keys = (
        F.get(path_parts, 0).alias("layer"),
        F.get(path_parts, 1).alias("table_name"),
    )
    by_table = list_parquet_files(spark, lake_root).groupBy(*table_keys)
    return by_table.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )


def build_inventory(
    spark: SparkSession, lake_root: str, tables: Sequence[str]
) -> DataFrame:
    """Return file, byte and row counts per LAYER/TABLE in `tables`, plus the lake's file count.

    An extra `other` row aggregates all remaining files and has no row count. Missing tables report
    zero counts. Row counts come from Parquet footers.
    """
    file_stats = get_file_stats_by_table(spark, lake_root)
    folder = F.concat_ws("/", "layer", "table_name")
    sizes = file_stats.groupBy(
        F.when(folder.isin(*tables), folder)
        .otherwise(f"{OTHER_TABLE_LABEL}/{OTHER_TABLE_LABEL}")
        .alias("folder")
    ).agg(*(F.sum(name).alias(name) for name in ("file_count", "total_bytes")))

    def count_rows(table: str) -> DataFrame:
        df, path = spark.range(0), f"{lake_root}/{table}"
        if files.exists(spark, path):
            reader = spark.read.schema("unread boolean")
            df = reader.parquet(
                path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
            )
        return df.select(F.lit(table).alias("folder"), F.count("*").alias("row_count"))

    other_row = spark.range(1).select(
        F.lit(f"{OTHER_TABLE_LABEL}/{OTHER_TABLE_LABEL}"), F.lit(None)
    )
    row_counts = reduce(DataFrame.union, [*map(count_rows, tables), other_row])
    return row_counts.join(sizes, "folder", "left").select(
        F.substring_index("folder", "/", 1).alias("layer"),
        F.substring_index("folder", "/", -1).alias("table_name"),
        *(F.zeroifnull(name).alias(name) for name in ("file_count", "total_bytes")),
        "row_count",
        F.zeroifnull(file_stats.agg(F.sum("file_count")).scalar()).alias(
            "lake_file_count"
        ),
    )
