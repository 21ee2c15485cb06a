"""Assign sequence numbers to text file lines, which Spark reads in blocks in arbitrary order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension

# Metadata columns that readers must select alongside the text for `number_lines`.
BLOCK_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")


def number_lines(lines: DataFrame, first: int) -> DataFrame:
    """Add `seq`, starting at `first` and ordered by file path and position, regardless of splits.

    `lines` must come directly from a file scan, so that row IDs are consecutive within each block.
    Only the per-block counts then need sorting. Spark warns about the unpartitioned window, but it
    contains just one row per block.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = lines.withColumn("row_id", F.monotonically_increasing_id())
    lines_before = F.sum("lines").over(Window.orderBy(*block_keys)) - F.col("lines")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_row_id"))
        .select(
            *block_keys, (lines_before + first - F.col("first_row_id")).alias("shift")
        )
    )
    numbered = join_dimension(lines, offsets, *block_keys).withColumn(
        "seq", F.col("row_id") + F.col("shift")
    )
    return numbered.drop("file_block_start", "row_id", "shift")
