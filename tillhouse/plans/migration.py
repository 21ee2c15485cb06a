"""Backfill the default category for orders stored before the column was added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import CATEGORY, DEFAULT_CATEGORY, schema_with_defaults
from tillhouse.storage import commits, files

_MISSING_COLUMN_SENTINEL = "<this file predates the column>"


def with_default_category(orders: DataFrame) -> DataFrame:
    """Apply the default category where the value is null or the column is missing."""
    if CATEGORY not in orders.columns:
        return orders.withColumn(CATEGORY, F.lit(DEFAULT_CATEGORY))
    return orders.fillna({CATEGORY: DEFAULT_CATEGORY})


def migrate_orders(spark: SparkSession, path: str) -> DataFrame:
    """Migrate the order files under `path` to one schema; return the rows with `was_migrated`.

    Columns are matched by name. Rows from files without the category column get the default; rows
    from newer files keep their value, even if null. Only legacy files are rewritten, and they stay
    in place until their replacements are fully written. Rerunning on a migrated table is a no-op.
    """
    commits.finish(spark, path)
    files.require(spark, path)
    partition_cols = _get_partition_columns(spark, path)
    schema = _merge_schemas(spark, path, partition_cols)
    is_legacy = F.col(CATEGORY).eqNullSafe(_MISSING_COLUMN_SENTINEL)
    path_col = "_metadata.file_path"

    def read_orders(*paths: str) -> DataFrame:
        return spark.read.schema(schema).option("basePath", path).parquet(*paths)

    legacy_files = (
        read_orders(path).filter(is_legacy).select(path_col).distinct().collect()
    )
    rel_paths = [
        files.get_path_suffix(uri, len(partition_cols) + 1) for (uri,) in legacy_files
    ]
    with commits.committing(spark, path) as commit:
        if rel_paths:
            legacy_rows = read_orders(
                *(f"{path}/{files.escape_glob(name)}" for name in rel_paths)
            )
            migrated = legacy_rows.withColumn(CATEGORY, F.lit(DEFAULT_CATEGORY))
            commit.supersede(rel_paths)
            commit.write(migrated.write.partitionBy(*partition_cols))
    new_files = {target.rpartition("/")[2] for _, target in commit.coming}
    orders = read_orders(path).withColumn(
        "was_migrated", F.col("_metadata.file_name").isin(*new_files)
    )
    return orders.withMetadata(CATEGORY, {"default": DEFAULT_CATEGORY})


def _merge_schemas(
    spark: SparkSession, path: str, partition_cols: list[str]
) -> StructType:
    """Merge all file schemas, with a sentinel default for files that lack the category column."""
    merged = spark.read.option("mergeSchema", True).parquet(path).schema
    if CATEGORY not in merged.names:
        merged.add(CATEGORY, "string")
    sentinel = schema_with_defaults(
        {CATEGORY: "string"}, {CATEGORY: _MISSING_COLUMN_SENTINEL}
    )
    merged[CATEGORY].metadata = sentinel[CATEGORY].metadata
    for name in partition_cols:
        # Partition type inference would read month=01 as 1, changing the directory name on write.
        merged[name].dataType = sentinel[CATEGORY].dataType
    return merged


def _get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer a table's partition columns from its Hive-style name=value directories."""
    names = files.list_children(spark, path)
    if not names or "=" not in names[0]:
        return []
    return [
        names[0].partition("=")[0],
        *_get_partition_columns(spark, f"{path}/{names[0]}"),
    ]
