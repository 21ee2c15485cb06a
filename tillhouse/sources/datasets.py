"""Read the shop's tables and captured feeds from a data folder, each stored as NAME.parquet.

NAME.parquet may be one file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas
from tillhouse.storage import files

TABLES = {
    "raw_orders": schemas.ORDER,
    "lake_orders": schemas.LAKE_ORDER_SCHEMA,
    "order_events": schemas.ORDER_EVENT,
    "order_topic": schemas.TOPIC_MESSAGE_SCHEMA,
    "event_topic": schemas.TOPIC_MESSAGE_SCHEMA,
    "stream_buffer": schemas.BUFFER_LINE_SCHEMA,
    "click_events": schemas.CLICK_SCHEMA,
    "api_customers": schemas.API_CUSTOMER_SCHEMA,
    "api_products": schemas.API_PRODUCT_SCHEMA,
    "api_exchange_rates": schemas.API_EXCHANGE_RATE_SCHEMA,
}

# Limits reprocessing after a stream restart, and the data volume per key in a micro-batch.
BYTES_PER_BATCH = 64 << 30

# By default, a file stream skips files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raw orders predating the category get the default."""
    path = table_path(data_dir, name)
    files.require(spark, path)
    defaults = (
        {schemas.CATEGORY: schemas.DEFAULT_CATEGORY} if name == "raw_orders" else {}
    )
    return schemas.read_with_defaults(spark, TABLES[name], defaults, path)


def read_lake_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lake orders as stored, omitting the category column if no file contains it."""
    orders = read_table(spark, data_dir, "lake_orders")
    has_category = has_column(
        spark, table_path(data_dir, "lake_orders"), schemas.CATEGORY
    )
    return orders if has_category else orders.drop(schemas.CATEGORY)


def has_column(spark: SparkSession, path: str, column: str) -> bool:
    """Return whether any Parquet file has `column`. Read all footers only if the first lacks it."""
    return any(
        column in spark.read.option("mergeSchema", merge_schema).parquet(path).columns
        for merge_schema in (False, True)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, reporting all missing tables in a single error."""
    files.require(spark, *(table_path(data_dir, name) for name in names))
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, oldest file first, including files added later.

    If `bytes_per_batch` is None, each micro-batch processes all pending files.
    """
    files.require(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(schemas.to_ddl(TABLES[name])).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A file stream rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's file or folder."""
    return f"{data_dir}/{name}.parquet"
