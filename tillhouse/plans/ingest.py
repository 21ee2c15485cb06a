"""Ingest the shop's three API resources into the raw schema.

Customers are merged by key, the product catalog is replaced by its latest load, and exchange
rates are appended. Every load is idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import parse_iso
from tillhouse.operators.versions import latest
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.storage.lakehouse import RAW_SCHEMA, Lakehouse
from tillhouse.storage.table import HIGHEST_SEQ_WINS, Table

CUSTOMER_SCHEMA = {
    **schemas.CUSTOMER_PROFILE_SCHEMA,
    **{
        f"preferences__{name}": data_type
        for name, data_type in schemas.PREFERENCES_SCHEMA.items()
    },
    "registered_at": "timestamp_ntz",
    "load_id": "bigint",
}
STORED_CUSTOMER_SCHEMA = {**CUSTOMER_SCHEMA, "seq": "bigint", "extra_json": "string"}
STORED_PRODUCT_SCHEMA = {**schemas.PRODUCT_SCHEMA, "load_id": "bigint"}


def customer_table(lakehouse: Lakehouse) -> Table:
    """Return the table holding the latest record for each customer."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(RAW_SCHEMA, "customers"),
        STORED_CUSTOMER_SCHEMA,
        key=("customer_id",),
        partitioning=lakehouse.layout.hashed("customer_id"),
        precedence=HIGHEST_SEQ_WINS,
    )


def product_table(lakehouse: Lakehouse) -> Table:
    """Return the table holding the current product catalog."""
    return Table(
        lakehouse.spark,
        lakehouse.table_path(RAW_SCHEMA, "products"),
        STORED_PRODUCT_SCHEMA,
        key=("product_id",),
        partitioning=lakehouse.layout.hashed("product_id"),
    )


def rate_table(lakehouse: Lakehouse) -> Table:
    """Return the table of all loaded quotes. It keeps the raw timestamp to detect retried loads."""
    quote_schema = {**schemas.API_EXCHANGE_RATE_SCHEMA, "updated_at": "timestamp_ntz"}
    return Table(
        lakehouse.spark,
        lakehouse.table_path(RAW_SCHEMA, "exchange_rates"),
        {**quote_schema, "updated_at_text": "string"},
        key=("load_id", "base_currency", "target_currency", "rate", "updated_at_text"),
        partitioning=lakehouse.layout.hashed("load_id"),
    )


def current_customers(records: DataFrame) -> DataFrame:
    """Return the latest API record for each customer, flattened and typed."""
    fields = {
        f"preferences__{name}": F.col("preferences")[name]
        for name in schemas.PREFERENCES_SCHEMA
    }
    latest_records = latest(records.withColumns(fields), "customer_id")
    typed = latest_records.withColumn("registered_at", parse_iso("registered_at"))
    return typed.selectExpr(*STORED_CUSTOMER_SCHEMA)


def current_catalog(records: DataFrame) -> DataFrame:
    """Return the latest load's products. Each load is a full snapshot, so older ones are ignored."""
    latest_load = records.filter(
        F.col("load_id") == records.agg(F.max("load_id")).scalar()
    )
    return latest(latest_load, "product_id").select(*STORED_PRODUCT_SCHEMA)


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop exact duplicate quotes, which come from retried loads, and parse `updated_at`."""
    deduplicated = quotes.distinct().withColumn("updated_at_text", F.col("updated_at"))
    return deduplicated.withColumn("updated_at", parse_iso("updated_at"))


def merge_customers(table: Table, records: DataFrame) -> None:
    """Upsert customer records by key. Customers missing from a load are retained."""
    table.upsert(current_customers(records))


def replace_products(table: Table, records: DataFrame) -> None:
    """Overwrite the catalog with the latest load in `records`, unless a newer one is stored."""
    incoming_load_id = records.agg(F.max("load_id")).first()[0]
    if table.exists():
        stored_load_id = table.read().agg(F.max("load_id")).first()[0]
        if incoming_load_id is None or (
            stored_load_id is not None and incoming_load_id < stored_load_id
        ):
            return
    table.replace(current_catalog(records))


def append_rates(table: Table, quotes: DataFrame) -> None:
    """Append the quotes that are not stored yet."""
    table.insert_new(deduplicate_quotes(quotes))


@dataclass(frozen=True)
class Resource:
    """An API resource with its target table and write disposition."""

    name: str
    disposition: str
    schema: schemas.Schema
    key: str | None
    table: Callable[[Lakehouse], Table]
    write: Callable[[Table, DataFrame], None]

    def load(self, lakehouse: Lakehouse, records: DataFrame) -> DataFrame:
        """Write `records`, quarantine malformed and null-key rows, and return the table."""
        table, writes = self.table(lakehouse), []
        if "broken" in records.columns:
            malformed_rows = records.filter("broken IS NOT NULL").select("broken.*")
            writes.append(
                partial(self.broken_lines(lakehouse).insert_new, malformed_rows)
            )
            records = records.filter("broken IS NULL").drop("broken")
        writes.append(partial(self.write, table, records))
        if self.key:
            missing_key_rows = records.filter(F.isnull(self.key)).withColumn(
                "reason", F.lit("no_key")
            )
            quarantine = lakehouse.quarantine(self.name, self.schema, time="loaded_at")
            writes.append(partial(quarantine.insert_new, missing_key_rows))
        lakehouse.create_schema(RAW_SCHEMA)
        run_concurrently(lakehouse.spark, *writes)
        return table.read()

    def broken_lines(self, lakehouse: Lakehouse) -> Table:
        """Return the quarantine table for raw dump lines that are not valid JSON objects."""
        line_schema = {**schemas.LOAD, "raw_line": "string"}
        return lakehouse.quarantine(f"{self.name}_lines", line_schema, time="loaded_at")

    def describe_load(self, records: DataFrame, stored: DataFrame) -> DataFrame:
        """Return a one-row summary of the rows read, rejected and stored."""
        is_rejected = F.isnull(self.key) if self.key else F.lit(False)
        if "broken" in records.columns:
            is_rejected |= F.isnotnull("broken")
        input_stats = records.agg(
            F.count_distinct("load_id").alias("loads"),
            F.max("load_id").alias("last_load_id"),
            F.count("*").alias("rows_read"),
            F.count_if(is_rejected).alias("rows_rejected"),
        )
        return input_stats.select(
            F.lit(self.name).alias("table_name"),
            F.lit(self.disposition).alias("disposition"),
            "*",
            stored.agg(F.count("*")).scalar().alias("rows_stored"),
        )


CUSTOMERS = Resource(
    "customers",
    "merge",
    schemas.API_CUSTOMER_SCHEMA,
    "customer_id",
    customer_table,
    merge_customers,
)
PRODUCTS = Resource(
    "products",
    "replace",
    schemas.API_PRODUCT_SCHEMA,
    "product_id",
    product_table,
    replace_products,
)
EXCHANGE_RATES = Resource(
    "exchange_rates",
    "append",
    schemas.API_EXCHANGE_RATE_SCHEMA,
    None,
    rate_table,
    append_rates,
)
RESOURCES = (CUSTOMERS, PRODUCTS, EXCHANGE_RATES)


def ingest(lakehouse: Lakehouse, records: Mapping[str, DataFrame]) -> DataFrame:
    """Load `records`, keyed by resource name, and return one summary row per table."""

    def load(resource: Resource) -> DataFrame:
        resource_records = records[resource.name]
        return resource.describe_load(
            resource_records, resource.load(lakehouse, resource_records)
        )

    reports = run_concurrently(
        lakehouse.spark, *(partial(load, resource) for resource in RESOURCES)
    )
    return reduce(DataFrame.union, reports)


def read_api_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the API records in `data_dir`, keyed by resource name."""
    names = [resource.name for resource in RESOURCES]
    return dict(
        zip(names, read_tables(spark, data_dir, *(f"api_{name}" for name in names)))
    )


def ingest_api_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API records in `data_dir` into a scratch lakehouse and summarize each table."""
    return ingest(Lakehouse.scratch(spark), read_api_records(spark, data_dir))


def customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after ingesting all loads in `data_dir`."""
    records = read_table(spark, data_dir, "api_customers")
    return CUSTOMERS.load(Lakehouse.scratch(spark), records).select(*CUSTOMER_SCHEMA)


def products_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after ingesting all loads in `data_dir`."""
    records = read_table(spark, data_dir, "api_products")
    return PRODUCTS.load(Lakehouse.scratch(spark), records)


def exchange_rates_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate table after ingesting all loads in `data_dir`."""
    quotes = read_table(spark, data_dir, "api_exchange_rates")
    return EXCHANGE_RATES.load(Lakehouse.scratch(spark), quotes).drop("updated_at_text")
