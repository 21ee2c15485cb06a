"""Explicit schemas for the shop's feeds. No job infers a feed's schema from its data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import sql_string_literal

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Format a schema as a DDL struct type."""
    return f"struct<{to_ddl(schema)}>"


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema containing only the named fields, in the given order."""
    return {name: schema[name] for name in names}


def schema_with_defaults(schema: Schema, defaults: Mapping[str, str]) -> StructType:
    """Build a read schema that supplies defaults for string columns missing from a file.

    Defaults are stored in field metadata, as with `ALTER TABLE ... ADD COLUMN ... DEFAULT`.
    Nulls in files that do have the column stay null.
    """
    struct = StructType.fromDDL(to_ddl(schema))
    for name, value in defaults.items():
        struct[name].metadata = {"EXISTS_DEFAULT": sql_string_literal(value)}
    return struct


def read_with_defaults(
    spark: SparkSession, schema: Schema, defaults: Mapping[str, str], *paths: str
) -> DataFrame:
    """Read Parquet files using `schema_with_defaults`. Derived tables do not inherit defaults."""
    df = spark.read.schema(schema_with_defaults(schema, defaults)).parquet(*paths)
    for name, value in defaults.items():
        df = df.withMetadata(name, {"default": value})
    return df


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


# Placeholder strings that legacy loaders wrote for null values.
MISSING_TEXT = ("", "None")

# `seq` is a record's sequence number within its feed; higher values are more recent.
DELIVERY = {"seq": "bigint", "arrived_at": "timestamp_ntz"}
LOAD = {"seq": "bigint", "load_id": "bigint", "loaded_at": "timestamp_ntz"}

# The column missing from legacy order files, and its default value.
CATEGORY = "primary_category"
DEFAULT_CATEGORY = "General"

AMOUNTS = ("subtotal", "discount", "tax", "shipping", "total_amount")

ORDER = {
    "order_id": "string",
    "customer_id": "string",
    "item_count": "int",
    "primary_category": "string",
    **dict.fromkeys(AMOUNTS, "double"),
    "payment_method": "string",
    "currency": "string",
    "city": "string",
    "country": "string",
    "device": "string",
    "ip_address": "string",
    "is_fraud_suspect": "boolean",
    "fraud_reason": "string",
    "order_status": "string",
    "created_at": "timestamp_ntz",
}

LINE_ITEM = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "double",
    "quantity": "int",
    "line_total": "double",
}

ORDER_EVENT = {
    **DELIVERY,
    **ORDER,
    "line_items": f"array<{to_struct_ddl(LINE_ITEM)}>",
    "event_time": "timestamp_ntz",
}

# The raw lake stores the order timestamp as an ISO string.
LAKE_ORDER_SCHEMA = {**DELIVERY, **ORDER, "created_at": "string"}

TOPIC_MESSAGE_SCHEMA = {**DELIVERY, "message": "string"}

BUFFER_LINE_SCHEMA = {**DELIVERY, "file_name": "string", "raw_line": "string"}

CLICK_SCHEMA = {
    "event_id": "string",
    "session_id": "string",
    "customer_id": "string",
    "event_type": "string",
    "product_id": "string",
    "category": "string",
    "page_url": "string",
    "duration_seconds": "int",
    "device": "string",
    "country": "string",
    "event_time": "timestamp_ntz",
}

# Click event types that jobs handle explicitly.
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"

CUSTOMER_PROFILE_SCHEMA = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "country": "string",
    "tier": "string",
    "loyalty_points": "int",
}

PREFERENCES_SCHEMA = {
    "preferred_category": "string",
    "newsletter_subscribed": "boolean",
    "preferred_currency": "string",
}

API_CUSTOMER_SCHEMA = {
    **LOAD,
    **CUSTOMER_PROFILE_SCHEMA,
    "preferences": to_struct_ddl(PREFERENCES_SCHEMA),
    "registered_at": "string",
    "extra_json": "string",
}

PRODUCT_SCHEMA = {
    "product_id": "string",
    "name": "string",
    "category": "string",
    "cost_price": "double",
    "retail_price": "double",
    "stock_quantity": "int",
    "supplier": "string",
}

API_PRODUCT_SCHEMA = {**LOAD, **PRODUCT_SCHEMA}

API_EXCHANGE_RATE_SCHEMA = {
    "load_id": "bigint",
    "base_currency": "string",
    "target_currency": "string",
    "rate": "double",
    "updated_at": "string",
}
