"""Schema evolution: promote fields that the customer API added over time to typed columns.

Fields outside the declared schema arrive as a JSON object in `extra_json`. Each leaf field is
flattened into a column named after its key path, with a type inferred from all historical values.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.functions.documents import json_type, with_json_document
from tillhouse.plans.ingest import current_customers
from tillhouse.sources.datasets import read_table
from tillhouse.storage.lakehouse import RAW_SCHEMA, Lakehouse
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import replace_table

PATH_SEPARATOR = "__"

# Caps schema growth when a producer uses ids as JSON keys. Less frequent fields overflow into a map.
MAX_TYPED_COLUMNS = 10_000
OTHER_FIELDS = "other_fields"

_OBJECT = "map<string, variant>"
_JSON_KINDS_BY_TYPE = {
    "boolean": ["boolean"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
}


def extract_leaf_values(records: DataFrame) -> DataFrame:
    """Return one row per record and non-null leaf, with `column_name`, `kind` and a string `value`.

    Nested objects are flattened one level at a time. Arrays are treated as leaves.
    """
    with_extra_json = records.filter(
        "customer_id IS NOT NULL AND extra_json IS NOT NULL"
    )
    objects = with_json_document(with_extra_json, "extra_json", _OBJECT).select(
        "seq", "load_id", F.lit("").alias("prefix"), "document"
    )
    leaves_by_level = []
    while not leaves_by_level or not objects.isEmpty():
        fields = checkpoint(
            objects.select("*", F.explode("document")).select(
                "seq",
                "load_id",
                F.concat("prefix", "key").alias("column_name"),
                json_type("value", whole_numbers_as="integer").alias("kind"),
                "value",
            )
        )
        leaves_by_level.append(fields.filter("kind NOT IN ('object', 'null')"))
        objects = fields.filter("kind = 'object'").select(
            "seq",
            "load_id",
            F.concat("column_name", F.lit(PATH_SEPARATOR)).alias("prefix"),
            F.col("value").cast(_OBJECT).alias("document"),
        )
    return reduce(DataFrame.union, leaves_by_level).withColumn(
        "value", F.col("value").cast("string")
    )


def infer_columns(leaves: DataFrame, customers: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each added column, and compute its usage statistics."""
    current = customers.select("seq", F.lit(True).alias("is_current"))
    fits_type = {
        name: F.bool_and(F.col("kind").isin(kinds))
        for name, kinds in _JSON_KINDS_BY_TYPE.items()
    }
    return (
        leaves.join(current, "seq", "left")
        .groupBy("column_name")
        .agg(
            first_match(fits_type, otherwise="string").alias("data_type"),
            F.min("load_id").alias("first_load_id"),
            F.count_distinct("seq").alias("records"),
            F.count_distinct(F.when(F.col("is_current"), F.col("seq"))).alias(
                "current_customers"
            ),
            F.expr("bool_or(try_cast(value AS bigint) IS NULL)").alias(
                "exceeds_bigint"
            ),
        )
    )


def widen_customers(
    customers: DataFrame,
    leaves: DataFrame,
    added_schema: Mapping[str, str],
    has_overflow: bool = False,
) -> DataFrame:
    """Add the `added_schema` columns to `customers`, with nulls where a record lacks the field.

    Name collisions are resolved by appending underscores, and are case-insensitive as in Spark.
    With `has_overflow`, all remaining leaf fields are stored as strings in the `OTHER_FIELDS` map.
    """
    field_maps = (
        leaves.groupBy("seq", "column_name")
        .agg(F.max("value").alias("value"))
        .groupBy("seq")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias(
                "added"
            )
        )
    )
    base_columns = [name for name in customers.columns if name != "extra_json"]
    used_names = {name.lower() for name in base_columns}
    added_columns = []
    if has_overflow:
        used_names.add(OTHER_FIELDS)
        overflow_map = F.map_filter(
            "added", lambda field, _: ~field.isin(*added_schema)
        )
        added_columns.append(overflow_map.alias(OTHER_FIELDS))
    for field, data_type in sorted(added_schema.items()):
        name = field or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        added_columns.append(F.col("added")[field].cast(data_type).alias(name))
    return customers.join(field_maps, "seq", "left").select(
        *base_columns, *added_columns
    )


def evolve_customers(
    lakehouse: Lakehouse, records: DataFrame, max_columns: int = MAX_TYPED_COLUMNS
) -> DataFrame:
    """Write merged customers and their added fields to `customers_wide`; return the field metadata.

    The `max_columns` most frequent fields become typed columns. Integers that overflow a bigint
    are stored as decimals to preserve precision.
    """
    leaves = extract_leaf_values(records)
    customers = current_customers(records)
    column_stats = replace_table(
        infer_columns(leaves, customers),
        lakehouse.table_path(RAW_SCHEMA, "customer_added_columns"),
    )
    stored_type = (
        "if(data_type = 'bigint' AND exceeds_bigint, 'decimal(38,0)', data_type)"
    )
    by_frequency = column_stats.orderBy(F.desc("records"), "column_name")
    fields = by_frequency.selectExpr("column_name", stored_type).take(max_columns + 1)
    wide = widen_customers(
        customers, leaves, dict(fields[:max_columns]), len(fields) > max_columns
    )
    replace_table(wide, lakehouse.table_path(RAW_SCHEMA, "customers_wide"))
    return column_stats.drop("exceeds_bigint")


def customers_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the customer schema of `data_dir` in a scratch lakehouse and list the added columns."""
    records = read_table(spark, data_dir, "api_customers")
    return evolve_customers(Lakehouse.scratch(spark), records)
