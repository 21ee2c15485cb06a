"""Reconstruct the change history that upserts, merges and full refreshes overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.running import with_preceding_aggregates, with_previous_row
from tillhouse.operators.slices import Slices
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.storage.lakehouse import ANALYTICS_SCHEMA, Lakehouse
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import replace_table

# A change in any of these columns creates a new version.
TRACKED_ORDER_COLUMNS = (
    "country",
    "created_at",
    "customer_id",
    "is_fraud_suspect",
    "order_status",
    "total_amount",
)
TRACKED_CUSTOMER_COLUMNS = ("tier", "country", "email")

_MIN_SEQ = -(2**63)


def classify_order_changes(events: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Classify each order event as an insert, update or replay.

    Each event is compared with the order's previous version, starting from the stored order, if any.
    """
    tracked_columns = TRACKED_ORDER_COLUMNS
    keyed = events.filter("order_id IS NOT NULL").select(
        "seq", "order_id", *tracked_columns
    )
    timeline = keyed.unionByName(
        stored_orders.select("order_id", *tracked_columns), allowMissingColumns=True
    )
    slices = Slices.plan(keyed, ["order_id"], F.coalesce("seq", F.lit(_MIN_SEQ)))
    lagged = with_previous_row(
        slices.assign(timeline), ["order_id"], ["seq"], tracked_columns
    )
    versions = lagged.filter("seq IS NOT NULL").withColumnRenamed("previous", "old")

    changed_columns = (
        F.when(F.expr(f"old IS NOT NULL AND NOT old.{name} <=> {name}"), name)
        for name in tracked_columns
    )
    action = first_match(
        {"insert": F.isnull("old"), "replay": F.col("changed_columns") == ""},
        otherwise="update",
    )
    return versions.withColumn(
        "changed_columns", F.concat_ws(",", *changed_columns)
    ).select(
        "seq",
        "order_id",
        action.alias("action"),
        "changed_columns",
        F.col("old.total_amount").alias("old_amount"),
        F.col("total_amount").alias("new_amount"),
    )


def customer_versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tier, country and email."""
    tracked_columns = TRACKED_CUSTOMER_COLUMNS
    key = ["customer_id"]
    keyed = records.filter("customer_id IS NOT NULL").select(
        *key, "seq", "loaded_at", *tracked_columns
    )
    slices = Slices.plan(keyed, key, F.col("seq"))
    is_unchanged = (
        F.col("previous").dropFields("seq").eqNullSafe(F.struct(*tracked_columns))
    )
    lagged = with_previous_row(slices.assign(keyed), key, ["seq"], tracked_columns)
    changes = slices.assign(checkpoint(lagged.filter(~is_unchanged).drop("previous")))
    indexed = with_preceding_aggregates(
        changes, key, ["seq"], before=(F.sum, F.lit(1))
    ).fillna({"before": 0})

    # Each change opens a new version and closes the previous one.
    opens_version = F.col("version_number") > F.col("before")
    version_numbers = F.explode(
        F.array("before", F.col("before") + 1).cast("array<int>")
    )
    version_attributes = F.struct(
        *tracked_columns, F.col("loaded_at").alias("valid_from")
    )
    return (
        indexed.withColumn("version_number", version_numbers)
        .filter("version_number > 0")
        .groupBy(*key, "version_number")
        .agg(
            F.max(F.when(opens_version, version_attributes)).alias("opening"),
            F.max(F.when(~opens_version, F.col("loaded_at"))).alias("valid_to"),
            F.bool_and(opens_version).alias("is_current"),
        )
        .select(*key, "version_number", "opening.*", "valid_to", "is_current")
    )


def rebuild_customer_history(lakehouse: Lakehouse, records: DataFrame) -> DataFrame:
    """Overwrite the customer history table and return it."""
    path = lakehouse.table_path(ANALYTICS_SCHEMA, "customer_history")
    return replace_table(customer_versions(records), path)


def price_changes(records: DataFrame) -> DataFrame:
    """Return the products added, removed or repriced between consecutive catalog loads."""
    # This unpartitioned window processes only one row per load, regardless of catalog size.
    load_window = Window.orderBy("load_id")
    loads = (
        records.select("load_id")
        .distinct()
        .withColumn("next_load", F.lead("load_id").over(load_window))
        .withColumn("is_first", F.row_number().over(load_window) == 1)
    )
    # Emit each record as the new value for its own load and the old value for the next, so that a
    # single aggregation both deduplicates within a load and pairs old and new prices.
    comparison_load_ids = F.array_compact(
        F.array(F.when(~F.col("is_first"), F.col("load_id")), "next_load")
    )
    is_new = F.col("load_id") == F.col("later_load")
    prices = F.struct("cost_price", "retail_price")
    price_pairs = (
        join_dimension(records.filter("product_id IS NOT NULL"), loads, "load_id")
        .withColumn("later_load", F.explode(comparison_load_ids))
        .groupBy("later_load", "product_id")
        .agg(
            F.max_by(prices, F.when(~is_new, F.col("seq"))).alias("old"),
            F.max_by(prices, F.when(is_new, F.col("seq"))).alias("new"),
        )
    )
    change_type = first_match(
        {"added": F.isnull("old"), "removed": F.isnull("new")}, otherwise="repriced"
    )
    return price_pairs.filter("NOT old <=> new").select(
        F.col("later_load").alias("load_id"),
        "product_id",
        change_type.alias("change_type"),
        F.col("old.cost_price").alias("old_cost"),
        F.col("new.cost_price").alias("new_cost"),
        F.col("old.retail_price").alias("old_retail"),
        F.col("new.retail_price").alias("new_retail"),
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the order backlog in `data_dir`, relative to its stored orders."""
    return classify_order_changes(
        *read_tables(spark, data_dir, "order_events", "raw_orders")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table for the customers in `data_dir`."""
    records = read_table(spark, data_dir, "api_customers")
    return rebuild_customer_history(Lakehouse.scratch(spark), records)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product changes for each catalog load in `data_dir`."""
    return price_changes(read_table(spark, data_dir, "api_products"))
