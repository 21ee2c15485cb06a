"""Data quality audits of stored orders. Each returns its findings; no rows means no issues."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.columns import first_match
from tillhouse.operators.filters import filter_not_null
from tillhouse.plans.lake import get_latest_deliveries
from tillhouse.plans.staging import stage_orders
from tillhouse.quality.checks import find_duplicate_values
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import DELIVERY, ORDER

# The producer's conventions for IDs, order statuses and fraud reasons.
ORDER_ID_FORMAT = r"\AORD-[0-9A-F]{10}\z"
CUSTOMER_ID_FORMAT = r"\ACUST-[0-9]+\z"
SUSPECT_STATUS = "FLAGGED"
REGULAR_STATUSES = ("COMPLETED", "PROCESSING")
FRAUD_REASONS = ("ABNORMAL_HIGH_AMOUNT", "VELOCITY_BURST", "RISKY_GEOLOCATION")

BUSINESS_KEYS = {
    "raw_orders": "order_id",
    "lake_orders": "order_id",
    "order_events": "order_id",
    "click_events": "event_id",
}

RECONCILED_COLUMNS = (
    "customer_id",
    "country",
    "total_amount",
    "is_fraud_suspect",
    "order_status",
)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, blank strings and literal "None" strings per column in a single scan."""
    data_types = dict(df.dtypes)

    def build_profile_sql(name: str) -> str:
        string_expr = name if data_types[name] == "string" else "string(NULL)"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            count_if(trim({string_expr}) = '') AS blank_count,
            count_if({string_expr} = 'None') AS none_count)"""

    profiles = df.selectExpr(
        f"array({', '.join(map(build_profile_sql, columns))}) AS profiles"
    )
    return profiles.select(F.inline("profiles"))


def find_nonpositive_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose total, rounded to cents, is zero or negative."""
    staged = stage_orders(orders)
    return staged.filter("total_amount_usd <= 0").select("order_id", "total_amount_usd")


def find_orphan_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyers with no customer record, whose spend the customer dimension excludes."""
    buyers = (
        stage_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            money.total_or_zero("total_amount_usd").alias("lost_spend_usd"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    return buyers.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def find_convention_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with the offending value."""
    is_suspect = F.col("is_fraud_suspect")
    status = F.col("order_status")
    reason = F.col("fraud_reason")
    is_valid_status = F.when(is_suspect, status == SUSPECT_STATUS).otherwise(
        status.isin(*REGULAR_STATUSES)
    )
    is_valid_reason = F.when(is_suspect, reason.isin(*FRAUD_REASONS)).otherwise(
        reason.isNull() | (reason == "")
    )
    rules = {
        "order_id_format": ("order_id", F.col("order_id").rlike(ORDER_ID_FORMAT)),
        "customer_id_format": (
            "customer_id",
            F.col("customer_id").rlike(CUSTOMER_ID_FORMAT),
        ),
        "status_matches_flag": ("order_status", is_valid_status),
        "reason_matches_flag": ("fraud_reason", is_valid_reason),
    }
    rule_results = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.col(column).alias("found_value"),
            check.alias("holds"),
        )
        for name, (column, check) in rules.items()
    )
    evaluated = orders.select("order_id", F.inline(F.array(*rule_results)))
    return evaluated.filter("holds IS NOT TRUE").drop("holds")


def reconcile_lake_and_warehouse(
    lake_orders: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return orders that are missing from the lake or the warehouse, or differ between them."""
    values = F.struct(*RECONCILED_COLUMNS)
    metadata_cols = [
        name for name in (*DELIVERY, "feed") if name in lake_orders.columns
    ]
    valid_rows = filter_not_null(lake_orders, "order_id")
    lake = get_latest_deliveries(
        valid_rows.select("order_id", *metadata_cols, values.alias("lake"))
    )
    warehouse = orders.select("order_id", values.alias("warehouse"))
    finding = first_match(
        {"lake_only": F.isnull("warehouse"), "warehouse_only": F.isnull("lake")},
        otherwise="differs",
    )
    return (
        lake.join(warehouse, "order_id", "full")
        .filter("NOT lake <=> warehouse")
        .select(
            "order_id",
            finding.alias("finding"),
            F.col("lake.total_amount").alias("lake_amount"),
            F.col("warehouse.total_amount").alias("warehouse_amount"),
            F.coalesce("versions", F.lit(0)).alias("lake_rows"),
        )
    )


def _union_table_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    labeled = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in findings.items()
    )
    return reduce(DataFrame.union, labeled)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the order and click tables in `data_dir`."""
    duplicates = {
        name: find_duplicate_values(read_table(spark, data_dir, name), key)
        for name, key in BUSINESS_KEYS.items()
    }
    return _union_table_findings(duplicates).toDF(
        "table_name", "key_value", "occurrences"
    )


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each order column of the warehouse and lake in `data_dir`."""
    profiles = {
        name: count_missing_values(read_table(spark, data_dir, name), list(ORDER))
        for name in ("raw_orders", "lake_orders")
    }
    return _union_table_findings(profiles)


def dq_nonpositive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in `data_dir` with a zero or negative total."""
    return find_nonpositive_orders(read_table(spark, data_dir, "raw_orders"))


def dq_orphan_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers in `data_dir` with no customer record."""
    return find_orphan_buyers(
        *read_tables(spark, data_dir, "raw_orders", "api_customers")
    )


def dq_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in `data_dir` that violate the producer's conventions."""
    return find_convention_violations(read_table(spark, data_dir, "raw_orders"))


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order discrepancies between the lake and warehouse in `data_dir`."""
    return reconcile_lake_and_warehouse(
        *read_tables(spark, data_dir, "lake_orders", "raw_orders")
    )
