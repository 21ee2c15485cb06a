"""The gold layer: daily sales, category sales and customer segments.

The nightly batch reads deduplicated orders from the warehouse. The lake batch reads the raw files,
including duplicate deliveries, and does not depend on the warehouse. Amounts are summed before
rounding, and revenue is the total paid, including tax and shipping.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.plans import rfm
from tillhouse.plans.lake import import_lake, rebuild_silver
from tillhouse.plans.landing import order_lake
from tillhouse.plans.migration import with_default_category
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import has_column, read_lake_orders, read_table
from tillhouse.sources.schemas import CATEGORY
from tillhouse.storage.inventory import build_inventory
from tillhouse.storage.lakehouse import MAIN_SCHEMA, Lakehouse
from tillhouse.storage.table import replace_table


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, discounts and suspected fraud by day and country."""
    return orders.groupBy(
        times.to_utc_date("created_at").alias("order_date"), "country"
    ).agg(
        F.count("order_id").alias("total_orders"),
        money.total("total_amount").alias("gross_revenue"),
        money.mean("total_amount").alias("avg_order_value"),
        money.total("discount").alias("total_discounts"),
        F.count_if("is_fraud_suspect").alias("fraud_count"),
    )


def sales_by(orders: DataFrame, group_column: str) -> DataFrame:
    """Aggregate order count, revenue and average basket value by `group_column`."""
    return orders.groupBy(group_column).agg(
        F.count("order_id").alias("total_orders"),
        money.total("total_amount").alias("total_revenue"),
        money.mean("total_amount").alias("avg_basket"),
    )


def category_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by category. Uncategorized orders fall back to the default category."""
    return sales_by(with_default_category(orders), CATEGORY).withColumnRenamed(
        CATEGORY, "category"
    )


def customer_segments(orders: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Assign RFM segments using the nightly thresholds, with `calculated_at` set to the run time."""
    segments = rfm.segment_buyers(orders, rfm.GOLD_SEGMENTS, "total_amount")
    return segments.withColumn(
        "calculated_at", times.time_literal(run_time or times.utc_now())
    )


@dataclass(frozen=True)
class GoldTable:
    """A nightly batch table, with the columns summed for its order and revenue control totals."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    orders_column: str
    revenue_column: str

    def rebuild(self, lakehouse: Lakehouse, orders: DataFrame) -> DataFrame:
        """Overwrite the warehouse table and its lake export, and return the table."""
        table = replace_table(
            self.compute(orders), lakehouse.table_path(MAIN_SCHEMA, self.name)
        )
        replace_table(table, lakehouse.lake_path("gold", self.name))
        return table

    def measure(self, lakehouse: Lakehouse, table: DataFrame) -> DataFrame:
        """Return one row of control totals computed from the written files."""
        export_path = lakehouse.lake_path("gold", self.name)
        export = lakehouse.spark.read.schema(table.schema).parquet(export_path)
        totals = table.agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(self.orders_column), F.lit(0)).alias("orders"),
            money.total_or_zero(self.revenue_column).alias("revenue"),
        )
        exported_rows = export.agg(F.count("*")).scalar().alias("exported_rows")
        return totals.select(
            F.lit(self.name).alias("table_name"),
            "row_count",
            exported_rows,
            "orders",
            "revenue",
        )


DAILY_SALES = GoldTable(
    "gold_daily_sales", daily_sales, "total_orders", "gross_revenue"
)
CATEGORY_SALES = GoldTable(
    "gold_category_sales", category_sales, "total_orders", "total_revenue"
)
CUSTOMER_RFM = GoldTable(
    "gold_customer_rfm", customer_segments, "frequency", "monetary_value"
)
GOLD_TABLES = (DAILY_SALES, CATEGORY_SALES, CUSTOMER_RFM)


def rebuild_gold(lakehouse: Lakehouse, orders: DataFrame) -> DataFrame:
    """Run the nightly batch: overwrite all gold tables and exports, and return control totals."""

    def rebuild_table(table: GoldTable) -> DataFrame:
        return table.measure(lakehouse, table.rebuild(lakehouse, orders))

    reports = run_concurrently(
        lakehouse.spark, *(partial(rebuild_table, table) for table in GOLD_TABLES)
    )
    return reduce(DataFrame.union, reports)


def rebuild_gold_from_lake(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Run the lake batch: overwrite three gold tables from the raw files, and return them by name.

    If all lake files predate the category column, category sales are grouped by country instead.
    """
    lake = order_lake(lakehouse)
    orders = lake.require().withColumn("created_at", times.parse_iso("created_at"))
    segments = rfm.segment_buyers(orders, rfm.LAKE_SEGMENTS, "total_amount")
    daily = daily_sales(orders).withColumnRenamed("fraud_count", "fraud_suspect_count")
    has_category = not lake.has_folders() or has_column(
        lakehouse.spark, lake.path, CATEGORY
    )
    tables = {
        "fct_daily_sales": daily,
        "fct_category_sales": sales_by(orders, CATEGORY if has_category else "country"),
        "fct_customer_rfm": segments.withColumnRenamed("monetary_value", "monetary"),
    }
    writes = (
        partial(replace_table, df, lakehouse.lake_path("gold", name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(lakehouse.spark, *writes)))


# Tables in the lake's raw, silver and gold layers.
LAKE_TABLES = (
    "raw/orders",
    "silver/orders",
    "gold/fct_daily_sales",
    "gold/fct_category_sales",
    "gold/fct_customer_rfm",
)

# Common column names used to union the lake batch's tables into one report.
_REPORT_COLUMN_ALIASES = {
    **dict.fromkeys(("country", CATEGORY, "customer_id"), "group_key"),
    "frequency": "total_orders",
    **dict.fromkeys(("gross_revenue", "total_revenue", "monetary"), "revenue"),
    **dict.fromkeys(("avg_order_value", "avg_basket"), "avg_value"),
}


def build_gold_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake batch on the lake orders in `data_dir` and union its three tables."""
    lakehouse = Lakehouse.scratch(spark)
    import_lake(lakehouse, read_lake_orders(spark, data_dir))
    reports = (
        table.withColumnsRenamed(_REPORT_COLUMN_ALIASES).select(
            F.lit(name).alias("gold_table"), "*"
        )
        for name, table in rebuild_gold_from_lake(lakehouse).items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw, silver and gold layers from `data_dir` and return their file inventory."""
    lakehouse = Lakehouse.scratch(spark)
    raw = import_lake(lakehouse, read_lake_orders(spark, data_dir))
    run_concurrently(
        spark,
        lambda: rebuild_silver(lakehouse, raw.read()),
        lambda: rebuild_gold_from_lake(lakehouse),
    )
    return build_inventory(spark, lakehouse.lake_root, LAKE_TABLES)


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch on the orders in `data_dir` and return its control totals."""
    orders = read_table(spark, data_dir, "raw_orders")
    return rebuild_gold(Lakehouse.scratch(spark), orders)


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold daily sales for `data_dir`, sorted by date and then revenue, both descending."""
    table = _rebuild_from_folder(DAILY_SALES, spark, data_dir)
    return table.orderBy(F.desc("order_date"), F.desc("gross_revenue"))


def gold_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold category sales for `data_dir`, sorted by revenue descending."""
    return _rebuild_from_folder(CATEGORY_SALES, spark, data_dir).orderBy(
        F.desc("total_revenue")
    )


def gold_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold customer RFM segments for `data_dir`."""
    return _rebuild_from_folder(CUSTOMER_RFM, spark, data_dir)


def _rebuild_from_folder(
    table: GoldTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    orders = read_table(spark, data_dir, "raw_orders")
    return table.rebuild(Lakehouse.scratch(spark), orders)
