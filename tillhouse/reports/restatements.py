"""Restatements of previously reported daily sales caused by late-arriving and corrected orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.operators.versions import get_latest_with_aggregates
from tillhouse.sources.datasets import read_table
from tillhouse.sources.schemas import MISSING_TEXT


def restated_days(lake_orders: DataFrame) -> DataFrame:
    """Return each nightly run's totals for past order dates that changed since the previous run.

    Each order version is added on the run date it takes effect and reversed when it is superseded.
    Running sums of these deltas give every run's totals without recomputing its report. Both
    windows have at most one row per date in each partition, even if an order arrives many times.
    """
    deltas = _compute_version_deltas(lake_orders).filter("order_date IS NOT NULL")
    run_deltas = deltas.groupBy("order_date", "run_date").agg(
        F.sum("orders").alias("orders_change"), *money.partial_sums("amount", "revenue")
    )
    window = Window.partitionBy("order_date").orderBy("run_date")
    running_sums = {
        name: F.sum(name).over(window) for name in ("revenue_exact", "revenue_huge")
    }
    return (
        run_deltas.withColumns(
            {**running_sums, "total_orders": F.sum("orders_change").over(window)}
        )
        .withColumn("gross_revenue", money.finalize_partial_sums("revenue"))
        .withColumn("reported", F.lag("gross_revenue", 1, 0.0).over(window))
        .filter(
            "run_date > order_date AND (orders_change != 0 OR gross_revenue != reported)"
        )
        .select(
            *(
                "run_date",
                "order_date",
                "total_orders",
                "gross_revenue",
                "orders_change",
            ),
            money.difference("gross_revenue", "reported").alias("revenue_change"),
        )
    )


def _compute_version_deltas(lake_orders: DataFrame) -> DataFrame:
    run_date = times.to_utc_date("arrived_at").alias("run_date")
    order_versions = lake_orders.filter(~F.col("order_id").isin(*MISSING_TEXT)).select(
        "order_id", run_date, "seq", "created_at", "total_amount"
    )
    window = Window.partitionBy("order_id").orderBy("run_date")
    order_date = times.to_utc_date(times.parse_iso("created_at"))
    effective_versions = (
        get_latest_with_aggregates(order_versions, ["order_id", "run_date"])
        .withColumn("newest", F.max("seq").over(window))
        .filter("seq = newest")
        .withColumn("now", F.struct(order_date.alias("date"), "total_amount"))
        .withColumn("before", F.lag("now").over(window))
    )
    return effective_versions.selectExpr(
        "run_date",
        """stack(2, now.date, 1, now.total_amount, before.date, -1, -before.total_amount)
           AS (order_date, orders, amount)""",
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales restatements from the lake's order history in `data_dir`."""
    return restated_days(read_table(spark, data_dir, "lake_orders"))
