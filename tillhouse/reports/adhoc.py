"""Run ad hoc, read-only SQL queries against the warehouse."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.plans import ingest
from tillhouse.sources.datasets import read_table

logger = logging.getLogger(__name__)

Parameters = Mapping[str, Any] | Sequence[Any] | None

# Matches query plan nodes that can execute an arbitrary program or Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)

# The default query and its parameters, used when the caller provides no statement.
SPEND_BY_TIER = """
    SELECT coalesce(customers.tier, :unknown_tier) AS tier,
           count(*) AS buyers,
           sum(buyers.orders) AS orders,
           sum(buyers.large_orders) AS large_orders,
           max(buyers.largest_order) AS largest_order
    FROM (
        SELECT customer_id,
               count(*) AS orders,
               count_if(total_amount >= :large_amount) AS large_orders,
               max(total_amount) AS largest_order
        FROM raw_orders
        GROUP BY customer_id
    ) AS buyers
    LEFT JOIN customers USING (customer_id)
    GROUP BY ALL
"""
SPEND_BY_TIER_PARAMETERS = {"unknown_tier": "Unknown", "large_amount": 500}


def query_all(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> DataFrame:
    """Run a query, binding `parameters` to its `:name` or `?` placeholders.

    The statement is wrapped in a subquery so that Spark's parser rejects writes. Script transforms
    and reflection could still write, so they raise `PermissionError`. A missing table yields an
    empty DataFrame with no columns; all other errors propagate.
    """
    args = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters or ())
    )
    try:
        df = spark.sql(
            f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=args
        )
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        logger.warning("missing table %s", error.getMessageParameters()["relationName"])
        return spark.range(0).drop("id")
    if match := _EXTERNAL_CODE_PATTERN.search(
        df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise PermissionError(f"a read-only statement may not use {match[1]}")
    return df


def query_first(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> Row | None:
    """Return the first row of a query, or None if the result is empty or a table is missing."""
    return query_all(spark, statement, parameters).first()


def adhoc_warehouse_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Parameters = None,
) -> DataFrame:
    """Query `raw_orders`, `customers`, `products` and `exchange_rates` from `data_dir`.

    If no statement is given, report buyers and orders by loyalty tier.
    """
    records = ingest.read_api_records(spark, data_dir)
    tables = {
        "raw_orders": read_table(spark, data_dir, "raw_orders"),
        "customers": ingest.current_customers(records["customers"]),
        "products": ingest.current_catalog(records["products"]),
        "exchange_rates": ingest.deduplicate_quotes(records["exchange_rates"]),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if statement is None:
        return query_all(spark, SPEND_BY_TIER, SPEND_BY_TIER_PARAMETERS)
    return query_all(spark, statement, parameters)
