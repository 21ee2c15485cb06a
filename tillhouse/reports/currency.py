"""Currency conversion reports for orders and revenue. All stored amounts are in USD."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, times
from tillhouse.functions.columns import first_match
from tillhouse.operators.asof import with_value_as_of
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.ingest import current_customers, deduplicate_quotes
from tillhouse.sources.datasets import read_table, read_tables

# Customers default to the base currency unless their country is mapped to another one.
BASE_CURRENCY = "USD"
COUNTRIES_BY_CURRENCY = {"MAD": ("Morocco",), "EUR": ("France", "Germany", "Spain")}

_PREFERRED_CURRENCY_COLUMN = "preferences__preferred_currency"


def get_valid_rates(quotes: DataFrame) -> DataFrame:
    """Return one positive USD exchange rate per currency and timestamp.

    Duplicates are resolved by latest load, then by highest rate.
    """
    return (
        filter_not_null(quotes, "target_currency", "updated_at")
        .filter((F.col("base_currency") == BASE_CURRENCY) & (F.col("rate") > 0))
        .groupBy("target_currency", "updated_at")
        .agg(F.max(F.struct("load_id", "rate"))["rate"].alias("rate"))
    )


def currency_preferences(customers: DataFrame) -> DataFrame:
    """Return each merged customer's default and stated currency, flagging overrides."""
    country_conditions = {
        currency: F.col("country").isin(*countries)
        for currency, countries in COUNTRIES_BY_CURRENCY.items()
    }
    is_override = F.nullif("stated_currency", F.lit("")) != F.col("default_currency")
    return customers.select(
        "customer_id",
        "country",
        first_match(country_conditions, otherwise=BASE_CURRENCY).alias(
            "default_currency"
        ),
        F.col(_PREFERRED_CURRENCY_COLUMN).alias("stated_currency"),
    ).withColumn("is_override", F.coalesce(is_override, F.lit(False)))


def revenue_at_latest_rates(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert daily revenue to each available currency at its latest exchange rate."""
    latest_rates = (
        get_valid_rates(quotes)
        .groupBy("target_currency")
        .agg(F.max_by("rate", "updated_at").alias("rate"))
    )
    rates_array = latest_rates.agg(
        F.collect_list(F.struct("target_currency", "rate"))
    ).scalar()
    daily_revenue = orders.groupBy(
        times.to_utc_date("created_at").alias("order_date")
    ).agg(money.total("total_amount").alias("revenue_usd"))
    return (
        daily_revenue.withColumn("rate_card", rates_array)
        .select("order_date", F.inline("rate_card"), "revenue_usd")
        .withColumn("converted_revenue", money.product("revenue_usd", "rate"))
    )


def orders_in_buyer_currency(
    orders: DataFrame, customers: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Convert each order to its customer's preferred currency at the rate as of order time."""
    preferences = customers.select(
        "customer_id",
        F.upper(F.nullif(_PREFERRED_CURRENCY_COLUMN, F.lit(""))).alias(
            "target_currency"
        ),
    )
    order_amounts = orders.select(
        "order_id", "customer_id", "total_amount", "created_at"
    )
    with_currency = join_dimension(order_amounts, preferences, "customer_id").fillna(
        {"target_currency": BASE_CURRENCY}
    )
    with_rate = with_value_as_of(
        with_currency,
        get_valid_rates(quotes),
        "target_currency",
        "created_at",
        "updated_at",
        "rate",
    )
    rate = F.when(F.col("target_currency") == BASE_CURRENCY, 1.0).otherwise(
        F.col("rate")
    )
    return with_rate.withColumn("rate", rate).select(
        "order_id",
        "target_currency",
        "rate",
        money.product("total_amount", "rate").alias("converted_amount"),
    )


def preferred_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's default and stated currency from `data_dir`."""
    customer_records = read_table(spark, data_dir, "api_customers")
    return currency_preferences(current_customers(customer_records))


def fx_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue from `data_dir`, converted at the latest exchange rates."""
    orders, quotes = read_tables(spark, data_dir, "raw_orders", "api_exchange_rates")
    return revenue_at_latest_rates(orders, deduplicate_quotes(quotes))


def fx_orders_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders from `data_dir`, converted to each customer's preferred currency."""
    orders, customer_records, quotes = read_tables(
        spark, data_dir, "raw_orders", "api_customers", "api_exchange_rates"
    )
    return orders_in_buyer_currency(
        orders, current_customers(customer_records), deduplicate_quotes(quotes)
    )
