"""Build the analytics schema from its model definitions and run data quality tests."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.columns import quote_identifier
from tillhouse.plans import ingest, marts, staging
from tillhouse.plans.landing import order_table
from tillhouse.quality.checks import Expectation, run_checks
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_tables, table_path
from tillhouse.sources.schemas import empty_frame
from tillhouse.storage import catalog, files
from tillhouse.storage.commits import committing
from tillhouse.storage.lakehouse import ANALYTICS_SCHEMA, RAW_SCHEMA, Lakehouse
from tillhouse.storage.table import Table, replace_table

VIEW = "view"
TABLE = "table"


@dataclass(frozen=True)
class Model:
    """A view or table computed from other assets; `control_column` is summed to verify a build."""

    materialization: str
    compute: Callable[..., DataFrame]
    depends_on: tuple[str, ...]
    control_column: str

    def is_ready(self, assets: Mapping[str, DataFrame]) -> bool:
        """Return whether `assets` contains all of the model's dependencies."""
        return all(name in assets for name in self.depends_on)

    def rows(self, assets: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the model from its dependencies in `assets`."""
        return self.compute(*(assets[name] for name in self.depends_on))


MODELS = {
    "stg_orders": Model(
        VIEW, staging.stage_orders, ("raw_orders",), "total_amount_usd"
    ),
    "stg_customers": Model(
        VIEW, staging.stage_customers, ("customers",), "loyalty_points"
    ),
    "stg_products": Model(
        VIEW, staging.stage_products, ("products",), "gross_margin_usd"
    ),
    "dim_customers": Model(
        TABLE,
        marts.customer_dimension,
        ("stg_customers", "stg_orders"),
        "lifetime_spend_usd",
    ),
    "dim_products": Model(
        TABLE, marts.product_dimension, ("stg_products",), "gross_margin_usd"
    ),
    "fct_daily_sales": Model(
        TABLE, marts.daily_sales_fact, ("stg_orders",), "net_revenue"
    ),
    "fct_customer_rfm": Model(
        TABLE, marts.customer_rfm_fact, ("stg_orders",), "monetary_value"
    ),
    "fct_fraud_monitoring": Model(
        TABLE, marts.fraud_monitoring_fact, ("stg_orders",), "total_amount_usd"
    ),
}

# Tests that run on every build.
MODEL_TESTS = (
    Expectation("stg_orders", "order_id", "string", ("not_null", "unique")),
    Expectation("stg_orders", "total_amount_usd", "double", ("not_null", "positive")),
    Expectation("dim_customers", "customer_id", "string", ("not_null", "unique")),
    Expectation("fct_daily_sales", "order_date", "date", ("not_null",)),
    Expectation("fct_daily_sales", "net_revenue", "double", ("not_null",)),
)

# The full quality run also checks the raw orders, and that no sales group has negative net revenue.
ALL_CHECKS = (
    Expectation("raw_orders", "order_id", "string", ("not_null", "unique")),
    Expectation("raw_orders", "total_amount", "double", ("positive",)),
    *MODEL_TESTS,
    Expectation("fct_daily_sales", "net_revenue", "double", ("positive",)),
)


def resolve_build_order(targets: Iterable[str]) -> list[str]:
    """Return `targets` and their transitive dependencies in topological order."""
    build_order: dict[str, None] = {}
    for name in targets:
        dependencies = (
            resolve_build_order(MODELS[name].depends_on) if name in MODELS else []
        )
        build_order.update(dict.fromkeys([*dependencies, name]))
    return list(build_order)


def build_models(
    lakehouse: Lakehouse,
    sources: Mapping[str, DataFrame],
    targets: Iterable[str] = MODELS,
) -> dict[str, DataFrame]:
    """Create or replace `targets` and their upstream models, and return all assets by name.

    Models whose dependencies are ready are built concurrently. Views are returned as DataFrames
    and are not registered in the catalog.
    """
    assets = dict(sources)

    def build_model(name: str) -> DataFrame:
        df = MODELS[name].rows(assets)
        if MODELS[name].materialization == TABLE:
            return replace_table(df, lakehouse.table_path(ANALYTICS_SCHEMA, name))
        return df

    pending = [name for name in resolve_build_order(targets) if name not in assets]
    if missing := [name for name in pending if name not in MODELS]:
        raise files.MissingTableError(f"missing table: {', '.join(missing)}")
    lakehouse.create_schema(ANALYTICS_SCHEMA)
    while pending:
        ready = [name for name in pending if MODELS[name].is_ready(assets)]
        built = run_concurrently(
            lakehouse.spark, *(partial(build_model, name) for name in ready)
        )
        assets.update(zip(ready, built))
        pending = [name for name in pending if name not in assets]
    return assets


def rebuild_analytics(
    lakehouse: Lakehouse, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Build and test all models, and return a per-model report. Test failures only warn.

    Sources are the warehouse tables, unless overridden by Parquet tables in `paths`. Staging views
    are registered in the analytics schema and reflect the source data at query time.
    """
    tables = _source_tables(lakehouse, paths or {})
    assets = build_models(lakehouse, _read_existing_tables(tables))
    for name, model in MODELS.items():
        if model.materialization == VIEW:
            query = model.compute.query(
                *_prepare_sql_relation(lakehouse, tables[model.depends_on[0]])
            )
            catalog.create_or_replace_view(lakehouse, ANALYTICS_SCHEMA, name, query)
    results = run_checks(
        assets, MODEL_TESTS, lakehouse.table_path(ANALYTICS_SCHEMA, "test_results")
    )
    failures = results.groupBy(F.col("asset").alias("model")).agg(
        F.sum("failures").alias("test_failures")
    )
    totals = (
        assets[name].select(
            F.lit(name).alias("model"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
            money.total_or_zero(f"double({model.control_column})").alias(
                "control_total"
            ),
        )
        for name, model in MODELS.items()
    )
    report = reduce(DataFrame.union, totals).join(failures, "model", "left")
    return report.fillna(0, ["test_failures"])


def check_quality(
    lakehouse: Lakehouse, sources: Mapping[str, DataFrame], fail_on_error: bool = False
) -> DataFrame:
    """Build the assets that have quality checks, run all checks, and return their results."""
    assets = build_models(lakehouse, sources, _checked_assets())
    results_path = lakehouse.table_path(ANALYTICS_SCHEMA, "quality_results")
    return run_checks(assets, ALL_CHECKS, results_path, fail_on_error)


def read_stored_sources(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Read the models' source tables from the warehouse, skipping any that do not exist."""
    return _read_existing_tables(_source_tables(lakehouse, {}))


def _source_tables(lakehouse: Lakehouse, paths: Mapping[str, str]) -> dict[str, Table]:
    table_factories = (order_table, ingest.customer_table, ingest.product_table)
    tables = (factory(lakehouse) for factory in table_factories)
    return {
        table.name: replace(table, path=paths.get(table.name, table.path))
        for table in tables
    }


def _read_existing_tables(tables: Mapping[str, Table]) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in tables.items() if table.exists()}


def _prepare_sql_relation(lakehouse: Lakehouse, table: Table) -> tuple[str, list[str]]:
    """Return a SQL relation over the table's Parquet files, and its column names.

    Spark SQL infers the schema from a file, so an empty one is written if a warehouse table has
    no data files.
    """
    spark = table.spark
    if table.path.startswith(f"{lakehouse.root}/") and not table.read().inputFiles():
        partition_dir = "/".join(
            f"{name}=unknown" for name in table.partitioning.columns
        )
        with committing(spark, table.path) as commit:
            empty_frame(spark, table.schema).write.parquet(
                f"{commit.staging}/{partition_dir}"
            )
            commit.add(commit.staging, table.path)
    relation = f"parquet.{quote_identifier(files.qualify_path(spark, table.path))}"
    columns = spark.sql(f"FROM {relation} SELECT *").columns
    if table.defaults.keys() - set(columns):
        relation += " WITH (mergeSchema = true)"
        columns = spark.sql(f"FROM {relation} SELECT *").columns
    return relation, columns


def read_folder_sources(
    spark: SparkSession, data_dir: str, targets: Iterable[str] = MODELS
) -> dict[str, DataFrame]:
    """Read the sources required by `targets` from `data_dir` and apply the ingestion transforms."""
    source_specs = {
        "raw_orders": ("raw_orders", lambda orders: orders),
        "customers": ("api_customers", ingest.current_customers),
        "products": ("api_products", ingest.current_catalog),
    }
    required = {
        name: source_specs[name]
        for name in resolve_build_order(targets)
        if name in source_specs
    }
    tables = read_tables(spark, data_dir, *(table for table, _ in required.values()))
    return {
        name: transform(df)
        for (name, (_, transform)), df in zip(required.items(), tables)
    }


def _checked_assets() -> list[str]:
    return [expectation.asset for expectation in ALL_CHECKS]


def _build_model_from_folder(
    name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    sources = read_folder_sources(spark, data_dir, [name])
    df = build_models(Lakehouse.scratch(spark), sources, [name])[name]
    if MODELS[name].materialization == VIEW:
        df.createOrReplaceTempView(name)
    return df


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models from `data_dir`, and return a per-model report."""
    sources = read_folder_sources(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    raw_paths = {
        name: lakehouse.table_path(RAW_SCHEMA, name)
        for name in ("customers", "products")
    }
    run_concurrently(
        spark,
        *(partial(replace_table, sources[name], raw_paths[name]) for name in raw_paths),
    )
    return rebuild_analytics(
        lakehouse, {"raw_orders": table_path(data_dir, "raw_orders")}
    )


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the orders in `data_dir` and the marts built from them."""
    sources = read_folder_sources(spark, data_dir, _checked_assets())
    return check_quality(Lakehouse.scratch(spark), sources)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the orders staging view from `data_dir`."""
    return _build_model_from_folder("stg_orders", spark, data_dir)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the customers staging view from `data_dir`."""
    return _build_model_from_folder("stg_customers", spark, data_dir)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the products staging view from `data_dir`."""
    return _build_model_from_folder("stg_products", spark, data_dir)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from `data_dir`."""
    return _build_model_from_folder("dim_customers", spark, data_dir)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from `data_dir`."""
    return _build_model_from_folder("dim_products", spark, data_dir)


def fct_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales mart from `data_dir`, sorted by date and net revenue descending."""
    sales = _build_model_from_folder("fct_daily_sales", spark, data_dir)
    return sales.orderBy(F.desc("order_date"), F.desc("net_revenue"))


def fct_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM segmentation mart from `data_dir`."""
    return _build_model_from_folder("fct_customer_rfm", spark, data_dir)


def fct_fraud_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud monitoring mart from `data_dir`, sorted by amount descending."""
    return _build_model_from_folder("fct_fraud_monitoring", spark, data_dir).orderBy(
        F.desc("total_amount_usd")
    )
