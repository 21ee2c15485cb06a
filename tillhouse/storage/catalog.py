"""Register a lakehouse's tables and views in the Spark SQL catalog."""

from collections.abc import Iterable

from tillhouse.functions.columns import quote_identifier, sql_string_literal
from tillhouse.storage import commits, files
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import make_scratch_path


def create_or_replace_view(
    lakehouse: Lakehouse, schema: str, name: str, query: str
) -> None:
    """Create or replace a view, persisting its query under its table path in the warehouse.

    The definition survives application restarts even if Spark's catalog is not persistent.
    """
    spark = lakehouse.spark
    path = lakehouse.table_path(schema, name)
    if _read_view_query(lakehouse, path) != query:
        with commits.committing(spark, path) as commit:
            commit.supersede(files.list_children(spark, path))
            files.write_text(spark, f"{commit.staging}/query", query)
            commit.coming.append(
                (f"{commit.staging}/query", f"{path}/{commit.name}.sql")
            )
    register_schema_tables(lakehouse, schema, [name])


def register_tables(lakehouse: Lakehouse) -> list[str]:
    """Register all warehouse tables and views as SCHEMA.NAME and NAME; return qualified names."""
    spark = lakehouse.spark
    warehouse = f"{lakehouse.root}/warehouse"
    return [
        qualified_name
        for schema in files.list_children(spark, warehouse)
        for qualified_name in register_schema_tables(
            lakehouse, schema, files.list_children(spark, f"{warehouse}/{schema}")
        )
    ]


def register_schema_tables(
    lakehouse: Lakehouse, schema: str, names: Iterable[str]
) -> list[str]:
    """Register the named tables and views that exist in storage and return their qualified names.

    Each table is exposed as a read-only view of its folder that reflects updates. Unqualified names
    are session-scoped; qualified names are shared by all sessions using the same catalog.
    """
    spark = lakehouse.spark
    database = lakehouse.catalog_prefix + schema
    # Dropping a schema deletes its location, so the location must not contain table data.
    location = sql_string_literal(make_scratch_path(spark, "schema"))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
    )
    registered = []
    for name in (
        name for name in names if not name.endswith(commits.MAINTENANCE_SUFFIX)
    ):
        path = lakehouse.table_path(schema, name)
        query = _read_view_query(lakehouse, path)
        if query or files.list_data_files(spark, path):
            view = f"{quote_identifier(database)}.{quote_identifier(name)}"
            query = (
                query
                or f"SELECT * FROM parquet.{quote_identifier(files.qualify_path(spark, path))}"
            )
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS TABLE {view}"
            )
            registered.append(f"{database}.{name}")
    return registered


def _read_view_query(lakehouse: Lakehouse, path: str) -> str | None:
    commits.finish(lakehouse.spark, path)
    sql_files = files.glob_paths(lakehouse.spark, path, "*.sql")
    return (
        files.read_text(lakehouse.spark, f"{path}/{sql_files[0]}")
        if sql_files
        else None
    )
