"""Read-only commands that do not modify lakehouse tables."""

import importlib

from tillhouse.cli.options import Arguments, CommandGroup, Result
from tillhouse.plans.gold import LAKE_TABLES
from tillhouse.quality.freshness import compare_daily_totals
from tillhouse.reports import adhoc, dashboard
from tillhouse.storage import catalog
from tillhouse.storage.inventory import build_inventory
from tillhouse.storage.lakehouse import Lakehouse

commands = CommandGroup()


@commands.add("dashboard")
def _dashboard(house: Lakehouse, _: Arguments) -> Result:
    """Show the dashboard metrics."""
    return dashboard.build_panels(house)


@commands.add("sql", "statement", "--param", "--output")
def _sql(house: Lakehouse, args: Arguments) -> Result:
    """Run a read-only SQL statement on the warehouse."""
    catalog.register_tables(house)
    return adhoc.query_all(house.spark, args.statement, dict(args.param))


@commands.add("freshness", "--output")
def _freshness(house: Lakehouse, _: Arguments) -> Result:
    """Show on which days the sales mart lags behind the staging view."""
    return compare_daily_totals(house)


@commands.add("lake-files", "--lake", "--output")
def _lake_files(house: Lakehouse, args: Arguments) -> Result:
    """Report file, byte and row counts for the lake tables."""
    return build_inventory(house.spark, args.lake or house.lake_root, LAKE_TABLES)


@commands.add("query", "name", "--data", "--output")
def _query(house: Lakehouse, args: Arguments) -> Result:
    """Run a named query or job on a data folder, using a temporary lakehouse."""
    module_name, _, function_name = f"tillhouse.{args.name}".rpartition(".")
    try:
        query = getattr(importlib.import_module(module_name), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(f"no query {args.name}: {error}") from error
    return query(house.spark, args.data)
