"""Helpers for building small test datasets and comparing results against reference SQL."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.sources.datasets import TABLES
from tillhouse.sources.schemas import to_ddl
from tillhouse.statements import statement
from tillhouse.storage import files
from tillhouse.storage.commits import Commit

BASE_TIME = datetime(2026, 3, 7)


def at(**offset):
    """Add an offset to BASE_TIME, the day before DST starts in the test time zone."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    columns = ", ".join(
        f"NULL::{data_type} AS {name}" for name, data_type in schema.items()
    )
    select_list = columns.replace("timestamp_ntz", "timestamp").replace(
        "array<struct<", "struct("
    )
    select_list = select_list.replace(">>", ")[]").replace("<", "(").replace(">", ")")
    return pa.Table.from_pylist(
        list(rows), pa.table(duckdb.sql(f"SELECT {select_list}")).schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(data_dir, **rows_by_table):
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet file to a table in `data_dir` to simulate an incoming feed."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        table_dir / f"{len(list_data_files(table_dir))}.parquet",
    )


def write_lines(path, *lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples in result order, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    return Counter(collect_tuples(df, *columns))


def list_data_files(directory):
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def configured(spark, settings):
    """Override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at(path, after_writing=False):
    """Inject a failure at the commit to `path` and assert that the block raises it."""
    original_publish = Commit.publish

    def publish_with_failure(commit):
        is_target = commit.path == path and any(
            "/rows" in source for source, _ in commit.coming
        )
        if after_writing or not is_target:
            original_publish(commit)
        if is_target:
            raise InterruptedError("stopped by the test")

    with patch.object(Commit, "publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_while_switching(after_moves):
    """Fail mid-commit after `after_moves` data file moves and assert that the block raises."""
    original_move, move_counter = files.move, count()

    def move_with_failure(spark, moves):
        for source, target in moves:
            if (
                source.endswith((".parquet", ".jsonl"))
                and next(move_counter) >= after_moves
            ):
                raise InterruptedError("stopped by the test")
            original_move(spark, [(source, target)])

    with patch.object(files, "move", move_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_statement(df, data_dir, statement_name):
    """Assert that columns and rows match the reference SQL exactly, including monetary values."""
    columns, expected_rows = run_sql(data_dir, statement(statement_name))
    assert df.columns == columns
    actual = collect_multiset(df)
    expected = Counter(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), data_dir


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
