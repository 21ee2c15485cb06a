"""Ad hoc SQL has read-only access to the warehouse."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from tests.support import collect_tuples
from tillhouse.reports.adhoc import adhoc_warehouse_query, query_all, query_first


def test_parameter_binding_prevents_sql_injection(spark):
    payload = "x' OR '1' = '1"
    assert collect_tuples(
        query_all(spark, "SELECT :text = 'x';", {"text": payload})
    ) == [(False,)]
    assert tuple(query_first(spark, "SELECT ? + ? -- a sum", [1, 2])) == (3,)


def test_preserves_query_sort_order(spark, edge_dir):
    sql = """WITH known AS (SELECT order_id FROM raw_orders JOIN customers USING (customer_id))
             SELECT * FROM known ORDER BY order_id DESC"""
    rows = collect_tuples(adhoc_warehouse_query(spark, edge_dir, sql))
    assert len(rows) > 100 and rows == sorted(rows, reverse=True)


def test_missing_table_returns_no_rows_but_missing_column_raises(spark):
    assert (
        collect_tuples(query_all(spark, "SELECT * FROM no_such_schema.no_such_table"))
        == []
    )
    assert query_first(spark, "SELECT count(*) FROM no_such_table") is None
    with pytest.raises(AnalysisException, match="no_such_column"):
        query_all(spark, "SELECT no_such_column FROM range(1)")


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW raw_orders",
        "CREATE TABLE copied AS SELECT 1",
        "WITH one AS (SELECT 1) INSERT INTO raw_orders SELECT * FROM one",
        "FROM range(1) INSERT OVERWRITE DIRECTORY 'nowhere' USING parquet SELECT *",
        "SELECT 1); DROP VIEW raw_orders; SELECT (1",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_rejects_write_statements(spark, sql):
    with pytest.raises(ParseException):
        query_all(spark, sql)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT TRANSFORM(id) USING 'cat' FROM range(1)",
        "SELECT (SELECT reflect('java.lang.System', 'nanoTime') FROM range(1))",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'nanoTime')",
    ],
)
def test_rejects_arbitrary_code_execution(spark, sql):
    with pytest.raises(PermissionError):
        query_all(spark, sql)
    assert query_first(spark, "SELECT :text", {"text": sql}) == (sql,)
