"""Each type of data quality check detects violations and reports a failure count."""

import pytest

from tests.support import make_df, collect_tuples
from tillhouse.quality.checks import (
    DataQualityError,
    Expectation,
    run_checks,
    find_type_mismatches,
)

EXPECTATIONS = (
    Expectation("sales", "id", "string", ("not_null", "unique")),
    Expectation("sales", "amount", "double", ("not_null", "positive")),
)


@pytest.fixture
def sales(spark):
    schema = {"id": "string", "amount": "double"}
    return lambda *rows: {
        "sales": make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    }


def test_runs_all_checks_and_counts_failures(sales, tmp_path, caplog):
    rows = [
        ("a", 0.0),
        ("a", -1.0),
        ("a", 0.004),
        ("A", None),
        (None, 1.0),
        (None, 1.0),
    ]
    results_df = run_checks(sales(*rows), EXPECTATIONS, str(tmp_path / "results"))
    assert sorted(
        collect_tuples(
            results_df, "column_name", "check_name", "rows_checked", "failures"
        )
    ) == [
        ("amount", "not_null", 6, 1),
        ("amount", "positive", 6, 2),
        ("id", "not_null", 6, 2),
        ("id", "unique", 6, 1),
    ]
    assert caplog.text.count("data check:") == 4


def test_fail_on_error_writes_results_before_raising(spark, sales, tmp_path):
    path = str(tmp_path / "results")
    run_checks(sales(("a", 1.0)), EXPECTATIONS, path, fail_on_error=True)
    with pytest.raises(DataQualityError, match="sales.amount fails positive"):
        run_checks(sales(("a", 0.0)), EXPECTATIONS, path, fail_on_error=True)
    assert spark.read.parquet(path).filter("NOT passed").count() == 1


def test_reports_type_mismatches_and_missing_columns(sales):
    drifted_tables = {"sales": sales()["sales"].selectExpr("int(id) AS id")}
    assert find_type_mismatches(drifted_tables, EXPECTATIONS) == [
        "sales.id is int, not string",
        "sales.amount is missing, not double",
    ]


def test_rejects_unknown_check():
    with pytest.raises(ValueError, match="prime"):
        Expectation("sales", "id", "string", ("prime",))
