"""Run declarative data quality checks on tables, since Spark enforces no keys or constraints."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.table import replace_table

logger = logging.getLogger(__name__)

# The failure condition for each row-level check. Nulls do not fail the "positive" check.
_FAILURE_PREDICATES = {
    "not_null": lambda value: value.isNull(),
    "positive": lambda value: value.try_cast("double") <= 0,
}
CHECKS = (*_FAILURE_PREDICATES, "unique")


class DataQualityError(RuntimeError):
    """Raised when a check fails and `fail_on_error` is set."""


@dataclass(frozen=True)
class Expectation:
    """The expected type of an asset's column, and the checks that its values must pass."""

    asset: str
    column: str
    data_type: str
    checks: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.checks) - set(CHECKS):
            raise ValueError(f"unknown checks {sorted(unknown)}; choose from {CHECKS}")


def find_type_mismatches(
    assets: Mapping[str, DataFrame], expectations: Sequence[Expectation]
) -> list[str]:
    """Return a message for each column that is missing or does not have its expected type."""
    messages = (
        f"{exp.asset}.{exp.column} is {actual}, not {exp.data_type}"
        for exp in expectations
        if (actual := dict(assets[exp.asset].dtypes).get(exp.column, "missing"))
        != exp.data_type
    )
    return list(dict.fromkeys(messages))


def count_failures(
    asset: str, df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Count an asset's failures, one row per check. All row-level checks share a single scan.

    `unique` counts non-null values that occur more than once. Missing columns are treated as null.
    """
    missing_cols = {exp.column for exp in expectations} - set(df.columns)
    df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
    checks = [(exp.column, check) for exp in expectations for check in exp.checks]
    row_checks = [
        (column, check) for column, check in checks if check in _FAILURE_PREDICATES
    ]
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        F.array(
            *(
                F.count_if(_FAILURE_PREDICATES[check](F.col(column)))
                for column, check in row_checks
            )
        ).alias("row_failures"),
    )

    def build_result(column: str, check: str) -> Column:
        if check == "unique":
            failures = find_duplicate_values(df, column).agg(F.count("*")).scalar()
        else:
            failures = F.col("row_failures")[row_checks.index((column, check))]
        return F.struct(
            F.lit(asset).alias("asset"),
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            "rows_checked",
            failures.alias("failures"),
        )

    results = counts.select(
        F.inline(F.array(*(build_result(*check) for check in checks)))
    )
    return results.withColumn("passed", F.col("failures") == 0)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their counts as `occurrences`."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts.withColumnRenamed("count", "occurrences").filter("occurrences > 1")


def run_checks(
    assets: Mapping[str, DataFrame],
    expectations: Sequence[Expectation],
    results_path: str,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run all checks, persist and return the results, and log failures and type mismatches.

    With `fail_on_error`, any such problem raises `DataQualityError` after all checks have run.
    """
    by_asset: dict[str, list[Expectation]] = {}
    for expectation in expectations:
        by_asset.setdefault(expectation.asset, []).append(expectation)
    counts = (
        count_failures(name, assets[name], exps) for name, exps in by_asset.items()
    )
    results = replace_table(reduce(DataFrame.union, counts), results_path)

    problems = find_type_mismatches(assets, expectations) + [
        f"{row.asset}.{row.column_name} fails {row.check_name} {row.failures} times"
        for row in results.filter("NOT passed").collect()
    ]
    for problem in problems:
        logger.warning("data check: %s", problem)
    if problems and fail_on_error:
        raise DataQualityError("; ".join(problems))
    return results
