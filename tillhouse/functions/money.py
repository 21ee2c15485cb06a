"""Exact arithmetic on monetary amounts stored as doubles.

Each amount is interpreted as its shortest decimal representation, so 1.005 rounds to 1.01, and ties
round away from zero. Exact sums do not depend on row order or partitioning, so totals from
different tables can be reconciled to the cent.

Amounts that overflow a decimal fall back to floating point. Doubles that large have no cent
precision anyway, and a single extreme value must not fail the nightly batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# Spark reduces the scale when a result needs more than 38 digits of precision. This operand type
# preserves the full scale of every difference and ratio below.
_OPERAND_TYPE = "decimal(32,16)"
_PRICE_TYPE = "decimal(31,18)"
_FACTOR_TYPE = "decimal(29,18)"

# Doubles >= _BIG have no fractional cents. Summing amounts >= _HUGE could overflow a decimal of
# scale 2. Sums below _BIG_SUM still fit in a decimal of scale 16.
_BIG, _HUGE, _BIG_SUM = "1e15", "1e26", "1e20"


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal, or null if its magnitude is 10^16 or more."""
    return as_column(amount).try_cast(_OPERAND_TYPE)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a double or decimal amount to cents and return it as a double."""
    return F.round(amount, 2).cast("double")


def fast_round_to_cents(column: str) -> Column:
    """Round a double column like `round_to_cents`, with a fast path for whole-cent values."""
    return F.expr(fast_round_to_cents_sql(column))


def fast_round_to_cents_sql(column: str) -> str:
    """Return the SQL expression for `fast_round_to_cents`."""
    return f"if({_is_whole_cents_sql(column)}, {column} + 0D, round({column}, 2))"


def difference(left: str, right: str) -> Column:
    """Subtract the SQL expression `right` from `left` and round to cents."""
    return F.expr(difference_sql(left, right))


def difference_sql(left: str, right: str) -> str:
    """Return the SQL expression for `difference`."""
    return f"coalesce(double(round({_exact(left)} - {_exact(right)}, 2)), ({left}) - ({right}))"


def product(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply an amount by a quantity or an exchange rate and round to cents."""
    amount = as_column(amount)
    factor = as_column(factor)
    exact_product = amount.try_cast(_PRICE_TYPE) * factor.try_cast(_FACTOR_TYPE)
    return F.coalesce(round_to_cents(exact_product), round_to_cents(amount * factor))


def margin_percent_sql(price: str, cost: str) -> str:
    """Return SQL for the margin as a percentage of `price`, to one decimal; null if price is 0."""
    abs_margin = f"abs({_exact(price)} - {_exact(cost)})"
    abs_price = f"abs({_exact(price)})"
    approx_pct = f"(try_divide({price} - {cost}, {price}) * 100)"
    # Integer division avoids the double rounding that decimal division would introduce.
    tenths = f"(({abs_margin} * 2000 + {abs_price}) div ({abs_price} * 2))"
    exact_pct = f"if({approx_pct} < 0, -{tenths}, {tenths}) / 10"
    return f"coalesce(if({abs_price} > 0 AND abs({approx_pct}) < 1e14, {exact_pct}, NULL), round({approx_pct}, 1))"


def partial_sums(column: str, prefix: str) -> list[Column]:
    """Return the non-null partial aggregates `prefix`_exact and `prefix`_huge for a later rollup.

    The first is an unrounded decimal sum. The second is a double sum of the amounts that would
    overflow a decimal.
    """
    return [
        F.expr(f"coalesce({_exact_sum_sql(column)}, 0) AS {prefix}_exact"),
        F.expr(f"{_overflow_sum_sql(column)} AS {prefix}_huge"),
    ]


def finalize_partial_sums(prefix: str, count: str = "1") -> Column:
    """Combine the `partial_sums`, divide by `count` and round to cents; null if `count` is 0."""
    return F.expr(_finalize_sums_sql(f"{prefix}_exact", f"{prefix}_huge", count))


def total(column: str) -> Column:
    """Sum a double column and round to cents; null if there are no non-null values."""
    return F.expr(
        f"""if({_fractional_sum_sql(column)} IS NULL AND {_large_sum_sql(column)} IS NULL
            AND {_overflow_sum_sql(column)} = 0,
            {_whole_cents_sum_sql(column)} / 100, {_finalize_sums_sql(_exact_sum_sql(column), _overflow_sum_sql(column), "1")})"""
    )


def total_or_zero(column: str) -> Column:
    """Sum a column like `total`, but return 0 if there are no non-null values."""
    return F.coalesce(total(column), F.lit(0.0))


def mean(column: str) -> Column:
    """Average a double column and round to cents; null if there are no non-null values."""
    return F.expr(
        _finalize_sums_sql(
            _exact_sum_sql(column), _overflow_sum_sql(column), f"count({column})"
        )
    )


def _exact(amount: str) -> str:
    return f"try_cast({amount} AS {_OPERAND_TYPE})"


def _is_whole_cents_sql(column: str) -> str:
    return f"(abs({column}) < 1e7 AND rint({column} * 100) / 100 = {column})"


def _exact_sum_sql(column: str) -> str:
    """Return SQL that sums whole-cent amounts as integers and only the rest as decimals.

    Nearly all amounts are whole cents, so this is about three times as fast as casting every row
    to a decimal.
    """
    large_sum = f"if(abs({_large_sum_sql(column)}) < {_BIG_SUM}, {_large_sum_sql(column)}::decimal(22,2), 0)"
    return f"({_whole_cents_sum_sql(column)} * 0.01 + {large_sum} + coalesce({_fractional_sum_sql(column)}, 0))"


def _whole_cents_sum_sql(column: str) -> str:
    cents = f"bigint(rint({column} * 100))"
    return f"sum(CASE WHEN {_is_whole_cents_sql(column)} THEN {cents} WHEN {column} IS NOT NULL THEN 0 END)"


def _fractional_sum_sql(column: str) -> str:
    needs_decimal = f"NOT {_is_whole_cents_sql(column)} AND abs({column}) < {_BIG}"
    return f"sum(CASE WHEN {needs_decimal} THEN CAST({column} AS decimal(38,16)) END)"


def _large_sum_sql(column: str) -> str:
    is_large = f"abs({column}) >= {_BIG} AND abs({column}) < {_HUGE}"
    return f"sum(CASE WHEN {is_large} THEN CAST({column} AS decimal(38,2)) END)"


def _overflow_sum_sql(column: str) -> str:
    """Return SQL that sums the amounts excluded by `_exact_sum_sql` as a non-null double."""
    large_sum = f"if(abs({_large_sum_sql(column)}) >= {_BIG_SUM}, double({_large_sum_sql(column)}), 0)"
    return f"({large_sum} + coalesce(sum(CASE WHEN abs({column}) >= {_HUGE} THEN {column} END), 0))"


def _finalize_sums_sql(exact_sum: str, overflow_sum: str, count: str) -> str:
    approx_result = f"round(try_divide({overflow_sum} + {exact_sum}, {count}), 2)"
    return f"if({overflow_sum} != 0, {approx_result}, double(round(try_divide({exact_sum}, {count}), 2)))"
