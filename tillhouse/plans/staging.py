"""Staging views that conform raw tables to the names, types and rounding the marts expect.

Columns are defined as SQL expressions so that a view can be persisted or applied to a DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.functions import money
from tillhouse.functions.columns import sql_string_literal
from tillhouse.sources.schemas import AMOUNTS, CATEGORY, DEFAULT_CATEGORY, ORDER


@dataclass(frozen=True)
class StagingView:
    """A projection of the source rows with a non-null `key`.

    `columns` pass through unchanged unless defined in `derived`. `defaults` supplies values for
    null strings and for columns missing from the source.
    """

    key: str
    columns: Sequence[str]
    derived: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, source: DataFrame) -> DataFrame:
        return source.filter(f"{self.key} IS NOT NULL").selectExpr(
            *self._selected(source.columns)
        )

    def query(self, source: str, source_columns: Sequence[str]) -> str:
        """Return the view's SELECT statement over the SQL relation `source`."""
        select_list = ",\n       ".join(self._selected(source_columns))
        return f"SELECT {select_list}\nFROM {source}\nWHERE {self.key} IS NOT NULL\n"

    def _selected(self, source_columns: Sequence[str]) -> list[str]:
        exprs = dict(self.derived)
        for name, default in self.defaults.items():
            exprs[name] = (
                f"nvl({name if name in source_columns else 'NULL'}, {sql_string_literal(default)})"
            )
        return [
            f"{exprs[name]} AS {name}" if name in exprs else name
            for name in self.columns
        ]


# Orders with amounts rounded to cents, a lowercase payment method and an order date.
stage_orders = StagingView(
    "order_id",
    [*(f"{name}_usd" if name in AMOUNTS else name for name in ORDER), "order_date"],
    {
        **{f"{name}_usd": money.fast_round_to_cents_sql(name) for name in AMOUNTS},
        "payment_method": "lower(payment_method)",
        "order_date": "date(created_at)",
    },
    {CATEGORY: DEFAULT_CATEGORY},
)

# Merged customers with a full name. A null first or last name is treated as an empty string.
stage_customers = StagingView(
    "customer_id",
    [
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "country",
        "tier",
        "loyalty_points",
        "registered_at",
    ],
    {"full_name": "nvl(first_name, '') || ' ' || nvl(last_name, '')"},
)

# The product catalog with gross margin in dollars and as a percentage.
stage_products = StagingView(
    "product_id",
    [
        "product_id",
        "product_name",
        "category",
        "cost_price",
        "retail_price",
        "gross_margin_usd",
        "margin_percentage",
        "stock_quantity",
        "supplier",
    ],
    {
        "product_name": "name",
        "gross_margin_usd": money.difference_sql("retail_price", "cost_price"),
        "margin_percentage": money.margin_percent_sql("retail_price", "cost_price"),
    },
)
