"""Business rules as column expressions over the declared schemas' column names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.exact import ratio, sum_or_zero

LINE_REVENUE = "unit_price * quantity"


def map_values(column: str, mapping: Mapping[Any, Any], default: Any) -> Column:
    """Look up a column in a small mapping, returning ``default`` for null or unmapped values."""
    key_col = col(column)
    cases = [when(key_col == key, value) for key, value in mapping.items()]
    return coalesce(*cases, lit(default))


def flavor(rules: ShopRules = DEFAULT_RULES) -> Column:
    """Derive the flavor from ``product_id``, or return null if the ID is out of range.

    IDs start at 1, with one per combination of flavor and category.
    """
    n_categories = len(rules.categories)
    index = expr(
        f"CASE WHEN product_id BETWEEN 1 AND {n_categories * len(rules.flavors)}"
        f" THEN CAST((product_id - 1) div {n_categories} AS INT) END"
    )
    return get(lit(list(rules.flavors)), index)


def fee_rate(rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the processing fee for ``payment_method`` as a fraction of the amount paid."""
    return map_values("payment_method", rules.fee_rates, 0)


def shift_hour_bounds(rules: ShopRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return ``start_hour`` (inclusive) and ``end_hour`` (exclusive) expressions for ``shift``."""
    starts = {name: start for name, (start, _) in rules.shift_hours.items()}
    ends = {name: end for name, (_, end) in rules.shift_hours.items()}
    off_start, off_end = rules.off_hours
    return {
        "start_hour": map_values("shift", starts, off_start),
        "end_hour": map_values("shift", ends, off_end),
    }


def shift_for_hour(hour: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the name of the shift that covers an hour, or ``off_hours`` if none does."""
    cases = [
        when(expr(f"{hour} BETWEEN {start} AND {end - 1}"), name)
        for name, (start, end) in rules.shift_hours.items()
    ]
    return coalesce(*cases, lit("off_hours"))


def is_holiday() -> Column:
    """Return whether ``holiday`` is non-null and non-empty. Whitespace counts as non-empty."""
    return expr("coalesce(holiday, '') <> ''")


def ticket_subtotals() -> list[Column]:
    """Return additive ticket aggregates for later rollup. ``priced`` counts non-null totals."""
    return [
        sum_or_zero("total").alias("revenue"),
        count("*").alias("tickets"),
        count("total").alias("priced"),
    ]


def ticket_measures() -> list[Column]:
    """Roll up ``ticket_subtotals`` into ``revenue``, ``tickets`` and ``avg_ticket``."""
    return [
        F.sum("revenue").alias("revenue"),
        F.sum("tickets").alias("tickets"),
        ratio("sum(revenue)", "sum(priced)").alias("avg_ticket"),
    ]
