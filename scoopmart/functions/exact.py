"""Sums, means and ratios computed with exact decimal arithmetic.

Arguments are SQL expressions over integer or decimal columns, such as ``"unit_price * quantity"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(expr: str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.expr(f"coalesce(sum({expr}), 0)")


def ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return the exact quotient as a decimal rounded half to even, or null if the denominator is 0.

    Spark rounds a decimal quotient to as few as six places, so rounding again can cause a
    double-rounding error near a tie. Using the integer quotient and remainder loses no precision.
    """
    dividend = f"(({numerator}) * {10**places}BD)"
    divisor = f"({denominator})"
    truncated = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS DECIMAL(30,0))"
    )
    midpoint_diff = f"2 * abs({dividend} % {divisor}) - abs({divisor})"
    round_away_from_zero = (
        f"{midpoint_diff} > 0 OR ({midpoint_diff} = 0 AND {truncated} % 2 <> 0)"
    )
    adjustment = (
        f"if({round_away_from_zero}, if(({dividend} < 0) = ({divisor} < 0), 1, -1), 0)"
    )
    rounded = (
        f"CAST(({truncated} + {adjustment}) * 1E-{places}BD AS DECIMAL(30,{places}))"
    )
    return F.expr(f"CASE WHEN {divisor} <> 0 THEN {rounded} END")


def ceil_ratio(numerator: str, denominator: str) -> Column:
    """Return the ceiling of the exact quotient, or null if the denominator is not positive."""
    num, denom = f"({numerator})", f"({denominator})"
    return F.expr(
        f"CASE WHEN {denom} > 0 THEN {num} div {denom} + if({num} % {denom} > 0, 1, 0) END"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to 2 decimal places."""
    return ratio(f"100BD * ({part})", total)


def mean(expr: str, places: int = 2) -> Column:
    """Return the mean of the non-null values, rounded half to even, or null if there are none."""
    return ratio(f"sum({expr})", f"count({expr})", places)


def sortable_mean(expr: str, scale: int) -> Column:
    """Return a double sort key that orders groups by their unrounded mean and preserves ties.

    ``scale`` is the number of decimal places in ``expr``. Scaling to integers before dividing
    preserves ties that floating-point representation error would otherwise break.
    """
    return F.expr(
        f"try_divide(CAST(sum({expr}) * {10**scale} AS DOUBLE), count({expr}))"
    )
