"""Date parts and period labels. Timestamps are shop-local, so no time zone conversion applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit

from scoopmart.config import DEFAULT_RULES, ShopRules

FRIDAY = 4


def month_name(month: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the name for a month number (January = 1)."""
    return get(lit(list(rules.month_names)), expr(f"{month} - 1"))


def weekday_name(weekday: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the name for a weekday number (Monday = 0)."""
    return get(lit(list(rules.weekday_names)), expr(weekday))


def month_period(year: str, month: str) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return expr(f"format_string('%04d-%02d', {year}, {month})")


def week_period(year: str, week: str) -> Column:
    """Format a year and week number as ``YYYY-Www``."""
    return expr(f"format_string('%04d-W%02d', {year}, {week})")


def month_period_of(date: str) -> Column:
    """Return the month label for a non-null date or timestamp."""
    return month_period(f"year({date})", f"month({date})")


def week_period_of(date: str) -> Column:
    """Return the shop's week label (calendar year and ISO week number) for a non-null date."""
    return week_period(f"year({date})", f"weekofyear({date})")


def month_start(ts: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(CAST({ts} AS DATE), 'month')")


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    return expr(
        f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
    )
