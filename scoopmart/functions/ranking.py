"""Unpartitioned window functions for reports.

These move all rows to a single partition. Use them only on final aggregates that do not grow with
sales volume, such as one row per product, payment method or hour, never on tickets or customers.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql.functions import row_number


def position(*order_by: Column | str) -> Column:
    """Return the 1-based row number in the given sort order."""
    return row_number().over(Window.orderBy(*order_by))


def over_all_rows(aggregate: Column) -> Column:
    """Evaluate an aggregate over the entire DataFrame and return its value on every row."""
    return aggregate.over(Window.partitionBy())
