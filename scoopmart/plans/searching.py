"""Search the stored silver sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from scoopmart.plans.warehouse import Warehouse
from scoopmart.sources.datasets import Between, find_rows


def search_sales(
    warehouse: Warehouse, conditions: Mapping[str, Any], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Run ``find_rows`` on the stored sales, with partition pruning by month.

    A condition on ``ts``, given as datetimes or ISO strings, prunes partitions just like one on
    ``year`` and ``month``.
    """
    sales_df = warehouse.read("enrich_tickets")
    ts_condition = conditions.get("ts", Between())
    if isinstance(ts_condition, Between):
        first_month = _to_month_partition(ts_condition.low)
        last_month = _to_month_partition(
            ts_condition.high, earlier_by=timedelta(microseconds=1)
        )
    else:
        first_month = last_month = _to_month_partition(ts_condition)
    if first_month:
        sales_df = sales_df.filter(f"100 * year + month >= {first_month}")
    if last_month:
        sales_df = sales_df.filter(f"100 * year + month <= {last_month}")
    return find_rows(sales_df, conditions, columns)


def _to_month_partition(
    timestamp: datetime | str | None, earlier_by: timedelta = timedelta()
) -> str | None:
    return (
        None
        if timestamp is None
        else f"{datetime.fromisoformat(str(timestamp)) - earlier_by:%Y%m}"
    )
