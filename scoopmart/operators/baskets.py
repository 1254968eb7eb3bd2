"""Basket size and value metrics.

A basket is a ticket id with at least one line, so tickets without lines are excluded. Its total
comes from the ticket and is null if there is no matching ticket.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, grouping, when

from scoopmart.functions.distinct import count_distinct_ids
from scoopmart.functions.exact import percent, ratio, sum_or_zero
from scoopmart.functions.frames import union_all, union_with_tag
from scoopmart.functions.ranking import over_all_rows
from scoopmart.operators.quantiles import exact_quantiles
from scoopmart.workspace import checkpoint

_QUARTILES = {
    "median_ticket": Decimal("0.50"),
    "p25_ticket": Decimal("0.25"),
    "p75_ticket": Decimal("0.75"),
}

# Columns populated for each ``kind`` of row in the basket report.
BASKET_REPORT_COLUMNS = {
    "overall": ("avg_lines", "avg_units", "avg_ticket", *_QUARTILES, "max_ticket"),
    "by_line_count": (
        "line_count",
        "tickets",
        "tickets_pct",
        "avg_ticket",
        "avg_units",
    ),
    "by_segment": ("segment", "avg_lines", "avg_units", "avg_ticket"),
}


def mean_basket_size(lines: DataFrame) -> DataFrame:
    """Compute ``avg_lines`` and ``avg_units`` as in ``basket_summary``, without joining tickets."""
    totals = lines.agg(
        count("*").alias("lines"), sum_or_zero("quantity").alias("units")
    )
    return union_all(
        [totals, count_distinct_ids(lines, [], "ticket_id", "baskets")]
    ).agg(
        ratio("sum(lines)", "sum(baskets)").alias("avg_lines"),
        ratio("sum(units)", "sum(baskets)").alias("avg_units"),
    )


def basket_summary(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row with mean lines and units, and the total's mean, exact quartiles and max."""
    return _build_summary(
        checkpoint(
            _build_baskets(tickets, lines).groupBy("total").agg(*_basket_subtotals())
        )
    )


def basket_size_distribution(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the count, share, mean total and mean units of baskets for each line count."""
    return _build_size_distribution(
        _build_baskets(tickets, lines).groupBy("line_count").agg(*_basket_subtotals())
    )


def basket_by_segment(
    tickets: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the mean lines, units and total per basket for each customer segment."""
    by_customer = (
        _build_baskets(tickets, lines).groupBy("customer_id").agg(*_basket_subtotals())
    )
    return _aggregate_by_segment(by_customer.join(customers, "customer_id"))


def basket_report(
    tickets: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Combine the three basket results, tagged by ``kind``, with one scan of the fact tables."""
    grains = ("total", "line_count", "customer_id")
    grain = coalesce(*(when(grouping(name) == 0, name) for name in grains))
    grouped = _build_baskets(tickets, lines).groupingSets(
        [[name] for name in grains], *grains
    )
    subtotals = checkpoint(grouped.agg(grain.alias("grain"), *_basket_subtotals()))
    by_total, by_line_count, by_customer = (
        subtotals.filter(f"grain = '{name}'") for name in grains
    )
    return basket_report_from_subtotals(
        by_total, by_line_count, by_customer.join(customers, "customer_id")
    )


def basket_report_from_subtotals(
    by_total: DataFrame, by_line_count: DataFrame, by_customer: DataFrame
) -> DataFrame:
    """Build ``basket_report`` from subtotals by ticket total, line count and customer."""
    return union_with_tag(
        {
            "overall": _build_summary(by_total),
            "by_line_count": _build_size_distribution(by_line_count),
            "by_segment": _aggregate_by_segment(by_customer),
        }
    )


def _compute_basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ticket_id").agg(
        count("*").alias("line_count"), sum_or_zero("quantity").alias("units")
    )


def _build_baskets(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    ticket_headers = tickets.select("ticket_id", "customer_id", "total")
    return _compute_basket_sizes(lines).join(ticket_headers, "ticket_id", "left")


def _basket_subtotals() -> list[Column]:
    """Return additive basket counts and sums that can be re-aggregated."""
    return [
        count("*").alias("baskets"),
        F.sum("line_count").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("total").alias("amount"),
        count("total").alias("priced"),
    ]


def _means_from_subtotals() -> list[Column]:
    return [
        ratio("sum(lines)", "sum(baskets)").alias("avg_lines"),
        ratio("sum(units)", "sum(baskets)").alias("avg_units"),
        ratio("sum(amount)", "sum(priced)").alias("avg_ticket"),
    ]


def _build_summary(by_total: DataFrame) -> DataFrame:
    quartiles = exact_quantiles(by_total, "total", "baskets", _QUARTILES)
    means = by_total.agg(*_means_from_subtotals(), F.max("total").alias("max_ticket"))
    return union_all([means, quartiles]).agg(
        *(
            expr(f"bround(max({name}), 2) AS {name}")
            for name in BASKET_REPORT_COLUMNS["overall"]
        )
    )


def _build_size_distribution(by_line_count: DataFrame) -> DataFrame:
    return by_line_count.withColumn(
        "all_baskets", over_all_rows(F.sum("baskets"))
    ).select(
        "line_count",
        col("baskets").alias("tickets"),
        percent("baskets", "all_baskets").alias("tickets_pct"),
        ratio("amount", "priced").alias("avg_ticket"),
        ratio("units", "baskets").alias("avg_units"),
    )


def _aggregate_by_segment(by_customer: DataFrame) -> DataFrame:
    return (
        by_customer.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(*_means_from_subtotals())
    )
