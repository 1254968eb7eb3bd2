"""Approximate aggregations using bounded-size sketches, for when exact ones shuffle too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    year,
)

from scoopmart.functions.calendar import month_period_of, month_start, week_period_of
from scoopmart.functions.exact import sum_or_zero
from scoopmart.operators.enrich import filter_dated_tickets, join_lines_to_dated_tickets

# 2^14 registers: 8 to 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Limits a quantile's rank error to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000


def daily_customer_sketches(tickets: DataFrame) -> DataFrame:
    """Return each day's count of ``tickets`` and a HyperLogLog sketch of its ``customers``."""
    return (
        filter_dated_tickets(tickets)
        .groupBy("day")
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def approx_unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily ticket counts and customer sketches by week, month, year and overall."""
    periods = create_map(
        lit("weekly"),
        week_period_of("day"),
        lit("monthly"),
        month_period_of("day"),
        lit("yearly"),
        format_string("%04d", year("day")),
        lit("overall"),
        lit("all"),
    )
    return (
        daily_sketches.select(
            "tickets", "customers", explode(periods).alias("kind", "period")
        )
        .groupBy("kind", "period")
        .agg(
            F.sum("tickets").alias("tickets"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        )
    )


def approx_product_reach(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return exact units and approximate distinct tickets and customers per product and year."""
    return (
        join_lines_to_dated_tickets(tickets, lines)
        .groupBy("product_id", year("day").alias("year"))
        .agg(
            sum_or_zero("quantity").alias("units"),
            _estimate_distinct_count("ticket_id").alias("tickets"),
            _estimate_distinct_count("customer_id").alias("customers"),
        )
    )


def approx_ticket_quantiles(tickets: DataFrame) -> DataFrame:
    """Return approximate quartiles and the exact max of ticket totals, per month and ``all``."""
    priced_tickets = (
        filter_dated_tickets(tickets)
        .filter("total IS NOT NULL")
        .withColumn("start", month_start("day"))
    )
    period_stats = priced_tickets.rollup("start").agg(
        count("*").alias("tickets"),
        percentile_approx("total", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max("total").alias("max_ticket"),
    )
    period = when(col("start").isNull(), "all").otherwise(month_period_of("start"))
    return period_stats.withColumn("period", period).selectExpr(
        "period",
        "tickets",
        "quartiles[0] AS p25_ticket",
        "quartiles[1] AS median_ticket",
        "quartiles[2] AS p75_ticket",
        "max_ticket",
    )


def _estimate_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K))
