"""Sales aggregations by period, hour, payment method and dashboard filter.

``tickets`` may be the source table or the silver sales table; only source columns are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat_ws,
    count,
    dense_rank,
    desc,
    expr,
    grouping,
    hour,
    percentile,
    row_number,
    weekday,
    when,
    year,
)

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import (
    month_name,
    month_period,
    week_period,
    weekday_name,
)
from scoopmart.functions.distinct import count_distinct_ids
from scoopmart.functions.exact import percent, ratio, sum_or_zero
from scoopmart.functions.frames import union_all
from scoopmart.functions.ranking import over_all_rows
from scoopmart.functions.shop import (
    fee_rate,
    shift_for_hour,
    ticket_measures,
    ticket_subtotals,
)
from scoopmart.operators.enrich import filter_dated_tickets, join_lines_to_dated_tickets
from scoopmart.operators.staffing import add_shift_costs

# SQL that maps a day to its period key: (is_week, year, month or week number).
_MONTH_KEY_SQL = "false, year(day), month(day)"
_WEEK_KEY_SQL = "true, year(day), weekofyear(day)"
_ISO_WEEK_KEY_SQL = "true, extract(YEAROFWEEK FROM day), weekofyear(day)"

_FILTER_COLUMNS = ("year", "segment", "shift")

# The columns populated for each ``kind`` of row in ``period_sales``.
_PERIOD_MEASURES = ("revenue", "tickets", "avg_ticket", "unique_customers")
PERIOD_REPORT_COLUMNS = {
    "monthly": ("period", "year", "month", "month_name", *_PERIOD_MEASURES),
    "weekly": ("period", "year", "week", *_PERIOD_MEASURES),
}


def daily_sales(tickets: DataFrame) -> DataFrame:
    """Aggregate ``revenue``, ``tickets`` and the ``priced`` ticket count per day with sales."""
    return filter_dated_tickets(tickets).groupBy("day").agg(*ticket_subtotals())


def period_sales(tickets: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Compute revenue, tickets, average ticket and distinct customers per month and week with sales.

    The shop's accounting convention pairs the calendar year with the ISO week number, so
    30 December 2024 falls in ``2024-W01``.
    """
    return _aggregate_sales_by_period(tickets, [_MONTH_KEY_SQL, _WEEK_KEY_SQL], rules)


def monthly_sales(tickets: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Compute only the monthly rows of ``period_sales``."""
    return _aggregate_sales_by_period(tickets, [_MONTH_KEY_SQL], rules).drop("week")


def weekly_sales(tickets: DataFrame, *, iso_year: bool = False) -> DataFrame:
    """Compute only the weekly rows of ``period_sales``.

    Set ``iso_year`` to group by ISO week-numbering year, giving true Monday-to-Sunday weeks.
    """
    weeks = _aggregate_sales_by_period(
        tickets, [_ISO_WEEK_KEY_SQL if iso_year else _WEEK_KEY_SQL]
    )
    return weeks.drop("month", "month_name")


def _aggregate_sales_by_period(
    tickets: DataFrame, period_exprs: Sequence[str], rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up daily sales by period. Distinct customers are non-additive and counted separately."""
    key_cols = ["is_week", "year", "number"]
    stack_sql = f"stack({len(period_exprs)}, {', '.join(period_exprs)}) AS ({', '.join(key_cols)})"
    by_period = daily_sales(tickets).selectExpr("*", stack_sql).groupBy(*key_cols)
    customer_periods = filter_dated_tickets(tickets).selectExpr(
        "customer_id", stack_sql
    )
    customer_counts = count_distinct_ids(
        customer_periods, key_cols, "customer_id", "unique_customers"
    )
    is_week = col("is_week")
    month_sql = "if(is_week, NULL, number)"
    label = when(is_week, week_period("year", "number")).otherwise(
        month_period("year", "number")
    )
    return (
        by_period.agg(*ticket_measures())
        .join(customer_counts, key_cols, "left")
        .select(
            when(is_week, "weekly").otherwise("monthly").alias("kind"),
            label.alias("period"),
            "year",
            expr(month_sql).alias("month"),
            month_name(month_sql, rules).alias("month_name"),
            expr("if(is_week, number, NULL) AS week"),
            "revenue",
            "tickets",
            "avg_ticket",
            "unique_customers",
        )
    )


def hourly_traffic(tickets: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Compute average tickets per weekday and hour, classified as ``peak``, ``normal`` or ``low``.

    Each average covers the dates of that weekday with any sales. Class thresholds are quantiles
    of the rounded averages; an hour exactly on a threshold gets the higher class.
    """
    subtotals = (
        filter_dated_tickets(tickets)
        .groupBy("day", hour("ts").alias("hour"))
        .agg(*ticket_subtotals())
    )
    return hourly_traffic_from_subtotals(subtotals, rules)


def hourly_traffic_from_subtotals(
    subtotals: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``hourly_traffic`` from ticket subtotals by ``day`` and ``hour``."""
    weekday_window = Window.partitionBy("weekday")
    hourly_stats = (
        subtotals.withColumn("weekday", weekday("day"))
        .withColumn("day_number", dense_rank().over(weekday_window.orderBy("day")))
        .withColumn("open_days", F.max("day_number").over(weekday_window))
        .groupBy("hour", "weekday")
        .agg(
            ratio("sum(tickets)", "max(open_days)").alias("avg_tickets"),
            *ticket_measures(),
        )
    )
    # Scale the averages to integers so their quartiles are exactly representable as doubles.
    scaled_avg = expr("CAST(avg_tickets * 100 AS BIGINT)")
    peak_cutoff, normal_cutoff = (
        over_all_rows(percentile(scaled_avg, float(quantile)))
        for quantile in (rules.peak_traffic_quantile, rules.normal_traffic_quantile)
    )
    traffic_class = (
        when(scaled_avg >= peak_cutoff, "peak")
        .when(scaled_avg >= normal_cutoff, "normal")
        .otherwise("low")
    )
    return hourly_stats.select(
        "hour",
        "weekday",
        weekday_name("weekday", rules).alias("weekday_name"),
        "avg_tickets",
        "tickets",
        "revenue",
        "avg_ticket",
        traffic_class.alias("traffic_class"),
    )


def payment_mix(tickets: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Compute volume, share and estimated fees per payment method, excluding null methods."""
    return payment_mix_from_subtotals(
        tickets.groupBy("payment_method").agg(*ticket_subtotals()), rules
    )


def payment_mix_from_subtotals(
    subtotals: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``payment_mix`` from ticket subtotals by ``payment_method``."""
    payment_stats = subtotals.filter("payment_method IS NOT NULL").withColumns(
        {
            "avg_ticket": ratio("revenue", "priced"),
            "all_tickets": over_all_rows(F.sum("tickets")),
            "all_revenue": over_all_rows(F.sum("revenue")),
            "fee_rate": fee_rate(rules),
        }
    )
    return payment_stats.select(
        "payment_method",
        "revenue",
        "tickets",
        "avg_ticket",
        percent("tickets", "all_tickets").alias("tickets_pct"),
        percent("revenue", "all_revenue").alias("revenue_pct"),
        "fee_rate",
        expr("bround(revenue * fee_rate, 2) AS fee_cost"),
    ).orderBy(desc("tickets"), "payment_method")


def sales_filter_cube(
    tickets: DataFrame, customers: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Build a sales cube over year, segment and shift, including all subtotals and the grand total.

    Tickets are pre-aggregated to one row per customer, year and shift. Flagging one row per customer
    in each coarser group turns exact distinct counts into plain counts, so the eight grouping sets
    need no further shuffle of customer rows.
    """
    in_grain = {name: grouping(name) == 0 for name in _FILTER_COLUMNS}
    grain = concat_ws("+", *(when(in_grain[name], name) for name in _FILTER_COLUMNS))
    unique_customers = (
        when(in_grain["year"] & in_grain["shift"], F.sum("once_a_cell"))
        .when(in_grain["year"], F.sum("once_a_year"))
        .when(in_grain["shift"], F.sum("once_a_shift"))
        .otherwise(F.sum("once"))
    )
    cube = (
        _aggregate_cube_cells(tickets, customers, rules)
        .cube(*_FILTER_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("revenue").alias("revenue"),
            F.sum("tickets").alias("tickets"),
            unique_customers.alias("unique_customers"),
        )
    )
    return cube.selectExpr(
        "if(grain = '', 'all', grain) AS grain",
        *_FILTER_COLUMNS,
        "revenue",
        "tickets",
        "unique_customers",
    )


def _aggregate_cube_cells(
    tickets: DataFrame, customers: DataFrame, rules: ShopRules
) -> DataFrame:
    """Aggregate sales by year, segment and shift, with an additive customer count for each grain."""
    customer_sales = (
        filter_dated_tickets(tickets)
        .groupBy(
            "customer_id",
            year("day").alias("year"),
            shift_for_hour("hour(ts)", rules).alias("shift"),
        )
        .agg(*ticket_subtotals())
    )

    def mark_first_row(*partition_cols: str) -> Column:
        customer_window = Window.partitionBy("customer_id", *partition_cols).orderBy(
            "year", "shift"
        )
        return when(row_number().over(customer_window) == 1, col("customer_id"))

    marked = customer_sales.join(
        customers.select("customer_id", "segment"), "customer_id", "left"
    )
    marked = marked.withColumn("once", mark_first_row()).withColumns(
        {"once_a_year": mark_first_row("year"), "once_a_shift": mark_first_row("shift")}
    )
    return marked.groupBy(*_FILTER_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("revenue", "tickets")),
        *(count(name).alias(name) for name in ("once", "once_a_year", "once_a_shift")),
        count("customer_id").alias("once_a_cell"),
    )


def daily_profit(
    tickets: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    shifts: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily profit as revenue minus product cost, payment fees and labor cost.

    Unit costs and fee rates are applied to daily subtotals, not to individual tickets and lines.
    """
    revenue_and_fees = (
        filter_dated_tickets(tickets)
        .groupBy("day", "payment_method")
        .agg(F.sum("total").alias("revenue"))
        .select("day", "revenue", (col("revenue") * fee_rate(rules)).alias("fee_cost"))
    )
    product_costs = (
        join_lines_to_dated_tickets(tickets, lines)
        .groupBy("day", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products, "product_id")
        .selectExpr("day", "units * unit_cost AS product_cost")
    )
    labor_costs = add_shift_costs(shifts, rules).selectExpr(
        "day", "shift_cost AS labor_cost"
    )
    daily_totals = (
        union_all([revenue_and_fees, product_costs, labor_costs])
        .groupBy("day")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("product_cost").alias("product_cost"),
            bround(sum_or_zero("fee_cost"), 2).alias("fee_cost"),
            sum_or_zero("labor_cost").alias("labor_cost"),
        )
    )
    return daily_totals.selectExpr(
        "*", "revenue - product_cost - fee_cost - labor_cost AS profit"
    )
