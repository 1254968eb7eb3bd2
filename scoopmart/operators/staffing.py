"""Shift labor costs, workload and staffing requirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    weekday,
    when,
)

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import FRIDAY
from scoopmart.functions.exact import mean, percent, ratio, ceil_ratio
from scoopmart.functions.ranking import over_all_rows
from scoopmart.functions.shop import is_holiday, map_values, shift_hour_bounds
from scoopmart.operators.enrich import filter_dated_tickets

_SHIFT_WINDOW_COLUMNS = ["start_hour", "end_hour"]


def add_shift_costs(shifts: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Add each shift's ``start_hour``, ``end_hour`` and labor cost (``shift_cost``)."""
    return shifts.withColumns(shift_hour_bounds(rules)).selectExpr(
        "*", "hourly_cost * (end_hour - start_hour) * staff AS shift_cost"
    )


def shift_load(
    shifts: DataFrame, tickets: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each worked shift's cost and the average tickets per open day in its time window."""
    return shift_load_from_subtotals(shifts, _to_hourly_rows(tickets), rules)


def shift_load_from_subtotals(
    shifts: DataFrame, hourly_sales: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``shift_load`` from ticket subtotals by ``day`` and ``hour``."""
    avg_demand = (
        _aggregate_sales_by_window(hourly_sales, rules)
        .groupBy(*_SHIFT_WINDOW_COLUMNS)
        .agg(mean("tickets").alias("avg_shift_tickets"))
    )
    # Safe to broadcast: one row per configured shift window.
    shifts_with_demand = add_shift_costs(shifts, rules).join(
        broadcast(avg_demand), _SHIFT_WINDOW_COLUMNS, "left"
    )
    return shifts_with_demand.select(
        "day",
        "shift",
        *_SHIFT_WINDOW_COLUMNS,
        "staff",
        "hourly_cost",
        "shift_cost",
        "avg_shift_tickets",
        _tickets_per_staff("avg_shift_tickets").alias("tickets_per_staff"),
    )


def shift_actual_load(
    shifts: DataFrame, tickets: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each shift's actual tickets, revenue, tickets per employee and labor cost share."""
    shifts_with_sales = (
        add_shift_costs(shifts, rules)
        .join(
            _aggregate_sales_by_window(_to_hourly_rows(tickets), rules),
            ["day", *_SHIFT_WINDOW_COLUMNS],
            "left",
        )
        .fillna({"tickets": 0, "revenue": 0})
    )
    return shifts_with_sales.select(
        "day",
        "shift",
        "staff",
        "tickets",
        "revenue",
        _tickets_per_staff("tickets").alias("tickets_per_staff"),
        "shift_cost",
        percent("shift_cost", "revenue").alias("labor_pct"),
    )


def peak_hour_staffing(
    traffic: DataFrame, shifts: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return the required and average staff for each row of ``hourly_traffic``.

    Required staff assumes the shop's overall throughput: total tickets / total staff hours.
    """
    hours_worked = shifts.withColumns(shift_hour_bounds(rules)).selectExpr(
        "explode(sequence(start_hour, end_hour - 1)) AS hour",
        "weekday(day) AS weekday",
        "staff",
    )
    avg_staff = hours_worked.groupBy("hour", "weekday").agg(
        mean("staff").alias("avg_staff")
    )
    traffic_with_totals = traffic.withColumn(
        "all_tickets", over_all_rows(F.sum("tickets"))
    ).withColumn("staff_hours", hours_worked.agg(F.sum("staff")).scalar())
    required_staff = greatest(
        ceil_ratio("avg_tickets * staff_hours", "all_tickets"), lit(rules.minimum_staff)
    )
    # Safe to broadcast: at most 24 x 7 rows.
    return traffic_with_totals.join(
        broadcast(avg_staff), ["hour", "weekday"], "left"
    ).select(
        "hour",
        "weekday",
        "avg_tickets",
        "traffic_class",
        "avg_staff",
        when(col("staff_hours") > 0, required_staff).alias("needed_staff"),
    )


def staffing_baseline(
    daily_context: DataFrame, shifts: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compare rule-based baseline staffing with actual staffing for each day's regular shifts."""
    is_busy_day = (weekday("day") > FRIDAY) | is_holiday()
    baseline = (
        map_values("shift", rules.shift_staff, 0)
        + when(is_busy_day, rules.busy_day_extra_staff).otherwise(0)
        + when(
            col("temperature") > rules.hot_above, rules.hot_day_extra_staff
        ).otherwise(0)
    )
    planned_shifts = daily_context.withColumn(
        "shift", explode(lit(list(rules.shift_staff)))
    ).select(
        "day",
        "shift",
        greatest(baseline, lit(rules.minimum_staff)).alias("baseline_staff"),
    )
    return planned_shifts.join(shifts, ["day", "shift"], "left").selectExpr(
        "day",
        "shift",
        "baseline_staff",
        "staff AS actual_staff",
        "staff - baseline_staff AS staff_gap",
    )


def _to_hourly_rows(tickets: DataFrame) -> DataFrame:
    return filter_dated_tickets(tickets).selectExpr(
        "day", "hour(ts) AS hour", "1L AS tickets", "total AS revenue"
    )


def _aggregate_sales_by_window(hourly_sales: DataFrame, rules: ShopRules) -> DataFrame:
    """Sum tickets and revenue for each open day and configured shift window."""
    window_exprs = [
        f"struct({start} AS start_hour, {end} AS end_hour,"
        f" sum(if(hour >= {start} AND hour < {end}, tickets, 0)) AS tickets,"
        f" sum(revenue) FILTER (WHERE hour >= {start} AND hour < {end}) AS revenue)"
        for start, end in rules.shift_windows
    ]
    by_day = hourly_sales.groupBy("day")
    return by_day.agg(array(*map(expr, window_exprs)).alias("windows")).select(
        "day", inline("windows")
    )


def _tickets_per_staff(tickets_column: str) -> Column:
    return when(col("staff") == 0, 0).otherwise(ratio(tickets_column, "staff"))
